"""Secrets in texts: known forms of credentials, and values that would be hard to guess.

A value that stands where a credential is named is split into words, dates, repeats, keyboard
walks and single characters in the way that costs a guesser least. If even that cost is high,
the value is a secret and not a word such as "required".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import inf, log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, numbered, read
from tallyframe.llm.staging import stored

#: Forms of credentials, with the group and the length that make a match count.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # shorter runs can't count, and nearly every word has some
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: A credential is named, and the value follows.
CONTEXT = re.compile(r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|credentials?|private[ _-]?key)\b["']?\s*(?::=|=>|[:=]|\bis\b)\s*["'`]?([^\s"'`<>]+)""",
                     re.ASCII | re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]{3,}")
#: Has a digit or a sign that prose doesn't join words with, and is no web address.
ODD = re.compile(r"(?!.*://)(?=.*(?:\d|[^\w\s.,;:/()'’-]))")
DATE = re.compile(r"(?:19|20)\d\d|(?:(?:19|20)?\d\d)([-/.]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:(?:19|20)?\d\d)")
KEYS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
PLACES = {key: (row, at) for row, keys in enumerate(KEYS) for at, key in enumerate(keys)}
#: From a key to its neighbours, as each row is shifted by half a key.
WAYS = ((0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1))
LOOKALIKES = str.maketrans("013457@$", "oleastas")

#: Bits to say which kind of piece comes next.
KIND = 2.0
DATE_BITS = log2(365 * 120)
WALK_BITS, ON_BITS, TURN_BITS = log2(47 * len(WAYS)), 0.5, log2(len(WAYS)) + 0.5
#: Repeats of up to so many characters; each repeated character adds a little for the length.
UNIT, AGAIN_BITS = 8, 0.25


def character_bits(value: str) -> float:
    """Bits for one character, from the kinds of character that the value holds."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return log2(sum(size for kind, size in kinds if any(map(kind, value))) or 100)


def word_bits(piece: str, ranks: Mapping[str, int]) -> float:
    """Bits to guess a piece as a word, by its rank, its capitals and its digits in place of letters."""
    low = piece.lower()
    plain = low.translate(LOOKALIKES)
    rank, swapped = (ranks[low], 0) if low in ranks else (ranks.get(plain), 2)
    if rank is None:
        return inf
    capitals = sum(map(str.isupper, piece))
    return log2(rank) + swapped + (0 if not capitals else 1 if capitals == len(piece) or piece[0].isupper() and capitals == 1 else 1 + capitals)


def way(a: str, b: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbouring one."""
    if a in PLACES and b in PLACES:
        step = PLACES[b][0] - PLACES[a][0], PLACES[b][1] - PLACES[a][1]
        return step if step in WAYS else None
    return None


def guess_bits(value: str, ranks: Mapping[str, int], longest: int, enough: float = inf) -> float:
    """Bits that a guesser needs at least, over all ways to split ``value`` into pieces.

    Once all ways cost ``enough``, the search ends and returns what it has. ``longest`` is the
    length of the longest word in ``ranks``.
    """
    low, single = value.lower(), character_bits(value)
    best = [0.0]
    walks: dict[tuple[int, int], float] = {}
    copies = [inf] * (UNIT + 1)
    for end in range(1, len(value) + 1):
        costs = [best[end - 1] + single]
        for start in range(max(0, end - longest), end - 2):
            costs.append(best[start] + KIND + word_bits(value[start:end], ranks))
        if value[end - 1].isdigit():
            costs += [best[start] + KIND + DATE_BITS for start in range(max(0, end - 10), end - 3) if DATE.fullmatch(value, start, end)]
        turn = way(low[end - 2], low[end - 1]) if end > 1 else None
        if turn:
            begun = best[end - 2] + KIND + WALK_BITS
            walks = {turn: min(begun, walks.get(turn, inf) + ON_BITS, min(walks.values(), default=inf) + TURN_BITS)}
            costs.append(walks[turn])
        else:
            walks = {}
        for unit in range(1, UNIT + 1):
            same = end > unit and value[end - 1] == value[end - 1 - unit]
            copies[unit] = min(copies[unit], best[end - 1] + KIND + log2(UNIT)) + AGAIN_BITS if same else inf
        best.append(min(*costs, *copies))
        if end % 32 == 0 and min(*best[-longest - 11:], *walks.values(), *copies) >= enough:
            break
    return best[-1]


def common_words(docs: DataFrame, text: str = "text", size: int = 20_000) -> dict[str, int]:
    """The ``size`` most frequent words of all texts, with their ranks from 1."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for body in batch["text"]:
                seen.update(WORD.findall((body or "").lower()))
                if len(seen) > 500_000:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": str, "n": "int64"})

    counted = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-counts")
    # how many words are about as frequent tells which can be among the first; no task sends others to the driver
    level, needed, least = F.floor(8 * F.log2("n")), size, 0
    for least, words in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        needed -= words
        if needed <= 0:
            break
    counted = counted.where(level >= least)
    return {word: rank for rank, (word, _) in enumerate(counted.orderBy(F.desc("n"), "word").limit(size).collect(), 1)}


def scan(text: str, ranks: Mapping[str, int], longest: int, least_bits: float) -> list[tuple[str, int, int]]:
    """The secrets of one text: kind, start and end, in order of start and kind."""
    found = [(m.start(), order, m.end(), kind) for order, (kind, (form, group, least)) in enumerate(FORMS.items())
             for m in form.finditer(text) if len(m[group]) >= least]
    known = [(start, end) for start, _, end, _ in found]
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}")
        start, end = m.start(1), m.start(1) + len(value)
        inside = any(a <= start and end <= b for a, b in known)
        if not inside and ODD.match(value) and guess_bits(value, ranks, longest, least_bits) >= least_bits:
            found.append((start, len(FORMS), end, "value"))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame, text: str = "text", dictionary: int = 20_000, least_bits: float = 40.0) -> DataFrame:
    """``docs`` with an array column ``secrets`` of kind, start and end, in code points, the end exclusive.

    Kinds are ``assign`` (a credential is assigned a value), ``access`` (access key ids), ``hex`` (long
    hexadecimal numbers) and ``value``: what else stands behind the name of a credential and takes
    ``least_bits`` to guess. The guesser knows the ``dictionary`` most frequent words of all
    texts; that bounds what every task gets. NULL and empty texts hold no secrets. Repeated rows repeat their
    result, an empty table gives an empty one, an input column called ``secrets`` is replaced.
    """
    ranks = common_words(docs, text, dictionary)
    longest = max(map(len, ranks), default=0)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in scan(t or "", shared.value, longest, least_bits)])

    body = F.col(f"_{docs.columns.index(text)}")
    return numbered(docs).withColumn("secrets", secrets(F.coalesce(body, F.lit("")))).select(*beside(docs, "secrets"), "secrets")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of those, and all spans."""
    found = find_secrets(read(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin(list(FORMS)))
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
