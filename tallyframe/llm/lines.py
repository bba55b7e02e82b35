"""Line de-duplication by an exact set-similarity join.

A line is the set of its words, ordered by rarity. Similar sets share a word in their prefixes,
at positions that leave room for enough common ones, and have similar sizes. Pairs that pass
are verified on the whole lines. A line goes if an earlier one is equal or similar to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.columns import beside, computed, field, numbered, read, words
from tallyframe.llm.staging import Scratch, stored

#: Size of the table of word counts.
CELLS = 1 << 16

#: The lines are compared in so many passes, each over its share of the words, so that less is on disk at once.
PASSES = 2


def line_words(line: Column) -> Column:
    """The words of a line; most lines have only spaces between them, which is faster to split."""
    other = F.lit(False)
    for gap in "\t\x0b\x0c\r":
        other = other | F.contains(line, F.lit(gap))
    return F.when(other, words(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def _word_ranks(lines: DataFrame) -> Column:
    """A number per hashed cell: a class from 0 to 127 of how often the cell's words occur."""
    cell = F.xxhash64("word").bitwiseAND(CELLS - 1).cast("int").alias("cell")
    counts = lines.select(F.explode(line_words(F.col("line"))).alias("word")).groupBy(cell).count()
    ranks = [0] * CELLS
    for at, rank in counts.select("cell", F.least(4 * F.log2(F.col("count") + 1), F.lit(127)).cast("int")).collect():
        ranks[at] = rank
    return F.split(F.lit(" ".join(map(str, ranks))), " ").cast("array<bigint>")


def _tokens(lines: DataFrame, ranks: Column) -> DataFrame:
    """Add ``tokens``: the distinct words, as numbers that sort by rarity and then by hash."""
    lines = computed(lines, _hashes=_hashes(F.col("line")))
    one = lambda h: F.shiftleft(F.get(ranks, h.bitwiseAND(CELLS - 1).cast("int")), 56).bitwiseOR(F.shiftrightunsigned(h, 8))
    return computed(lines, tokens=F.sort_array(F.transform("_hashes", one))).drop("_hashes")


def _hashes(line: Column) -> Column:
    """A line's distinct words by 64-bit hash."""
    return F.array_distinct(F.transform(line_words(line), lambda w: F.xxhash64(w)))


def _place(rows: DataFrame, text: Column) -> Column:
    """A value that sorts lines by ``doc`` and ``no``, whatever order the files are read in.

    It is one number if partition, row and line fit into 63 bits, as numbers are grouped faster.
    """
    part, row = F.shiftright("doc", 33), F.col("doc").bitwiseAND((1 << 33) - 1)
    most = rows.agg(*[F.coalesce(F.max(c), F.lit(0)) for c in (part, row, F.octet_length(text) + 1)]).first()
    _, row_bits, line_bits = bits = [int(m).bit_length() for m in most]
    if sum(bits) > 63:
        return F.struct("doc", "no")
    return F.shiftleft(F.shiftleft(part, row_bits).bitwiseOR(row), line_bits).bitwiseOR(F.col("no").cast("long"))


def _parities(tokens: str) -> list[Column]:
    """128 bits: for each cell of hashed words, whether a line has an odd number of them.

    ``odd`` holds the cells with odd numbers and ``bits`` their sum with the even ones.
    """
    fold = "aggregate({}, 0L, (bits, t) -> bits ^ shiftleft({}, cast(t & 63 as int)))"
    return [F.expr(fold.format(tokens, one)).alias(name) for name, one in (("bits", "1L"), ("odd", "shiftright(t, 6) & 1L"))]


def _listed(lines: DataFrame, needed: DataFrame) -> DataFrame:
    """The ``lines`` whose places are ``needed``, and few others.

    They are told apart before anything is shuffled, by a bitmap with eight bits for each needed place.
    """
    cell = f"pmod(xxhash64(place), {8 * needed.count() + 1}L)"
    part, bit = F.expr(f"shiftright({cell}, 6)").alias("part"), F.expr(f"shiftleft(1L, cast({cell} & 63 as int))").alias("bit")
    bitmap = needed.select(part, bit).groupBy("part").agg(F.bit_or("bit").alias("bits"))
    found = lines.select("*", part, bit).join(F.broadcast(bitmap), "part")
    return found.where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select(*lines.columns)


def _feasible(percent: int, a: str, b: str) -> Column:
    """Whether a line and an earlier one that share a word may be similar.

    They need similar sizes and enough words behind the shared one, and few words that only one of them
    has: those are at least as many as the bits in which their parities differ. A line with a negative size
    is only compared as the earlier one.
    """
    n, m = F.col(f"{a}n"), F.abs(f"{b}n")
    need = F.ceil(percent * (n + m) / (100 + percent))
    odd, both = (F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}")) for c in ("odd", "bits"))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.least(n - F.col(f"{a}at"), m - F.col(f"{b}at")) >= need)
            & (F.bit_count(odd) + F.bit_count(both.bitwiseXOR(odd)) <= n + m - 2 * need))


def remove_similar_lines(docs: DataFrame, text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with a struct column ``lines``: n_lines, removed (line numbers from 0) and text.

    Lines are similar when they have ``percent`` of all their distinct words in common. Earlier means an
    earlier row of ``docs``, or an earlier line of it; rows get their places in one pass, so a lost executor
    cannot renumber them. A repeated row so keeps only its lines without words. NULL texts have no
    lines and stay NULL, an empty table gives an empty one. An input column called ``lines`` is replaced.
    """
    scratch = Scratch(docs.sparkSession)
    rows = stored(numbered(docs).withColumn("doc", F.monotonically_increasing_id()), "line-documents")
    lines = rows.select("doc", F.posexplode(F.split(field(docs, text), "\n")).alias("no", "line")).where(F.col("line").rlike(r"[^ \x09-\x0D]"))
    lines = lines.withColumn("place", _place(rows, field(docs, text)))
    ranks = _word_ranks(lines)
    # equal lines are one, which stands where the first of them does
    places = scratch.stored(lines.select("doc", "no", "place", F.xxhash64("line").alias("key")), "line-places")
    firsts = scratch.stored(places.groupBy("key").agg(F.min("place").alias("place")), "line-firsts")
    n = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), n - F.ceil(percent * n / 100).cast("int") + 1)
    # half of a word's number is enough to find pairs: it can only add some
    short = F.transform(prefix, lambda t: F.shiftright(t, 32).cast("int"))
    sets = _tokens(lines.select("place", "line"), ranks).select("place", n.alias("n"), *_parities("tokens"), short.alias("prefix"))
    sets = scratch.stored(sets.join(firsts, "place", "left_semi"), "line-sets")

    def candidates(sets: DataFrame, pairs_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The pairs (place, b_place) that ``pairs_of`` finds among the lines listed by ``token``."""
        lists = sets.select("place", "n", "bits", "odd", F.posexplode("prefix").alias("at", "token"))
        shares = [lists.where(F.pmod("token", F.lit(PASSES)) == k) for k in range(PASSES)]
        found = [scratch.stored(pairs_of(share).select("place", "b_place").distinct(), "line-candidates") for share in shares]
        return scratch.stored(reduce(DataFrame.union, found).distinct(), "line-pairs")

    def with_first(lists: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("token").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        headed = lists.withColumn("head", F.first(F.struct("place", "n", "bits", "odd", "at")).over(in_order))
        return headed.where((F.col("place") != F.col("head.place")) & _feasible(percent, "", "head.")).withColumn("b_place", F.col("head.place"))

    def with_all(lists: DataFrame) -> DataFrame:
        # both sides are the same table, so that it is exchanged once
        both = lists.alias("a").join(lists.alias("b"), F.col("a.token") == F.col("b.token"))
        both = both.where((F.col("b.place") < F.col("a.place")) & _feasible(percent, "a.", "b."))
        return both.select("a.place", F.col("b.place").alias("b_place"))

    def similar(pairs: DataFrame) -> DataFrame:
        """Places of lines with a similar earlier line among the stored ``pairs`` (place, b_place)."""
        needed = scratch.stored(pairs.select("place").union(pairs.select("b_place")).distinct(), "line-needed")
        found = _listed(lines.select("place", "line"), needed).join(needed, "place").select("place", _hashes(F.col("line")).alias("words"))
        whole = scratch.stored(found, "line-whole")
        both = pairs.join(whole, "place").join(whole.select(F.col("place").alias("b_place"), F.col("words").alias("b_words")), "b_place")
        both = computed(both, common=F.size(F.array_intersect("words", "b_words")))
        return both.where(100 * F.col("common") >= percent * (F.size("words") + F.size("b_words") - F.col("common"))).select("place").distinct()

    # most copies are found by comparing a list with its first line; only the others need the rest of it
    gone = scratch.stored(similar(candidates(sets, with_first)), "line-copies")
    scratch.clear("line-candidates", "line-pairs", "line-needed", "line-whole")
    marked = sets.join(gone.withColumn("gone", F.lit(True)), "place", "left")
    marked = marked.withColumn("n", F.when(F.col("gone"), -F.col("n")).otherwise(F.col("n")))
    gone = scratch.stored(gone.union(similar(candidates(marked, with_all))).withColumn("gone", F.lit(True)), "line-gone")

    verdict = firsts.join(gone, "place", "left").withColumnRenamed("place", "first")
    later = places.join(verdict, "key").where((F.col("place") != F.col("first")) | F.col("gone"))
    removed = stored(later.groupBy("doc").agg(F.sort_array(F.collect_list("no")).alias("removed")), "removed-lines")
    scratch.clear()
    out = rows.join(removed, "doc", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    parts = F.split(field(docs, text), "\n")
    kept = F.array_join(F.filter(parts, lambda x, i: ~F.array_contains("removed", i)), "\n")
    kept = F.when(F.size("removed") == 0, field(docs, text)).otherwise(kept)
    return out.select(*beside(docs, "lines"), F.struct(
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"), "removed", kept.alias("text")).alias("lines"))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the lines that an earlier line resembles."""
    found = remove_similar_lines(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", F.size("lines.removed").cast("long").alias("n_removed"), "lines.text")
