"""Documents linked by the Jaccard similarity of their word n-grams: a grouped prefix join.

Every text becomes a set of n-grams in one global order, those with rare words first. Two
sets can only be similar if their prefixes share an n-gram. Sets with the same prefix and size
form one group, and groups are compared by length and position before their members are.

In every list of groups that share an n-gram, all members are first compared with the group
that has the most copies. Copies of one text so become one component at a cost that follows
their number, and only members outside that component are compared with the rest of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyframe.llm.columns import read
from tallyframe.llm.staging import Scratch, stored
from tallyframe.operators.graph import components

CELLS = 1 << 18  # of the table of word counts that orders the n-grams
PARITIES = 2048  # of hashed cells, kept for every set; long texts that share a passage need many to be told apart
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _word_hashes(text: str | None) -> np.ndarray:
    """A hash for every word, A to Z in lower case."""
    found = (text or "").encode().lower().split()
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def _ngrams(text: str | None, size: int, counts: np.ndarray) -> np.ndarray:
    """The distinct n-grams as sorted numbers: the count of the rarest word, then a hash.

    A text with fewer words has one n-gram, the whole of it; a text without words has none.
    """
    words = _word_hashes(text)
    if not len(words):
        return words.astype(np.int64)
    size = min(size, len(words))
    n = len(words) - size + 1
    rank, mixed = counts[words[:n] % np.uint64(CELLS)], np.full(n, size, np.uint64)
    for k in range(size):
        part = words[k:k + n]
        rank = np.minimum(rank, counts[part % np.uint64(CELLS)])
        mixed = (mixed ^ part) * ODD[0]
        mixed = (mixed ^ mixed >> np.uint64(31)) * ODD[1]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(rank.astype(np.int64) << 56 | (mixed >> np.uint64(8)).astype(np.int64))


def _word_counts(texts: DataFrame) -> np.ndarray:
    """How often words occur, by hashed cell, as a class from 0 (rare) to 127."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (_word_hashes(text) % np.uint64(CELLS)).astype(np.int64), 1)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"cell": held.astype(np.int32), "n": total[held]})

    summed = texts.mapInPandas(add, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS)
    counts[summed["cell"]] = summed["n"]
    return np.minimum(4 * np.log2(counts + 1), 127).astype(np.uint8)


def _need(n: Column, m: Column, percent: int) -> Column:
    """The least number of common n-grams that makes sets of ``n`` and ``m`` similar."""
    return F.ceil(percent * (n + m) / (100 + percent))


def _feasible(a: str, b: str, percent: int) -> Column:
    """Whether sets may be similar whose first common n-gram stands at these positions."""
    n, m, at, bt = F.col(f"{a}n"), F.col(f"{b}n"), F.col(f"{a}at"), F.col(f"{b}at")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.least(n - at, m - bt) >= _need(n, m, percent))


def _apart(a: str, b: str) -> Column:
    """A lower bound for the n-grams in only one of two sets, from the parities of hashed cells."""
    return reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}bits")[i].bitwiseXOR(F.col(f"{b}bits")[i])) for i in range(PARITIES // 64)])


def similar_documents(docs: DataFrame, ngram: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, n_shingles and component_id for every row of ``docs``.

    Rows link when the common n-grams of their texts are at least ``percent`` of all their
    n-grams; component_id is the smallest key that can be reached over links, the row's own
    included. Texts that are NULL or hold no words link with nothing. Repeated rows share a
    component; NULL keys are passed over for component_id.
    """
    session = docs.sparkSession
    scratch = Scratch(session)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    counts = session.sparkContext.broadcast(_word_counts(rows.select("text")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text_ in batch["text"]:
                grams = _ngrams(text_, ngram, counts.value)
                n = len(grams)
                parity = np.packbits(np.bincount(grams & PARITIES - 1, minlength=PARITIES).astype(np.uint8) & 1).view(np.int64)
                a, b = np.frombuffer(xxh3_128_digest(grams.tobytes()), np.int64)
                prefix = grams[:n - -(-percent * n // 100) + 1] if n else grams
                out.append((n, a, b, parity, prefix, xxh3_128_digest(prefix.tobytes())))
            yield pd.DataFrame(out, columns=["n", "set_a", "set_b", "bits", "prefix", "prefix_id"]).assign(
                key=batch["key"].to_numpy(), text_hash=batch["text_hash"].to_numpy())

    kind = docs.schema[key].dataType.simpleString()
    shape = "key string, text_hash long, n long, set_a long, set_b long, bits array<long>, prefix array<long>, prefix_id binary"
    measured = scratch.stored(rows.withColumn("key", F.col("key").cast("string")).mapInPandas(measure, shape)
                              .withColumn("at", F.monotonically_increasing_id()), "ngram-sets")
    # equal sets are one class, classes with the same prefix and size one group
    own = ["set_a", "set_b"]
    classes = scratch.stored(measured.where("n > 0").groupBy(*own).agg(
        F.min("at").alias("id"), F.count("*").alias("copies"), F.min("text_hash").alias("text_hash"),
        F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("prefix_id").alias("prefix_id")), "ngram-classes")
    groups = classes.groupBy("n", "prefix_id").agg(F.max(F.struct("copies", (-F.col("id")).alias("id"))).alias("top"), F.count("*").alias("classes"))
    groups = groups.select("n", "prefix_id", "top.copies", (-F.col("top.id")).alias("group"), "classes")
    members = scratch.stored(classes.drop("copies").join(groups.drop("copies", "classes"), ["n", "prefix_id"]).drop("prefix_id"), "ngram-groups")
    postings = groups.drop("prefix_id", "n").join(measured.select(F.col("at").alias("group"), "n", "prefix"), "group")
    postings = scratch.stored(postings, "ngram-prefixes").select("group", "copies", "classes", "n", F.posexplode("prefix").alias("at", "gram"))
    # n-grams that the same groups share, as those of a common passage, find the same pairs: the first does for all
    same = [F.bit_xor(F.xxhash64("group", F.lit(k))).alias(f"same_{k}") for k in range(2)]
    common = postings.groupBy("gram").agg(F.count("*").alias("listed"), *same).where("listed > 1")
    common = common.groupBy("listed", "same_0", "same_1").agg(F.min("gram").alias("gram")).select("gram")
    lists = scratch.stored(postings.join(common, "gram"), "ngram-postings")
    heads = lists.groupBy("gram").agg(F.max(F.struct("copies", (-F.col("group")).alias("id"), "n", "at")).alias("head"), F.sum("classes").alias("listed"))
    heads = heads.select("gram", "listed", (-F.col("head.id")).alias("head"), F.col("head.n").alias("head_n"), F.col("head.at").alias("head_at"))
    lists = scratch.stored(lists.join(heads, "gram"), "ngram-lists")
    scratch.clear("ngram-prefixes", "ngram-postings")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "grams": [_ngrams(t, ngram, counts.value) for t in batch["text"]]})

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (src, dst) whose sets are similar."""
        pairs = scratch.stored(pairs, "ngram-pairs")
        ids = pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()
        needed = scratch.stored(members.join(ids, "id").select("id", "text_hash"), "ngram-needed")
        # at most CELLS numbers tell most other texts apart before anything is shuffled
        cell = F.pmod("text_hash", F.lit(CELLS)).alias("cell")
        texts = rows.select("text", "text_hash", cell).join(F.broadcast(needed.select(cell).distinct()), "cell", "left_semi")
        texts = texts.join(needed, "text_hash").dropDuplicates(["text_hash"]).select("id", "text")
        whole = scratch.stored(texts.mapInPandas(grams, "id long, grams array<long>"), "ngram-whole")
        a, b = (whole.select(F.col("id").alias(c), F.col("grams").alias(f"{c}_grams")) for c in ("src", "dst"))
        both = pairs.join(a, "src").join(b, "dst").withColumn("common", F.size(F.array_intersect("src_grams", "dst_grams")))
        union = F.size("src_grams") + F.size("dst_grams") - F.col("common")
        return both.where(100 * F.col("common") >= percent * union).select("src", "dst")

    near = lambda a, b: _apart(a, b) <= F.col(f"{a}n") + F.col(f"{b}n") - 2 * _need(F.col(f"{a}n"), F.col(f"{b}n"), percent)
    # first every member against the head of its lists, and of its own group
    stars = lists.where(F.col("group") != F.col("head")).where(_feasible("", "head_", percent)).select("group", "head")
    stars = stars.union(members.where("group <> id").select("group", F.col("group").alias("head"))).distinct()
    heads_ = members.where("group = id").select(F.col("id").alias("head"), F.col("bits").alias("head_bits"), F.col("n").alias("head_n"))
    pairs = members.join(stars, "group").join(heads_, "head").where((F.col("id") != F.col("head")) & near("", "head_"))
    links = scratch.stored(verified(pairs.select(F.col("id").alias("src"), F.col("head").alias("dst"))), "ngram-links")
    # then those outside the head's component against the rest of the list, if there is more than the head
    label = scratch.stored(components(links).select(F.col("handle").alias("id"), "component"), "ngram-components")
    labelled = members.join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
    of_head = labelled.select(F.col("id").alias("head"), F.col("component").alias("head_component"))
    spread = scratch.stored(lists.where("listed > 2").select("gram", "group", "at", "head").join(labelled, "group").join(of_head, "head"), "ngram-members")
    outside = (F.col("component") != F.col("head_component")).alias("outside")
    spread = spread.where(F.col("id") != F.col("head")).select("gram", "id", "n", "at", "bits", "component", outside)
    others = spread.select("gram", *[F.col(c).alias(f"b_{c}") for c in spread.columns if c != "gram"])
    rest = spread.where("outside").join(others, "gram").where(
        (F.col("component") != F.col("b_component")) & (~F.col("b_outside") | (F.col("id") < F.col("b_id"))) & _feasible("", "b_", percent) & near("", "b_"))
    inner = _within_groups(labelled)
    pairs = rest.select(F.col("id").alias("src"), F.col("b_id").alias("dst")).union(inner.where(near("", "b_")).select("id", "b_id")).distinct()
    links = scratch.stored(links.union(verified(pairs)), "ngram-all-links")
    label = components(links).select(F.col("handle").alias("id"), "component")
    found = classes.select("id", *own).join(label, "id", "left").select(*own, F.coalesce("component", "id").alias("component"))
    placed = stored(measured.select("key", "n", *own, "at").join(found, own, "left").select(
        F.col("key").cast(kind).alias(key), "n", F.coalesce("component", "at").alias("component")), "ngram-rows")
    scratch.clear()
    least = placed.groupBy("component").agg(F.min(key).alias("component_id"))
    return placed.join(least, "component").select(key, F.col("n").alias("n_shingles"), "component_id")


def _within_groups(labelled: DataFrame) -> DataFrame:
    """Pairs of one group's members, at least one of them outside its head's component."""
    heads = labelled.where("group = id").select("group", F.col("component").alias("head_component"))
    wide = labelled.join(labelled.where("group <> id").select("group").distinct(), "group").join(heads, "group")
    wide = wide.withColumn("outside", F.col("component") != F.col("head_component"))
    b = wide.select("group", *[F.col(c).alias(f"b_{c}") for c in ("id", "n", "bits", "component", "outside")])
    return wide.where("outside").join(b, "group").where(
        (F.col("component") != F.col("b_component")) & (~F.col("b_outside") | (F.col("id") < F.col("b_id"))))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return similar_documents(read(spark, tables, "documents"), ngram=3, percent=90)
