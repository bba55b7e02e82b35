"""Cross-entropy difference between two matched word-pair models.

A target model (rows known to be wanted) and a background model (all rows) share one
vocabulary and one smoothing rule. Both hold every word and every pair of neighbouring words,
so they grow with the corpus and never pass through one machine. A text's score is its loss per
word under the target model minus that under the background model: the lower, the more it reads
like the target.

A pair is counted and judged in one place: every text's pairs are dealt out by their second
word, which brings all counts that a pair's loss needs together, and the losses go back to the
texts as sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import field, numbered, read
from tallyframe.llm.staging import stored

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Stand before the first word of a text, and for the end behind its last one.
START, END = np.uint64(0), np.uint64(1)
#: Texts handled at once: at most so many rows, and no further row after so many bytes.
ROWS, BYTES = 1 << 15, 8 << 20
#: Words in one part of the pair counts, and how many times rarer a word must be to stay in one part.
PART_WORDS, SPREAD = 4_000_000, 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of bounded size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES)) + 1
            to = min(to, at + ROWS, len(batch))
            yield batch.slice(at, to - at)
            at = to


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the distinct words, the place of each word among them, and words per text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = split.flatten().dictionary_encode()
    real = pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    distinct = np.array([*coded.dictionary.cast(pa.binary()).to_pylist(), None], object)[:-1]
    hashes = np.maximum(pd.util.hash_array(distinct, categorize=False), END + np.uint64(1))
    return hashes, coded.indices.to_numpy(zero_copy_only=False)[real], np.bincount(text[real], minlength=len(texts))


def _mixed(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One 64-bit hash for a word and the one before it."""
    both = (before ^ before >> np.uint64(31)) * MIX + word
    both = (both ^ both >> np.uint64(29)) * MIX
    return both ^ both >> np.uint64(32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        hashes, at, sizes = _words(block["text"])
        wanted = np.repeat(block["wanted"].to_numpy(zero_copy_only=False), sizes)
        target, background = (np.bincount(x, minlength=len(hashes)) for x in (at[wanted], at))
        held = background > 0
        yield pa.RecordBatch.from_pydict({"word": hashes[held].view(np.int64), "target": target[held], "background": background[held]})


def _dealer(parts: int, common: np.ndarray):
    """Packs the word pairs of every block of texts into a row for each part.

    Pairs go by their second word; those of the ``common`` words, whose counts are known
    everywhere, go by the pair. A further row has the keys of the block's texts.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, block in enumerate(_blocks(batches)):
            hashes, at, sizes = _words(block["text"])
            ends = np.cumsum(sizes)[sizes > 0]
            word, texts = hashes[at], np.arange(len(block)) * 2 + block["wanted"].to_numpy(zero_copy_only=False)
            before = np.roll(word, 1)
            before[ends - sizes[sizes > 0]] = START
            text = np.concatenate([np.repeat(texts, sizes), texts[sizes > 0]]).astype(np.uint16)
            before = np.concatenate([before, np.full(len(ends), END)])
            spread = np.isin(hashes, common)[np.concatenate([at, at[ends - 1]])]
            word = np.concatenate([word, word[ends - 1]])
            pair = _mixed(word, before)
            part = (np.where(spread, pair, word * MIX) >> np.uint64(32)) % np.uint64(parts)
            # equal pairs of a text become neighbours, then one entry; equal words do, too, which makes them small when compressed
            order = np.lexsort((text, pair, word, part))
            word, before, text, pair, part = (x[order] for x in (word, before, text, pair, part))
            new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])[:len(pair)])
            times = np.diff(np.append(new, len(pair))).astype(np.int32)
            word, before, text, part = (x[new] for x in (word, before, text, part))
            cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            base = (task << 40) + (number << 16)
            rows = [{"part": p, "base": base, "word": word[a:b].tobytes(), "before": before[a:b].tobytes(), "text": text[a:b].tobytes(), "times": times[a:b].tobytes()}
                    for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            rows.append({"part": (task + number) % parts, "base": base, "keys": block["key"].to_pylist(), "sizes": sizes.tolist()})
            yield pa.RecordBatch.from_pylist(rows, DEALT)
    return deal


DEALT = pa.schema([("part", pa.int32()), ("base", pa.int64()), *[(c, pa.binary()) for c in ("word", "before", "text", "times")],
                   ("keys", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64()))])
DEALT_SQL = "part int, base long, word binary, before binary, text binary, times binary, keys array<string>, sizes array<long>"


def _judge(common: np.ndarray, counts: np.ndarray, totals: tuple[int, int], n_words: int, trust: float):
    """Sums the losses of a part's pairs by text, packed into a row for each block; ``counts`` has those of the ``common`` words, sorted."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["keys"] is None:
                blocks.append(row)
            else:
                yield pa.RecordBatch.from_pylist([{c: row[c] for c in ("base", "keys", "sizes")}], JUDGED)
        if not blocks:
            return
        word, before, text, times = (np.concatenate([np.frombuffer(b[c], kind) for b in blocks])
                                     for c, kind in (("word", np.uint64), ("before", np.uint64), ("text", np.uint16), ("times", np.int32)))
        pair, (at, words) = pd.factorize(_mixed(word, before))[0], pd.factorize(word)
        place = np.searchsorted(common, words).clip(0, max(0, len(common) - 1))
        known = common[place] == words if len(common) else np.zeros(len(words), bool)
        losses = []
        for model, seen in enumerate((times * (text & 1), times)):
            single = np.bincount(at, seen * (before != END))
            single[known] = counts[model][place[known]]
            alone = (single + 1) / (totals[model] + n_words)
            # a word's count also divides the loss of the word after it, if there is one
            after = np.log(single + trust)[at]
            here = np.log(np.where(before == START, 1.0, trust) * alone[at] + np.where(before == START, 0, np.bincount(pair, seen)[pair]))
            losses.append(times * np.where(before == END, -after, after - here))
        start = 0
        for b in blocks:
            end = start + len(b["times"]) // 4
            own = text[start:end] >> 1
            held = np.flatnonzero(np.bincount(own))
            target, background = (np.bincount(own, x[start:end])[held].tobytes() for x in losses)
            yield pa.RecordBatch.from_pylist([{"base": b["base"], "text": held.astype(np.uint16).tobytes(), "target": target, "background": background}], JUDGED)
            start = end
    return judge


JUDGED = pa.schema([("base", pa.int64()), *[(c, pa.binary()) for c in ("text", "target", "background")], ("keys", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64()))])
JUDGED_SQL = "base long, text binary, target binary, background binary, keys array<string>, sizes array<long>"


def _add_up(parts: pa.Table) -> pa.Table:
    """The texts of one block with their losses from all parts."""
    rows = parts.to_pylist()
    named = next(r for r in rows if r["keys"] is not None)
    sums = np.zeros((2, len(named["keys"])))
    for r in rows:
        if r["keys"] is None:
            text = np.frombuffer(r["text"], np.uint16)
            sums[:, text] += np.frombuffer(r["target"]), np.frombuffer(r["background"])
    return pa.table({"key": pa.array(named["keys"], pa.string()), "n_words": pa.array(named["sizes"], pa.int64()), "target": sums[0], "background": sums[1]})


def score(docs: DataFrame, wanted: Column, text: str = "text", key: str = "doc_id", trust: float = 20.0) -> DataFrame:
    """``key``, n_words, target_loss, background_loss and their difference ``score`` for every row.

    ``wanted`` marks the rows that the target model learns from; both models count all words and
    word pairs of their rows, told apart by 64-bit hashes. A pair's count is smoothed by ``trust``
    imagined draws from the single words. Only words so common that their pairs would overfill
    one part are sent to all tasks, at most 20 for each part. Rows without words have NULL losses.
    """
    spark = docs.sparkSession
    flagged = docs.withColumn("_wanted", F.coalesce(wanted, F.lit(False)))
    rows = numbered(flagged).select(field(flagged, key).cast("string").alias("key"), field(flagged, text).alias("text"), field(flagged, "_wanted").alias("wanted"))
    counted = rows.select("text", "wanted").mapInArrow(_count_words, "word long, target long, background long")
    words = stored(counted.groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "word-counts")
    n_words, *totals = words.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("target", "background")]).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-totals[1] // PART_WORDS))
    often = words.where(F.col("background") * SPREAD * parts >= totals[1]).toPandas()
    often = often.assign(word=often["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    common, counts = often["word"].to_numpy(), often[["target", "background"]].to_numpy(np.int64).T

    dealt = rows.mapInArrow(_dealer(parts, common), DEALT_SQL).repartitionById(parts, F.col("part"))
    sums = dealt.mapInArrow(_judge(common, counts, tuple(totals), n_words, trust), JUDGED_SQL)
    found = sums.groupBy("base").applyInArrow(_add_up, "key string, n_words long, target double, background double")
    kind = docs.schema[key].dataType.simpleString()
    loss = {c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")) for c in ("target", "background")}
    return found.select(F.col("key").cast(kind).alias(key), "n_words", *[x.alias(f"{c}_loss") for c, x in loss.items()],
                        (loss["target"] - loss["background"]).alias("score"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents against those labelled as good and not toxic.

    The target model learns from every such document and the background model from all. Labels are joined
    to the documents' places in their files, so no text is exchanged for it; every task gets one bit a document.
    """
    labels = read(spark, tables, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        ((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    docs = read(spark, tables, "documents").select(
        "doc_id", "text", F.col("_metadata.file_path").alias("file"), (F.col("_metadata.row_index") + 1).alias("row"))
    docs = docs.withColumn("cell", F.bitmap_bucket_number("row")).withColumn("bit", F.bitmap_bit_position("row"))
    good = docs.join(labels.where("good"), "doc_id", "left_semi").groupBy("file", "cell").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 + 1 as int), 1)")), 16, 10).cast("int")
    marked = docs.join(F.broadcast(good), ["file", "cell"], "left")
    return score(marked.select("doc_id", "text", (F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).alias("good")), F.col("good"))
