import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.columns import read
from tallyframe.llm.scoring import document_scores, score


def direct(rows, trust):
    """Losses of every text under both models, from counts of all words and word pairs."""
    losses, n_words = [], len({w for _, text, _ in rows for w in (text or "").split()})
    for only_wanted in (True, False):
        single, pairs = Counter(), Counter()
        for _, text, wanted in rows:
            if wanted or not only_wanted:
                words = (text or "").split()
                single.update(words)
                pairs.update(zip(words, words[1:]))
        total = sum(single.values())

        def loss(text):
            words = text.split()
            return sum(-math.log((pairs[p, w] + trust * (single[w] + 1) / (total + n_words)) / (single[p] + trust))
                       for p, w in zip([None, *words], words)) / len(words)
        losses.append({text: loss(text) for _, text, _ in rows if text and text.strip()})
    return losses


def check(got, rows, trust):
    target, background = direct(rows, trust)
    texts = {k: t for k, t, _ in rows}
    assert sorted(str(r.doc_id) for r in got) == sorted(str(k) for k, *_ in rows)
    for r in got:
        if (text := texts[r.doc_id]) in target:
            assert r.n_words == len(text.split())
            assert r.target_loss == pytest.approx(target[text], rel=1e-5)
            assert r.background_loss == pytest.approx(background[text], rel=1e-5)
            assert r.score == pytest.approx(r.target_loss - r.background_loss)
        else:
            assert (r.n_words, r.target_loss, r.score) == (0, None, None)


def test_losses_equal_a_direct_computation(spark):
    rows = [(1, "a b a b c", True), (2, "c c c a", False), (3, "b a", None), (4, None, True), (5, " \n", False), (None, "x y", False), (3, "b a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    check(score(docs, F.col("wanted"), trust=2.0).collect(), rows, 2.0)
    assert score(docs.limit(0), F.col("wanted")).count() == 0


def test_every_word_and_pair_counts_however_many_there_are(spark):
    rng = random.Random(3)
    # made-up words: a few common ones and more rare ones than a fixed vocabulary of 50,000 would hold
    rows = [(i, " ".join(f"w{int(90_000 * rng.random() ** 3)}" for _ in range(400)), i % 3 == 0) for i in range(700)]
    assert len({w for _, text, _ in rows for w in text.split()}) > 50_000
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    check(score(docs, F.col("wanted")).collect(), rows, 20.0)


def test_held_out_documents_are_told_apart(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labels = read(spark, tables, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    docs = read(spark, tables, "documents").join(labels, "doc_id", "left")
    learned = F.col("doc_id") % 2 == 0
    scores = score(docs, learned & (F.col("quality") == 1)).join(labels, "doc_id").where(~learned & F.col("score").isNotNull()).collect()
    good, bad = ([r.score for r in scores if r.quality == q] for q in (1, 0))
    assert len(bad) >= 10
    right = sum((g < b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert right > 0.8, right


def test_the_target_model_learns_from_every_good_document(spark, scratch):
    # made-up texts with one word of their own each
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some text w"), "id").alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 12 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{scratch}/labels.parquet")
    got, want = (df.agg(F.sum("target_loss"), F.sum("background_loss")).first()
                 for df in (document_scores(spark, scratch), score(docs, F.col("doc_id") % 12 != 0)))
    assert tuple(got) == pytest.approx(tuple(want), rel=1e-9)
