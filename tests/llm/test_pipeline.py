import random

import corpus_pipeline
from tallyframe.llm.columns import read

ANSWER = "seven green lamps were lit along the harbour wall before the last ferry left"


def prose(seed):
    """Invented words in eight sentences, one a line."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3))
    return "\n".join(" ".join(word() for _ in range(15)).capitalize() + "." for _ in range(8))


def test_each_stage_does_its_part(spark, scratch):
    rows = [(i, prose(i), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, rows[1][1] + " Or so.", "en", "s1", 1),
             (102, prose(102) + " " + ANSWER, "en", "s2", 1), (103, "BUY!! NOW!! " * 20, "en", "s0", 1), (104, None, None, None, None), (None, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ANSWER)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = read(spark, scratch, "documents"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    clean = set(range(60))
    assert set(kept["quality_rules"]) == clean | {100, 101, 102}
    assert len(kept["near_duplicates"]) == 61 and {0, 100} & set(kept["near_duplicates"]) and 102 in kept["near_duplicates"]
    assert set(kept["benchmark_leaks"]) == set(kept["near_duplicates"]) - {102}
    mixed = kept["source_mix"]
    assert all(mixed.count(i) <= 3 for i in mixed) and abs(len(mixed) - 60) <= 4
    assert kept["balanced_shards"] == mixed and docs.select("shard").distinct().count() == 24
