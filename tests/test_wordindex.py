import math
import os
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyframe.plans import text, wordindex
from tests.conftest import lines_df


def folded(line):
    """Words of a line, character by character."""
    for piece in unicodedata.normalize("NFKC", line).lower().split():
        kept = [i for i, c in enumerate(piece) if unicodedata.category(c)[0] != "P"]
        if kept:
            yield piece[kept[0]:kept[-1] + 1]


def test_index_equals_a_direct_scan(spark, data_dir, scratch):
    lines = text.text_lines(spark, os.path.join(data_dir, "sf0.001"))
    want = defaultdict(lambda: [0, set()])
    for r in lines.collect():
        for word in folded(r.line):
            entry = want[word, r.file_name]
            entry[0] += 1
            entry[1].add(r.byte_offset)
    index = wordindex.store_word_index(lines, f"{scratch}/index")
    assert {(r.word, r.file_name): [r.n, r.lines] for r in index.collect()} == {k: [n, sorted(at)] for k, (n, at) in want.items()}
    assert spark.read.parquet(f"{scratch}/index").count() == len(want)


def test_lookup_finds_lines_that_hold_all_words(spark, scratch):
    lines = lines_df(spark, ["Red fox, red den", "(FOX) sleeps", "the ｒｅｄ barn: fox!", "", "…"])
    index = wordindex.store_word_index(lines, f"{scratch}/index")
    offsets = [r.byte_offset for r in lines.where(F.col("line").rlike("(?i)fox")).collect()]
    assert sorted(r.byte_offset for r in wordindex.lines_with_all(index, ["fox"]).collect()) == offsets
    assert sorted(r.byte_offset for r in wordindex.lines_with_all(index, ["red", "fox", "red"]).collect()) == [offsets[0], offsets[2]]
    assert {r.word: r.n for r in index.collect()} == {"red": 3, "fox": 3, "den": 1, "sleeps": 1, "the": 1, "barn": 1}


def test_keywords_equal_direct_scores(spark, data_dir):
    lines = text.text_lines(spark, os.path.join(data_dir, "sf0.001"))
    counts = defaultdict(Counter)
    for r in lines.collect():
        counts[r.file_name].update(folded(r.line))
    files = Counter(w for c in counts.values() for w in c)
    want = {}
    for name, c in counts.items():
        scores = {w: n * math.log(len(counts) / files[w]) for w, n in c.items() if files[w] < len(counts)}
        levels = []
        for s in sorted(scores.values(), reverse=True):
            if not levels or levels[-1] - s > 1e-9 * levels[-1]:
                levels.append(s)
        want |= {(name, w): (c[w], files[w]) for w, s in scores.items() if s >= levels[:10][-1] * (1 - 1e-9)}
    got = wordindex.file_keywords(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert {(r.file_name, r.word): (r.n, r.files) for r in got} == want


def test_nearly_equal_scores_are_ties(spark):
    # 2 ln(9/3) and 1 ln(9/1) are equal but for rounding
    texts = {"f1": "aa aa bb cc", "f2": "aa", "f3": "aa", **{f"f{i}": "cc" for i in range(4, 10)}}
    lines = spark.createDataFrame([(f, 0, t) for f, t in texts.items()], "file_name string, byte_offset bigint, line string")
    top = wordindex.keywords(lines, k=1).where("file_name = 'f1'").collect()
    assert {r.word for r in top} == {"aa", "bb"}
    assert wordindex.keywords(lines.where("file_name = 'f1'")).collect() == []
