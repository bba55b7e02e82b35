import random
import re

from pyspark.sql import functions as F

from tallyframe.llm.lines import _listed, remove_similar_lines
from tallyframe.llm.staging import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(texts, percent=80):
    """Removed line numbers by comparing every line with all before it."""
    seen, out = [], []
    for text in texts:
        removed = []
        for no, line in enumerate(text.split("\n") if text is not None else []):
            w = WORD.findall(line)
            if not w:
                continue
            s = set(w)
            if any(100 * len(s & t) >= percent * len(s | t) for t in seen):
                removed.append(no)
            seen.append(s)
        out.append(removed)
    return out


def test_removed_lines_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    some = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    bases, texts = [some(n) for n in (3, 5, 12, 30, 60, 60, 90)], [None, "", " \n\n", "a", "a\na \nb", "x " * 3000, "a\tb\r", "b \x0b a"]
    for _ in range(80):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(bases)) if rng.random() < 0.7 else some(20)
            for _ in range(rng.randrange(4)):
                line[rng.randrange(len(line))] = some(1)[0]
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lines string").coalesce(1)
    got = sorted(remove_similar_lines(docs).collect(), key=lambda r: r.doc_id)
    want = direct(texts)
    assert [r.lines.removed for r in got] == want and sum(map(len, want)) > 50
    for r, text, gone in zip(got, texts, want):
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        assert r.lines.text == kept and r.lines.n_lines == (len(text.split("\n")) if text is not None else 0)
    assert remove_similar_lines(docs.limit(0)).count() == 0


def test_a_long_line_with_one_changed_word_is_a_copy(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join([*words[:10], "new", *words[11:]]), "\t".join(words[::-1]), " ".join([*words[:10], *"abcdefghij"])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.lines.removed for r in remove_similar_lines(docs).collect()} == {0: [], 1: [0], 2: [0], 3: []}


def test_the_earlier_line_stays_whatever_the_sizes_of_the_files(spark, monkeypatch):
    line = "the same seven words in every text"
    # later partitions make larger files, which are read first
    texts = [" ".join(f"w{k}x{i}" for i in range(3000 * k)) + f"\n{line}\n{line}" for k in range(4)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 4), "doc_id long, text string")
    want = {0: [2], 1: [1, 2], 2: [1, 2], 3: [1, 2]}
    assert {r.doc_id: r.lines.removed for r in remove_similar_lines(docs).collect()} == want
    # the same with places that do not fit into one number
    monkeypatch.setattr("tallyframe.llm.lines._place", lambda rows, text: F.struct("doc", "no"))
    assert {r.doc_id: r.lines.removed for r in remove_similar_lines(docs).collect()} == want


def test_unrelated_long_lines_are_told_apart_before_whole_lines_are_compared(spark, monkeypatch):
    rng = random.Random(3)
    lines = [" ".join(f"w{x}" for x in rng.sample(range(3000), 150)) for _ in range(80)]
    compared, stored = [], Scratch.stored

    def counted(self, df, purpose):
        out = stored(self, df, purpose)
        compared.append(out.count() if purpose == "line-pairs" else 0)
        return out

    monkeypatch.setattr(Scratch, "stored", counted)
    docs = spark.createDataFrame([("\n".join([*lines, lines[0] + " new"]),)], "text string")
    assert remove_similar_lines(docs).first().lines.removed == [80]
    assert 1 <= sum(compared) <= 5


def test_few_other_lines_are_read_however_many_are_needed(spark):
    lines = spark.range(400_000).select(F.col("id").alias("place"), F.lit("a line").alias("line"))
    needed = lines.where("place % 2 = 0").select("place").localCheckpoint()
    found = _listed(lines, needed)
    assert found.where("place % 2 = 0").count() == 200_000 and found.where("place % 2 = 1").count() < 30_000
