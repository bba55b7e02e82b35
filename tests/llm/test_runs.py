import random

from tallyframe.llm.runs import periodic_runs


def direct(words, least=12):
    """All runs by trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts, least=12):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, periodic string")
    got = {r.doc_id: r.periodic for r in periodic_runs(docs, least=least).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        words = [w.decode() for w in words]
        runs = direct(words, least)
        assert [tuple(r) for r in got[i].runs] == runs, t
        assert got[i].collapsed == collapsed(words, runs)
    return got


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n ", "a", "a " * 11, "a " * 12, "a b " * 6, "a b " * 5 + "a", "b" + " a" * 40 + " b" + " a" * 40]
    for _ in range(150):
        letters, out = "abcd"[:rng.randrange(1, 5)], []
        while len(out) < rng.randrange(5, 90):
            unit = rng.choices(letters, k=rng.randrange(1, 9))
            out += unit * rng.randrange(1, 6)
        texts.append(" ".join(out))
    check(spark, texts)
    check(spark, texts, least=2)
    assert periodic_runs(spark.createDataFrame([], "text string")).collect() == []


def test_long_texts_and_texts_next_to_each_other(spark):
    # equal neighbours must not form a run across their border
    words = [f"w{i}" for i in range(30)]
    check(spark, [" ".join(words)] * 5 + ["x y"] * 20)
    # a no-break space doesn't part words
    long = "same " * 300_000 + "other\u00a0word " + "one two three " * 100_000
    (row,) = periodic_runs(spark.createDataFrame([(long,)], "text string")).collect()
    assert [tuple(r) for r in row.periodic.runs] == [(0, 300_000, 1), (300_001, 300_000, 3)]
    assert row.periodic.collapsed == "same other\u00a0word one two three"
