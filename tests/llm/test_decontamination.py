import re

from pyspark.sql import functions as F

from tallyframe.llm.columns import read
from tallyframe.llm.decontamination import contamination, find_phrases

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct(texts, items, window):
    """Hits by trying every item window at every position."""
    wanted = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            wanted.setdefault(tuple(w[i:i + window]), set()).add(item)
    sizes, out = {len(p) for p in wanted}, []
    for text in texts:
        w, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (at := tuple(w[i:i + n])) in wanted:
                    hit.update(range(i, i + n))
                    found |= wanted[at]
        out.append((len(w), len(hit), sorted(x for x in found if x is not None)))
    return out


def test_hits_equal_a_direct_search(spark):
    items = [(1, "a b c d e f"), (2, "A-B: c, d."), (3, "É é 9"), (4, ""), (5, None), (6, "x x x x x"), (7, "a b c d e f"), (None, "q r"), (2, "z"), (8, "never seen b c")]
    texts = [None, "", "a b c d", "a b c", "a b c d e f g a b c d", "é é 9 É é 9", "x x x x x x x", "x x x", "q r! Z", "b c d e\nf a b c d", "b  c*d e f",
             "w " * 5000 + "a b c d", "c d e f", "c d e f"]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, phrase string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.leaks.n_words, r.leaks.n_hit, sorted(r.leaks.items)) for r in contamination(docs, bench, 4).collect()}
    want = direct(texts, items, 4)
    assert got == dict(enumerate(want))
    assert contamination(docs.limit(0), bench, 4).count() == 0
    assert {r.leaks.n_hit for r in contamination(docs, bench.limit(0), 4).collect()} == {0}


def test_real_documents_equal_a_direct_search(spark, data_dir):
    docs, bench = read(spark, f"{data_dir}/sf0.001", "documents"), read(spark, f"{data_dir}/sf0.001", "benchmark")
    got = contamination(docs, bench).collect()
    want = direct([r.text for r in got], [tuple(r) for r in bench.select("item_id", "text").collect()], 10)
    assert [(r.leaks.n_words, r.leaks.n_hit, sorted(r.leaks.items)) for r in got] == want and any(h for _, h, _ in want)


def test_rare_terms_close_together_are_near_matches(spark):
    docs = spark.createDataFrame([("one red fox and one hen",), ("the red quick fox one",), ("red " + "one " * 9 + "fox",)], "text string")
    wanted = spark.createDataFrame([("one red fox",)], "phrase string")
    found = find_phrases(docs, wanted, 3, slack=1).select("start", "exact").collect()
    assert sorted(tuple(r) for r in found) == [(0, True), (1, False)]  # the rarest term gives the start
