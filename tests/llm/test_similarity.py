import random
import re

import pytest

from tallyframe.llm.columns import read
from tallyframe.llm.similarity import similar_documents
from tallyframe.llm.staging import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def direct(rows, size, percent):
    """Components by comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    home = list(range(len(rows)))

    def find(i):
        while home[i] != i:
            i = home[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                home[find(i)] = find(j)
    least = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            least[find(i)] = min(k, least.get(find(i), k))
    return sorted(((k if k is not None else -1), len(sets[i]), least.get(find(i), -1)) for i, (k, _) in enumerate(rows))


def found(docs, **options):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id if r.component_id is not None else -1)
                  for r in similar_documents(docs, **options).collect())


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_a_comparison_of_all_pairs(spark, size, percent):
    rng = random.Random(3)
    some = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(30)) for _ in range(n)]
    passage, texts = some(40), [None, None, "", " \n", "a", "A", "a b", "é É", "É é"]
    for _ in range(12):  # families of near copies that drift apart, some with a shared passage
        base = some(rng.choice([20, 60, 150])) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = some(1)[0]
            texts.append(" ".join(copy[:len(copy) - rng.randrange(4)]))
            base = copy if rng.random() < 0.3 else base
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    rows += [(None, texts[20]), (None, "alone with no key"), rows[15], rows[15]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    assert found(docs, ngram=size, percent=percent) == direct(rows, size, percent)


def test_real_documents(spark, data_dir):
    docs = read(spark, f"{data_dir}/sf0.001", "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = direct(rows, 3, 90)
    assert found(docs, ngram=3, percent=90) == want and any(k != c for k, _, c in want)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_shared_by_different_documents_makes_one_list(spark, monkeypatch):
    rng = random.Random(7)
    some = lambda n: " ".join(f"w{rng.randrange(200)}" for _ in range(n))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [f"{some(300)} {passage} {some(300)}" for _ in range(40)]
    listed, stored = [], Scratch.stored

    def counted(self, df, purpose):
        out = stored(self, df, purpose)
        listed.append(out.count() if purpose == "ngram-postings" else 0)
        return out

    monkeypatch.setattr(Scratch, "stored", counted)
    rows = list(enumerate([*texts, texts[3] + " more"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == [(i, len(shingles(t, 5)), min(i, 3) if i == 40 else i) for i, t in rows]
    assert 41 <= sum(listed) <= 500
