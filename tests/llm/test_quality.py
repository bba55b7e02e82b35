import re
from collections import Counter

from tallyframe.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose over night and the old bridge was closed until the water fell again."


def measures(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    count = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_direct_count(spark):
    texts = [None, "", " \n\t ", "a", "a b c d e a b c d e", "x x x x x x x", "a b c\u000bd", "# $ a|b\na|b\na|b\n\na|b ",
             PROSE, "\n".join([PROSE] * 3), "é 漢字 é 漢字 é 漢字 é 漢字 é", "w " * 30_000, " ".join(map(str, range(20_000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.quality for r in quality.judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        q = got[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == measures(text), text and text[:40]
        assert q.base_failed == (q.n_words < 10 or 100 * q.n_repeat_words > 20 * q.n_words)
        assert not (q.kept and q.base_failed)


def test_failing_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, PROSE), (2, PROSE + "\n" + menu + "\nAll rights reserved"), (3, menu + "\n" + menu + " | Help\nhow to get there now"),
            (4, "BUY!! NOW!! CHEAP!! BEST!! OFFER!! TODAY!! ONLY!! FOR!! YOU!! HURRY!!"),
            (5, "one### two*** three$$$ four%%% five&&& six### seven*** eight$$$ nine%%% ten&&&")]
    docs = spark.createDataFrame(rows, "quality long, text string").withColumnRenamed("quality", "words")
    kept = {r.words: r.text for r in quality.keep_good(docs).collect()}
    assert kept == {1: PROSE, 2: PROSE}


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, PROSE, 5, "a")], "doc_id long, text string, quality int, words string")
    out = quality.judge(docs)
    assert out.columns == ["doc_id", "text", "words", "quality"] and out.first().quality.kept
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.judge(docs.limit(0)).count() == 0
