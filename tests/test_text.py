
from tallyframe.operators.aggregate import tokenize, word_count
from tallyframe.plans import text
from tests.conftest import lines_df

LINES = ["red blue red", "Red  blue ", "", "green,"]


def test_word_length_counts(spark):
    got = {tuple(r) for r in word_count(lines_df(spark, LINES), "line", with_length=True).collect()}
    assert got == {("red", 3, 2), ("blue", 4, 2), ("Red", 3, 1), ("green,", 6, 1)}


def test_keep_empty_tokens(spark):
    got = tokenize(lines_df(spark, LINES), "line", keep_empty=True).where("word = ''").count()
    assert got == 2


def test_token_length_counts_code_points(spark):
    got = {r.word: r.length for r in tokenize(lines_df(spark, ["😀 é ❤️"]), "line").collect()}
    assert got == {"😀": 1, "é": 1, "❤️": 2}


def test_listing_is_map_only(spark):
    plan = tokenize(lines_df(spark, LINES), "line")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_normalized_words(spark):
    got = {tuple(r) for r in text.normalized_words(lines_df(spark, ["Ｒｅｄ, red! RED", "it's (it's)"])).collect()}
    assert got == {("red", 3), ("it's", 2)}


def test_file_stats(spark):
    df = lines_df(spark, LINES, "a.txt").unionByName(lines_df(spark, ["x x"], "b.txt"))
    got = {r.file_name: tuple(r)[1:] for r in text.file_stats(df).collect()}
    assert got == {"a.txt": (4, 1, 6, 4), "b.txt": (1, 0, 2, 1)}


def test_top_words_keep_ties(spark):
    df = lines_df(spark, ["a a a b b c c d"])
    got = {(r.word, r.rank) for r in text.top_words_of(df, 2).collect()}
    assert got == {("a", 1), ("b", 2), ("c", 2)}
