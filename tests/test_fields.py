from pyspark.sql import functions as F

from tallyframe.functions.fields import field_count, is_integer_text, split_fields


def test_split_drops_trailing_empty_fields(spark):
    cases = {"a\tb\t\t": ["a", "b"], "": [""], "\t\t": [], "\ta": ["", "a"], "a\t\tb": ["a", "", "b"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: (list(r.f), r.n) for r in df.select("line", split_fields("line", "\t").alias("f"),
                                                        field_count("line", "\t").alias("n")).collect()}
    for line, want in cases.items():
        assert got[line] == (want, len(want))


def test_integer_text(spark):
    values = ["12", " 34", "-5", "12a", "1.5e3", "NaN", "-", "99999999999999999999", "+3", None, "9223372036854775807"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.ok for r in df.select("v", is_integer_text("v").alias("ok")).collect()}
    assert got == {"12": True, " 34": True, "-5": True, "12a": False, "1.5e3": False, "NaN": False,
                   "-": False, "99999999999999999999": False, "+3": False, None: False,
                   "9223372036854775807": True}


def test_blank_rule(spark):
    from tallyframe.functions.text import is_not_blank

    values = [None, "", " ", "\t", "　", " ", "x", " a "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.ok for r in df.select("v", is_not_blank(F.col("v")).alias("ok")).collect()}
    assert got == {None: False, "": False, " ": False, "\t": False, "　": False,
                   " ": True, "x": True, " a ": True}
