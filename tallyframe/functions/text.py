"""Text rules: blank tests, hours from time strings, tokens and Unicode normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from tallyframe.functions.fields import _col

# Java's Character.isWhitespace: ASCII controls 9-13 and 28-31, and the Unicode space,
# line and paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
NOT_WHITESPACE = "\\P{javaWhitespace}"


def is_not_blank(c: Column | str) -> Column:
    """True when ``c`` holds a character that is not white space; NULL counts as blank."""
    c = _col(c)
    return F.coalesce(c.rlike(NOT_WHITESPACE), F.lit(False))


def hour_prefix(time_text: Column | str) -> Column:
    """The first two characters of a time string, or NULL when it is shorter than that."""
    t = _col(time_text)
    return F.when(F.length(t) >= 2, F.substring(t, 1, 2))


def space_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` split on U+0020 only, with empty tokens removed."""
    return F.filter(F.split(_col(line), " ", -1), lambda t: t != "")


def _fold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


@pandas_udf(StringType())
def fold_spaces(s: pd.Series) -> pd.Series:
    """NFKC, full lower-casing, trimmed, inner white-space runs replaced by one space."""
    return s.map(lambda v: None if v is None else " ".join(_fold(v).split()), na_action="ignore")


def _strip_punctuation(token: str) -> str:
    start, end = 0, len(token)
    while start < end and unicodedata.category(token[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(token[end - 1]).startswith("P"):
        end -= 1
    return token[start:end]


@pandas_udf(ArrayType(StringType()))
def folded_words(s: pd.Series) -> pd.Series:
    """Words of NFKC lower-cased text split on white space, edge punctuation removed."""

    def words(v):
        if v is None:
            return []
        out = (_strip_punctuation(t) for t in _fold(v).split())
        return [w for w in out if w]

    return s.map(words)
