"""Delimited-field helpers with the semantics of a Java ``String.split``.

A raw line is split on a literal separator and trailing empty fields are dropped, so
``"a\\tb\\t\\t"`` has two fields, an empty line has one field (the empty string) and a line made
only of separators has none. All helpers are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Array of fields of ``line`` split on ``sep``, trailing empty fields dropped."""
    line = _col(line)
    q = _quoted(sep)
    stripped = F.regexp_replace(line, f"(?:{q})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def field_count(line: Column | str, sep: str) -> Column:
    """Number of fields as counted by :func:`split_fields`."""
    return F.size(split_fields(line, sep))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, or NULL when the line is too short."""
    return F.get(fields, index)


def strip_bom(c: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    return F.regexp_replace(_col(c), "^\\x{FEFF}", "")


def is_integer_text(c: Column | str, cast_to: str = "bigint") -> Column:
    """True when ``c``, trimmed of spaces, is an optional minus and ASCII digits in range.

    The range check is the cast: ``try_cast`` yields NULL when the digits overflow the type.
    A NULL input is not an integer.
    """
    t = F.trim(_col(c))
    return F.coalesce(
        t.rlike("^-?[0-9]+\\z") & t.try_cast(cast_to).isNotNull(), F.lit(False)
    )


def to_integer(c: Column | str, cast_to: str = "bigint") -> Column:
    """The integer value of ``c`` after trimming spaces, or NULL when it is not one."""
    t = F.trim(_col(c))
    return F.when(is_integer_text(t, cast_to), t.try_cast(cast_to))


def is_decimal_text(c: Column | str) -> Column:
    """True when ``c``, trimmed of spaces, is a plain decimal number such as ``-12.50``."""
    t = F.trim(_col(c))
    return F.coalesce(
        t.rlike("^-?[0-9]+(\\.[0-9]+)?\\z") & t.try_cast("double").isNotNull(), F.lit(False)
    )


def with_split(df, col: str, sep: str, name: str = "_f"):
    """Add the split fields of ``col`` as column ``name``, computed once per row.

    The array comes out of a one-row generator, so predicates on the fields are evaluated
    against it instead of being rewritten into fresh copies of the split.
    """
    return df.select("*", F.explode(F.array(split_fields(col, sep))).alias(name))
