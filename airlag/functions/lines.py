"""Comma-separated line handling for raw report text.

Report lines hold 27 comma-separated fields. City names contain a comma, so they are wrapped
in double quotes, and a quote inside a quoted field is doubled. These expressions split and
inspect lines on the executors with Spark's own CSV parser and regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of Spark's CSV parser that match the report files: a doubled quote stands for one
# quote, nothing is trimmed, and an empty field is NULL.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_count(c: str | Column) -> Column:
    """Number of double-quote characters in the text."""
    text = _col(c)
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def is_blank(c: str | Column) -> Column:
    """Empty or only spaces."""
    return F.trim(_col(c)) == ""


def count_fields(c: str | Column) -> Column:
    """Number of fields when splitting at commas outside double quotes.

    Meant for lines with an even number of quotes: every quoted section is removed first, so
    only separators remain. A trailing comma ends an empty last field.
    """
    unquoted = F.regexp_replace(_col(c), r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))) + 1


def split_fields(c: str | Column, names: list[str]) -> Column:
    """Parse a line into a struct of text fields named `names`, by position.

    Quoted fields may contain commas, a doubled quote stands for one quote, an empty field is
    NULL, and missing trailing fields are NULL.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_csv(_col(c), schema.simpleString(), CSV_LINE_OPTIONS)


def format_csv_line(cols: list[str | Column]) -> Column:
    """Render columns as one comma-separated line; NULL becomes an empty field."""
    return F.to_csv(F.struct(*[_col(c) for c in cols]), {"ignoreLeadingWhiteSpace": "false",
                                                         "ignoreTrailingWhiteSpace": "false"})
