"""Text-to-number conversion for raw report fields.

Raw report fields are text. A field converts when, with leading and trailing spaces removed,
it is an optional sign, digits, and optionally a point and more digits. Anything else
('n/a', 'NA', '-', '1,5', blank) becomes NULL instead of failing the job, so one bad field
never stops a staging run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"
CARRIER_PATTERN = r"^[A-Z0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number once outer spaces are removed."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_measure(c: str | Column) -> Column:
    """Convert a delay or flag field to double; malformed text and NULL give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_month(c: str | Column) -> Column:
    """Convert a month field to int: digits with an optional sign, no point. '03' and ' 3' give 3."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of three text fields, each read like a month; NULL where there is no such day."""
    return F.format_string("%04d-%02d-%02d", *[parse_month(c) for c in (year, month, day)]).try_cast("date")


def parse_clock(c: str | Column) -> Column:
    """Minutes after midnight of a clock time 'hhmm' from 0000 to 2359; anything else gives NULL."""
    hours, minutes = (F.substring(_col(c), at, 2).try_cast("int") for at in (1, 3))
    return F.when(_col(c).rlike(CLOCK_PATTERN), hours * 60 + minutes)


def is_valid_month(c: str | Column) -> Column:
    """A month is valid when it is digits only (outer spaces allowed) with a value from 1 to 12."""
    text = F.trim(_col(c))
    # Digits too many for an int cast to NULL: such a month is invalid, not unknown.
    in_year = F.coalesce(text.try_cast("int").between(1, 12), F.lit(False))
    return text.rlike(DIGITS_PATTERN) & (in_year | text.isNull())


def is_valid_carrier(c: str | Column) -> Column:
    """A carrier code is exactly two upper-case letters or digits; case and spaces matter."""
    return _col(c).rlike(CARRIER_PATTERN)
