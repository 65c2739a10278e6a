"""Flight status from the CANCELLED and DIVERTED flags.

A flag is set when it equals 1; a NULL flag counts as not set. A flight is cancelled if its
cancelled flag is set, else diverted if its diverted flag is set, else completed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name) == 1.0, F.lit(False))


def is_cancelled() -> Column:
    return _flag("CANCELLED")


def is_diverted() -> Column:
    """Diverted and not cancelled: a flight with both flags set counts as cancelled."""
    return ~_flag("CANCELLED") & _flag("DIVERTED")


def is_completed() -> Column:
    return ~_flag("CANCELLED") & ~_flag("DIVERTED")
