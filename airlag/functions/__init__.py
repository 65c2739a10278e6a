"""Column expressions: text conversion, safe division, flight status and CSV line handling."""

from airlag.functions.lines import (
    count_fields,
    format_csv_line,
    is_blank,
    quote_count,
    split_fields,
)
from airlag.functions.parse import (
    is_number_text,
    is_valid_carrier,
    is_valid_month,
    parse_measure,
    parse_month,
)
from airlag.functions.ratios import safe_ratio
from airlag.functions.status import is_cancelled, is_completed, is_diverted

__all__ = [
    "count_fields", "format_csv_line", "is_blank", "quote_count", "split_fields",
    "is_number_text", "is_valid_carrier", "is_valid_month", "parse_measure", "parse_month",
    "safe_ratio", "is_cancelled", "is_completed", "is_diverted",
]
