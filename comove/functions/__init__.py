"""Column-level building blocks: path parsing, NaN handling, months, distances."""

from comove.functions.columns import (
    ETF,
    STOCK,
    decoded_file_uri,
    is_missing,
    jaccard_distance,
    present,
    source_from_path,
    ticker_from_path,
    year_month,
)

__all__ = [
    "ETF",
    "STOCK",
    "decoded_file_uri",
    "is_missing",
    "jaccard_distance",
    "present",
    "source_from_path",
    "ticker_from_path",
    "year_month",
]
