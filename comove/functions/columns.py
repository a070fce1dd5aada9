"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the expressions run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset classes, named after the folder that holds an instrument's file.
STOCK = "STOCK"
ETF = "ETF"
FOLDER_TO_SOURCE = {"stocks": STOCK, "etfs": ETF}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticker_from_path(path: str | Column) -> Column:
    """The file's base name without its final ``.csv``.

    Case and every other character are kept, so ``X.B``, ``Z#``, ``W+`` and
    ``AB-`` come through as they are.
    """
    base = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def source_from_path(path: str | Column) -> Column:
    """``STOCK`` for files under a ``stocks`` folder, ``ETF`` under ``etfs``."""
    folder = F.regexp_extract(_col(path), r"([^/]+)/[^/]*$", 1)
    expr = None
    for name, label in FOLDER_TO_SOURCE.items():
        expr = (F.when(folder == name, F.lit(label)) if expr is None
                else expr.when(folder == name, F.lit(label)))
    return expr


def decoded_file_uri(uri: str | Column) -> Column:
    """Decode a percent-encoded file URI without turning ``+`` into a space."""
    return F.url_decode(F.regexp_replace(_col(uri), r"\+", "%2B"))


def present(c: str | Column) -> Column:
    """The value, or null when it is NaN: aggregates then skip NaN like null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column) -> Column:
    """True when a double is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def year_month(d: str | Column) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def jaccard_distance(a: str | Column, b: str | Column) -> Column:
    """``1 - |A n B| / |A u B|`` of two integer sets, in doubles."""
    a, b = _col(a), _col(b)
    inter = F.size(F.array_intersect(a, b)).cast("double")
    union = F.size(F.array_union(a, b)).cast("double")
    return F.lit(1.0) - inter / union
