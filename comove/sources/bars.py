"""Reading daily price bars.

Bars arrive either as one headed CSV file per instrument (``stocks/<T>.csv``,
``etfs/<T>.csv``) or as a Parquet table of those files' rows that carries each
row's ``file_path``. Both readers declare their schema (no inference pass) and
return the same bar table: the ticker comes from the file name and the asset
class from the folder, so a symbol with a file in both folders stays two series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comove.functions.columns import decoded_file_uri, source_from_path, ticker_from_path

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
BAR_COLUMNS = ["ticker", "source", "date", *PRICE_FIELDS]

# Columns of one instrument's CSV file, in file order, with their headers.
CSV_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj Close", T.DoubleType()),
        # Whole numbers, but read as doubles: a long schema turns "10.0" into null.
        T.StructField("Volume", T.DoubleType()),
    ]
)
CSV_TO_BAR = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

# The Parquet form: the CSV rows plus the path of the file they came from.
BAR_TABLE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + [T.StructField(CSV_TO_BAR[f.name], f.dataType) for f in CSV_SCHEMA.fields]
)

FEED_SCHEMA = T.StructType(
    list(BAR_TABLE_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType())]
)


def with_series_keys(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``ticker`` and ``source`` derived from a file path column."""
    return df.withColumn("ticker", ticker_from_path(path_col)).withColumn(
        "source", source_from_path(path_col)
    )


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet bar table (``file_path`` plus prices) as the bar table."""
    raw = spark.read.schema(BAR_TABLE_SCHEMA).parquet(path)
    return with_series_keys(raw).select(*BAR_COLUMNS)


def read_bar_table_with_path(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_bar_table`, keeping ``file_path`` for keyed merges."""
    raw = spark.read.schema(BAR_TABLE_SCHEMA).parquet(path)
    return with_series_keys(raw).select("file_path", *BAR_COLUMNS)


def read_bar_files(spark: SparkSession, root: str, folders=("stocks", "etfs")) -> DataFrame:
    """Read every ``<root>/<folder>/*.csv`` with the declared CSV schema.

    The ticker and asset class come from the file's own path, read from the
    ``_metadata`` column: unlike ``input_file_name()`` it does not block
    filter pushdown. The URI is percent-decoded so ``Z#.csv`` gives ``Z#``.
    """
    parts = []
    for folder in folders:
        df = (
            spark.read.schema(CSV_SCHEMA)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .csv(f"{root.rstrip('/')}/{folder}/*.csv")
        )
        df = df.select(
            *[F.col(f"`{h}`").alias(c) for h, c in CSV_TO_BAR.items()],
            decoded_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        )
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_series_keys(out).select(*BAR_COLUMNS)


#: Java reads a number that ends in one of these letters, but it is none in a price file.
_NUMBER_WITH_SUFFIX = r"[0-9.][dDfF](,|$)"


def read_price_lines(spark: SparkSession, root: str, folders=("stocks", "etfs")) -> DataFrame:
    """Every line of the price files below ``root``: ``file_path, line, malformed`` and the bar's columns.

    A line is malformed unless it has seven fields, of which the first is a
    date (``yyyy-MM-dd``) and the others are numbers, NaN or empty. A malformed
    line's bar is null throughout. Each file's header and blank lines are left out.
    ``file_path`` is the folder and name of the file.
    """
    # A separator that no text holds keeps each line whole, while Spark still skips every file's header.
    whole = {"header": True, "sep": "\x01", "quote": "", "escape": ""}
    paths = [f"{root.rstrip('/')}/{folder}/*.csv" for folder in folders]
    lines = spark.read.schema("line string").options(**whole).csv(paths)
    uri = decoded_file_uri(F.col("_metadata.file_path"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in CSV_SCHEMA.fields), "unread string"])
    options = {"columnNameOfCorruptRecord": "unread", "dateFormat": "yyyy-MM-dd"}
    parsed = lines.select(
        F.regexp_extract(uri, r"([^/]+/[^/]*)$", 1).alias("file_path"), "line",
        F.from_csv("line", schema, options).alias("bar"))
    bad = F.col("bar.unread").isNotNull() | F.col("bar.Date").isNull() | F.col("line").rlike(_NUMBER_WITH_SUFFIX)
    found = parsed.withColumn("malformed", bad)
    return found.select("file_path", "line", "malformed", *(
        F.when(~F.col("malformed"), F.col("bar")[header]).alias(c) for header, c in CSV_TO_BAR.items()))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the bar feed (bar rows plus ``received_at``) with its keys."""
    raw = spark.read.schema(FEED_SCHEMA).parquet(path)
    return with_series_keys(raw)



# The bar table in SQL over a ``price_bars`` view: the same key derivation as
# ``with_series_keys``, used by tests that check the Spark jobs against DuckDB.
BARS_SQL = r"""
SELECT regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS ticker,
       CASE regexp_extract(file_path, '([^/]+)/[^/]*$', 1)
            WHEN 'stocks' THEN 'STOCK' WHEN 'etfs' THEN 'ETF' END AS source,
       date, open, high, low, close, adj_close, volume
FROM price_bars
"""
