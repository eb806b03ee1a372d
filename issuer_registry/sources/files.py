"""Files exchanged with people and other tools: the profile CSV export, the
staging CSV, and the two control lists (failed tickers and rename exemptions).

CSV files hold one header row; nested collections sit in cells as JSON text
whose quotes are escaped by doubling, so cells may contain commas, quotes and
line breaks.  Every reader declares its schema, so the shape of the result
never depends on the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuer_registry.sources import stored

# Options shared by the CSV writers and readers: a header, doubled quotes,
# cells spanning lines, white space kept as written.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Collections as the export writes them: stakes may be written as plain
# decimal text, so they are read as text and cast.
_EXPORT_HOLDERS = "array<struct<name string, type string, share_amount double, share_percentage string, symbol string>>"

STAGING_COLUMNS = ("symbol", "shareholders", "directors", "commissioners")


def _csv(spark: SparkSession, path: str, columns) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def _header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """The profile table from a CSV export, by column name.

    All 26 columns must be present.  Collections are decoded from their JSON
    cells, dates from ``yyyy-MM-dd`` and the code columns from integers.  An
    empty cell reads as null: the export writes null and empty text alike.
    """
    header = _header(spark, path)
    missing = [c for c in stored.PROFILE_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"profile CSV lacks columns {missing}")
    raw = _csv(spark, path, header)
    schema = {f.name: f.dataType for f in stored.profile_schema().fields}
    cols: list[Column] = []
    for c in stored.PROFILE_COLUMNS:
        dtype = schema[c]
        if c == "shareholders":
            decoded = F.from_json(F.col(c), _EXPORT_HOLDERS)
            cols.append(F.transform(decoded, lambda h: h.withField(
                "share_percentage", h["share_percentage"].try_cast("double"))).cast(dtype).alias(c))
        elif dtype.typeName() == "array":
            cols.append(F.from_json(F.col(c), dtype).alias(c))
        elif dtype.typeName() == "date":
            cols.append(F.to_date(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            cols.append(F.col(c).try_cast(dtype).alias(c))
    return raw.select(*cols)


def scan_profiles(spark: SparkSession, parquet_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """The stored profile table from one source, conformed to the 26 columns.

    Parquet columns that are absent become typed nulls; no source gives an
    empty table; two sources are an error.
    """
    if parquet_path is not None and csv_path is not None:
        raise ValueError("give one profile source, not two")
    if parquet_path is not None:
        return stored.conform(spark.read.parquet(parquet_path))
    if csv_path is not None:
        return read_profiles_csv(spark, csv_path)
    return stored.empty_profiles(spark)


def write_staging_csv(staged_rows: DataFrame, path: str) -> None:
    """Write staging rows as the four-column staging CSV (JSON text cells)."""
    staged_rows.select(*STAGING_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str, staged_at=None) -> DataFrame:
    """The four-column staging CSV as staging rows.

    ``staged_at`` stamps every row (the file carries no time); cells are kept
    as JSON text and decoded by :func:`issuer_registry.sources.staged.current_staging`.
    """
    rows = _csv(spark, path, STAGING_COLUMNS)
    return rows.withColumn("staged_at", F.lit(staged_at).cast("timestamp"))


def read_failure_list(spark: SparkSession, path: str) -> DataFrame:
    """The failure list: a JSON array of ``{ticker, reason}`` records; bare codes."""
    docs = spark.read.option("multiLine", True).schema("ticker string, reason string").json(path)
    return docs.where(F.col("ticker").isNotNull()).select("ticker", "reason")


def read_exemption_list(spark: SparkSession, path: str) -> DataFrame:
    """Rename exemptions: a JSON object ``{"symbols": [...]}``; distinct symbols with suffix."""
    docs = spark.read.option("multiLine", True).schema("symbols array<string>").json(path)
    return docs.select(F.explode("symbols").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
