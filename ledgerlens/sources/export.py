"""Exports of the store: CSV, JSON Lines, formatted slices and report datasets.

Every writer writes a folder of part files in parallel and can read its own
output back with the same options, which is how round trips are checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.schema import STORE_COLUMNS, conform, parse_columns
from ledgerlens.operators.filters import category_predicate, date_range_predicate

# Options that make CSV round-trip exactly: RFC 4180 quoting (quotes doubled),
# quoted line breaks, NULL written as an empty field and "" as a quoted empty field,
# white space around values kept (Spark's writer trims it unless told not to).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "multiLine": "true",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

DATE_STYLES = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd-MMM-yyyy")
COMPRESSIONS = ("none", "gzip", "bzip2")
ENCODINGS = {"UTF-8": None, "UTF-16": None, "ASCII": r"[^\x00-\x7F]", "ISO-8859-1": r"[^\x00-\xFF]"}


def _ddl(cols: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in cols)


def export_csv(df: DataFrame, path: str, columns: Sequence[str] = ()) -> str:
    """Write the chosen columns (all when empty) as CSV with a header line."""
    chosen = list(columns) or df.columns
    df.select(*chosen).write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return path


# Reading back: an unquoted empty field is NULL and a quoted one ("") the empty
# string. The parser reports unquoted empty fields as the null marker, so a marker
# that no text contains keeps the two apart.
_READ_NULL = {"nullValue": "\u0001", "emptyValue": ""}


def read_csv_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).options(**_READ_NULL).schema(ddl).csv(path)


def export_json(df: DataFrame, path: str) -> str:
    """One JSON object per line and row, every column a key (nulls written)."""
    df.write.option("ignoreNullFields", "false") \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
        .mode("errorifexists").json(path)
    return path


def read_json_export(spark: SparkSession, path: str, ddl: str = STORE_COLUMNS) -> DataFrame:
    return spark.read.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
        .schema(_ddl(parse_columns(ddl))).json(path)


#: Names under which Spark knows an encoding, where they differ.
_CHARSETS = {"ASCII": "US-ASCII"}


def export_formatted(df: DataFrame, path: str, fmt: str = "csv", date_style: str = "yyyy-MM-dd",
                     compression: str = "none", encoding: str = "UTF-8",
                     start: dt.date | str | None = None, end: dt.date | str | None = None,
                     categories: Sequence[str] = (),
                     columns: Sequence[str] = ("id", "user_id", "date", "description", "amount",
                                               "transaction_type", "category")) -> str:
    """Filter by day range and categories, then write Parquet, CSV or TSV.

    Unsupported options are refused before anything is written. In CSV and TSV the
    date is written in ``date_style``; text the encoding cannot hold is an error.
    """
    if fmt not in ("parquet", "csv", "tsv"):
        raise ValueError(f"unsupported format {fmt!r}")
    if date_style not in DATE_STYLES:
        raise ValueError(f"unsupported date style {date_style!r}")
    if compression not in COMPRESSIONS:
        raise ValueError(f"unsupported compression {compression!r} (zip is not offered)")
    if encoding not in ENCODINGS:
        raise ValueError(f"unsupported encoding {encoding!r}")
    rows = df.filter(date_range_predicate(start, end) & category_predicate(categories)).select(*columns)
    if fmt == "parquet":
        codec = "uncompressed" if compression == "none" else compression
        if codec == "bzip2":
            raise ValueError("bzip2 is not a Parquet codec")
        rows.write.option("compression", codec).mode("errorifexists").parquet(path)
        return path
    bad = ENCODINGS[encoding]
    if bad is not None:
        text_cols = [c for c, t in rows.dtypes if t == "string"]
        offending = rows.filter(F.exists(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in text_cols]),
                                         lambda s: s.rlike(bad))).limit(1).count()
        if offending:
            raise ValueError(f"text that {encoding} cannot hold; choose another encoding")
    out = rows.withColumn("date", F.date_format("date", date_style))
    opts = dict(CSV_OPTIONS, sep="," if fmt == "csv" else "\t", encoding=_CHARSETS.get(encoding, encoding),
                compression=compression)
    if encoding != "UTF-8":
        opts["multiLine"] = "true"
    out.write.options(**opts).mode("errorifexists").csv(path)
    return path


def read_formatted(spark: SparkSession, path: str, fmt: str, encoding: str = "UTF-8",
                   ddl: str = "id bigint, user_id bigint, date string, description string, "
                              "amount decimal(18,2), transaction_type string, category string") -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    opts = dict(CSV_OPTIONS, sep="," if fmt == "csv" else "\t", encoding=_CHARSETS.get(encoding, encoding), **_READ_NULL)
    return spark.read.options(**opts).schema(_ddl(parse_columns(ddl))).csv(path)


def report_tables(ledger: DataFrame, monthly: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the summary, transactions and monthly analysis datasets per owner."""
    summary = ledger.groupBy("user_id").agg(
        F.sum("deposit").alias("total_income"), F.sum("withdrawal").alias("total_expenses"),
        F.count(F.lit(1)).alias("n_txn"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date")
    ).withColumn("net", F.col("total_income") - F.col("total_expenses"))
    paths = {k: f"{out_dir}/{k}" for k in ("summary", "transactions", "monthly")}
    summary.write.mode("errorifexists").parquet(paths["summary"])
    # Ranges of (owner, date): an owner's rows lie together in a few files, a large owner's in several.
    ledger.select("id", "user_id", "date", "description", "deposit", "withdrawal", "balance",
                  "category").repartitionByRange("user_id", "date").sortWithinPartitions(
        "user_id", "date").write.mode("errorifexists").parquet(paths["transactions"])
    monthly.write.mode("errorifexists").parquet(paths["monthly"])
    return paths

