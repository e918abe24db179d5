"""Loading uploaded CSV files that arrive as text lines (file name, line number, text).

Every line is parsed on its own with built-in string functions, so the load
is a narrow map over the lines with one small per-file header check; no line
passes through Python. The rules:

* one trailing carriage return is removed from every line; a byte-order mark
  before the first line is ignored;
* line 1 of a file is its header; one that doesn't name the eight raw columns in
  order is reported, and its file is loaded all the same;
* later copies of the header and empty lines are skipped. Where lines have no number,
  every copy of the header is skipped and every other line is a record;
* a field in double quotes may hold commas and doubled quotes; any other field ends at
  the next comma; an unquoted empty field is NULL, a quoted empty field is the
  empty string; text is never trimmed;
* a record is rejected for the first failing check of: exactly eight fields,
  a quantity of an optional sign and digits, a timestamp
  ``yyyy-MM-dd HH:mm:ss`` naming a real time, a price with at most two decimal
  places that fits decimal(10,2). Empty quantity, timestamp or price is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)

_BOM = "\ufeff"

# Fields are taken from left to right, each with the comma before it. Nothing that a
# repetition has taken is given back, so that a line is read once, however long it is.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f"(?s),({_QUOTED}(?=,|\\z)|[^,]*+)"
_QUANTITY = "^[+-]?[0-9]+\\z"
_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
_PRICE = "^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})\\z"

REASONS = ("field_count", "bad_quantity", "bad_timestamp", "bad_price")


def _unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; NULL for an unquoted empty field."""
    quoted = field.rlike(f"^{_QUOTED}\\z")
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == "", F.lit(None).cast("string")).otherwise(field)


def _blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of CSV files (files, folders or patterns) in the form of uploaded lines.

    Spark reads parts of a large file side by side, so these lines have no number;
    a byte-order mark is left out by the reader.
    """
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its ``kind``, and for records the number of fields, the first eight fields and the reason to reject it.

    The kind is ``record``, ``skip`` (headers and empty lines) or ``wrong_header``.
    """
    prepared = lines.select("file_name", "line_no", "line", F.regexp_replace("line", "\r\\z", "").alias("text"))
    is_header = F.col("text").isin(HEADER, _BOM + HEADER)
    kind = (
        F.when(F.col("line_no") == 1, F.when(is_header, "skip").otherwise("wrong_header"))
        .when(F.col("text").isin(HEADER, "") | (F.col("line_no").isNull() & is_header), "skip")
        .otherwise("record")
    )
    split = prepared.select("file_name", "line_no", "line", kind.alias("kind"), F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_FIELD)).alias("split"))
    fields = F.transform(F.slice("split", 1, len(RAW_COLUMNS)), _unquote)
    parsed = split.select("file_name", "line_no", "line", "kind", F.size("split").alias("n_fields"), fields.alias("fields"))
    qty, ts, price = (_blank_to_null(F.get("fields", F.lit(i))) for i in (3, 4, 5))
    bad_qty = qty.isNotNull() & (~qty.rlike(_QUANTITY) | qty.try_cast("bigint").isNull())
    bad_ts = ts.isNotNull() & (~ts.rlike(_TIMESTAMP) | ts.try_cast("timestamp_ntz").isNull())
    bad_price = price.isNotNull() & (~price.rlike(_PRICE) | price.try_cast("decimal(10,2)").isNull())
    reason = (
        F.when(F.col("kind") != "record", F.lit(None).cast("string"))
        .when(F.col("n_fields") != len(RAW_COLUMNS), F.lit("field_count"))
        .when(bad_qty, F.lit("bad_quantity"))
        .when(bad_ts, F.lit("bad_timestamp"))
        .when(bad_price, F.lit("bad_price"))
    )
    return parsed.withColumn("reason", reason)


def accepted_records(classified: DataFrame) -> DataFrame:
    """Typed rows of the accepted records: file name, line number and the eight raw columns."""
    f = F.col("fields")
    ok = classified.filter((F.col("kind") == "record") & F.col("reason").isNull())
    return ok.select(
        "file_name",
        "line_no",
        f[0].alias("invoice"),
        f[1].alias("stockcode"),
        f[2].alias("description"),
        _blank_to_null(f[3]).cast("bigint").alias("quantity"),
        _blank_to_null(f[4]).cast("timestamp_ntz").alias("invoicedate"),
        _blank_to_null(f[5]).cast("decimal(10,2)").alias("price"),
        f[6].alias("customer_id"),
        f[7].alias("country"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: file, line number, original text and reason of every rejected line."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def wrong_headers(classified: DataFrame) -> DataFrame:
    """Files whose first line isn't the usual header, with that line."""
    return classified.filter(F.col("kind") == "wrong_header").select("file_name", "line")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the first such line number."""
    return rejected.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected_lines"), F.min("line_no").alias("first_line_no")
    )
