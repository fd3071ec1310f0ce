"""Declared schemas of the raw tables and a reader that enforces them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RAW_FIELDS = ["outcome", "action", "segment", "balance", "size_a", "size_b", "ticket", "price", "slot", "channel"]


def _log_schema(with_outcome: bool) -> T.StructType:
    fields = [T.StructField("decision_id", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in _RAW_FIELDS if with_outcome or c != "outcome"]
    fields += [
        T.StructField("logged_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("source_file", T.StringType(), False),
    ]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "decision_log": _log_schema(True),
    "holdout_log": _log_schema(False),
    "holdout_outcomes": T.StructType([
        T.StructField("decision_id", T.LongType(), False),
        T.StructField("outcome", T.StringType(), True),
        T.StructField("recorded_at", T.TimestampType(), False),
    ]),
    "predictions": T.StructType([
        T.StructField("n", T.IntegerType(), False),
        T.StructField("pred_type", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]),
    "adf_export": T.StructType([
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of ``root`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


#: Fields stand as they are, quotes inside a quoted field are doubled, and times are in UTC with six digits of a second.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
_ROWS_PER_FILE = 1_000_000


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as comma-separated files with header lines, so that ``read_csv`` gives back every value.

    A null is an empty field and an empty text a pair of quotes. Files are kept short, since each is read by one task.
    """
    (table.write.mode("overwrite").options(**_CSV, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=_ROWS_PER_FILE)
     .csv(path))


def read_csv(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """Read comma-separated files with header lines as the raw table ``name``, by its declared schema.

    Fields are kept as they stand, spaces and line breaks included. An empty field is null, and every text in quotes
    is that text. An id or time that does not parse is null. The header must name the declared columns in order. A
    file whose fields hold line breaks is read by one task; without such fields, ``multi_line=False`` splits it.
    """
    # The reader gives empty fields the null mark before it compares with it, so a mark that no file can hold leaves all texts alone.
    return (spark.read.schema(SCHEMAS[name]).options(**_CSV, enforceSchema=False, multiLine=multi_line, nullValue=f"null {uuid.uuid4()}").csv(path))
