"""The three lookups: process groups, segments and the holiday calendar.

Lookups arrive either as Parquet tables with named columns or as headerless tab-separated text.
Text lines are judged whole against the declared layout: a line with the wrong number of fields
or a field that does not parse as its type is dropped entirely, whatever a later step selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedprofile import schemas
from speedprofile.schemas import conform

_INT_TEXT = r"^-?[0-9]+$"


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text lookup as one column `line`.

    A Parquet table must hold the lines in a string column `line`; any other path is read as
    text, so gzip and other codecs follow the file extension.
    """
    if _is_parquet(path):
        return conform(spark.read.parquet(path), T.StructType([T.StructField("line", T.StringType())]), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def _field_ok(text: Column, typ: T.DataType) -> Column:
    """A text field is usable when empty (read as null) or parsing as its declared type."""
    if isinstance(typ, T.StringType):
        return F.lit(True)
    if isinstance(typ, (T.IntegerType, T.LongType)):
        return (text == "") | (text.rlike(_INT_TEXT) & text.try_cast(typ).isNotNull())
    return (text == "") | text.try_cast(typ).isNotNull()


def parse_tsv_lines(lines: DataFrame, schema: T.StructType, col: str = "line") -> DataFrame:
    """Parse tab-separated lines into typed rows, dropping every malformed line whole.

    A line is kept when it splits on tabs into exactly as many fields as the schema declares and
    every numeric field is empty or parses within its type's range. Empty numeric fields become
    null; text fields are kept unchanged. The decision depends on the whole line only.
    """
    fields = F.split(F.col(col), "\t", -1)
    parts = [fields.getItem(i) for i in range(len(schema.fields))]
    keep = F.size(fields) == len(schema.fields)
    for text, field in zip(parts, schema.fields):
        keep = keep & _field_ok(text, field.dataType)
    typed = [
        (
            text
            if isinstance(field.dataType, T.StringType)
            else F.when(text != "", text.try_cast(field.dataType))
        ).alias(field.name)
        for text, field in zip(parts, schema.fields)
    ]
    return lines.where(F.col(col).isNotNull() & keep).select(typed)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Holiday calendar: (holiday_type_id, holiday_region_id, holiday_date) from tab-separated lines.

    Header, empty, comment, short, long and non-numeric lines are dropped silently; repeated lines
    stay repeated. The date is kept as text here and validated where it is used.
    """
    return parse_tsv_lines(read_lines(spark, path), schemas.HOLIDAYS)


def _read_lookup(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    if _is_parquet(path):
        return conform(spark.read.parquet(path), schema, table)
    return parse_tsv_lines(read_lines(spark, path), schema)


def read_process_groups(spark: SparkSession, path: str) -> DataFrame:
    """Process-group lookup with its nine declared columns; every stored row kept."""
    return _read_lookup(spark, path, schemas.PROCESS_GROUPS, "process_groups")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segment lookup with its nine declared columns; 64-bit segment ids; every stored row kept."""
    return _read_lookup(spark, path, schemas.SEGMENTS, "segments")
