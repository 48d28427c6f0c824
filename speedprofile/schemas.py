"""Declared schemas of the inputs and outputs, and the check applied when a table is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speedprofile.errors import SchemaError


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


PROCESS_GROUPS = _struct(
    "process_group_id int, name string, utc_offset_hours int, observes_dst int, dst_region_id int,"
    " holiday_region_id int, country_code string, time_zone string, region string"
)
SEGMENTS = _struct(
    "segment_id bigint, projected_travel_path int, length_miles double, avg_speed double,"
    " std_dev double, frc int, process_group_id int, speed_limit double, region string"
)
HOLIDAYS = _struct("holiday_type_id int, holiday_region_id int, holiday_date string")
BASELINE = _struct(
    "tilegroup int, segment_id bigint, bin int, speed_mph double, points int, stddev double,"
    " week_count int"
)
OBSERVATIONS = _struct("tilegroup int, segment_id bigint, speed_kph double, utc_minute bigint")
BIN_STATS = _struct(
    "tilegroup int, segment_id bigint, country_code string, iso_weekday int, day_type string,"
    " slot int, bin int, inv_speed_sum double, n_obs bigint"
)
TARGET = _struct(
    "tilegroup int, segment_id bigint, bin int, baseline_mph double, points int, stddev double,"
    " week_count int, p85_mph double"
)
CORRECTIONS = _struct(
    "tilegroup int, segment_id bigint, country_code string, bin int, slot int, stddev double,"
    " stddev_max double, iso_weekday int, day_type string, mean_pace double,"
    " baseline_mph double, n_obs bigint, blended_mph double, corrected_mph double, flag int"
)
DELIVERY = _struct(
    "tilegroup int, segment_id bigint, bin int, speed_mph int, points int, stddev double,"
    " week_count int"
)
FULL_WEEKS = _struct(
    "tilegroup int, segment_id bigint, bin int, speed_mph int, points int, stddev double,"
    " week_count int, source string"
)

# Stored types that read losslessly as a declared type.
_WIDENS_TO = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()),
    T.IntegerType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.FloatType(), T.DoubleType()),
    T.StringType(): (T.StringType(),),
    T.DateType(): (T.DateType(),),
    T.TimestampNTZType(): (T.TimestampNTZType(),),
}


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and declared == T.DoubleType():
        return True
    return any(stored == s for s in _WIDENS_TO.get(declared, ()))


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in declared order and types, or fail naming the column.

    Only lossless widening is accepted (for example INT stored where BIGINT is declared);
    anything else is an error before any work starts.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaError(f"{table}: declared column '{field.name}' is missing")
        if not _readable(stored[field.name], field.dataType):
            raise SchemaError(
                f"{table}: column '{field.name}' is stored as {stored[field.name].simpleString()}"
                f" and cannot be read as {field.dataType.simpleString()}"
            )
    return df.select(
        [
            (F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def empty(spark, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
