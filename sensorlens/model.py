"""The data model: table schemas, loading, and the observation view.

Tables are stored as Parquet, one folder or file per table, under a common
root.  Every read declares its schema; nothing is inferred.

``readings`` is a delivery feed: the same observation may arrive several
times (identical copies, or resends with a later ``loaded_at``).  The
observation table of the model is the set of distinct readings without
their arrival time, see :func:`observations`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.parallel import spread, spread_by_keys

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
    ]
)
ZONES = T.StructType(
    [T.StructField("zone_id", T.IntegerType()), T.StructField("zone_name", T.StringType())]
)
SENSORS = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("sensor_name", T.StringType())]
)
MUNICIPALITIES = T.StructType(
    [
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("municipality_name", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("zone_id", T.IntegerType()),
    ]
)
STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("municipality_id", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
LOGGER_READINGS = T.StructType([f for f in READINGS.fields if f.name not in ("unit", "loaded_at")])
RAW_EXPORT = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("sensor_code", T.StringType()),
        T.StructField("observed_at", T.StringType()),
        T.StructField("observed_value", T.DoubleType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("municipality_name", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("sensor_description", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)
DOC_EXPORTS = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "zones": ZONES,
    "sensors": SENSORS,
    "municipalities": MUNICIPALITIES,
    "stations": STATIONS,
    "readings": READINGS,
    "logger_readings": LOGGER_READINGS,
    "raw_export": RAW_EXPORT,
    "doc_exports": DOC_EXPORTS,
}

#: Columns of one observation: a reading without its arrival time.
OBSERVATION_COLUMNS = ["reading_id", "station_id", "sensor_id", "observed_at", "value", "unit"]
SERIES = ["station_id", "sensor_id"]
#: Calendar day of an observation, in :func:`dated_observations`.
DAY = "_day"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Exports whose rows are parsed with CPU-heavy expressions (text times, JSON bodies).
PARSED_TABLES = {"raw_export", "doc_exports"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one model table stored as ``<folder>/<name>.parquet`` with its declared schema.

    Exports that are parsed row by row are spread over the cores first when
    they scan as fewer tasks (see :func:`sensorlens.functions.parallel.spread`).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return spread(df) if name in PARSED_TABLES else df


def dated_observations(readings: DataFrame) -> DataFrame:
    """:func:`observations` with their :data:`DAY`.

    Few readings repeat, so they are spread first, over partitions of bounded
    size: a task that looks for repeats holds all of its rows.  A day of a series
    stays together, so grouping by series, day and anything else shuffles nothing.
    """
    rows = readings.select(*OBSERVATION_COLUMNS, F.to_date("observed_at").alias(DAY))
    return spread_by_keys(rows, *SERIES, DAY).distinct()


def observations(readings: DataFrame) -> DataFrame:
    """Distinct observations: readings without ``loaded_at``, repeats removed.

    Exact copies and resends of one observation collapse to one row;
    different values at one instant stay separate rows.
    """
    return dated_observations(readings).drop(DAY)


@dataclass(frozen=True)
class Model:
    """The six model tables as DataFrames."""

    readings: DataFrame
    stations: DataFrame
    sensors: DataFrame
    municipalities: DataFrame
    zones: DataFrame
    departments: DataFrame

    @property
    def observations(self) -> DataFrame:
        return observations(self.readings)

    @property
    def dated_observations(self) -> DataFrame:
        return dated_observations(self.readings)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the six model tables from ``folder``."""
    return Model(
        readings=read_table(spark, folder, "readings"),
        stations=read_table(spark, folder, "stations"),
        sensors=read_table(spark, folder, "sensors"),
        municipalities=read_table(spark, folder, "municipalities"),
        zones=read_table(spark, folder, "zones"),
        departments=read_table(spark, folder, "departments"),
    )
