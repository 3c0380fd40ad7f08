"""Normalising the flat raw export into the relational model.

The export repeats every dimension attribute on every row.  Dimensions are
derived from distinct names, grouped case-insensitively (Unicode lower
case) and spelled by the group's smallest spelling in code-point order;
white space is significant.  Readings load when their codes, value, unit
and time are present and the time parses; the rest is quarantined with a
reason.  Distinct readings become observations with an id derived from
their content, so a rerun over the same input yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import broadcast_computed
from sensorlens.functions.timeparse import parse_observation_time

OBS_KEY = ["station_id", "sensor_id", "observed_at", "value", "unit"]


def parse_times(raw: DataFrame) -> DataFrame:
    """Every raw row with its parsed time and whether the time was rejected."""
    parsed = parse_observation_time(F.col("observed_at"))
    return raw.select(
        "station_code",
        "sensor_code",
        F.col("observed_at").alias("observed_at_text"),
        parsed.alias("observed_at"),
    ).withColumn("rejected", F.col("observed_at").isNull())


def with_load_status(raw: DataFrame) -> DataFrame:
    """Raw rows with ``parsed_at`` and ``reject_reason`` (null when the row loads)."""
    parsed = parse_observation_time(F.col("observed_at"))
    reason = (
        F.when(F.col("station_code").isNull(), F.lit("null:station_code"))
        .when(F.col("sensor_code").isNull(), F.lit("null:sensor_code"))
        .when(F.col("observed_value").isNull(), F.lit("null:observed_value"))
        .when(F.col("unit").isNull(), F.lit("null:unit"))
        .when(F.col("observed_at").isNull(), F.lit("null:observed_at"))
        .when(F.col("parsed_at").isNull(), F.lit("bad_time"))
    )
    return raw.withColumn("parsed_at", parsed).withColumn("reject_reason", reason)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that do not load, with the original text and the reason."""
    return with_load_status(raw).where(F.col("reject_reason").isNotNull()).drop("parsed_at")


def name_dimension(raw: DataFrame, column: str, id_col: str, name_col: str) -> DataFrame:
    """One row per case-insensitive group of non-null names, with a deterministic int id.

    Ids follow the order of the chosen spelling.  The ranking window has no
    partition key; it runs over the distinct names only, which a dimension
    keeps small.
    """
    groups = (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.lower(F.col(column)).alias("_key"))
        .agg(F.min(column).alias(name_col))
    )
    ids = F.row_number().over(Window.orderBy(name_col, "_key")).cast("int")
    return groups.select(ids.alias(id_col), name_col, "_key")


def derive_departments(raw: DataFrame) -> DataFrame:
    return name_dimension(raw, "department_name", "department_id", "department_name").drop("_key")


def derive_zones(raw: DataFrame) -> DataFrame:
    return name_dimension(raw, "zone_name", "zone_id", "zone_name").drop("_key")


def derive_municipalities(raw: DataFrame) -> DataFrame:
    """Distinct (municipality, department, zone) after canonical spelling, numbered by zone then name."""
    deps = name_dimension(raw, "department_name", "department_id", "department_name")
    zones = name_dimension(raw, "zone_name", "zone_id", "zone_name")
    muni = name_dimension(raw, "municipality_name", "_mid", "municipality_name")
    triples = (
        raw.where(
            F.col("municipality_name").isNotNull()
            & F.col("department_name").isNotNull()
            & F.col("zone_name").isNotNull()
        )
        .select(
            F.lower("municipality_name").alias("_mk"),
            F.lower("department_name").alias("_dk"),
            F.lower("zone_name").alias("_zk"),
        )
        .distinct()
    )
    joined = (
        triples.join(broadcast_computed(muni.select(F.col("_key").alias("_mk"), "municipality_name")), "_mk")
        .join(broadcast_computed(deps.select(F.col("_key").alias("_dk"), "department_id", "department_name")), "_dk")
        .join(broadcast_computed(zones.select(F.col("_key").alias("_zk"), "zone_id", "zone_name")), "_zk")
    )
    ids = F.row_number().over(Window.orderBy("zone_id", "municipality_name", "department_id")).cast("int")
    return joined.select(
        ids.alias("municipality_id"),
        "municipality_name",
        "department_id",
        "department_name",
        "zone_id",
        "zone_name",
        "_mk",
        "_dk",
        "_zk",
    )


def derive_stations(raw: DataFrame) -> DataFrame:
    """Distinct station attributes; ``versions`` > 1 marks a code with conflicting attributes."""
    muni = name_dimension(raw, "municipality_name", "_mid", "_canon")
    rows = raw.where(
        F.col("station_code").isNotNull()
        & F.col("station_name").isNotNull()
        & F.col("municipality_name").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select(
        F.col("station_code").alias("station_id"),
        "station_name",
        F.lower("municipality_name").alias("_key"),
        "latitude",
        "longitude",
    )
    distinct = (
        rows.join(broadcast_computed(muni.select("_key", "_canon")), "_key")
        .select("station_id", "station_name", F.col("_canon").alias("municipality_name"), "latitude", "longitude")
        .distinct()
    )
    return distinct.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("station_id")))


def derive_sensors(raw: DataFrame) -> DataFrame:
    """Distinct (code, description); ``versions`` counts descriptions per code."""
    distinct = (
        raw.where(F.col("sensor_code").isNotNull() & F.col("sensor_description").isNotNull())
        .select(F.col("sensor_code").alias("sensor_id"), F.col("sensor_description").alias("sensor_name"))
        .distinct()
    )
    return distinct.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("sensor_id")))


def attach_keys(raw: DataFrame) -> DataFrame:
    """Every raw row with department, zone and municipality ids looked up by lower-cased name."""
    deps = name_dimension(raw, "department_name", "department_id", "department_name")
    zones = name_dimension(raw, "zone_name", "zone_id", "zone_name")
    munis = derive_municipalities(raw)
    keyed = raw.select(
        "station_code",
        F.col("observed_at").alias("observed_at_text"),
        "department_name",
        "zone_name",
        "municipality_name",
        F.lower("department_name").alias("_dk"),
        F.lower("zone_name").alias("_zk"),
        F.lower("municipality_name").alias("_mk"),
    )
    return (
        keyed.join(broadcast_computed(deps.select(F.col("_key").alias("_dk"), "department_id")), "_dk", "left")
        .join(broadcast_computed(zones.select(F.col("_key").alias("_zk"), "zone_id")), "_zk", "left")
        .join(broadcast_computed(munis.select("_mk", "_dk", "_zk", "municipality_id")), ["_mk", "_dk", "_zk"], "left")
        .select(
            "station_code",
            "observed_at_text",
            "department_name",
            "zone_name",
            "municipality_name",
            "department_id",
            "zone_id",
            "municipality_id",
        )
    )


def unique_id(key: Sequence[str], hash_bits: int = 56) -> Column:
    """A whole number per row, unique if no two rows have equal ``key`` columns.

    The upper ``hash_bits`` are a hash.  The few rows that share it are numbered in the lower bits, in
    the order of their keys, so the same rows get the same ids on each run.
    """
    lower = 64 - hash_bits
    shared = F.shiftleft(F.shiftright(F.xxhash64(*key), lower), lower)
    return shared + F.row_number().over(Window.partitionBy(shared).orderBy(*key)) - 1


def build_observations(raw: DataFrame) -> DataFrame:
    """Distinct loaded readings with an id derived from their five values.

    Identical input gives identical ids on every run, see :func:`unique_id`.
    Deduplication is on the five columns themselves, never on the id.
    """
    loaded = with_load_status(raw).where(F.col("reject_reason").isNull()).select(
        F.col("station_code").alias("station_id"),
        F.col("sensor_code").alias("sensor_id"),
        F.col("parsed_at").alias("observed_at"),
        F.col("observed_value").alias("value"),
        "unit",
    )
    distinct = loaded.distinct()
    return distinct.select(unique_id(OBS_KEY).alias("observation_id"), *OBS_KEY)


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """One row reconciling the load: raw = kept + surplus + rejected.

    One pass: rows are counted per (loaded key, status), which also
    deduplicates the loaded keys, and the counts are summed.
    """
    status = with_load_status(raw)
    rejected = F.col("reject_reason").isNotNull()
    keyed = status.select(
        F.when(~rejected, F.struct("station_code", "sensor_code", "parsed_at", "observed_value", "unit")).alias("_key"),
        rejected.alias("_rejected"),
        (rejected & F.col("observed_at").isNotNull() & F.col("parsed_at").isNull()).alias("_bad_time"),
        (rejected & F.col("observed_at").isNull()).alias("_null_time"),
    )
    per_key = keyed.groupBy("_key", "_rejected", "_bad_time", "_null_time").agg(F.count(F.lit(1)).alias("_n"))
    c = F.col("_n")
    out = per_key.agg(
        F.sum(c).alias("raw_rows"),
        F.sum(F.when(F.col("_rejected"), c).otherwise(0)).alias("rejected_rows"),
        F.sum(F.when(F.col("_bad_time"), c).otherwise(0)).alias("bad_time_rows"),
        F.sum(F.when(F.col("_null_time"), c).otherwise(0)).alias("null_time_rows"),
        F.count(F.when(~F.col("_rejected"), 1)).alias("kept_rows"),
        F.sum(F.when(~F.col("_rejected"), c).otherwise(0)).alias("_loaded"),
    )
    return out.select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in
          ["raw_rows", "rejected_rows", "bad_time_rows", "null_time_rows", "kept_rows"]],
        F.coalesce(F.col("_loaded") - F.col("kept_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )
