"""Joins of the location hierarchy and catalogues of stations and sensors.

The hierarchy is station -> municipality -> (zone, department); zone and
department are both parents of a municipality.  Dimensions are joined to
each other first and the result joined to facts once, broadcast when its
size is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast

LOCATION_COLUMNS = [
    "station_id",
    "station_name",
    "municipality_id",
    "municipality_name",
    "zone_id",
    "zone_name",
    "department_id",
    "department_name",
]


def station_locations(
    stations: DataFrame, municipalities: DataFrame, zones: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Each station with the id and name of its municipality, zone and department."""
    return (
        stations.select("station_id", "station_name", "municipality_id")
        .join(municipalities.select("municipality_id", "municipality_name", "zone_id", "department_id"), "municipality_id", how)
        .join(zones, "zone_id", how)
        .join(departments, "department_id", how)
        .select(*LOCATION_COLUMNS)
    )


def observation_locations(
    readings: DataFrame, stations: DataFrame, municipalities: DataFrame, zones: DataFrame, departments: DataFrame
) -> DataFrame:
    """Each distinct (reading_id, station_id) of a known station with its location hierarchy."""
    places = station_locations(stations, municipalities, zones, departments, how="left")
    pairs = readings.select("reading_id", "station_id").distinct()
    return pairs.join(maybe_broadcast(places), "station_id", "inner").select("reading_id", *LOCATION_COLUMNS)


def station_catalog(stations: DataFrame, municipalities: DataFrame, departments: DataFrame) -> DataFrame:
    """Stations with municipality, department and coordinates, in name order."""
    return (
        stations.join(municipalities.select("municipality_id", "municipality_name", "department_id"), "municipality_id")
        .join(departments, "department_id")
        .select("station_id", "station_name", "municipality_name", "department_name", "latitude", "longitude")
        .orderBy("department_name", "municipality_name", "station_name", "station_id")
    )


def sensor_catalog(sensors: DataFrame) -> DataFrame:
    """Sensors ordered by name."""
    return sensors.select("sensor_id", "sensor_name").orderBy("sensor_name", "sensor_id")


def geographic_distribution(
    departments: DataFrame, zones: DataFrame, municipalities: DataFrame, stations: DataFrame
) -> DataFrame:
    """Municipalities and stations per (department, zone), keeping empty departments.

    A department without any municipality gets one row with null zone
    columns and zero counts.
    """
    per_pair = municipalities.groupBy("department_id", "zone_id").agg(
        F.countDistinct("municipality_id").alias("municipalities")
    )
    station_pairs = (
        stations.select("station_id", "municipality_id")
        .join(municipalities.select("municipality_id", "department_id", "zone_id"), "municipality_id")
        .groupBy("department_id", "zone_id")
        .agg(F.countDistinct("station_id").alias("stations"))
    )
    pairs = (
        per_pair.join(station_pairs, ["department_id", "zone_id"], "left")
        .join(departments, "department_id", "inner")
        .join(zones, "zone_id", "left")
        .select(
            "department_id",
            "department_name",
            "zone_id",
            "zone_name",
            "municipalities",
            F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"),
        )
    )
    empty = departments.join(municipalities.select("department_id").distinct(), "department_id", "left_anti").select(
        "department_id",
        "department_name",
        F.lit(None).cast("int").alias("zone_id"),
        F.lit(None).cast("string").alias("zone_name"),
        F.lit(0).cast("bigint").alias("municipalities"),
        F.lit(0).cast("bigint").alias("stations"),
    )
    return pairs.unionByName(empty).orderBy("department_name", "zone_name")
