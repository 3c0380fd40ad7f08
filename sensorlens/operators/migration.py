"""The relational model as documents: new ids throughout, and the names of parents embedded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.model import Model

#: Fields of each collection's documents besides their id; other columns are null.
FIELDS = {
    "departments": ["name"],
    "zones": ["name"],
    "sensors": ["name"],
    "municipalities": ["name", "department_id", "department_name", "zone_id", "zone_name"],
    "stations": ["name", "municipality_id", "municipality_name", "latitude", "longitude"],
    "observations": ["station_id", "station_name", "sensor_id", "sensor_name", "observed_at", "value", "unit"],
}
#: All columns of a document, with the types of those that aren't text.
COLUMNS = [
    "name", "department_id", "department_name", "zone_id", "zone_name", "municipality_id", "municipality_name",
    "latitude", "longitude", "station_id", "station_name", "sensor_id", "sensor_name", "observed_at", "value", "unit",
]
_TYPES = {"latitude": T.DoubleType(), "longitude": T.DoubleType(), "value": T.DoubleType(), "observed_at": T.TimestampNTZType()}
#: What a valid field fulfils, besides not being null.  NaN lies in no range.
_RANGES = {"latitude": (-90, 90), "longitude": (-180, 180), "value": (-100, 200)}


def document_id(collection: str, *content: str) -> Column:
    """24 hex digits from a row's content, the same on each run."""
    return F.substring(F.sha2(F.concat(F.lit(collection), F.to_json(F.struct(*content))), 256), 1, 24)


def _valid(field: str) -> Column:
    if field in _RANGES:
        return F.col(field).between(*_RANGES[field])
    shortest = 3 if field.endswith("name") else 2 if field == "unit" else 0
    return (F.length(field) >= shortest) if shortest else F.col(field).isNotNull()


def _embedded(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Replaces a reference by its parent's new id and name.  Without a parent, the old id stays and the name is null."""
    name = key.replace("_id", "_name")
    own = parents.select(key, document_id(f"{key[:-3]}", key).alias("_doc"), F.col(name).alias(f"_{name}"))
    joined = df.join(maybe_broadcast(own), key, "left")
    return joined.withColumn(key, F.coalesce("_doc", F.col(key).cast("string"))).withColumnRenamed(f"_{name}", name).drop("_doc")


def migrate_to_documents(m: Model) -> DataFrame:
    """One row per document of every collection; ``stored`` tells whether it passes its collection's validator."""

    def documents(collection: str, df: DataFrame, key: str, *content: str) -> DataFrame:
        kind = key[:-3] if collection != "observations" else collection
        return df.withColumn("doc_id", document_id(kind, *(content or [key]))).withColumn("source_id", F.col(key).cast("string"))

    named = lambda df, column: df.withColumnRenamed(column, "name")
    dimensions = {name: named(documents(name, getattr(m, name), f"{name[:-1]}_id"), f"{name[:-1]}_name") for name in ("departments", "zones", "sensors")}
    municipalities = named(documents("municipalities", m.municipalities, "municipality_id"), "municipality_name")
    stations = named(documents("stations", m.stations, "station_id"), "station_name")
    obs = m.observations
    collections = dimensions | {
        "municipalities": _embedded(_embedded(municipalities, m.departments, "department_id"), m.zones, "zone_id"),
        "stations": _embedded(stations, m.municipalities, "municipality_id"),
        "observations": _embedded(
            _embedded(documents("observations", obs, "reading_id", *obs.columns), m.stations, "station_id"), m.sensors, "sensor_id"
        ),
    }

    def shaped(collection: str, df: DataFrame) -> DataFrame:
        own = FIELDS[collection]
        columns = [(F.col(c) if c in own else F.lit(None).cast(_TYPES.get(c, T.StringType()))).alias(c) for c in COLUMNS]
        valid = reduce(lambda a, b: a & b, [F.coalesce(_valid(c), F.lit(False)) for c in own])
        return df.select(F.lit(collection).alias("collection"), "source_id", "doc_id", *columns, valid.alias("stored"))

    return reduce(DataFrame.unionByName, [shaped(name, df) for name, df in collections.items()])
