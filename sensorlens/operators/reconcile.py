"""Compares the document store's dimension documents with the relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.model import Model
from sensorlens.operators.documents import DOC, number_field, parsed, string_field

#: Fields that are compared in each collection, beside the key that matches its records.
COMPARED = {
    "departments": [],
    "zones": ["name"],
    "sensors": ["name"],
    "municipalities": ["zone_name"],
    "stations": ["name", "latitude", "longitude", "municipality_name"],
}
FIELDS = ["name", "zone_name", "latitude", "longitude", "municipality_name"]


def _municipality_key(name: Column, department: Column) -> Column:
    return F.concat(name, F.lit("|"), department)


def document_records(doc_exports: DataFrame) -> DataFrame:
    """``collection``, ``row_key`` and the compared fields of each distinct dimension document."""
    collection = F.col("collection")
    key = (
        F.when(collection == "departments", string_field("name"))
        .when(collection == "municipalities", _municipality_key(string_field("name"), string_field("department_name")))
        .when(collection == "stations", string_field("code"))
        .otherwise(F.try_variant_get(F.col(DOC), "$.id", "string"))
    )
    numbers = {"latitude", "longitude"}
    fields = [(number_field(f) if f in numbers else string_field(f)).alias(f) for f in FIELDS]
    return parsed(doc_exports.where(collection.isin(*COMPARED))).select("collection", key.alias("row_key"), *fields).distinct()


def table_records(m: Model) -> DataFrame:
    """The same columns from the relational tables, with the names of parents found by their ids."""
    municipalities = m.municipalities.join(m.departments, "department_id", "left").join(m.zones, "zone_id", "left")
    names = m.municipalities.select("municipality_id", "municipality_name")
    parts = {
        "departments": m.departments.select(F.col("department_name").alias("row_key")),
        "zones": m.zones.select(F.col("zone_id").cast("string").alias("row_key"), F.col("zone_name").alias("name")),
        "sensors": m.sensors.select(F.col("sensor_id").alias("row_key"), F.col("sensor_name").alias("name")),
        "municipalities": municipalities.select(
            _municipality_key(F.col("municipality_name"), F.col("department_name")).alias("row_key"), "zone_name"
        ),
        "stations": m.stations.join(names, "municipality_id", "left").select(
            F.col("station_id").alias("row_key"), F.col("station_name").alias("name"),
            "latitude", "longitude", "municipality_name",
        ),
    }
    records = None
    for collection, part in parts.items():
        part = part.withColumn("collection", F.lit(collection))
        records = part if records is None else records.unionByName(part, allowMissingColumns=True)
    return records.select("collection", "row_key", *FIELDS).distinct()


def reconcile_dimensions(doc_exports: DataFrame, m: Model) -> DataFrame:
    """One row per ``collection``, ``row_key`` and ``finding``.

    ``missing``: a table row without a document.  ``unexpected``: a document without a table
    row; its key is null if it lacks a part of it.  ``differs:F``: a document has another value
    than the table in field F, or none.
    """
    docs, rows = document_records(doc_exports).alias("d"), table_records(m).alias("t")
    same = (F.col("d.collection") == F.col("t.collection")) & (F.col("d.row_key") == F.col("t.row_key"))
    differs = [
        F.when(
            F.col("d.collection").isin(*[c for c, fields in COMPARED.items() if f in fields])
            & (F.col(f"d.{f}").isNull() | ~F.col(f"d.{f}").eqNullSafe(F.col(f"t.{f}"))),
            f"differs:{f}",
        )
        for f in FIELDS
    ]
    findings = (
        F.when(F.col("d.collection").isNull(), F.array(F.lit("missing")))
        .when(F.col("t.collection").isNull(), F.array(F.lit("unexpected")))
        .otherwise(F.array_compact(F.array(*differs)))
    )
    return (
        docs.join(rows, same, "full")
        .select(
            F.coalesce("d.collection", "t.collection").alias("collection"),
            F.coalesce("d.row_key", "t.row_key").alias("row_key"),
            F.explode(findings).alias("finding"),
        )
        .distinct()
    )
