"""Model checks: required columns, unique keys and foreign keys.

Each check returns one row per violation instead of rejecting writes, so a
whole table can be audited in one pass.  ``strict=True`` raises when any
violation exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.model import Model

#: Longest allowed text, in characters, per column.
LENGTH_CAPS = {
    "station_name": 100,
    "sensor_name": 100,
    "municipality_name": 100,
    "zone_name": 100,
    "department_name": 100,
    "station_id": 10,
    "sensor_id": 4,
    "unit": 4,
}


class ValidationError(ValueError):
    """Raised by strict checks when violations exist."""


def _raise_if_any(violations: DataFrame, strict: bool, what: str) -> DataFrame:
    if strict and violations.limit(1).count() > 0:
        raise ValidationError(f"{what}: violations found")
    return violations


def _tables(m: Model) -> list[tuple[str, DataFrame]]:
    return [
        ("readings", m.readings),
        ("stations", m.stations),
        ("sensors", m.sensors),
        ("municipalities", m.municipalities),
        ("zones", m.zones),
        ("departments", m.departments),
    ]


def required_column_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, rule) for every null column and over-long text of each row."""
    rules = []
    for name in df.columns:
        c = F.col(name)
        rules.append(F.when(c.isNull(), F.lit(f"null:{name}")))
        if name in LENGTH_CAPS:
            rules.append(F.when(F.char_length(c) > LENGTH_CAPS[name], F.lit(f"length:{name}")))
    first = df.columns[0]
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(first).cast("string").alias("row_key"),
        F.explode(F.array_compact(F.array(*rules))).alias("rule"),
    )


def check_required_columns(m: Model, strict: bool = False) -> DataFrame:
    out = None
    for name, df in _tables(m):
        v = required_column_violations(df, name)
        out = v if out is None else out.unionByName(v)
    return _raise_if_any(out, strict, "required columns")


def _as_text(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return _timestamp_text(c)
    return c.cast("string")


def _timestamp_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus the fraction only when it is non-zero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    fraction = F.regexp_replace(micros, "0+$", "")
    return F.when(micros == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), fraction))


def key_violations(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a null key part are not compared."""
    types = dict(df.dtypes)
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    grouped = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("key_columns"),
        F.concat_ws("|", *[_as_text(F.col(c), types[c]) for c in columns]).alias("key_value"),
        "rows",
    )


#: Primary and unique keys of the model, per table.
KEYS = {
    "observations": [["reading_id"], ["station_id", "sensor_id", "observed_at"]],
    "stations": [["station_id"], ["latitude", "longitude"]],
    "sensors": [["sensor_id"], ["sensor_name"]],
    "municipalities": [["municipality_id"], ["municipality_name", "department_id"]],
    "zones": [["zone_id"], ["zone_name"]],
    "departments": [["department_id"], ["department_name"]],
}


def check_unique_keys(m: Model, strict: bool = False) -> DataFrame:
    frames = {
        "observations": m.observations,
        "stations": m.stations,
        "sensors": m.sensors,
        "municipalities": m.municipalities,
        "zones": m.zones,
        "departments": m.departments,
    }
    out = None
    for table, keys in KEYS.items():
        for cols in keys:
            v = key_violations(frames[table], table, cols)
            out = v if out is None else out.unionByName(v)
    return _raise_if_any(out, strict, "unique keys")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, reference: str) -> DataFrame:
    """Foreign-key values of ``child`` missing from ``parent``, with the rows holding them."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(pk).alias(fk)).distinct()
    return counts.join(keys, fk, "left_anti").select(
        F.lit(reference).alias("reference"), F.col(fk).cast("string").alias("value"), "rows"
    )


def find_orphan_references(m: Model, strict: bool = False) -> DataFrame:
    obs = m.observations
    parts = [
        orphans(m.municipalities, "department_id", m.departments, "department_id", "municipalities.department_id"),
        orphans(m.municipalities, "zone_id", m.zones, "zone_id", "municipalities.zone_id"),
        orphans(m.stations, "municipality_id", m.municipalities, "municipality_id", "stations.municipality_id"),
        orphans(obs, "station_id", m.stations, "station_id", "readings.station_id"),
        orphans(obs, "sensor_id", m.sensors, "sensor_id", "readings.sensor_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _raise_if_any(out, strict, "foreign keys")
