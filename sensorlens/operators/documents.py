"""Document exports: Extended JSON parsing, key remapping, validation and reshaping.

Bodies are parsed once into Spark's VARIANT type with ``parse_json``; fields
are read with ``variant_get`` and their JSON types checked with
``schema_of_variant``, all inside the JVM.  Ids arrive wrapped as
``{"$oid": "<24 hex>"}`` or as plain strings; times as
``{"$date": "...Z"}`` (taken as wall-clock time) or, in dirty rows, as plain
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.functions.rounding import round_half_even
from sensorlens.functions.timecols import ntz

DOC = "_doc"

#: Fields each collection's strict validator requires (and the only ones it allows).
ALLOWED_FIELDS = {
    "departments": ["_id", "name"],
    "zones": ["_id", "name"],
    "sensors": ["_id", "name"],
    "municipalities": ["_id", "name", "zone_id", "zone_name", "department_id", "department_name"],
    "stations": ["_id", "code", "name", "latitude", "longitude", "municipality_id", "municipality_name"],
    "observations": ["_id", "value", "unit", "observed_at", "station_id", "station_name", "sensor_id", "sensor_name"],
}
ID_FIELDS = {"_id"}
REFERENCE_FIELDS = {"zone_id", "department_id", "municipality_id", "station_id", "sensor_id"}
TEXT_FIELDS = {"name", "code", "zone_name", "department_name", "municipality_name", "station_name", "sensor_name", "unit"}
NUMBER_FIELDS = {"latitude", "longitude", "value"}
DATE_FIELDS = {"observed_at"}
#: Shortest allowed text per field.
MIN_LENGTH = {
    "name": 3,
    "zone_name": 3,
    "department_name": 3,
    "municipality_name": 3,
    "station_name": 3,
    "sensor_name": 3,
    "unit": 2,
}
#: Inclusive numeric ranges.
RANGES = {"latitude": (-90.0, 90.0), "longitude": (-180.0, 180.0), "value": (-100.0, 200.0)}

_OID_TYPE = "OBJECT<`$oid`: STRING>"
_DATE_TYPE = "OBJECT<`$date`: STRING>"
_NUMBER_TYPE = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"
_DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z?$"


def parsed(docs: DataFrame) -> DataFrame:
    """Add the parsed body as a VARIANT column."""
    return docs.withColumn(DOC, F.try_parse_json(F.col("body")))


def _path(field: str) -> str:
    return f"$.{field}"


def field_type(field: str) -> Column:
    """JSON type of a field, e.g. 'STRING', 'DECIMAL(2,1)', 'OBJECT<...>'; null when absent."""
    return F.schema_of_variant(F.variant_get(F.col(DOC), _path(field), "variant"))


def _text(field: str) -> Column:
    return F.try_variant_get(F.col(DOC), _path(field), "string")


def string_field(field: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(field_type(field) == F.lit("STRING"), _text(field))


def number_field(field: str) -> Column:
    """The field when it is a JSON number, else null (numbers given as text count as not numbers)."""
    return F.when(field_type(field).rlike(_NUMBER_TYPE), F.try_variant_get(F.col(DOC), _path(field), "double"))


def unwrapped_id(field: str) -> Column:
    """The text inside ``{"$oid": ...}``, or the field itself when it is a plain string."""
    oid = F.try_variant_get(F.col(DOC), f"$.{field}.$oid", "string")
    return F.coalesce(oid, string_field(field))


def _wall_clock(text: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATE_TEXT, i)

    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(_DATE_TEXT), ts)


def date_field(field: str) -> Column:
    """``{"$date": "YYYY-MM-DDTHH:MM:SS.fffZ"}`` or plain 'YYYY-MM-DD HH:MM:SS', as wall-clock time."""
    wrapped = F.try_variant_get(F.col(DOC), f"$.{field}.$date", "string")
    plain = string_field(field)
    plain_ok = plain.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.coalesce(_wall_clock(wrapped), F.when(plain_ok, _wall_clock(plain)))


def read_observation_documents(doc_exports: DataFrame) -> DataFrame:
    """Observation documents as flat typed rows; one row per input row."""
    docs = parsed(doc_exports.where(F.col("collection") == "observations"))
    return docs.select(
        unwrapped_id("_id").alias("doc_id"),
        date_field("observed_at").alias("observed_at"),
        number_field("value").alias("value"),
        string_field("unit").alias("unit"),
        unwrapped_id("station_id").alias("station_id"),
        string_field("station_name").alias("station_name"),
        unwrapped_id("sensor_id").alias("sensor_id"),
        string_field("sensor_name").alias("sensor_name"),
    )


def _type_column(field: str) -> str:
    return f"_type_{field}"


def _field_rules(field: str, t: Column) -> list[Column]:
    """Type and range rules for one present field, as nullable rule texts; ``t`` is its JSON type."""
    rules = []
    if field in ID_FIELDS:
        ok = t == F.lit(_OID_TYPE)
    elif field in REFERENCE_FIELDS:
        ok = (t == F.lit(_OID_TYPE)) | (t == F.lit("STRING"))
    elif field in TEXT_FIELDS:
        ok = t == F.lit("STRING")
    elif field in NUMBER_FIELDS:
        ok = t.rlike(_NUMBER_TYPE)
    elif field in DATE_FIELDS:
        ok = t == F.lit(_DATE_TYPE)
    else:
        return rules
    present = t.isNotNull()
    rules.append(F.when(present & ~ok, F.lit(f"type:{field}")))
    if field in MIN_LENGTH:
        short = F.char_length(_text(field)) < F.lit(MIN_LENGTH[field])
        rules.append(F.when(present & ok & short, F.lit(f"range:{field}")))
    if field in RANGES:
        lo, hi = RANGES[field]
        v = F.try_variant_get(F.col(DOC), _path(field), "double")
        rules.append(F.when(present & ok & ((v < F.lit(lo)) | (v > F.lit(hi))), F.lit(f"range:{field}")))
    return rules


def violations(docs: DataFrame) -> DataFrame:
    """Parsed documents with ``rules``: every rule of its collection's validator it breaks."""
    docs = parsed(docs)
    allowed_map = F.create_map(
        *[x for c, fields in ALLOWED_FIELDS.items() for x in (F.lit(c), F.array(*[F.lit(f) for f in fields]))]
    )
    allowed = F.coalesce(F.try_element_at(allowed_map, F.col("collection")), F.array().cast("array<string>"))
    keys = F.coalesce(F.json_object_keys(F.col("body")), F.array().cast("array<string>"))
    missing = F.transform(F.array_except(allowed, keys), lambda f: F.concat(F.lit("missing:"), f))
    extra = F.transform(F.array_except(keys, allowed), lambda f: F.concat(F.lit("extra:"), f))
    all_fields = sorted({f for fields in ALLOWED_FIELDS.values() for f in fields})
    # Each field's JSON type is computed once, in its own column, and every
    # rule reads that column: the rule expressions would otherwise repeat the
    # costly type inference many times per document.
    docs = docs.select("*", *[field_type(f).alias(_type_column(f)) for f in all_fields])
    typed = []
    for field in all_fields:
        in_collection = F.array_contains(allowed, F.lit(field))
        for rule in _field_rules(field, F.col(_type_column(field))):
            typed.append(F.when(in_collection, rule))
    checked = F.array_compact(F.array(*typed))
    return docs.withColumn("rules", F.concat(missing, extra, checked)).drop(
        *[_type_column(f) for f in all_fields]
    )


def validate_documents(doc_exports: DataFrame) -> DataFrame:
    """One row per document and broken rule: (collection, doc_id, rule).

    ``explode_outer`` plus a null filter, rather than ``explode``: the
    non-empty-array filter Spark infers from ``explode`` would be pushed
    below the parse into the scan, evaluating every rule twice per document.
    """
    return (
        violations(doc_exports)
        .select("collection", unwrapped_id("_id").alias("doc_id"), F.explode_outer("rules").alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def build_measurements(doc_exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(measurements, rejects) from the observation documents.

    Valid documents become one row per distinct ``_id`` with station and
    sensor nested under ``metadata``; invalid ones are returned apart with
    their rules.
    """
    checked = violations(doc_exports.where(F.col("collection") == "observations"))
    rejects = checked.where(F.size("rules") > 0).select("collection", "body", "exported_at", "rules")
    valid = checked.where(F.size("rules") == 0)
    rows = valid.select(
        unwrapped_id("_id").alias("doc_id"),
        date_field("observed_at").alias("observed_at"),
        number_field("value").alias("value"),
        string_field("unit").alias("unit"),
        F.struct(
            unwrapped_id("station_id").alias("station_id"),
            string_field("station_name").alias("station_name"),
            unwrapped_id("sensor_id").alias("sensor_id"),
            string_field("sensor_name").alias("sensor_name"),
        ).alias("metadata"),
        F.col("body"),
    )
    # Repeated documents collapse to one row per _id (the smallest body wins if they differ).
    one = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("observed_at", "value", "unit", "metadata"), F.col("body")).alias("_m")
    )
    measurements = one.select("doc_id", "_m.observed_at", "_m.value", "_m.unit", "_m.metadata")
    return measurements, rejects


def remap_keys(doc_exports: DataFrame) -> DataFrame:
    """New ObjectIds for pre-migration zone and sensor documents, matched by embedded name.

    For each distinct (collection, legacy id, name), the new id is the
    smallest id that referring documents (municipalities for zones,
    observations for sensors) use next to exactly that name.
    """
    docs = parsed(doc_exports.where(F.col("collection").isin("zones", "sensors", "municipalities", "observations")))
    legacy = docs.where(F.col("collection").isin("zones", "sensors")).select(
        "collection",
        F.try_variant_get(F.col(DOC), "$.id", "string").alias("legacy_id"),
        string_field("name").alias("name"),
    ).distinct()
    refs = (
        docs.where(F.col("collection").isin("municipalities", "observations"))
        .select(
            F.when(F.col("collection") == "municipalities", F.lit("zones")).otherwise(F.lit("sensors")).alias("collection"),
            F.when(F.col("collection") == "municipalities", string_field("zone_name"))
            .otherwise(string_field("sensor_name"))
            .alias("name"),
            F.when(F.col("collection") == "municipalities", unwrapped_id("zone_id"))
            .otherwise(unwrapped_id("sensor_id"))
            .alias("ref"),
        )
        .where(F.col("name").isNotNull() & F.col("ref").isNotNull())
        .groupBy("collection", "name")
        .agg(F.min("ref").alias("new_id"))
    )
    return legacy.join(refs, ["collection", "name"], "left").select("collection", "legacy_id", "name", "new_id")


def rewrite_legacy_documents(doc_exports: DataFrame, mapping: DataFrame) -> DataFrame:
    """Zone and sensor documents in the migrated shape {_id: {$oid}, name} where a new id is known."""
    docs = parsed(doc_exports.where(F.col("collection").isin("zones", "sensors"))).select(
        "collection",
        "body",
        "exported_at",
        F.try_variant_get(F.col(DOC), "$.id", "string").alias("legacy_id"),
        string_field("name").alias("name"),
    )
    joined = docs.join(maybe_broadcast(mapping), ["collection", "legacy_id", "name"], "left")
    migrated = F.to_json(F.struct(F.struct(F.col("new_id").alias("$oid")).alias("_id"), F.col("name").alias("name")))
    return joined.select(
        "collection",
        F.when(F.col("new_id").isNotNull(), migrated).otherwise(F.col("body")).alias("body"),
        "exported_at",
    )


def station_documents(doc_exports: DataFrame) -> DataFrame:
    """Station documents with their municipality, zone and department names embedded."""
    docs = parsed(doc_exports.where(F.col("collection").isin("stations", "municipalities")))
    stations = docs.where(F.col("collection") == "stations").select(
        unwrapped_id("_id").alias("station_oid"),
        string_field("code").alias("code"),
        string_field("name").alias("name"),
        number_field("latitude").alias("latitude"),
        number_field("longitude").alias("longitude"),
        unwrapped_id("municipality_id").alias("municipality_oid"),
    ).distinct()
    munis = (
        docs.where(F.col("collection") == "municipalities")
        .select(
            unwrapped_id("_id").alias("municipality_oid"),
            F.struct(
                string_field("name").alias("municipality_name"),
                string_field("zone_name").alias("zone_name"),
                string_field("department_name").alias("department_name"),
            ).alias("_names"),
            "body",
        )
        .where(F.col("municipality_oid").isNotNull())
        .groupBy("municipality_oid")
        .agg(F.min_by("_names", "body").alias("_names"))
    )
    return stations.join(maybe_broadcast(munis), "municipality_oid", "left").select(
        "station_oid",
        "code",
        "name",
        "latitude",
        "longitude",
        "municipality_oid",
        F.col("_names.municipality_name").alias("municipality_name"),
        F.col("_names.zone_name").alias("zone_name"),
        F.col("_names.department_name").alias("department_name"),
    )


def observation_documents(obs: DataFrame, stations: DataFrame, sensors: DataFrame) -> DataFrame:
    """Denormalised observation documents with station and sensor names embedded.

    ``doc_id`` is the reading id as 24 lower-case hex digits, so it is
    unique per reading and stable across runs.
    """
    doc_id = F.lower(F.lpad(F.hex(F.col("reading_id")), 24, "0"))
    return (
        obs.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
        .join(maybe_broadcast(sensors.select("sensor_id", "sensor_name")), "sensor_id", "left")
        .select(
            doc_id.alias("doc_id"),
            "observed_at",
            "value",
            "unit",
            "station_id",
            "station_name",
            "sensor_id",
            "sensor_name",
        )
    )


def station_period_average(
    obs: DataFrame, stations: DataFrame, start: str = "2025-05-01 00:00:00", end: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """Mean value (2 places, half to even) and count per station in [start, end), warmest first."""
    period = obs.where(
        (F.col("observed_at") >= ntz(start)) & (F.col("observed_at") < ntz(end)) & F.col("value").isNotNull()
    )
    per_station = period.groupBy("station_id").agg(F.avg("value").alias("_mean"), F.count(F.lit(1)).alias("readings"))
    return (
        per_station.join(maybe_broadcast(stations.select("station_id", "station_name")), "station_id", "left")
        .select("station_id", "station_name", round_half_even(F.col("_mean"), 2).alias("mean_value"), "readings")
        .orderBy(F.col("mean_value").desc(), "station_id")
    )


def station_period_average_nested(
    measurements: DataFrame, start: str = "2025-05-01 00:00:00", end: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """The same period average over the nested measurement shape."""
    period = measurements.where(
        (F.col("observed_at") >= ntz(start)) & (F.col("observed_at") < ntz(end)) & F.col("value").isNotNull()
    )
    return (
        period.groupBy(F.col("metadata.station_id").alias("station_id"))
        .agg(
            F.min("metadata.station_name").alias("station_name"),
            F.avg("value").alias("_mean"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select("station_id", "station_name", round_half_even(F.col("_mean"), 2).alias("mean_value"), "readings")
        .orderBy(F.col("mean_value").desc(), "station_id")
    )
