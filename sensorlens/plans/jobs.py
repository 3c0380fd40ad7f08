"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the model tables
(``readings``, ``stations``, ``sensors``, ``municipalities``, ``zones``,
``departments``, ``raw_export``, ``doc_exports``; one ``<name>.parquet``
each) and returns a DataFrame.  Parameters are the documented defaults;
call the operators directly to change them.  Jobs that store a table write
it under the shared folder named by ``spark.checkpoint.dir`` and return the
stored table read back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.model import DAY, load_model, read_table
from sensorlens.operators import (
    catalog,
    completeness,
    completion,
    continuity,
    curation,
    documents,
    duplicates,
    forecast,
    levels,
    maintenance,
    migration,
    monitoring,
    normalize,
    outliers,
    profile,
    quality,
    reconcile,
    rollups,
    trends,
    validate,
)
from sensorlens.functions.parallel import bounded_partitions
from sensorlens.functions.timecols import month_start
from sensorlens.plans import loading, refresh, upsert
from sensorlens.streaming import alarms, ingest, pairs, sessions
from sensorlens.streaming import rollups as stream_rollups
from sensorlens.params import Params
from sensorlens.session import run_dir
from sensorlens.sources.tables import replace_table
from sensorlens.sources.writers import TIME_FORMAT, export_json, materialize

#: Columns naming one series (a sensor at a station).
SERIES = ["station_id", "sensor_id"]


def _stored_observations(spark: SparkSession, m, job: str) -> DataFrame:
    """The observations of ``m``, written once to the run folder and read back.

    Jobs that feed the observations to several detectors use this, so the
    deduplicating shuffle over the whole feed runs once instead of once per
    detector (each branch pushes its own filters below the distinct, which
    keeps Spark from reusing the exchange on its own).
    """
    return materialize(m.observations, run_dir(spark, f"{job}_observations"))

# --- outliers -----------------------------------------------------------------


def monthly_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings outside the IQR fences of their station and month, stored as a snapshot."""
    m = load_model(spark, folder)
    result = outliers.monthly_iqr_outliers(m.observations, m.stations, m.sensors)
    return replace_table(result, "monthly_iqr_outliers")


def outlier_value_frequency(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    flagged = outliers.monthly_iqr_outliers(m.observations, m.stations, m.sensors)
    return outliers.outlier_value_frequency(flagged)


def range_outliers(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return outliers.range_outliers(m.observations, m.stations, m.sensors)


def series_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return outliers.series_iqr_outliers(m.observations, m.stations, m.sensors)


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return outliers.zscore_outliers(m.observations)


def outlier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "outlier_breakdown")
    return outliers.outlier_breakdown(
        obs,
        outliers.range_outliers(obs, m.stations, m.sensors, ordered=False),
        outliers.series_iqr_outliers(obs, m.stations, m.sensors),
    )


def outliers_by_method(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "outliers_by_method")
    return outliers.outliers_by_method(
        outliers.range_outliers(obs, m.stations, m.sensors, ordered=False),
        outliers.series_iqr_outliers(obs, m.stations, m.sensors),
        m.stations,
    )


# --- catalogue ----------------------------------------------------------------


def observation_locations(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return catalog.observation_locations(m.readings, m.stations, m.municipalities, m.zones, m.departments)


def station_locations(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return catalog.station_locations(m.stations, m.municipalities, m.zones, m.departments)


def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return catalog.station_catalog(m.stations, m.municipalities, m.departments)


def sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sensor_catalog(load_model(spark, folder).sensors)


def geographic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return catalog.geographic_distribution(m.departments, m.zones, m.municipalities, m.stations)


# --- profiling ----------------------------------------------------------------


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_inventory(load_model(spark, folder))


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profile.time_coverage(load_model(spark, folder).observations)


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profile.monthly_volume(load_model(spark, folder).observations)


def station_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return profile.station_counts(m.observations, m.stations, m.municipalities)


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return profile.station_activity(m.observations, m.stations)


def series_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.series_stats(load_model(spark, folder).observations)


def sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return profile.sensor_stats(m.observations, m.sensors)


def coldest_series(spark: SparkSession, folder: str) -> DataFrame:
    return profile.coldest_series(load_model(spark, folder).observations)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_histogram(load_model(spark, folder).observations)


def interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.interval_histogram(load_model(spark, folder).observations)


def value_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_box_stats(load_model(spark, folder).observations)


def normal_sample(spark: SparkSession, folder: str) -> DataFrame:
    return profile.normal_sample(load_model(spark, folder).observations)


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_quantiles(load_model(spark, folder).observations, "sensor_id")


# --- completeness and cadence -------------------------------------------------


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.missing_days(load_model(spark, folder).readings)


def missing_days_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.missing_days_by_station(load_model(spark, folder).readings)


def monthly_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.monthly_day_coverage(load_model(spark, folder).readings)


def hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.hourly_coverage(load_model(spark, folder).observations)


def hourly_share(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.hourly_share(load_model(spark, folder).observations)


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.find_gaps(load_model(spark, folder).observations)


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return completeness.gap_summary(completeness.find_gaps(m.observations), m.stations, m.municipalities)


def interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.interval_stats(load_model(spark, folder).observations)


def interval_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.interval_distribution(load_model(spark, folder).observations)


def approx_interval_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return completeness.approx_interval_quantiles(load_model(spark, folder).observations)


def station_spacing(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return completeness.station_spacing(m.observations, m.stations)


# --- duplicates -----------------------------------------------------------------


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.exact_duplicates(load_model(spark, folder).readings)


def duplicates_by_series(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return duplicates.duplicates_by_series(m.readings, m.stations, m.sensors)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.key_conflicts(load_model(spark, folder).observations)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.near_duplicates(load_model(spark, folder).observations)


def near_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return duplicates.near_duplicate_summary(duplicates.near_duplicates(m.observations), m.stations)


# --- patterns and trends --------------------------------------------------------


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return trends.weekday_hour_profile(m.observations, m)


def monthly_zone_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return trends.monthly_zone_trend(m.observations, m)


# --- rollups ----------------------------------------------------------------------


def daily_series_rollup(spark: SparkSession, folder: str) -> DataFrame:
    result = rollups.series_rollup(load_model(spark, folder).observations, "day")
    return materialize(result, run_dir(spark, "daily_series_rollup"), partition_by=["day"], cluster_by=SERIES)


def hourly_series_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.series_rollup(load_model(spark, folder).dated_observations, "hour", within=[DAY])


def monthly_series_rollup(spark: SparkSession, folder: str) -> DataFrame:
    result = rollups.monthly_rollup(load_model(spark, folder).observations)
    return materialize(result, run_dir(spark, "monthly_series_rollup"), partition_by=["month"], cluster_by=SERIES)


def municipality_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    result = rollups.municipality_daily_rollup(m.observations, m.stations, m.municipalities)
    return materialize(result, run_dir(spark, "municipality_daily_rollup"), partition_by=["day"], cluster_by=["municipality_id"])


def latest_monthly_rollups(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.latest_rollups(rollups.monthly_rollup(load_model(spark, folder).observations))


# --- quality ----------------------------------------------------------------------


def _scores(spark: SparkSession, folder: str, params: Params = Params(), store: bool = False) -> tuple:
    """The detector outputs and station scores; ``store`` writes each detector output once.

    Storing pays off when the detector outputs are read again besides the
    scores, as in the audit report.  With ``store`` the consecutive-reading
    steps are stored too (else ``steps`` is None): gaps and cadence are both
    filters of them, so the readings are paired once.
    """
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "quality_scores")
    gaps = completeness.find_gaps(obs, params.gap_hours)
    range_rows = outliers.range_outliers(obs, m.stations, m.sensors, params, ordered=False)
    stat_rows = outliers.series_iqr_outliers(obs, m.stations, m.sensors, params.iqr_k)
    near = duplicates.near_duplicates(obs, params.near_duplicate_minutes)
    steps = None
    if store:
        steps = materialize(completeness.series_steps(obs), run_dir(spark, "quality_steps"))
        gaps = materialize(completeness.gaps_from_steps(steps, params.gap_hours), run_dir(spark, "quality_gaps"))
        range_rows = materialize(range_rows, run_dir(spark, "quality_range_outliers"))
        stat_rows = materialize(stat_rows, run_dir(spark, "quality_statistical_outliers"))
        near = materialize(near, run_dir(spark, "quality_near_duplicates"))
    scores = quality.station_quality(obs, m.stations, m.municipalities, gaps, range_rows, stat_rows, near)
    return m, obs, gaps, range_rows, stat_rows, near, steps, scores


def station_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder)[-1]


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many stations lie in each of ten equal steps from the lowest to the highest quality score."""
    scores = materialize(_scores(spark, folder)[-1], run_dir(spark, "score_histogram"))
    return profile.histogram(scores, "score", 10).where("lower is not null").withColumnRenamed("count", "stations")


def quality_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_class_summary(_scores(spark, folder)[-1])


def station_problems(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_problems(_scores(spark, folder)[-1])


def quality_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    m, *_, scores = _scores(spark, folder)
    return quality.quality_by_municipality(scores, m.stations)


def sensor_problems(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "sensor_problems")
    return quality.sensor_problems(
        obs,
        m.sensors,
        outliers.range_outliers(obs, m.stations, m.sensors, ordered=False),
        outliers.series_iqr_outliers(obs, m.stations, m.sensors),
        duplicates.near_duplicates(obs),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    params = Params()
    m, obs, gaps, range_rows, stat_rows, near, steps, scores = _scores(spark, folder, params, store=True)
    return quality.quality_report(
        obs,
        m.stations,
        m.sensors,
        gaps,
        completeness.intervals_from_steps(steps, params.max_interval_minutes),
        range_rows,
        stat_rows,
        duplicates.exact_duplicates(m.readings),
        near,
        scores,
        params.expected_minutes,
    )


def audit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals that the audit states beside its detail tables, in one row."""
    m, obs, gaps, *_, steps, scores = _scores(spark, folder, store=True)
    return quality.audit_totals(
        profile.monthly_volume(obs),
        completeness.gap_summary(gaps, m.stations, m.municipalities),
        completeness.interval_stats_from_steps(steps),
        profile.series_stats(obs),
        duplicates.exact_duplicates(m.readings),
        scores,
    )


# --- monitoring -------------------------------------------------------------------


def _logger_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logger_readings")


def station_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return monitoring.station_day_coverage(m.readings, m.stations)


def monthly_outlier_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers per station, month and method, to see whether a station's data is getting worse."""
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "monthly_outlier_trend")
    flagged = {
        "range": outliers.range_outliers(obs, m.stations, m.sensors, ordered=False),
        "series_iqr": outliers.series_iqr_outliers(obs, m.stations, m.sensors),
        "zscore": outliers.zscore_outliers(obs),
    }
    return monitoring.monthly_outlier_trend(obs, flagged, m.stations)


def top_stations_per_method(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    obs = _stored_observations(spark, m, "top_stations_per_method")
    flagged = {
        "range": outliers.range_outliers(obs, m.stations, m.sensors, ordered=False),
        "series_iqr": outliers.series_iqr_outliers(obs, m.stations, m.sensors),
    }
    return monitoring.top_stations_per_method(flagged, m.stations, m.municipalities)


def cadence_changes(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.cadence_changes(_logger_readings(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.stuck_sensor_runs(_logger_readings(spark, folder))


def sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.sensor_agreement(_logger_readings(spark, folder))


def refresh_left_out(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return monitoring.refresh_left_out(m.readings, m.stations)


def neighbour_departures(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return monitoring.neighbour_departures(m.observations, m.stations)


def complete_daily_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return completion.complete_daily_temperatures(m.observations, m.stations)


def pair_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return continuity.pair_latest_readings(_logger_readings(spark, folder))


def shared_outages(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return continuity.shared_outages(m.readings, m.stations)


def stale_stations(spark: SparkSession, folder: str) -> DataFrame:
    """How long each station had been silent at the start of 8 June 2025."""
    m = load_model(spark, folder)
    return continuity.stale_stations(m.readings, m.stations, "2025-06-08 00:00:00")


def fill_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    # There are at most as many hours with readings as readings.
    return continuity.fill_hourly_series(m.dated_observations, within=[DAY], partitions=bounded_partitions(m.readings))


def trailing_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    return levels.trailing_day_stats(load_model(spark, folder).readings)


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    return levels.delivery_delay(load_model(spark, folder).readings)


def temperature_by_level(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return levels.temperature_by_level(m.observations, m)


def figures_from_daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and station counts per sensor, by month and overall, from stored daily summaries."""
    stored = replace_table(levels.daily_summaries(load_model(spark, folder).observations), "daily_summaries")
    return levels.figures_by_month(stored)


def forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_next_day(load_model(spark, folder).observations)


def curate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation with its verdict; stored apart as the table of kept ones and the quarantine of the others."""
    m = load_model(spark, folder)
    judged = materialize(curation.curate(m.readings, m.stations, m.sensors), run_dir(spark, "judged_observations"))
    kept = F.col("verdict") == curation.KEPT
    replace_table(judged.where(kept).drop("verdict"), "curated_observations")
    replace_table(judged.where(~kept), "rejected_observations")
    return judged


# --- table maintenance ------------------------------------------------------------

CUTOFF = "2025-11-01 00:00:00"


def trim_after_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Observations before the cutoff, written to a new path; the number removed is stored as ``trimmed_rows``."""
    obs = load_model(spark, folder).observations
    replace_table(maintenance.removed_from(obs, CUTOFF), "trimmed_rows")
    return materialize(maintenance.trim_from(obs, CUTOFF), run_dir(spark, "trim_after_cutoff"))


def _weekly_table(spark: SparkSession, folder: str) -> str:
    path = run_dir(spark, "weekly_partitions")
    obs = load_model(spark, folder).observations
    maintenance.write_time_partitioned(maintenance.trim_from(obs, CUTOFF), path)
    return path


def write_weekly_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.read_time_partitioned(spark, _weekly_table(spark, folder))


def _compacted_table(spark: SparkSession, folder: str) -> str:
    out = run_dir(spark, "compacted_partitions")
    maintenance.compact(spark, _weekly_table(spark, folder), out, now="2025-10-01 00:00:00")
    return out


def compact_old_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(maintenance.COMPACTED).parquet(_compacted_table(spark, folder))


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "retained_partitions")
    # now = 2028-06-01 and keep = 3 years put the cutoff at 2025-06-01.
    maintenance.apply_retention(spark, _weekly_table(spark, folder), out, cutoff="2025-06-01 00:00:00")
    return spark.read.schema(maintenance.PARTITIONED).parquet(out)


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.partition_inventory(spark, _compacted_table(spark, folder))


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return maintenance.latest_readings(load_model(spark, folder).observations)


# --- raw export ---------------------------------------------------------------------


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_export")


def load_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export into the model and return the stored observation table."""
    return loading.load_raw_export(spark, _raw(spark, folder), "model").observations


def parse_observation_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its parsed time; rejected rows are also written to a quarantine."""
    parsed = normalize.parse_times(_raw(spark, folder))
    parsed.where("rejected").write.mode("errorifexists").parquet(run_dir(spark, "time_quarantine"))
    return parsed


def derive_departments(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(normalize.derive_departments(_raw(spark, folder)), run_dir(spark, "departments"))


def derive_zones(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(normalize.derive_zones(_raw(spark, folder)), run_dir(spark, "zones"))


def derive_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    result = normalize.derive_municipalities(_raw(spark, folder)).drop("_mk", "_dk", "_zk")
    return materialize(result, run_dir(spark, "municipalities"))


def derive_stations(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(normalize.derive_stations(_raw(spark, folder)), run_dir(spark, "stations"))


def derive_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(normalize.derive_sensors(_raw(spark, folder)), run_dir(spark, "sensors"))


def attach_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.attach_keys(_raw(spark, folder))


def raw_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.raw_duplicates(_raw(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.load_reconciliation(_raw(spark, folder))


# --- model checks ---------------------------------------------------------------------


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_required_columns(load_model(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.check_unique_keys(load_model(spark, folder))


def find_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return validate.find_orphan_references(load_model(spark, folder))


# --- documents ----------------------------------------------------------------------


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_exports")


def read_document_exports(spark: SparkSession, folder: str) -> DataFrame:
    return documents.read_observation_documents(_docs(spark, folder))


def remap_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New ids for legacy zone and sensor documents; the rewritten documents are stored."""
    docs = _docs(spark, folder)
    mapping = materialize(documents.remap_keys(docs), run_dir(spark, "legacy_key_map"))
    documents.rewrite_legacy_documents(docs, mapping).write.mode("errorifexists").parquet(
        run_dir(spark, "migrated_documents")
    )
    return mapping


def station_documents(spark: SparkSession, folder: str) -> DataFrame:
    return replace_table(documents.station_documents(_docs(spark, folder)), "station_documents")


def validate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.validate_documents(_docs(spark, folder))


def reconcile_dimension_documents(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_dimensions(_docs(spark, folder), load_model(spark, folder))


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    measurements, rejects = documents.build_measurements(_docs(spark, folder))
    rejects.write.mode("errorifexists").parquet(run_dir(spark, "measurement_rejects"))
    return replace_table(measurements, "measurements")


def build_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return _measurements(spark, folder)


def observation_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Observation documents from the relational readings, stored as JSON Lines."""
    m = load_model(spark, folder)
    docs = documents.observation_documents(m.observations, m.stations, m.sensors)
    path = run_dir(spark, "observation_documents")
    export_json(docs, path)
    return spark.read.schema(docs.schema).option("timestampNTZFormat", TIME_FORMAT).json(path)


def migrate_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every table as documents; valid ones are stored per collection, the others in a quarantine."""
    found = materialize(migration.migrate_to_documents(load_model(spark, folder)), run_dir(spark, "migrated_model"))
    for collection, fields in migration.FIELDS.items():
        replace_table(found.where((F.col("collection") == collection) & F.col("stored")).select("doc_id", *fields), f"documents/{collection}")
    replace_table(found.where(~F.col("stored")), "documents/quarantine")
    return found


def station_period_average(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    return documents.station_period_average(m.observations, m.stations)


def station_period_average_nested(spark: SparkSession, folder: str) -> DataFrame:
    return documents.station_period_average_nested(_measurements(spark, folder))


def export_dimension_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five dimensions as CSV and JSON Lines; return stations read back from CSV."""
    return loading.export_dimensions(load_model(spark, folder), run_dir(spark, "dimension_exports"))


# --- incremental refresh ---------------------------------------------------------------

PRIOR_AT = "2025-06-01 00:00:00"


def _refreshed(spark: SparkSession, folder: str, name: str, bucket_col: str, rollup, bucket_of, buckets, now: str):
    readings = load_model(spark, folder).readings
    path = run_dir(spark, name)
    refresh.write_rollup(rollup(refresh.available_observations(readings, PRIOR_AT)), path, bucket_col)
    refresh.refresh(spark, path, bucket_col, buckets, refresh.available_observations(readings, now), rollup, bucket_of)
    return spark.read.parquet(path)


def refresh_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rollup stored at 2025-06-01, then refreshed at 2025-06-08 over 7 days up to 1 hour ago."""
    now = "2025-06-08 00:00:00"
    buckets = refresh.day_buckets(now, timedelta(days=7), timedelta(hours=1))
    out = _refreshed(
        spark, folder, "refresh_daily_rollup", "day", lambda o: rollups.series_rollup(o, "day"),
        lambda ts: F.to_date(ts), buckets, now,
    )
    return out.select(*rollups.DAILY_COLUMNS)


def refresh_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rollup stored at 2025-06-01, refreshed at 2025-07-15 over 3 months up to 1 day ago."""
    now = "2025-07-15 00:00:00"
    buckets = refresh.month_buckets(now, 3, timedelta(days=1))
    out = _refreshed(
        spark, folder, "refresh_monthly_rollup", "month", rollups.monthly_rollup,
        lambda ts: month_start(ts), buckets, now,
    )
    return out.select(*rollups.MONTHLY_COLUMNS)


def refresh_municipality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality rollup stored at 2025-06-01, refreshed at 2025-06-08 like the daily one."""
    m = load_model(spark, folder)
    now = "2025-06-08 00:00:00"
    buckets = refresh.day_buckets(now, timedelta(days=7), timedelta(hours=1))
    out = _refreshed(
        spark, folder, "refresh_municipality_rollup", "day",
        lambda o: rollups.municipality_daily_rollup(o, m.stations, m.municipalities),
        lambda ts: F.to_date(ts), buckets, now,
    )
    return out.select(*rollups.MUNICIPALITY_COLUMNS)


# --- streaming ------------------------------------------------------------------------


def _feed(folder: str) -> str:
    # A glob matches the readings table whether it is one file or a folder of files.
    return f"{folder.rstrip('/')}/readings.parquet*"


def _streamed_rollup(spark: SparkSession, folder: str, name: str, spec, columns) -> DataFrame:
    work = run_dir(spark, name)
    stream_rollups.start_rollup_stream(spark, _feed(folder), spec, work).awaitTermination()
    return stream_rollups.read_rollup(spark, work, columns)


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_rollup(spark, folder, "stream_daily_rollup", stream_rollups.DAILY, rollups.DAILY_COLUMNS)


def stream_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _streamed_rollup(spark, folder, "stream_monthly_rollup", stream_rollups.MONTHLY, rollups.MONTHLY_COLUMNS)


def stream_municipality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    m = load_model(spark, folder)
    spec = stream_rollups.municipality_spec(m.stations, m.municipalities)
    return _streamed_rollup(spark, folder, "stream_municipality_rollup", spec, rollups.MUNICIPALITY_COLUMNS)


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    work = run_dir(spark, "stream_ingest_readings")
    ingest.start_ingest_stream(spark, _feed(folder), work).awaitTermination()
    return ingest.read_ingested(spark, work)


def stream_silence_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms for stations silent for longer than three of their usual intervals, with the time at which they resumed."""
    work = run_dir(spark, "stream_silence_alarms")
    alarms.start_alarm_stream(spark, _feed(folder), work).awaitTermination()
    return alarms.read_alarms(spark, work)


def stream_sensor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a station's two air-temperature sensors at equal times, and those that stay alone."""
    work = run_dir(spark, "stream_sensor_pairs")
    pairs.start_pair_stream(spark, _feed(folder), work).awaitTermination()
    return pairs.read_pairs(spark, work)


def stream_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a station was never silent for more than three hours."""
    work = run_dir(spark, "stream_reporting_sessions")
    sessions.start_session_stream(spark, _feed(folder), work).awaitTermination()
    return sessions.read_sessions(spark, work)


def upsert_observations(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the feed's daily batches into a table keyed by reading id; return the final table.

    ``table`` is the folder that keeps the table and the record of its applied batches.  A scheduled
    job passes the same one each time, so only new or changed batches are merged.  Without it, a new
    table is built from the whole feed.
    """
    root = table or run_dir(spark, "upsert_observations")
    path = upsert.apply_pending(spark, load_model(spark, folder).readings, root)
    return spark.read.schema(upsert.TABLE).parquet(path)
