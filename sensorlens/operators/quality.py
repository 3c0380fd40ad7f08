"""Station and sensor quality scoring and the audit report.

The score is a rubric of five criteria worth 20 points each: having data,
gaps, range outliers, statistical (series IQR) outliers and
near-duplicates.  Counts are computed per station from the detector
outputs and left-joined to every station, so stations without data are
scored too (they get 80: no data costs 20, and they have nothing else).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.distribution import distribution
from sensorlens.functions.joins import maybe_broadcast

CLASSES = ["excellent", "good", "fair", "poor"]


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _ladder(count: Column, steps: list[tuple[int, int]]) -> Column:
    """Points for a count: ``steps`` is [(upper bound inclusive, points), ...]; beyond them 0."""
    expr = None
    for bound, points in steps:
        cond = count <= F.lit(bound)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0))


def station_quality(
    obs: DataFrame,
    stations: DataFrame,
    municipalities: DataFrame,
    gaps: DataFrame,
    range_rows: DataFrame,
    statistical_rows: DataFrame,
    near_pairs: DataFrame,
) -> DataFrame:
    """Score every station from 0 to 100, with a class and the list of failed criteria."""
    with_data = obs.select("station_id").distinct().withColumn("has_data", F.lit(True))
    counts = [
        _count_by(gaps, "station_id", "gaps"),
        _count_by(range_rows, "station_id", "range_outliers"),
        _count_by(statistical_rows, "station_id", "statistical_outliers"),
        _count_by(near_pairs, "station_id", "near_duplicates"),
    ]
    base = stations.select("station_id", "station_name", "municipality_id").join(
        municipalities.select("municipality_id", "municipality_name"), "municipality_id", "left"
    )
    scored = base.join(with_data, "station_id", "left")
    for c in counts:
        scored = scored.join(c, "station_id", "left")
    zero = F.lit(0).cast("bigint")
    scored = scored.select(
        "station_id",
        "station_name",
        "municipality_name",
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("gaps", zero).alias("gaps"),
        F.coalesce("range_outliers", zero).alias("range_outliers"),
        F.coalesce("statistical_outliers", zero).alias("statistical_outliers"),
        F.coalesce("near_duplicates", zero).alias("near_duplicates"),
    )
    p_data = F.when(F.col("has_data"), F.lit(20)).otherwise(F.lit(0))
    p_gaps = _ladder(F.col("gaps"), [(0, 20), (4, 15), (9, 10)])
    p_range = _ladder(F.col("range_outliers"), [(0, 20), (9, 15), (49, 10)])
    p_stat = _ladder(F.col("statistical_outliers"), [(0, 20), (19, 15), (99, 10)])
    p_near = _ladder(F.col("near_duplicates"), [(0, 20), (9, 15)])
    score = (p_data + p_gaps + p_range + p_stat + p_near).cast("int")
    klass = (
        F.when(score >= 90, "excellent").when(score >= 75, "good").when(score >= 60, "fair").otherwise("poor")
    )

    def problem(points: Column, text: Column) -> Column:
        return F.when(points == 0, text)

    problems = F.array_compact(
        F.array(
            problem(p_data, F.lit("no data")),
            problem(p_gaps, F.format_string("%d gaps", F.col("gaps"))),
            problem(p_range, F.format_string("%d range outliers", F.col("range_outliers"))),
            problem(p_stat, F.format_string("%d statistical outliers", F.col("statistical_outliers"))),
            problem(p_near, F.format_string("%d near-duplicates", F.col("near_duplicates"))),
        )
    )
    return scored.select("*", score.alias("score"), klass.alias("class"), problems.alias("problems"))


def quality_class_summary(scores: DataFrame) -> DataFrame:
    """Stations, share and mean score per class that occurs."""
    per_class = scores.groupBy("class").agg(
        F.count(F.lit(1)).alias("stations"), F.avg("score").alias("mean_score")
    )
    total = F.sum("stations").over(Window.partitionBy())
    rank = F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("class"))
    return (
        per_class.select("class", "stations", (F.lit(100.0) * F.col("stations") / total).alias("pct"), "mean_score")
        .orderBy(rank)
    )


def station_problems(scores: DataFrame) -> DataFrame:
    """One row per station and recorded problem, in list order."""
    return scores.select(
        "station_id", "station_name", F.posexplode("problems").alias("_pos", "problem"), "score", "class"
    ).select(
        "station_id",
        "station_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "problem",
        "score",
        "class",
    )


def quality_by_municipality(scores: DataFrame, stations: DataFrame) -> DataFrame:
    """Distribution of station scores per municipality, lowest mean first."""
    joined = scores.join(maybe_broadcast(stations.select("station_id", "municipality_id")), "station_id", "inner")
    q = F.percentile(F.col("score"), [0.25, 0.5, 0.75])
    return (
        joined.groupBy("municipality_id")
        .agg(
            F.min("municipality_name").alias("municipality_name"),
            F.count(F.lit(1)).alias("stations"),
            F.min("score").alias("min_score"),
            q.alias("_q"),
            F.max("score").alias("max_score"),
            F.avg("score").alias("mean_score"),
            F.count(F.when(F.col("class") == "poor", 1)).alias("poor"),
        )
        .select(
            "municipality_id",
            "municipality_name",
            "stations",
            F.col("min_score").cast("int").alias("min_score"),
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            F.col("max_score").cast("int").alias("max_score"),
            "mean_score",
            "poor",
        )
        .orderBy("mean_score", "municipality_id")
    )


def sensor_problems(
    obs: DataFrame,
    sensors: DataFrame,
    range_rows: DataFrame,
    statistical_rows: DataFrame,
    near_pairs: DataFrame,
) -> DataFrame:
    """Per sensor with data: flagged readings over both methods, near-duplicates, and cleanliness."""
    present = obs.select("sensor_id").distinct()
    flagged = range_rows.select("sensor_id").unionByName(statistical_rows.select("sensor_id"))
    out = (
        present.join(_count_by(flagged, "sensor_id", "outliers"), "sensor_id", "left")
        .join(_count_by(near_pairs, "sensor_id", "near_duplicates"), "sensor_id", "left")
        .join(maybe_broadcast(sensors), "sensor_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "sensor_id",
        "sensor_name",
        F.coalesce("outliers", zero).alias("outliers"),
        F.coalesce("near_duplicates", zero).alias("near_duplicates"),
    )
    return out.withColumn(
        "clean", (F.col("outliers") == 0) & (F.col("near_duplicates") == 0)
    ).orderBy(F.col("outliers").desc(), "sensor_id")


def quality_report(
    obs: DataFrame,
    stations: DataFrame,
    sensors: DataFrame,
    gaps: DataFrame,
    interval_pool: DataFrame,
    range_rows: DataFrame,
    statistical_rows: DataFrame,
    duplicate_groups: DataFrame,
    near_pairs: DataFrame,
    scores: DataFrame,
    expected_minutes: float = 60.0,
) -> DataFrame:
    """The whole audit in one row.

    Every part is a one-row aggregate; the parts are combined with one-row
    cross joins, which never multiply rows.
    """
    volume = obs.agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count(F.lit(1)).alias("observations"),
        F.count("value").alias("valued_observations"),
        F.countDistinct("station_id").alias("stations_with_data"),
    )
    station_total = stations.agg(F.count(F.lit(1)).alias("stations"))
    gap_part = gaps.agg(
        F.count(F.lit(1)).alias("gaps"),
        F.countDistinct("station_id").alias("stations_with_gaps"),
        F.max("gap_hours").alias("longest_gap_hours"),
        F.coalesce(F.sum("gap_hours"), F.lit(0.0)).alias("total_gap_hours"),
    )
    pooled = distribution(interval_pool, [], "minutes", (0.5,), ("median",), moments=False, keep_empty=True)
    cadence = pooled.select(
        F.col("mean_value").alias("mean_interval_minutes"),
        F.col("median").alias("median_interval_minutes"),
    ).withColumn(
        "cadence_on_target",
        F.abs(F.col("mean_interval_minutes") - F.lit(expected_minutes)) < F.lit(5.0),
    )
    key = ["reading_id", "station_id", "sensor_id", "observed_at", "value"]
    range_part = range_rows.agg(F.count(F.lit(1)).alias("range_outliers"))
    stat_part = statistical_rows.agg(F.count(F.lit(1)).alias("statistical_outliers"))
    distinct_flagged = (
        range_rows.select(*key).unionByName(statistical_rows.select(*key)).distinct().agg(
            F.count(F.lit(1)).alias("distinct_outliers")
        )
    )
    dup_part = duplicate_groups.agg(
        F.count(F.lit(1)).alias("duplicate_groups"), F.coalesce(F.sum("surplus"), F.lit(0)).alias("duplicate_surplus")
    )
    near_part = near_pairs.agg(F.count(F.lit(1)).alias("near_duplicates"))
    score_part = scores.agg(
        F.avg("score").alias("mean_score"),
        F.median("score").alias("median_score"),
        *[F.count(F.when(F.col("class") == c, 1)).alias(f"{c}_stations") for c in CLASSES],
    )
    per_sensor = obs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_rows"))
    sensor_part = per_sensor.join(maybe_broadcast(sensors), "sensor_id", "left").agg(
        F.count(F.lit(1)).alias("sensors"),
        F.max_by(F.col("sensor_name"), F.struct(F.col("_rows"), F.col("sensor_id"))).alias("busiest_sensor"),
    )
    parts = [station_total, gap_part, cadence, range_part, stat_part, distinct_flagged, dup_part, near_part, score_part, sensor_part]
    report = volume
    for p in parts:
        report = report.crossJoin(p)
    valued = F.col("valued_observations")
    return report.select(
        "*",
        (F.col("range_outliers") + F.col("statistical_outliers")).alias("outliers_summed"),
        F.try_divide(F.lit(100.0) * F.col("distinct_outliers"), valued).alias("outlier_pct"),
    )


def audit_totals(
    months: DataFrame, gaps: DataFrame, intervals: DataFrame, series: DataFrame, duplicates: DataFrame, scores: DataFrame
) -> DataFrame:
    """One row with the totals of the audit's detail tables.

    These are the monthly volume, the gaps per station, the statistics of intervals and of
    values per series, the duplicate groups and the station scores.
    """

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    # Of months with equally many rows, the earliest is named.
    earlier_is_more = F.struct("rows", -F.unix_date("month"))
    parts = [
        months.agg(
            F.count(F.lit(1)).alias("months"),
            F.avg("rows").alias("mean_month_rows"),
            F.max_by("month", earlier_is_more).alias("busiest_month"),
            F.min_by("month", F.struct("rows", "month")).alias("quietest_month"),
        ),
        gaps.agg(
            F.count(F.lit(1)).alias("gap_stations"),
            total("gaps").alias("gaps"),
            F.avg("gaps").alias("mean_gaps"),
            F.max("max_hours").alias("longest_gap_hours"),
            total("total_hours").cast("double").alias("total_gap_hours"),
        ),
        intervals.agg(
            F.avg("mean_minutes").alias("mean_interval"),
            F.median("median_minutes").alias("median_interval"),
            F.avg("stddev_minutes").alias("interval_stddev"),
        ),
        series.agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.avg("mean_value").alias("mean_value"),
            F.avg("stddev").alias("value_stddev"),
        ),
        duplicates.agg(F.count(F.lit(1)).alias("duplicate_groups"), total("surplus").alias("surplus_rows")),
        scores.agg(
            F.avg("score").alias("mean_score"),
            F.median("score").alias("median_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.stddev_samp("score").alias("score_stddev"),
        ),
    ]
    # Each part is a single row.
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.crossJoin(part)
    return whole
