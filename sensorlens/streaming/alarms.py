"""Alarms for stations that fall silent, raised while readings arrive.

Spark keeps a small state per station: the newest reading time, the last signal and the latest
intervals between signals.  Each signal starts a timer at three of the station's usual intervals.
If the feed's clock (its latest arrival time) passes the timer, the alarm goes out without waiting
for the station's next reading; the next signal then reports when the station resumed.

Alarms and resumptions are appended to a file sink.  Together with the checkpoint it commits each
micro-batch once, so a restart neither loses nor repeats an alarm.

The rest of the streams needs no Python; timers have no counterpart among the built-in functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sensorlens.functions.timecols import ntz
from sensorlens.operators.continuity import STALE_RATIO, USUAL_INTERVALS
from sensorlens.streaming.rollups import read_feed

#: Times are microseconds since 1970.  ``raised`` tells whether the last signal's alarm has gone out.
STATE = "newest long, signal long, intervals array<long>, raised boolean"
EVENTS = "station_id string, last_signal long, usual_minutes double, raised_at long, resumed_at long"


def _usual(intervals: list[int]) -> float | None:
    """The median interval in microseconds, once there are enough."""
    return float(sorted(intervals)[USUAL_INTERVALS // 2]) if len(intervals) == USUAL_INTERVALS else None


def watch_station(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one station: from its new arrivals, or because its timer ran out."""
    newest, signal, intervals, raised = state.get if state.exists else (None, None, [], False)
    intervals, events = list(intervals), []

    def deadline() -> int | None:
        usual = _usual(intervals)
        return None if usual is None else int(signal + STALE_RATIO * usual)

    def report(resumed: int | None) -> None:
        events.append((key[0], signal, _usual(intervals) / 6e7, deadline(), resumed))

    if state.hasTimedOut:
        report(None)
        raised = True
    else:
        # One number per arrival time is held, not the readings.
        latest: dict[int, int] = {}
        for batch in arrivals:
            for arrived, time in batch.groupby("arrived")["time"].max().items():
                latest[arrived] = max(time, latest.get(arrived, time))
        for arrived, time in sorted(latest.items()):
            if newest is not None and time <= newest:
                continue
            if signal is not None:
                if raised or (deadline() is not None and arrived > deadline()):
                    report(arrived)
                intervals = [*intervals, arrived - signal][-USUAL_INTERVALS:]
            newest, signal, raised = time, arrived, False
    state.update((newest, signal, intervals, raised))
    if signal is not None and not raised and deadline() is not None:
        # The timer counts milliseconds and can't lie in the past.
        state.setTimeoutTimestamp(max(deadline() // 1000, state.getCurrentWatermarkMs() + 1))
    if events:
        yield pd.DataFrame(events, columns=[f.split()[0] for f in EVENTS.split(", ")]).astype({"resumed_at": "Int64"})


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), ts)


def silence_events(feed: DataFrame) -> DataFrame:
    """Alarms (without ``resumed_at``) and resumptions, from a stream of readings in the order of their arrival."""
    arrived = _micros(F.col("loaded_at"))
    times = feed.select(
        "station_id", arrived.alias("arrived"), _micros(F.least("observed_at", "loaded_at")).alias("time"),
        F.timestamp_micros(arrived).alias("clock"),
    )
    # With this delay, readings that arrive together may lie in two micro-batches.
    events = times.withWatermark("clock", "1 millisecond").groupBy("station_id").applyInPandasWithState(
        watch_station, EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    time = lambda c: F.timestamp_add("MICROSECOND", F.col(c), ntz("1970-01-01 00:00:00")).alias(c)
    return events.select("station_id", time("last_signal"), "usual_minutes", time("raised_at"), time("resumed_at"))


def start_alarm_stream(
    spark: SparkSession, source: str, work: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Start watching ``source``; events and checkpoint live under ``work``."""
    writer = (
        silence_events(read_feed(spark, source, max_files_per_trigger))
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/events").option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alarms(spark: SparkSession, work: str) -> DataFrame:
    """One row per alarm; ``resumed_at`` is null while the station is silent."""
    events = spark.read.schema(
        "station_id string, last_signal timestamp_ntz, usual_minutes double, raised_at timestamp_ntz, resumed_at timestamp_ntz"
    ).parquet(f"{work}/events")
    return events.groupBy("station_id", "last_signal").agg(
        F.first("usual_minutes").alias("usual_minutes"), F.first("raised_at").alias("raised_at"), F.max("resumed_at").alias("resumed_at")
    )
