"""Event-time liveness of expected streams: when each fell silent for 24 hours and
when it came back.

A silence is a gap longer than 24 hours between consecutive record times of a stream
(or from the period start to its first record, or from its last record to the period
end). It emits ``new`` 24 hours after it opened and ``resumed`` at the record that
ends it.

The streaming form keeps, per stream key, the last finalized record time, whether the
stream is down, and the not-yet-final record times compressed to per-minute minimum and
maximum (only those can bound a gap longer than a day). Times are finalized in order
once the watermark passes them, so records arriving out of order within the watermark
delay give the same result as in-order arrival. Tick rows carry the period start (so
streams that never report still go silent) and a closing tick at the period end.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetwatch.functions.columns import ts_lit

STREAM_KEY = ["refdes", "method", "stream"]
DAY_US = 86_400 * 1_000_000
MINUTE_US = 60 * 1_000_000
OUTPUT_SCHEMA = "refdes string, method string, stream string, status string, at_ts timestamp"
STATE_SCHEMA = "last_us long, started boolean, down boolean, closed_us long, pend_min array<long>, pend_max array<long>"
EVENT_SCHEMA = "refdes string, method string, stream string, event_ts timestamp, kind string"


# ---------------------------------------------------------------- batch form


def silences(expected: DataFrame, records: DataFrame, start, end, bucket_seconds: int = 60) -> DataFrame:
    """Liveness transitions computed in batch from the records in ``[start, end)``.

    Records are first reduced to (min, max) event time per stream and minute with
    partial aggregation, so the ordered window only sees one row per busy minute.
    """
    keys = STREAM_KEY
    inside = records.where((F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end)))
    inside = inside.join(expected.select(*keys).distinct(), keys, "left_semi")
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(bucket_seconds * 1_000_000))
    spans = inside.groupBy(*keys, bucket.alias("b")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    bounds = expected.select(*keys).distinct().select(
        *keys, F.lit(None).cast("long").alias("b"), ts_lit(start).alias("first_ts"), ts_lit(start).alias("last_ts"),
        F.lit(True).alias("is_bound"),
    )
    closing = expected.select(*keys).distinct().select(
        *keys, F.lit(None).cast("long").alias("b"), ts_lit(end).alias("first_ts"), ts_lit(end).alias("last_ts"),
        F.lit(True).alias("is_end"),
    )
    rows = (
        spans.withColumn("is_bound", F.lit(False)).withColumn("is_end", F.lit(False))
        .unionByName(bounds.withColumn("is_end", F.lit(False)))
        .unionByName(closing.withColumn("is_bound", F.lit(False)))
    )
    w = Window.partitionBy(*keys).orderBy("first_ts", F.col("is_end"))
    with_prev = rows.withColumn("prev_last", F.lag("last_ts").over(w))
    gaps = with_prev.where(
        F.col("prev_last").isNotNull()
        & (F.unix_micros("first_ts") - F.unix_micros("prev_last") > F.lit(DAY_US))
    )
    opened = gaps.select(*keys, F.lit("new").alias("status"),
                         F.timestamp_micros(F.unix_micros("prev_last") + F.lit(DAY_US)).alias("at_ts"))
    resumed = gaps.where(~F.col("is_end")).select(*keys, F.lit("resumed").alias("status"),
                                                  F.col("first_ts").alias("at_ts"))
    return opened.unionByName(resumed)


# ---------------------------------------------------------------- streaming form


def _transitions(key, state_tuple, spans, watermark_us, close_us):
    """Advance one stream's state over new per-minute (min, max) record-time spans."""
    last_us, started, down, closed_us, pend_min, pend_max = state_tuple
    buckets = {}
    for lo, hi in list(zip(pend_min, pend_max)) + list(spans):
        b = lo // MINUTE_US
        if b in buckets:
            blo, bhi = buckets[b]
            buckets[b] = (min(blo, lo), max(bhi, hi))
        else:
            buckets[b] = (lo, hi)
    horizon = watermark_us if close_us is None else max(watermark_us, close_us)
    out = []
    for b in sorted(buckets):
        lo, hi = buckets[b]
        if lo > horizon or (close_us is not None and lo >= close_us):
            continue
        if last_us is not None and lo - last_us > DAY_US:
            if not down:
                out.append((*key, "new", last_us + DAY_US))
            out.append((*key, "resumed", lo))
            down = False
        last_us = hi if last_us is None else max(last_us, hi)
        del buckets[b]
    # With nothing final after the last time, a silence is certain once the horizon
    # (watermark or closing tick) is more than a day past it.
    if last_us is not None and horizon - last_us > DAY_US and not down:
        out.append((*key, "new", last_us + DAY_US))
        down = True
    remaining = sorted(buckets.items())
    new_state = (
        last_us, started, down, close_us if close_us is not None else closed_us,
        [v[0] for _, v in remaining], [v[1] for _, v in remaining],
    )
    return out, new_state


def _liveness_fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
    if state.exists:
        st = tuple(state.get)
        st = (st[0], st[1], st[2], st[3], list(st[4] or []), list(st[5] or []))
    else:
        st = (None, False, False, None, [], [])
    spans, close_us = [], None
    if not state.hasTimedOut:
        for pdf in pdfs:
            # Each Arrow batch is reduced to per-minute (min, max) record times with
            # vectorized pandas, so a busy stream costs one row per minute, not per record.
            us = pd.to_datetime(pdf["event_ts"], utc=True).astype("int64") // 1000
            kind = pdf["kind"].to_numpy()
            starts = us[kind == "start"]
            if len(starts) and st[0] is None:
                st = (int(starts.iloc[0]), True, st[2], st[3], st[4], st[5])
            ends = us[kind == "end"]
            if len(ends):
                close_us = int(ends.iloc[-1])
            rec = us[(kind != "start") & (kind != "end")]
            if len(rec):
                per_minute = rec.groupby(rec // MINUTE_US).agg(["min", "max"])
                spans.extend(zip(per_minute["min"].astype("int64").tolist(), per_minute["max"].astype("int64").tolist()))
    watermark_us = state.getCurrentWatermarkMs() * 1000
    out, new_state = _transitions(key, st, spans, watermark_us, close_us)
    state.update(new_state)
    if new_state[0] is not None and not new_state[2]:
        state.setTimeoutTimestamp(max((new_state[0] + DAY_US) // 1000, state.getCurrentWatermarkMs() + 1))
    if out:
        frame = pd.DataFrame(out, columns=["refdes", "method", "stream", "status", "at_us"])
        frame["at_ts"] = pd.to_datetime(frame["at_us"], unit="us")
        yield frame[["refdes", "method", "stream", "status", "at_ts"]]


def liveness_stream(events: DataFrame, delay: str = "14 days") -> DataFrame:
    """Stateful liveness over a stream of events (records and ticks) of expected keys.

    ``events`` has the stream key, ``event_ts`` and ``kind`` ('record', 'start' or
    'end'). The watermark delay must cover the data's lateness.
    """
    return (
        events.withWatermark("event_ts", delay)
        .groupBy(*STREAM_KEY)
        .applyInPandasWithState(_liveness_fn, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )


TICK_SCHEMA = "refdes string, method string, stream string, event_ts timestamp, kind string"


def start_liveness(
    spark,
    accepted_path: str,
    ticks_path: str,
    expected: DataFrame,
    start,
    end,
    out_path: str,
    checkpoint_path: str,
    delay: str = "14 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the liveness stream over the accepted-records table and a tick folder.

    Records of expected streams with event time in ``[start, end)`` are events; the
    tick folder holds 'start' and 'end' rows per expected key, appended by the scheduler.
    """
    from fleetwatch.streaming.records_stream import ACCEPTED_SCHEMA

    reader = spark.readStream.schema(ACCEPTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    recs = reader.parquet(accepted_path)
    recs = recs.where((F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end)))
    recs = recs.join(expected.select(*STREAM_KEY).distinct(), STREAM_KEY, "left_semi")
    events = recs.select(*STREAM_KEY, "event_ts", F.lit("record").alias("kind"))
    ticks = spark.readStream.schema(TICK_SCHEMA).parquet(ticks_path)
    out = liveness_stream(events.unionByName(ticks), delay)
    writer = (
        out.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tick_rows(expected: DataFrame, start, end) -> DataFrame:
    """The scheduler's tick rows for a period: a start and an end tick per expected key."""
    keys = expected.select(*STREAM_KEY).distinct()
    return keys.select(*STREAM_KEY, ts_lit(start).alias("event_ts"), F.lit("start").alias("kind")).unionByName(
        keys.select(*STREAM_KEY, ts_lit(end).alias("event_ts"), F.lit("end").alias("kind"))
    )
