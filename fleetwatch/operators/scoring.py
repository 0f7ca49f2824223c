"""Slices and pass rates.

A slice is one stream key over one request window: a stream-day in History, the last
24 hours in the alerts. Scoring first reduces checked observations to counts per
(slice, date, parameter) with map-side partial aggregation, so a hot stream costs no
more than its number of distinct keys; the modal day, the sample count and the
percentages are then computed on those small count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import CLOCK_FIELDS
from fleetwatch.functions.columns import MICROS_PER_SECOND, epoch_micros, micros_of_day, utc_date

STREAM_KEY = ["refdes", "method", "stream"]


# ---------------------------------------------------------------- slices

def day_slices(records: DataFrame, stream_days: DataFrame, guard_seconds: int = 5) -> DataFrame:
    """Assign records to the expected stream-day they fall in, skipping a guard band.

    A record belongs to the slice of its event date when its time of day lies in
    [guard, 24 h - guard] (both inclusive; with no guard the day is [00:00, 24:00)).
    """
    tod = micros_of_day("event_ts")
    in_band = (tod >= F.lit(guard_seconds * MICROS_PER_SECOND)) & (
        tod <= F.lit((86_400 - guard_seconds) * MICROS_PER_SECOND)
    )
    dated = records.where(in_band).withColumn("slice_date", utc_date("event_ts"))
    days = stream_days.select(*STREAM_KEY, F.col("date").alias("slice_date"))
    return dated.join(days, STREAM_KEY + ["slice_date"], "left_semi")


def run_windows(records: DataFrame, first_as_of, n_runs: int, late: bool = False) -> DataFrame:
    """Tag records with the daily run whose lookback window holds them.

    Runs are at ``first_as_of + i days`` for ``i < n_runs``; run ``i`` sees records with
    event time in its 24 hours before ``as_of_i`` that had landed by ``as_of_i``. With
    daily runs and a 24-hour lookback each record falls in at most one run, so this is a
    column, not a join. With ``late``, records that landed after their run are kept too.
    """
    day = 86_400 * MICROS_PER_SECOND
    origin = epoch_micros(first_as_of) - day
    idx = F.floor((F.unix_micros("event_ts") - F.lit(origin)) / F.lit(day)).cast("int")
    run_as_of = F.timestamp_micros(F.lit(origin + day) + idx.cast("bigint") * F.lit(day))
    tagged = records.withColumn("run", idx)
    in_runs = tagged.where((F.col("run") >= 0) & (F.col("run") < n_runs))
    return in_runs if late else in_runs.where(F.col("ingest_ts") <= run_as_of)


# ---------------------------------------------------------------- ranking and caps

def rank_in_slice(records: DataFrame, slice_cols, bucket_seconds: int = 60) -> DataFrame:
    """Exact 0-based rank of each record in its slice by (event_ts, record_id).

    Ranking a whole slice in one window would put a hot stream in one task. Instead,
    records are counted per (slice, minute bucket), prefix sums of those small counts
    give each bucket's offset, and the window only spans one bucket.
    """
    slice_cols = list(slice_cols)
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(bucket_seconds * MICROS_PER_SECOND))
    with_bucket = records.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*slice_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_prefix = Window.partitionBy(*slice_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*slice_cols)
    offsets = counts.select(
        *slice_cols,
        "_bucket",
        F.coalesce(F.sum("_n").over(w_prefix), F.lit(0)).alias("_offset"),
        F.sum("_n").over(w_all).alias("slice_size"),
    )
    w_bucket = Window.partitionBy(*slice_cols, "_bucket").orderBy("event_ts", "record_id")
    ranked = with_bucket.withColumn("_local", F.row_number().over(w_bucket) - 1)
    return (
        ranked.join(offsets, slice_cols + ["_bucket"])
        .withColumn("slice_rank", F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_offset", "_local")
    )


def cap_records(records: DataFrame, slice_cols, n: int) -> DataFrame:
    """Keep at most ``n`` records per slice, evenly spread in time order.

    With ``m > n`` records the ranked list is cut into ``n`` consecutive tiles, the first
    ``m mod n`` of size ``ceil(m / n)`` and the rest ``floor(m / n)``; the first record
    of each tile is kept.
    """
    ranked = rank_in_slice(records, slice_cols)
    m, r = F.col("slice_size"), F.col("slice_rank")
    q = F.floor(m / F.lit(n))
    rem = m - q * F.lit(n)
    big = rem * (q + 1)
    tile_start = F.when(r < big, F.pmod(r, q + 1) == 0).otherwise(F.pmod(r - big, F.greatest(q, F.lit(1))) == 0)
    keep = (m <= F.lit(n)) | tile_start
    return ranked.where(keep).drop("slice_size", "slice_rank")


# ---------------------------------------------------------------- scores

def slice_counts(checked: DataFrame, slice_cols, by_date: bool = True) -> DataFrame:
    """Rows and passing rows per (slice, date, parameter, is_clock)."""
    keys = list(slice_cols) + (["obs_date"] if by_date else []) + ["parameter", "is_clock"]
    return checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("passed")).alias("n_pass"),
    )


def modal_days(counts: DataFrame, slice_cols) -> DataFrame:
    """Per slice, the observation date with most rows (ties go to the earliest date)."""
    slice_cols = list(slice_cols)
    per_day = counts.groupBy(*slice_cols, "obs_date").agg(F.sum("n_rows").alias("n_rows"))
    best = per_day.groupBy(*slice_cols).agg(
        F.max(F.struct(F.col("n_rows"), (-F.unix_date("obs_date")).alias("neg_day"))).alias("best")
    )
    return best.select(
        *slice_cols,
        F.date_from_unix_date(-F.col("best.neg_day")).alias("modal_date"),
        F.col("best.n_rows").alias("n_rows"),
    )


def sample_points(counts: DataFrame, slice_cols, clocks=CLOCK_FIELDS) -> DataFrame:
    """Per slice, the marker count of the last listed clock present, and which clock it is."""
    slice_cols = list(slice_cols)
    per_clock = counts.groupBy(*slice_cols).agg(
        *[
            F.sum(F.when(F.col("is_clock") & (F.col("parameter") == c), F.col("n_rows"))).alias(f"_n_{i}")
            for i, c in enumerate(clocks)
        ]
    )
    n_points = F.coalesce(*[F.col(f"_n_{i}") for i in reversed(range(len(clocks)))], F.lit(0).cast("bigint"))
    clock = F.coalesce(
        *[F.when(F.col(f"_n_{i}").isNotNull(), F.lit(c)) for i, c in reversed(list(enumerate(clocks)))]
    )
    return per_clock.select(*slice_cols, clock.alias("clock"), n_points.cast("bigint").alias("n_points"))


def _clock_points(slice_window, clocks):
    """Per row, the slice's marker count of the last listed clock present (0 if none)."""
    per_clock = [
        F.sum(F.when(F.col("is_clock") & (F.col("parameter") == c), F.col("n_rows"))).over(slice_window)
        for c in clocks
    ]
    return F.coalesce(*reversed(per_clock), F.lit(0).cast("bigint")).cast("bigint")


def pass_rates(checked: DataFrame, slice_cols, modal_day: bool = True, clocks=CLOCK_FIELDS) -> DataFrame:
    """Pass rate per slice and parameter.

    With ``modal_day`` only the rows on the slice's modal date are scored and ``date`` is
    that date; otherwise every row of the slice counts. ``n_points`` is shared by all
    parameters of a slice; ``percent`` is null when it is 0.

    The checked rows are reduced once to counts per (slice, date, parameter) with
    partial aggregation; those few count rows are then placed by slice, so the modal
    date, the sample count and the final sums all run in the same partitions through
    window functions, with no second pass over the observations and no further joins.
    """
    slice_cols = list(slice_cols)
    counts = slice_counts(checked, slice_cols, by_date=True).repartition(*slice_cols)
    w_slice = Window.partitionBy(*slice_cols)
    if modal_day:
        w_day = Window.partitionBy(*slice_cols, "obs_date")
        day_rank = F.struct(F.sum("n_rows").over(w_day).alias("n"), (-F.unix_date("obs_date")).alias("neg_day"))
        kept = (
            counts.withColumn("_day_rank", day_rank)
            .withColumn("_best", F.max("_day_rank").over(w_slice))
            .where(F.col("_day_rank") == F.col("_best"))
            .withColumnRenamed("obs_date", "date")
            .drop("_day_rank", "_best")
        )
        extra = ["date"]
    else:
        kept = counts.groupBy(*slice_cols, "parameter", "is_clock").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_pass").alias("n_pass")
        )
        extra = []
    pointed = kept.withColumn("n_points", _clock_points(w_slice, clocks))
    rates = pointed.groupBy(*slice_cols, *extra, "parameter").agg(
        F.sum("n_pass").cast("bigint").alias("n_pass"), F.max("n_points").alias("n_points")
    )
    return rates.select(
        *slice_cols,
        "parameter",
        *extra,
        "n_pass",
        "n_points",
        F.when(F.col("n_points") > 0, F.lit(100.0) * F.col("n_pass") / F.col("n_points")).alias("percent"),
    )


def passing(rates: DataFrame, keys, threshold: float = 50.0) -> DataFrame:
    """Distinct keys whose pass rate is strictly above ``threshold`` percent."""
    test = F.lit(100.0) * F.col("n_pass") > F.lit(float(threshold)) * F.col("n_points")
    return rates.where(test & (F.col("n_points") > 0)).select(*keys).distinct()
