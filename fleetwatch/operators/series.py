"""Series of sensor readings in time order, cut into chunks that can be worked on apart.

A series may hold a third of all readings, so none is ever sorted in one task. It is cut into
chunks of equal time. What a chunk needs from its neighbours is little: a few readings at
either end, or the length of a run that crosses the border. Only these are brought together
per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import MICROS_PER_SECOND, is_number
from fleetwatch.operators.observations import observations

SERIES = ["refdes", "method", "stream", "parameter"]
#: A spike is compared with so many readings on either side.
SIDE = 2
#: A spike departs from its neighbours' mean by more than this many times their spread.
SPIKE_FACTOR = 5
CHUNK_SECONDS = 3600
#: What a reading at the end of a chunk tells about its place there.
EDGE = ["obs_ts", "record_id", "value", "from_start", "from_end", "first_run", "run_length"]


def readings(records: DataFrame, ranges: DataFrame, clocks) -> DataFrame:
    """Every reading with a number once: ``record_id``, the series, ``obs_ts``, ``obs_date``, ``value``.

    ``records`` may hold repeated deliveries. They go here, where a row is a single number,
    so payloads are never shuffled.
    """
    numbers = observations(records, ranges, clocks).where(~F.col("is_clock") & is_number("value"))
    return numbers.select("record_id", *SERIES, "obs_ts", "obs_date", "value").distinct()


def time_chunk(ts: str, seconds: int) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND))


def _spikes(order: Window) -> F.Column:
    """Whether a reading stands out from the two before and the two after it; null if one is lacking or the test is off."""
    around = [F.lag("value", i).over(order) for i in range(SIDE, 0, -1)]
    around += [F.lead("value", i).over(order) for i in range(1, SIDE + 1)]
    spread = F.greatest(*around) - F.least(*around)
    mean = sum(around[1:], around[0]) / len(around)
    complete = F.lag("value", SIDE).over(order).isNotNull() & F.lead("value", SIDE).over(order).isNotNull()
    # greatest() passes over a null, so a series without the setting is ruled out first.
    return F.when(complete & F.col("acc").isNotNull(), F.abs(F.col("value") - mean) > SPIKE_FACTOR * F.greatest("acc", spread))


def spikes_and_stuck_values(values: DataFrame, settings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per series and date with a spike or a stuck value: ``n_readings``, ``n_spikes``, ``n_stuck``.

    ``values`` are ``readings``. ``settings`` has one row per ``refdes`` and ``parameter``: ``acc``,
    the least spread a spike is measured by, and ``num``, the number of equal readings in a row
    that makes a value stuck. A null setting turns its test off. Chunks don't cross midnight.
    """
    chunk = [*SERIES, "obs_date", "chunk"]
    order = Window.partitionBy(*chunk).orderBy("obs_ts", "record_id")
    whole = Window.partitionBy(*chunk)
    placed = (
        values.join(settings, ["refdes", "parameter"], "left")
        .withColumn("chunk", time_chunk("obs_ts", chunk_seconds))
        .repartition(*chunk)
        .withColumn("from_start", F.row_number().over(order))
        .withColumn("spike", _spikes(order))
        .withColumn("changes", F.coalesce(F.col("value") != F.lag("value").over(order), F.lit(False)).cast("int"))
        .withColumn("run", F.sum("changes").over(order))
        .withColumn("from_end", F.count("*").over(whole) - F.col("from_start") + 1)
        .withColumn("first_run", F.col("run") == 0)
        .withColumn("last_run", F.col("run") == F.max("run").over(whole))
        .withColumn("run_length", F.count("*").over(Window.partitionBy(*chunk, "run")))
    )
    inside = ~F.col("first_run") & ~F.col("last_run")
    at_edge = (F.col("from_start") <= 2 * SIDE) | (F.col("from_end") <= 2 * SIDE)
    chunks = placed.groupBy(*chunk, "acc", "num").agg(
        F.count("*").alias("n_readings"),
        F.count_if("spike").alias("n_spikes"),
        F.count_if(inside & (F.col("run_length") >= F.col("num"))).alias("n_stuck"),
        F.collect_list(F.when(at_edge, F.struct(*EDGE))).alias("edges"),
    )
    return (
        _across_borders(chunks)
        .groupBy(*SERIES, F.col("obs_date").alias("date"))
        .agg(*[F.sum(c).alias(c) for c in ("n_readings", "n_spikes", "n_stuck")])
        .where("n_spikes > 0 or n_stuck > 0")
    )


def _across_borders(chunks: DataFrame) -> DataFrame:
    """The counts of each chunk, and of its spikes and stuck values that it can't tell alone.

    Only the readings at either end of each chunk are sorted per series. Twice as many as are
    judged give each judged one its true neighbours. The run at a chunk's start stands at its
    first reading, the run at its end at its last one, with the lengths they have there. A run
    goes on if the reading before the chunk has the same value.
    """
    order = Window.partitionBy(*SERIES).orderBy("obs_ts", "record_id")
    starts, ends = F.col("from_start") == 1, F.col("from_end") == 1
    breaks = F.when(starts, ~F.coalesce(F.lag("value").over(order) == F.col("value"), F.lit(False))).otherwise(
        ends & ~F.col("first_run")
    )
    judged = (F.col("from_start") <= SIDE) | (F.col("from_end") <= SIDE)
    edges = (
        chunks.select("*", F.posexplode("edges").alias("place", "edge"))
        .select("*", "edge.*")
        .withColumn("spike", judged & F.coalesce(_spikes(order), F.lit(False)))
        .withColumn("length", F.when(starts | (ends & ~F.col("first_run")), F.col("run_length")).otherwise(0))
        .withColumn("long_run", F.sum(breaks.cast("int")).over(order))
        .withColumn("full_length", F.sum("length").over(Window.partitionBy(*SERIES, "long_run")))
    )

    def counted(name: str) -> F.Column:
        """The chunk's own count, on one of its rows only."""
        return F.when(F.col("place") == 0, F.col(name)).otherwise(0)

    stuck = F.when(F.col("full_length") >= F.col("num"), F.col("length")).otherwise(0)
    return edges.select(
        *SERIES,
        "obs_date",
        counted("n_readings").alias("n_readings"),
        (counted("n_spikes") + F.col("spike").cast("int")).alias("n_spikes"),
        (counted("n_stuck") + stuck).alias("n_stuck"),
    )
