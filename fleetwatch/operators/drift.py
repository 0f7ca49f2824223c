"""Monthly summaries of readings that can be added up, so that old readings needn't be read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import is_number
from fleetwatch.operators.observations import checked_observations

MONTH = ["refdes", "parameter", "month"]
#: Size of the quantile sketches; ranks are off by less than 0.5 % of the readings.
SKETCH_SIZE = 1000
SUMMARY = "refdes string, parameter string, month date, n_readings bigint, n_outside bigint, sketch binary"
SHARES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_summaries(records: DataFrame, ranges: DataFrame, clocks) -> DataFrame:
    """Per sensor, parameter and month: readings with a number, those outside their range, and a quantile sketch.

    ``records`` may hold repeated deliveries.
    """
    readings = checked_observations(records, ranges, clocks=clocks).where(~F.col("is_clock") & is_number("value"))
    once = readings.select("record_id", "refdes", "parameter", "obs_date", "value", "passed").distinct()
    return once.groupBy("refdes", "parameter", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("*").alias("n_readings"),
        F.count_if(~F.col("passed")).alias("n_outside"),
        F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def monthly_quantiles(summaries: DataFrame) -> DataFrame:
    """One row per sensor, parameter and month from all summaries of it, with the month before's median."""
    merged = summaries.groupBy(*MONTH).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_outside").alias("n_outside"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    order = Window.partitionBy("refdes", "parameter").orderBy("month")
    is_next = F.lag("month").over(order) == F.add_months("month", -1)
    return merged.select(*MONTH, "n_readings", "n_outside", *quantiles).withColumn(
        "previous_p50", F.when(is_next, F.lag("p50").over(order))
    )
