"""0/1 availability at four levels: parameter, stream, method family and instrument.

Absence has no row, so every level starts from the expected set: expected keys are
tagged 0, passing keys 1, and the maximum per key is the flag. Passing keys outside
the expected set are kept with flag 1 unless ``expected_only`` is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_CONFIG, MonitorConfig
from fleetwatch.functions.columns import method_type

STREAM_KEY = ["refdes", "method", "stream"]
PARAMETER_KEY = STREAM_KEY + ["parameter"]


def reconcile(expected: DataFrame, passed: DataFrame, keys, expected_only: bool = False) -> DataFrame:
    """Flag every expected key 0 or 1 by whether it passed; passing extras get 1."""
    keys = list(keys)
    tagged = expected.select(*keys, F.lit(0).alias("value")).unionByName(passed.select(*keys, F.lit(1).alias("value")))
    flags = tagged.groupBy(*keys).agg(F.max("value").cast("int").alias("value"))
    if expected_only:
        flags = flags.join(expected.select(*keys).distinct(), keys, "left_semi")
    return flags


def stream_level(parameter_flags: DataFrame, extra=()) -> DataFrame:
    """A stream is available if any of its parameters is (clock markers always pass)."""
    keys = STREAM_KEY + list(extra)
    return parameter_flags.groupBy(*keys).agg(F.max("value").cast("int").alias("value"))


def method_level(stream_flags: DataFrame, extra=(), config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per instrument and method family: available if any of its streams is."""
    keys = ["refdes", "method_type"] + list(extra)
    typed = stream_flags.withColumn("method_type", method_type("method", config.method_families))
    return typed.groupBy(*keys).agg(F.max("value").cast("int").alias("value"))


def instrument_level(method_flags: DataFrame, extra=()) -> DataFrame:
    """Per instrument: available if any method family delivered."""
    keys = ["refdes"] + list(extra)
    return method_flags.groupBy(*keys).agg(F.max("value").cast("int").alias("value"))


def all_levels(parameter_flags: DataFrame, extra=(), config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four levels in one table with a ``level`` column, in one grouping-sets pass.

    The stream, method and instrument levels are computed together from the parameter
    flags with ``GROUPING SETS``, so the parameter table is shuffled once for all three.
    """
    extra = list(extra)
    base = parameter_flags.withColumn("method_type", method_type("method", config.method_families))
    view = base.select("refdes", "method_type", "method", "stream", *extra, "value")
    grouped = view.groupingSets(
        [
            ["refdes", "method_type", "method", "stream", *extra],
            ["refdes", "method_type", *extra],
            ["refdes", *extra],
        ],
        "refdes",
        "method_type",
        "method",
        "stream",
        *extra,
    ).agg(F.max("value").cast("int").alias("value"), F.grouping_id().alias("_gid"))
    # Grouping ids follow the grouping columns (refdes, method_type, method, stream, extras...).
    n_extra = len(extra)
    gid_stream = 0
    gid_method = 0b11 << n_extra
    level = (
        F.when(F.col("_gid") == gid_stream, F.lit("stream"))
        .when(F.col("_gid") == gid_method, F.lit("method"))
        .otherwise(F.lit("instrument"))
    )
    rolled = grouped.select(
        level.alias("level"),
        "refdes",
        F.when(level == "method", F.col("method_type")).alias("method_type"),
        "method",
        "stream",
        F.lit(None).cast("string").alias("parameter"),
        *extra,
        "value",
    )
    params = parameter_flags.select(
        F.lit("parameter").alias("level"),
        "refdes",
        F.lit(None).cast("string").alias("method_type"),
        "method",
        "stream",
        "parameter",
        *extra,
        "value",
    )
    return params.unionByName(rolled)


def monthly(flags: DataFrame, keys, date_col: str = "date") -> DataFrame:
    """Available days, expected days and their ratio per key and calendar month."""
    keys = list(keys)
    month = F.trunc(F.col(date_col), "month")
    return (
        flags.withColumn("month", month)
        .groupBy(*keys, "month")
        .agg(
            F.sum("value").cast("bigint").alias("available_days"),
            F.count(F.lit(1)).alias("expected_days"),
        )
        .withColumn("ratio", F.col("available_days") / F.col("expected_days"))
    )
