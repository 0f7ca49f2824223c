"""Expected sets: what should have arrived, daily (History) or now (alerts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_CONFIG, MonitorConfig
from fleetwatch.functions.columns import report_group
from fleetwatch.operators.catalog import engineering_streams, live_streams
from fleetwatch.operators.deployment import active_deployments

STREAM_KEY = ["refdes", "method", "stream"]
PARAMETER_KEY = STREAM_KEY + ["parameter"]


def expected_daily_parameters(science: DataFrame, days: DataFrame) -> DataFrame:
    """Every catalogued parameter on every deployed day of its instrument (all methods)."""
    return science.join(days, "refdes").select(*PARAMETER_KEY, "date")


def expected_stream_days(science: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct stream-days of the daily expected set: the History slices."""
    return science.select(*STREAM_KEY).distinct().join(days, "refdes").select(*STREAM_KEY, "date")


def expected_now_parameters(science: DataFrame, deployments: DataFrame, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live science parameters of instruments deployed now, with their reporting group."""
    live = live_streams(science).join(active_deployments(deployments), "refdes", "left_semi")
    return live.select(*PARAMETER_KEY, report_group("refdes", config.group_overrides).alias("report_group"))


def expected_now_engineering(streams: DataFrame, deployments: DataFrame, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live engineering streams of instruments deployed now, with their reporting group."""
    eng = engineering_streams(streams).join(active_deployments(deployments), "refdes", "left_semi")
    return eng.select(*STREAM_KEY, report_group("refdes", config.group_overrides).alias("report_group"))


def with_group(df: DataFrame, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    return df.withColumn("report_group", report_group("refdes", config.group_overrides))


def stream_keys(df: DataFrame) -> DataFrame:
    return df.select(*STREAM_KEY).distinct()


def null_str(name: str) -> F.Column:
    return F.lit(None).cast("string").alias(name)
