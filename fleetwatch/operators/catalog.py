"""Operators over the catalogs: live and engineering streams, instruments, groups, methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_CONFIG, MonitorConfig
from fleetwatch.functions.columns import (
    method_type,
    refdes_array,
    refdes_node,
    refdes_sensor,
    refdes_subsite,
    report_group,
)


def live_streams(science: DataFrame) -> DataFrame:
    """Science catalog rows delivered live: the method is not a recovered one."""
    return science.where(~F.col("method").contains("recovered"))


def engineering_streams(streams: DataFrame) -> DataFrame:
    """Live streams whose type is known and is not a science type (case-sensitive)."""
    return (
        streams.where(
            F.col("method").isNotNull()
            & ~F.col("method").contains("recovered")
            & F.col("stream_type").isNotNull()
            & ~F.col("stream_type").contains("Science")
        )
        .select("refdes", "method", "stream")
        .distinct()
    )


def asset_dimension(science_raw: DataFrame) -> DataFrame:
    """Distinct instruments with their array, subsite, node and sensor parts."""
    ids = science_raw.select(F.col("reference_designator").alias("refdes")).distinct()
    return ids.select(
        "refdes",
        refdes_array().alias("array"),
        refdes_subsite().alias("subsite"),
        refdes_node().alias("node"),
        refdes_sensor().alias("sensor"),
    )


def reporting_groups(science_raw: DataFrame, streams_raw: DataFrame, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every catalogued instrument with the group it reports under."""
    ids = (
        science_raw.select(F.col("reference_designator").alias("refdes"))
        .unionByName(streams_raw.select(F.col("reference_designator").alias("refdes")))
        .distinct()
    )
    return ids.select("refdes", report_group("refdes", config.group_overrides).alias("report_group"))


def method_type_labels(science_raw: DataFrame, streams_raw: DataFrame, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct delivery method with its family."""
    methods = (
        science_raw.select("method").unionByName(streams_raw.select("method")).where(F.col("method").isNotNull()).distinct()
    )
    return methods.select("method", method_type("method", config.method_families).alias("method_type"))
