"""Clean forms of the metadata tables: catalogs, watch list, ranges, deployments, notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import (
    DEFAULT_CONFIG,
    GLOBAL_RANGE_TEST,
    RANGE_MAX_SETTING,
    RANGE_MIN_SETTING,
    SPIKE_SETTING,
    SPIKE_TEST,
    STUCK_SETTING,
    STUCK_TEST,
    MonitorConfig,
)
from fleetwatch.functions.columns import compose_refdes, epoch_micros, parse_number_text


def science_catalog(raw: DataFrame) -> DataFrame:
    """Distinct parameter keys expected of each science stream; rows with a null part are dropped."""
    return (
        raw.select(
            F.col("reference_designator").alias("refdes"),
            F.col("method"),
            F.col("stream_name").alias("stream"),
            F.col("parameter_name").alias("parameter"),
        )
        .dropna(how="any")
        .distinct()
    )


def stream_catalog(raw: DataFrame) -> DataFrame:
    """Every stream of every instrument with its (nullable) stream type."""
    return raw.select(
        F.col("reference_designator").alias("refdes"),
        F.col("method"),
        F.col("stream_name").alias("stream"),
        F.col("stream_type"),
    ).distinct()


def watch_list(raw: DataFrame, method: str = "streamed") -> DataFrame:
    """The platform team's fixed expected set; every listed stream is delivered by ``method``."""
    return raw.select("refdes", F.lit(method).alias("method"), "stream").distinct()


def global_ranges(qc_settings: DataFrame) -> DataFrame:
    """Tightest valid (min, max) per instrument and measured parameter.

    Only the global range test's ``dat_min``/``dat_max`` settings count. Unreadable,
    blank or NaN text is null; the largest minimum and smallest maximum win, so
    repeated or conflicting rows give one range per key.
    """
    pk = F.col("qcParameterPK")
    settings = qc_settings.where(
        (pk["qcId"] == GLOBAL_RANGE_TEST) & pk["parameter"].isin(RANGE_MIN_SETTING, RANGE_MAX_SETTING)
    ).select(
        compose_refdes(pk["refDes"]["subsite"], pk["refDes"]["node"], pk["refDes"]["sensor"]).alias("refdes"),
        pk["streamParameter"].alias("parameter"),
        pk["parameter"].alias("setting"),
        parse_number_text("value").alias("v"),
    )
    return settings.groupBy("refdes", "parameter").agg(
        F.max(F.when(F.col("setting") == RANGE_MIN_SETTING, F.col("v"))).alias("min_value"),
        F.min(F.when(F.col("setting") == RANGE_MAX_SETTING, F.col("v"))).alias("max_value"),
    )


def spike_and_stuck_settings(qc_settings: DataFrame) -> DataFrame:
    """``acc`` of the spike test and ``num`` of the stuck-value test per instrument and parameter.

    Only values above 0 count, the smallest of several; a test without any has a null.
    """
    pk = F.col("qcParameterPK")
    value = parse_number_text("value")

    def smallest(test: str, setting: str) -> Column:
        wanted = (pk["qcId"] == test) & (pk["parameter"] == setting) & (value > 0)
        return F.min(F.when(wanted, value)).alias(setting)

    return (
        qc_settings.where(pk["qcId"].isin(SPIKE_TEST, STUCK_TEST))
        .groupBy(
            compose_refdes(pk["refDes"]["subsite"], pk["refDes"]["node"], pk["refDes"]["sensor"]).alias("refdes"),
            pk["streamParameter"].alias("parameter"),
        )
        .agg(smallest(SPIKE_TEST, SPIKE_SETTING), smallest(STUCK_TEST, STUCK_SETTING))
    )


def _deployment_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("referenceDesignator").alias("refdes"),
        F.col("deploymentNumber").alias("deployment"),
        F.col("eventStartTime").alias("start_ms"),
        F.col("eventStopTime").alias("stop_ms"),
    )


def _deployment_problem() -> F.Column:
    return (
        F.when(F.col("start_ms").isNull(), F.lit("null_start"))
        .when(F.col("stop_ms").isNotNull() & (F.col("stop_ms") < F.col("start_ms")), F.lit("stop_before_start"))
        .otherwise(F.lit(None).cast("string"))
    )


def deployments(raw: DataFrame) -> DataFrame:
    """Valid deployment intervals as UTC timestamps; a null ``end_ts`` means still deployed."""
    rows = _deployment_rows(raw).where(_deployment_problem().isNull())
    return rows.select(
        "refdes",
        "deployment",
        F.timestamp_millis("start_ms").alias("start_ts"),
        F.timestamp_millis("stop_ms").alias("end_ts"),
    ).distinct()


def deployment_rejects(raw: DataFrame) -> DataFrame:
    """Deployment rows that cannot be used, with the reason."""
    rows = _deployment_rows(raw).withColumn("reason", _deployment_problem())
    return rows.where(F.col("reason").isNotNull()).distinct()


def annotations(raw: DataFrame, as_of, config: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Operator notes that began between the service's earliest date and ``as_of``, inclusive."""
    since_ms = epoch_micros(config.annotations_since) // 1000
    as_of_ms = epoch_micros(as_of) // 1000
    return raw.where(F.col("beginDT").between(since_ms, as_of_ms)).select(
        "id",
        "subsite",
        "node",
        "sensor",
        F.col("qcFlag").alias("qc_flag"),
        F.timestamp_millis("beginDT").alias("begin_ts"),
        F.timestamp_millis("endDT").alias("end_ts"),
    )
