"""The clean inputs of one fleet, built once per job from the landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import DEFAULT_CONFIG, MonitorConfig
from fleetwatch.functions.columns import ts_lit
from fleetwatch.sources import metadata
from fleetwatch.sources.records import accepted_records, one_per_record, raw_event_window
from fleetwatch.sources.tables import FleetTables


class Fleet:
    """Lazily built clean tables of one fleet; every property is a DataFrame plan."""

    def __init__(self, tables: FleetTables, config: MonitorConfig = DEFAULT_CONFIG):
        self.tables = tables
        self.config = config

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str, config: MonitorConfig = DEFAULT_CONFIG, fmt: str = "parquet"):
        return cls(FleetTables(spark, base_dir, fmt), config)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # The clean metadata tables grow with the number of instruments, not with records,
    # and every plan uses them several times; they are kept after their first use.

    @cached_property
    def science(self) -> DataFrame:
        return metadata.science_catalog(self.tables.science_catalog).persist()

    @cached_property
    def streams(self) -> DataFrame:
        return metadata.stream_catalog(self.tables.stream_catalog).persist()

    @cached_property
    def ranges(self) -> DataFrame:
        return metadata.global_ranges(self.tables.qc_settings).persist()

    @cached_property
    def deployments(self) -> DataFrame:
        return metadata.deployments(self.tables.deployments).persist()

    def watch_list(self, method: str = "streamed") -> DataFrame:
        return metadata.watch_list(self.tables.watch_list, method)

    def annotations(self, as_of) -> DataFrame:
        return metadata.annotations(self.tables.annotations, as_of, self.config)

    def records(self, landed_by=None, event_from=None, event_to=None, dedupe: bool = True) -> DataFrame:
        """Accepted records, optionally only those landed by ``landed_by`` and with event
        time in ``[event_from, event_to)``; the bounds are also pushed to the scan."""
        raw = self.tables.sensor_records
        if landed_by is not None:
            raw = raw.where(F.col("ingest_ts") <= ts_lit(landed_by))
        if event_from is not None and event_to is not None:
            raw = raw.where(raw_event_window(event_from, event_to, self.config.clock_fields))
        recs = accepted_records(raw, self.config.clock_fields, dedupe=False)
        if event_from is not None:
            recs = recs.where(F.col("event_ts") >= ts_lit(event_from))
        if event_to is not None:
            recs = recs.where(F.col("event_ts") < ts_lit(event_to))
        return one_per_record(recs) if dedupe else recs
