"""Distributed reads of the landed fleet tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet`` (CSV and JSON
landings of the same shape are read with a declared schema). Reads are lazy, so
filters and column selections of later operators reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.session import prepare

FLEET_TABLES = (
    "sensor_records",
    "science_catalog",
    "stream_catalog",
    "qc_settings",
    "deployments",
    "annotations",
    "watch_list",
)

# Declared schemas of the landed tables, used for CSV and JSON landings.
SCHEMAS = {
    "sensor_records": "record_id bigint, pk struct<subsite: string, node: string, sensor: string, method: string, "
    "stream: string>, time double, met_timeflx double, ingest_ts timestamp, payload string",
    "science_catalog": "reference_designator string, method string, stream_name string, parameter_name string",
    "stream_catalog": "reference_designator string, method string, stream_name string, stream_type string",
    "qc_settings": "qcParameterPK struct<qcId: string, parameter: string, streamParameter: string, "
    "refDes: struct<subsite: string, node: string, sensor: string>>, value string",
    "deployments": "referenceDesignator string, deploymentNumber int, eventStartTime bigint, eventStopTime bigint",
    "annotations": "id bigint, subsite string, node string, sensor string, qcFlag string, beginDT bigint, "
    "endDT bigint, annotation string, source string",
    "watch_list": "refdes string, stream string",
}


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table. ``fmt`` is ``parquet``, ``csv`` (with header) or ``json``."""
    path = f"{base_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.schema(SCHEMAS[name]).option("header", True).csv(path)
    if fmt == "json":
        return spark.read.schema(SCHEMAS[name]).option("multiLine", True).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass
class FleetTables:
    """The raw landed tables of one fleet, read lazily from ``base_dir``."""

    spark: SparkSession
    base_dir: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        prepare(self.spark)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    @property
    def sensor_records(self) -> DataFrame:
        return self.raw("sensor_records")

    @property
    def science_catalog(self) -> DataFrame:
        return self.raw("science_catalog")

    @property
    def stream_catalog(self) -> DataFrame:
        return self.raw("stream_catalog")

    @property
    def qc_settings(self) -> DataFrame:
        return self.raw("qc_settings")

    @property
    def deployments(self) -> DataFrame:
        return self.raw("deployments")

    @property
    def annotations(self) -> DataFrame:
        return self.raw("annotations")

    @property
    def watch_list(self) -> DataFrame:
        return self.raw("watch_list")


def fleet_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> FleetTables:
    return FleetTables(spark, base_dir, fmt)
