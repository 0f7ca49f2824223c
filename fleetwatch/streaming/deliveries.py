"""Deliveries per instrument and day, counted from the record stream.

Records may land days after their clock, and a watermark that waits for them would hold back
every result. So the stream doesn't close days: each micro-batch stores its own counts as one
partition, and a reader adds them up. A batch that is replayed after a restart replaces its
partition, so no record is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import CLOCK_FIELDS
from fleetwatch.functions.columns import ts_lit, utc_date
from fleetwatch.operators.catalog import engineering_streams, live_streams
from fleetwatch.operators.deployment import deployment_days
from fleetwatch.sinks.tables import write_partitions
from fleetwatch.sources.records import accepted_records
from fleetwatch.streaming.records_stream import deduplicated, landed_stream

STREAM_KEY = ["refdes", "method", "stream"]
COUNTS_SCHEMA = "refdes string, date date, n_science bigint, n_engineering bigint, last_engineering_ts timestamp, batch bigint"
#: Characters of a refdes that name its subsite and node, which share their power.
NODE_CHARS = 14


def stream_roles(science: DataFrame, streams: DataFrame) -> DataFrame:
    """Live stream keys with what they deliver; a key in both catalogs is both."""
    yes, no = F.lit(True), F.lit(False)
    roles = live_streams(science).select(*STREAM_KEY, yes.alias("science"), no.alias("engineering")).unionByName(
        engineering_streams(streams).select(*STREAM_KEY, no.alias("science"), yes.alias("engineering"))
    )
    return roles.groupBy(*STREAM_KEY).agg(F.bool_or("science").alias("science"), F.bool_or("engineering").alias("engineering"))


def start_delivery_counts(
    spark: SparkSession,
    landing_path: str,
    roles: DataFrame,
    table_path: str,
    checkpoint_path: str,
    delay: str = "7 days",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    clocks=CLOCK_FIELDS,
):
    """Start the stream from landed record files to the table of counts; payloads are never read."""
    raw = deduplicated(landed_stream(spark, landing_path, max_files_per_trigger).drop("payload"), delay)
    records = accepted_records(raw.withColumn("payload", F.lit(None).cast("string")), clocks, dedupe=False)

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = (
            batch.join(roles, STREAM_KEY)
            .groupBy("refdes", utc_date("event_ts").alias("date"))
            .agg(
                F.count_if("science").alias("n_science"),
                F.count_if("engineering").alias("n_engineering"),
                F.max(F.when(F.col("engineering"), F.col("event_ts"))).alias("last_engineering_ts"),
            )
        )
        write_partitions(counts.withColumn("batch", F.lit(batch_id).cast("long")), table_path, ["batch"])

    writer = records.select(*STREAM_KEY, "event_ts").writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_delivery_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(table_path)


def powered_but_mute(counts: DataFrame, science: DataFrame, deployments: DataFrame, as_of) -> DataFrame:
    """Instruments and days without science data although their node sent engineering data.

    Only days before that of ``as_of`` count, as its own isn't over. Such an instrument has
    power and a way to shore, so it is the instrument itself that needs attention.
    """
    node = F.substring("refdes", 1, NODE_CHARS)
    days = deployment_days(deployments, as_of).where(F.col("date") < utc_date(ts_lit(as_of)))
    candidates = days.join(live_streams(science).select("refdes").distinct(), "refdes", "left_semi")
    heard = counts.where("n_science > 0").select("refdes", "date").distinct()
    powered = counts.where("n_engineering > 0").groupBy(node.alias("node"), "date").agg(
        F.sum("n_engineering").alias("n_engineering"), F.max("last_engineering_ts").alias("last_engineering_ts")
    )
    mute = candidates.join(heard, ["refdes", "date"], "left_anti").withColumn("node", node)
    return mute.join(powered, ["node", "date"]).select("refdes", "date", "n_engineering", "last_engineering_ts")
