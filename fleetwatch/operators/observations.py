"""From accepted records to long observation rows and range checks.

Each accepted record is exploded once into one marker per clock it carries plus one
row per payload field; fields are kept only when the instrument has a global range
for them. The range table is small and joined on (refdes, parameter); adaptive
execution broadcasts it when its measured size allows and falls back to a shuffled
join (with skew splitting) when it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import CLOCK_FIELDS
from fleetwatch.functions.columns import (
    first_element,
    first_valid,
    is_number,
    reading_elements,
    reading_number,
    reading_size,
    utc_date,
)
from fleetwatch.sources.records import clock_column

RECORD_KEY = ["record_id", "refdes", "method", "stream"]
#: Values keep their JSON type, so that a quoted number isn't taken for a reading.
PAYLOAD_SCHEMA = "map<string,variant>"


def _items(clocks) -> F.Column:
    markers = F.array(
        *[
            F.struct(
                F.lit(c).alias("parameter"),
                F.col(clock_column(c)).alias("obs_ts"),
                F.lit(None).cast("double").alias("value"),
                F.lit(None).cast("int").alias("n_elements"),
                F.lit(True).alias("is_clock"),
            )
            for c in clocks
        ]
    )
    markers = F.filter(markers, lambda m: m["obs_ts"].isNotNull())
    # Reading the values here, once per field, keeps arrays and text out of the rows. Most arrays
    # begin with a number; only the others are converted whole, which takes most of the time.
    fields = F.transform(
        F.map_entries(F.from_json("payload", PAYLOAD_SCHEMA)),
        lambda e: F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            first_element(e["value"]).alias("first"),
            reading_size(e["value"]).alias("n_elements"),
        ),
    )
    readings = F.transform(
        fields,
        lambda f: F.struct(
            f["key"].alias("parameter"),
            F.col("event_ts").alias("obs_ts"),
            F.when(f["n_elements"].isNull(), reading_number(f["value"]))
            .when(is_number(f["first"]), f["first"])
            .otherwise(first_valid(reading_elements(f["value"])))
            .alias("value"),
            f["n_elements"].alias("n_elements"),
            F.lit(False).alias("is_clock"),
        ),
    )
    return F.concat(markers, F.coalesce(readings, F.slice(markers, 1, 0)))


def exploded_observations(records: DataFrame, ranges: DataFrame, carry=(), clocks=CLOCK_FIELDS) -> DataFrame:
    """Observation rows with their range bounds; ``n_elements`` is null unless a reading is an array.

    ``carry`` names extra record columns (such as a slice key) to keep on every row.
    """
    carry = list(carry)
    items = records.select(*RECORD_KEY, *carry, F.inline_outer(_items(clocks)))
    bounds = ranges.select(
        "refdes", "parameter", F.lit(False).alias("is_clock"), F.lit(True).alias("ranged"), "min_value", "max_value"
    )
    joined = items.join(bounds, ["refdes", "parameter", "is_clock"], "left")
    return joined.where(F.col("is_clock") | F.col("ranged").isNotNull()).select(
        *RECORD_KEY,
        *carry,
        "parameter",
        "obs_ts",
        utc_date("obs_ts").alias("obs_date"),
        "value",
        "n_elements",
        "is_clock",
        "min_value",
        "max_value",
    )


def observations(records: DataFrame, ranges: DataFrame, clocks=CLOCK_FIELDS) -> DataFrame:
    """One row per ranged payload reading plus one marker per clock, with date and value."""
    return exploded_observations(records, ranges, clocks=clocks).select(
        *RECORD_KEY, "parameter", "obs_ts", "obs_date", "value", "is_clock"
    )


def vector_readings(records: DataFrame, ranges: DataFrame, clocks=CLOCK_FIELDS) -> DataFrame:
    """Array-valued readings with their length and first valid element."""
    obs = exploded_observations(records, ranges, clocks=clocks)
    return obs.where("n_elements is not null").select(
        *RECORD_KEY,
        "parameter",
        "n_elements",
        "value",
    )


def passes(open_bounds: bool = False) -> F.Column:
    """The range test: strict on both sides; a null or NaN value or bound fails.

    With ``open_bounds`` an absent bound is unbounded on that side.
    """
    v, lo, hi = F.col("value"), F.col("min_value"), F.col("max_value")
    if open_bounds:
        test = is_number("value") & (lo.isNull() | (lo < v)) & (hi.isNull() | (v < hi))
    else:
        test = is_number("value") & is_number("min_value") & is_number("max_value") & (lo < v) & (v < hi)
    return F.col("is_clock") | F.coalesce(test, F.lit(False))


def checked_observations(records: DataFrame, ranges: DataFrame, carry=(), open_bounds: bool = False, clocks=CLOCK_FIELDS) -> DataFrame:
    """Observation rows with bounds and the outcome of the range test (markers pass)."""
    obs = exploded_observations(records, ranges, carry=carry, clocks=clocks)
    return obs.withColumn("passed", passes(open_bounds)).drop("n_elements")


def range_check(records: DataFrame, ranges: DataFrame, open_bounds: bool = False, clocks=CLOCK_FIELDS) -> DataFrame:
    """Every observation with its range and whether it passed."""
    return checked_observations(records, ranges, open_bounds=open_bounds, clocks=clocks).select(
        *RECORD_KEY, "parameter", "obs_date", "value", "min_value", "max_value", "passed"
    )
