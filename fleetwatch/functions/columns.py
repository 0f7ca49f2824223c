"""Column expressions: ids, clocks, groups, method families and reading values.

Everything here builds a ``Column`` from built-in functions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import AUDIENCES, GROUP_OVERRIDES, METHOD_FAMILIES, NTP_EPOCH_OFFSET_SECONDS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MILLIS_PER_DAY = 86_400_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- instants

def to_utc(value) -> datetime:
    """Parse an instant given as ``datetime`` or ISO text into an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        text = str(value).strip().replace("Z", "+00:00")
        dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_micros(value) -> int:
    dt = to_utc(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def to_date_value(value) -> date:
    """A calendar date from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and len(value.strip()) == 10:
        return date.fromisoformat(value.strip())
    return to_utc(value).date()


def date_lit(value) -> Column:
    return F.lit(to_date_value(value))


def shift(value, hours: float = 0, days: float = 0) -> datetime:
    return to_utc(value) + timedelta(hours=hours, days=days)


def ntp_to_timestamp(c) -> Column:
    """NTP seconds (since 1900) to a UTC timestamp, truncated to microseconds."""
    seconds = col(c) - F.lit(float(NTP_EPOCH_OFFSET_SECONDS))
    return F.timestamp_micros(F.floor(seconds * F.lit(float(MICROS_PER_SECOND))).cast("bigint"))


def timestamp_to_ntp(value) -> float:
    return epoch_micros(value) / MICROS_PER_SECOND + NTP_EPOCH_OFFSET_SECONDS


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_of_day(c) -> Column:
    return F.pmod(F.unix_micros(col(c)), F.lit(MICROS_PER_DAY))


def day_start(date_col) -> Column:
    """UTC midnight at the start of a date."""
    return F.timestamp_micros(F.unix_date(col(date_col)).cast("bigint") * F.lit(MICROS_PER_DAY))


# ---------------------------------------------------------------- ids

def compose_refdes(subsite, node, sensor) -> Column:
    """``subsite-node-sensor``; null when any part is null (``concat`` keeps nulls)."""
    return F.concat(col(subsite), F.lit("-"), col(node), F.lit("-"), col(sensor))


def refdes_subsite(refdes="refdes") -> Column:
    return F.substring(col(refdes), 1, 8)


def refdes_node(refdes="refdes") -> Column:
    return F.substring(col(refdes), 10, 5)


def refdes_sensor(refdes="refdes") -> Column:
    return F.substring(col(refdes), 16, 1 << 20)


def refdes_array(refdes="refdes") -> Column:
    return F.substring(col(refdes), 1, 2)


def report_group(refdes="refdes", overrides: dict | None = None) -> Column:
    """Array prefix of the refdes, unless its subsite is reassigned to another group."""
    overrides = GROUP_OVERRIDES if overrides is None else overrides
    expr = refdes_array(refdes)
    for subsite, group in sorted(overrides.items(), reverse=True):
        expr = F.when(col(refdes).startswith(subsite), F.lit(group)).otherwise(expr)
    return expr


def audience(group="report_group", audiences: dict | None = None) -> Column:
    """Recipient list of a reporting group; unknown groups keep their own name."""
    audiences = AUDIENCES if audiences is None else audiences
    expr = col(group)
    for grp, aud in sorted(audiences.items(), reverse=True):
        expr = F.when(col(group) == F.lit(grp), F.lit(aud)).otherwise(expr)
    return expr


def method_type(method="method", families: tuple = METHOD_FAMILIES) -> Column:
    """First family name found in the method, else ``other``; null stays null."""
    expr = F.lit("other")
    for family in reversed(families):
        expr = F.when(col(method).contains(family), F.lit(family)).otherwise(expr)
    return F.when(col(method).isNull(), F.lit(None).cast("string")).otherwise(expr)


# ---------------------------------------------------------------- readings

_PLAIN_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def first_valid(arr) -> Column:
    """First element that is neither null nor NaN; null when none."""
    return F.get(F.filter(col(arr), lambda x: x.isNotNull() & ~F.isnan(x)), 0)


def reading_elements(raw) -> Column:
    """The numbers of a payload field that is a JSON array; null if it is anything else."""
    return F.try_variant_get(col(raw), "$", "array<double>")


def reading_size(raw) -> Column:
    """The number of elements of a payload field that is a JSON array; null if it is anything else."""
    return F.array_size(F.try_variant_get(col(raw), "$", "array<variant>"))


def first_element(raw) -> Column:
    """The first number of a payload field that is a JSON array; null if it has none there."""
    return F.try_variant_get(col(raw), "$[0]", "double")


def reading_number(raw) -> Column:
    """The number that a payload field is, a bare NaN included; null if it is anything else.

    Text and truth values would convert, so the field's own type decides.
    """
    raw = col(raw)
    return F.when(~F.schema_of_variant(raw).isin("STRING", "BOOLEAN"), F.try_variant_get(raw, "$", "double"))


def is_number(c) -> Column:
    """Non-null and not NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def parse_number_text(c) -> Column:
    """Setting text to double: a plain decimal number, white space around it aside.

    Anything else gives null: blank text, ``NaN``, and forms that only a programming
    language reads as numbers, such as ``5d`` or ``0x1p3``.
    """
    return F.regexp_extract(col(c), _PLAIN_NUMBER, 1).try_cast("double")


# ---------------------------------------------------------------- joins

def join_on(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null keys match each other (``<=>``); one copy of each key."""
    cols = list(cols)
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])
