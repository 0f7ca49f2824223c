"""Run settings of the fleet monitor.

Behaviour is changed by passing a different ``MonitorConfig`` rather than by editing
code. Every constant that decides a result lives here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Seconds from the NTP epoch (1900-01-01) to the Unix epoch (1970-01-01).
NTP_EPOCH_OFFSET_SECONDS = 2_208_988_800

# Clock fields of a record, in priority order: a record's readings are dated by the
# last one listed that it carries.
CLOCK_FIELDS = ("time", "met_timeflx")

# Cabled subsites that report under another array than their own prefix.
GROUP_OVERRIDES = {"CE02SHBP": "RS", "CE04OSBP": "RS", "CE04OSPS": "RS"}

# Delivery method families, matched as substrings in this order; no match is "other".
METHOD_FAMILIES = ("recovered", "telemetered", "streamed")

# Who receives each reporting group's alert: RS, CE and CP have their own audience,
# the four global arrays share one.
AUDIENCES = {"RS": "RS", "CE": "CE", "CP": "CP", "GA": "GA", "GI": "GA", "GP": "GA", "GS": "GA"}

# Report sections of the science digest, in report order.
SCIENCE_SECTIONS = (
    "stream_new",
    "stale_annotation",
    "parameter_new",
    "stream_resumed",
    "parameter_resumed",
    "missing_unannotated",
    "missing_annotated",
    "parameter_failing",
)

# Sections whose presence turns a group's alert into a "new alert".
NEW_ALERT_SECTIONS = (
    "stream_new",
    "parameter_new",
    "stream_resumed",
    "parameter_resumed",
    "stale_annotation",
)

GLOBAL_RANGE_TEST = "dataqc_globalrangetest_minmax"
RANGE_MIN_SETTING = "dat_min"
RANGE_MAX_SETTING = "dat_max"
SPIKE_TEST = "dataqc_spiketest"
SPIKE_SETTING = "acc"
STUCK_TEST = "dataqc_stuckvaluetest"
STUCK_SETTING = "num"
NOT_OPERATIONAL = "not_operational"

DEFAULT_AS_OF = datetime(2025, 5, 1, 8, 0, 0, tzinfo=timezone.utc)
# Notes that began before this instant are never requested.
ANNOTATIONS_SINCE = datetime(2012, 1, 1, 1, 0, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class MonitorConfig:
    """All tunable settings; the defaults reproduce the fleet's operating rules."""

    clock_fields: tuple = CLOCK_FIELDS
    group_overrides: dict = field(default_factory=lambda: dict(GROUP_OVERRIDES))
    method_families: tuple = METHOD_FAMILIES
    audiences: dict = field(default_factory=lambda: dict(AUDIENCES))
    threshold_percent: float = 50.0
    guard_seconds: int = 5
    history_sample_cap: int = 50
    science_sample_cap: int = 1000
    presence_sample_cap: int = 100
    annotations_since: datetime = ANNOTATIONS_SINCE


DEFAULT_CONFIG = MonitorConfig()
