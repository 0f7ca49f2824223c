"""Reference SQL (DuckDB dialect) that states what the named queries return.

The fleet tables are registered as views under their own names. These statements are
written independently of the Spark plans, straight from the definitions, and serve as
test oracles: a query must return the same rows as its statement here.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-05-01 08:00:00'"
PREVIOUS = "TIMESTAMP '2025-04-30 08:00:00'"


def _ntp(c: str) -> str:
    return f"make_timestamp(CAST(floor(({c} - 2208988800) * 1000000) AS BIGINT))"


RECORDS = f"""
acc AS (
  SELECT DISTINCT ON (record_id) record_id,
         pk.subsite || '-' || pk.node || '-' || pk.sensor AS refdes,
         pk.method AS method, pk.stream AS stream,
         {_ntp('time')} AS time_ts, {_ntp('met_timeflx')} AS met_timeflx_ts,
         coalesce({_ntp('met_timeflx')}, {_ntp('time')}) AS event_ts,
         CAST(ingest_ts AS TIMESTAMP) AS ingest_ts, payload
  FROM sensor_records WHERE time IS NOT NULL OR met_timeflx IS NOT NULL
  ORDER BY record_id
)"""

RANGES = """
rng AS (
  SELECT refdes, parameter,
         max(CASE WHEN setting = 'dat_min' THEN v END) AS min_value,
         min(CASE WHEN setting = 'dat_max' THEN v END) AS max_value
  FROM (
    SELECT qcParameterPK.refDes.subsite || '-' || qcParameterPK.refDes.node || '-' || qcParameterPK.refDes.sensor AS refdes,
           qcParameterPK.streamParameter AS parameter, qcParameterPK.parameter AS setting,
           CASE WHEN isnan(try_cast(trim(value) AS DOUBLE)) THEN NULL ELSE try_cast(trim(value) AS DOUBLE) END AS v
    FROM qc_settings
    WHERE qcParameterPK.qcId = 'dataqc_globalrangetest_minmax' AND qcParameterPK.parameter IN ('dat_min', 'dat_max')
  ) s GROUP BY refdes, parameter
)"""

CATALOGS = f"""
sci AS (
  SELECT DISTINCT reference_designator AS refdes, method, stream_name AS stream, parameter_name AS parameter
  FROM science_catalog
  WHERE reference_designator IS NOT NULL AND method IS NOT NULL AND stream_name IS NOT NULL AND parameter_name IS NOT NULL
),
dep AS (
  SELECT DISTINCT referenceDesignator AS refdes, deploymentNumber AS deployment,
         make_timestamp(eventStartTime * 1000) AS start_ts, make_timestamp(eventStopTime * 1000) AS end_ts
  FROM deployments
  WHERE eventStartTime IS NOT NULL AND (eventStopTime IS NULL OR eventStopTime >= eventStartTime)
),
days AS (
  SELECT DISTINCT refdes, CAST(start_date + CAST(i AS INTEGER) AS DATE) AS date
  FROM (
    SELECT refdes, CAST(start_ts AS DATE) AS start_date,
           unnest(range(0, CAST(floor((epoch_us(coalesce(end_ts, {AS_OF})) - epoch_us(start_ts)) / 86400000000.0) AS BIGINT))) AS i
    FROM dep
  ) x
),
active AS (SELECT DISTINCT refdes FROM dep WHERE end_ts IS NULL),
grp AS (
  SELECT DISTINCT refdes,
         CASE WHEN refdes LIKE 'CE02SHBP%' OR refdes LIKE 'CE04OSBP%' OR refdes LIKE 'CE04OSPS%' THEN 'RS'
              ELSE substr(refdes, 1, 2) END AS report_group
  FROM (SELECT refdes FROM sci UNION SELECT reference_designator FROM stream_catalog
        UNION SELECT refdes FROM rng) g
),
exp_now AS (
  SELECT s.refdes, s.method, s.stream, s.parameter,
         CASE WHEN s.refdes LIKE 'CE02SHBP%' OR s.refdes LIKE 'CE04OSBP%' OR s.refdes LIKE 'CE04OSPS%' THEN 'RS'
              ELSE substr(s.refdes, 1, 2) END AS report_group
  FROM sci s WHERE s.method NOT LIKE '%recovered%' AND s.refdes IN (SELECT refdes FROM active)
)"""


def _observations(src: str, carry: str = "") -> str:
    """Checked observation rows of the records in CTE ``src``; ``carry`` is a column list prefix."""
    c = f"{carry}, " if carry else ""
    return f"""
fields AS (
  SELECT {c}a.record_id, a.refdes, a.method, a.stream, a.event_ts, k AS parameter,
         json_extract(a.payload, '$."' || k || '"') AS j
  FROM {src} a, unnest(json_keys(a.payload)) AS t(k)
),
readings AS (
  SELECT {c}f.record_id, f.refdes, f.method, f.stream, f.parameter, f.event_ts AS obs_ts,
         CASE json_type(j)
              WHEN 'ARRAY' THEN list_filter(from_json(j, '["DOUBLE"]'), lambda x: x IS NOT NULL AND NOT isnan(x))[1]
              WHEN 'DOUBLE' THEN CAST(j AS DOUBLE) WHEN 'BIGINT' THEN CAST(j AS DOUBLE)
              WHEN 'UBIGINT' THEN CAST(j AS DOUBLE) ELSE NULL END AS value,
         FALSE AS is_clock, r.min_value, r.max_value
  FROM fields f JOIN rng r ON f.refdes = r.refdes AND f.parameter = r.parameter
),
markers AS (
  SELECT {c}record_id, refdes, method, stream, 'time' AS parameter, time_ts AS obs_ts, CAST(NULL AS DOUBLE) AS value,
         TRUE AS is_clock, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
  FROM {src} a WHERE time_ts IS NOT NULL
  UNION ALL
  SELECT {c}record_id, refdes, method, stream, 'met_timeflx', met_timeflx_ts, NULL, TRUE, NULL, NULL
  FROM {src} a WHERE met_timeflx_ts IS NOT NULL
),
chk AS (
  SELECT *, CAST(obs_ts AS DATE) AS obs_date,
         is_clock OR coalesce(value IS NOT NULL AND NOT isnan(value) AND min_value IS NOT NULL AND max_value IS NOT NULL
                              AND min_value < value AND value < max_value, FALSE) AS passed
  FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM markers) o
)"""


def _scores(slice_cols: str, modal: bool = True) -> str:
    """Pass rates from ``chk`` per slice (``slice_cols``) and parameter."""
    if modal:
        keep = f"""
per_day AS (SELECT {slice_cols}, obs_date, count(*) AS n FROM chk GROUP BY ALL),
modal AS (
  SELECT {slice_cols}, obs_date AS modal_date, n AS n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY {slice_cols} ORDER BY n DESC, obs_date ASC) AS rk FROM per_day) x
  WHERE rk = 1
),
kept AS (SELECT c.*, m.modal_date FROM chk c JOIN modal m USING ({slice_cols}) WHERE c.obs_date = m.modal_date),"""
    else:
        keep = """
kept AS (SELECT * FROM chk),"""
    date_col = "modal_date AS date, " if modal else ""
    group_date = ", modal_date" if modal else ""
    return keep + f"""
pts AS (
  SELECT {slice_cols},
         coalesce(nullif(count(*) FILTER (WHERE is_clock AND parameter = 'met_timeflx'), 0),
                  nullif(count(*) FILTER (WHERE is_clock AND parameter = 'time'), 0), 0) AS n_points,
         CASE WHEN count(*) FILTER (WHERE is_clock AND parameter = 'met_timeflx') > 0 THEN 'met_timeflx'
              WHEN count(*) FILTER (WHERE is_clock AND parameter = 'time') > 0 THEN 'time' END AS clock
  FROM kept GROUP BY ALL
),
rates AS (
  SELECT {slice_cols}, parameter, {date_col}count(*) FILTER (WHERE passed) AS n_pass, p.n_points,
         CASE WHEN p.n_points > 0 THEN 100.0 * count(*) FILTER (WHERE passed) / p.n_points END AS percent
  FROM kept k JOIN pts p USING ({slice_cols})
  GROUP BY {slice_cols}, parameter{group_date}, p.n_points
)"""


HISTORY_SLICE = "refdes, method, stream, slice_date"


def _history(guard: int = 5) -> str:
    upper = f"<= CAST(a.event_ts AS DATE) + INTERVAL {86400 - guard} SECOND" if guard else "< CAST(a.event_ts AS DATE) + INTERVAL 1 DAY"
    return "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + f""",
sd AS (SELECT DISTINCT s.refdes, s.method, s.stream, d.date FROM sci s JOIN days d USING (refdes)),
sl AS (
  SELECT a.*, CAST(a.event_ts AS DATE) AS slice_date FROM acc a
  JOIN sd ON a.refdes = sd.refdes AND a.method = sd.method AND a.stream = sd.stream AND CAST(a.event_ts AS DATE) = sd.date
  WHERE a.event_ts >= CAST(a.event_ts AS DATE) + INTERVAL {guard} SECOND AND a.event_ts {upper}
),""" + _observations("sl", "a.slice_date").replace("{c}", "") + "," + _scores(HISTORY_SLICE)


def _fix_carry(sql: str) -> str:
    # The observation fragment prefixes carried columns with the source alias; markers and
    # readings read them by their plain name.
    return sql.replace("SELECT a.slice_date, record_id", "SELECT slice_date, record_id").replace(
        "SELECT a.slice_date, f.record_id", "SELECT f.slice_date, f.record_id"
    )


HISTORY = _fix_carry(_history(5))
HISTORY_NO_GUARD = _fix_carry(_history(0))

HISTORY_FLAGS = """,
expected AS (SELECT s.refdes, s.method, s.stream, s.parameter, d.date FROM sci s JOIN days d USING (refdes)),
passing AS (SELECT DISTINCT refdes, method, stream, parameter, date FROM rates
            WHERE n_points > 0 AND 100.0 * n_pass > 50 * n_points),
pflags AS (
  SELECT refdes, method, stream, parameter, date, max(v) AS value FROM (
    SELECT *, 0 AS v FROM expected UNION ALL SELECT *, 1 FROM passing) u GROUP BY ALL
),
sflags AS (SELECT refdes, method, stream, date, max(value) AS value FROM pflags GROUP BY ALL),
mflags AS (
  SELECT refdes, CASE WHEN method LIKE '%recovered%' THEN 'recovered' WHEN method LIKE '%telemetered%' THEN 'telemetered'
                      WHEN method LIKE '%streamed%' THEN 'streamed' ELSE 'other' END AS method_type,
         date, max(value) AS value FROM sflags GROUP BY ALL
),
iflags AS (SELECT refdes, date, max(value) AS value FROM mflags GROUP BY ALL)
"""


def _window(as_of: str, suffix: str, modal: bool = True) -> str:
    """Science window scoring for one run; CTE names end with ``suffix``."""
    body = f"""
win AS (
  SELECT a.* FROM acc a
  WHERE a.event_ts >= {as_of} - INTERVAL 24 HOUR AND a.event_ts < {as_of} AND a.ingest_ts <= {as_of}
    AND (a.refdes, a.method, a.stream) IN (SELECT DISTINCT refdes, method, stream FROM exp_now)
),""" + _observations("win") + "," + _scores("refdes, method, stream", modal) + f""",
passing AS (SELECT DISTINCT refdes, method, stream, parameter FROM rates
            WHERE n_points > 0 AND 100.0 * n_pass > 50 * n_points),
pnow AS (
  SELECT refdes, method, stream, parameter, max(v) AS value FROM (
    SELECT refdes, method, stream, parameter, 0 AS v FROM exp_now UNION ALL SELECT *, 1 FROM passing) u GROUP BY ALL
),
snow AS (SELECT refdes, method, stream, max(value) AS value FROM pnow GROUP BY ALL),
missing AS (SELECT refdes, method, stream FROM snow WHERE value = 0),
failing AS (
  SELECT refdes, method, stream, parameter FROM pnow p WHERE value = 0
    AND (refdes, method, stream) NOT IN (SELECT refdes, method, stream FROM missing)
    AND (refdes, parameter) IN (SELECT refdes, parameter FROM rng)
)"""
    names = ["win", "fields", "readings", "markers", "chk", "per_day", "modal", "kept", "pts", "rates", "passing",
             "pnow", "snow", "missing", "failing"]
    import re

    for n in names:
        body = re.sub(rf"\b{n}\b(?!\()", f"{n}{suffix}", body)
    return body


def _fix_window(sql: str) -> str:
    return sql


WINDOW_BASE = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + "," + _window(AS_OF, "")
WINDOW_FULL_BASE = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + "," + _window(AS_OF, "", modal=False)
TWO_RUNS = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + "," + _window(AS_OF, "_t") + "," + _window(PREVIOUS, "_p")

G = """CASE WHEN refdes LIKE 'CE02SHBP%' OR refdes LIKE 'CE04OSBP%' OR refdes LIKE 'CE04OSPS%' THEN 'RS'
            ELSE substr(refdes, 1, 2) END"""

NOTES = f"""
notes AS (
  SELECT subsite, node, sensor FROM annotations
  WHERE beginDT BETWEEN 1325379601000 AND epoch_ms({AS_OF}) AND qcFlag = 'not_operational' AND endDT IS NULL
),
outages AS (
  SELECT DISTINCT e.refdes, e.report_group FROM exp_now e JOIN notes n ON substr(e.refdes, 1, 8) = n.subsite
  WHERE (n.node IS NULL OR n.node = substr(e.refdes, 10, 5)) AND (n.sensor IS NULL OR n.sensor = substr(e.refdes, 16))
)"""

REFERENCE_SQL = {
    "records_ingest": "WITH " + RECORDS + " SELECT * FROM acc",
    "records_quarantine": """
        SELECT DISTINCT ON (record_id) record_id, pk.subsite || '-' || pk.node || '-' || pk.sensor AS refdes,
               pk.method AS method, pk.stream AS stream, CAST(ingest_ts AS TIMESTAMP) AS ingest_ts, payload,
               'no_clock' AS reason
        FROM sensor_records WHERE time IS NULL AND met_timeflx IS NULL ORDER BY record_id""",
    "global_ranges": "WITH " + RANGES + " SELECT * FROM rng",
    "science_catalog_load": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM sci",
    "stream_catalog_load": """SELECT DISTINCT reference_designator AS refdes, method, stream_name AS stream, stream_type
                              FROM stream_catalog""",
    "watch_list_load": "SELECT DISTINCT refdes, 'streamed' AS method, stream FROM watch_list",
    "deployments_load": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM dep",
    "deployment_days": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM days",
    "active_deployments": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM active",
    "annotations_load": f"""
        SELECT id, subsite, node, sensor, qcFlag AS qc_flag, make_timestamp(beginDT * 1000) AS begin_ts,
               make_timestamp(endDT * 1000) AS end_ts
        FROM annotations WHERE beginDT BETWEEN 1325379601000 AND epoch_ms({AS_OF})""",
    "asset_dimension": """
        SELECT DISTINCT reference_designator AS refdes, substr(reference_designator, 1, 2) AS array,
               substr(reference_designator, 1, 8) AS subsite, substr(reference_designator, 10, 5) AS node,
               substr(reference_designator, 16) AS sensor
        FROM science_catalog""",
    "reporting_groups": f"""
        SELECT refdes, {G} AS report_group FROM (
          SELECT reference_designator AS refdes FROM science_catalog
          UNION SELECT reference_designator FROM stream_catalog) r""",
    "method_type_labels": """
        SELECT method, CASE WHEN method LIKE '%recovered%' THEN 'recovered' WHEN method LIKE '%telemetered%' THEN 'telemetered'
                            WHEN method LIKE '%streamed%' THEN 'streamed' ELSE 'other' END AS method_type
        FROM (SELECT method FROM science_catalog UNION SELECT method FROM stream_catalog) m WHERE method IS NOT NULL""",
    "live_streams": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM sci WHERE method NOT LIKE '%recovered%'",
    "engineering_streams": """
        SELECT DISTINCT reference_designator AS refdes, method, stream_name AS stream FROM stream_catalog
        WHERE method IS NOT NULL AND method NOT LIKE '%recovered%' AND stream_type IS NOT NULL
          AND stream_type NOT LIKE '%Science%'""",
    "expected_daily_parameters": "WITH " + RANGES + "," + CATALOGS
    + " SELECT s.refdes, s.method, s.stream, s.parameter, d.date FROM sci s JOIN days d USING (refdes)",
    "expected_now_parameters": "WITH " + RANGES + "," + CATALOGS + " SELECT * FROM exp_now",
    "expected_now_engineering": "WITH " + RANGES + "," + CATALOGS + f"""
        SELECT DISTINCT reference_designator AS refdes, method, stream_name AS stream,
               {G.replace('refdes', 'reference_designator')} AS report_group
        FROM stream_catalog
        WHERE method IS NOT NULL AND method NOT LIKE '%recovered%' AND stream_type IS NOT NULL
          AND stream_type NOT LIKE '%Science%' AND reference_designator IN (SELECT refdes FROM active)""",
    "record_clocks": "WITH " + RECORDS + """
        SELECT record_id, refdes, method, stream, 'time' AS clock, time_ts AS clock_ts, CAST(time_ts AS DATE) AS clock_date,
               event_ts FROM acc WHERE time_ts IS NOT NULL
        UNION ALL
        SELECT record_id, refdes, method, stream, 'met_timeflx', met_timeflx_ts, CAST(met_timeflx_ts AS DATE), event_ts
        FROM acc WHERE met_timeflx_ts IS NOT NULL""",
    "observations": "WITH " + RECORDS + "," + RANGES + "," + _observations("acc")
    + " SELECT record_id, refdes, method, stream, parameter, obs_ts, obs_date, value, is_clock FROM chk",
    "range_check": "WITH " + RECORDS + "," + RANGES + "," + _observations("acc")
    + " SELECT record_id, refdes, method, stream, parameter, obs_date, value, min_value, max_value, passed FROM chk",
    "daily_pass_rates": HISTORY + """
        SELECT refdes, method, stream, parameter, slice_date, date, n_pass, n_points, percent FROM rates""",
    "daily_pass_rates_no_guard": HISTORY_NO_GUARD + """
        SELECT refdes, method, stream, parameter, slice_date, date, n_pass, n_points, percent FROM rates""",
    "modal_day": HISTORY + " SELECT refdes, method, stream, slice_date, modal_date, n_rows FROM modal",
    "sample_counts": HISTORY + " SELECT refdes, method, stream, slice_date, clock, n_points FROM pts",
    "passing_parameter_days": HISTORY + HISTORY_FLAGS + " SELECT * FROM passing",
    "parameter_availability_daily": HISTORY + HISTORY_FLAGS + " SELECT * FROM pflags",
    "stream_availability_daily": HISTORY + HISTORY_FLAGS + " SELECT * FROM sflags",
    "method_availability_daily": HISTORY + HISTORY_FLAGS + " SELECT * FROM mflags",
    "instrument_availability_daily": HISTORY + HISTORY_FLAGS + " SELECT * FROM iflags",
    "lookback_slice": WINDOW_BASE + " SELECT record_id, refdes, method, stream, event_ts FROM win",
    "window_pass_rates": WINDOW_BASE
    + " SELECT refdes, method, stream, parameter, n_pass, n_points, percent FROM rates",
    "window_pass_rates_full_window": WINDOW_FULL_BASE
    + " SELECT refdes, method, stream, parameter, n_pass, n_points, percent FROM rates",
    "parameter_availability_now": WINDOW_BASE + f" SELECT refdes, method, stream, parameter, {G} AS report_group, value FROM pnow",
    "stream_availability_now": WINDOW_BASE + f" SELECT refdes, method, stream, {G} AS report_group, value FROM snow",
    "missing_streams_now": WINDOW_BASE + f" SELECT refdes, method, stream, {G} AS report_group FROM missing",
    "failing_parameters": WINDOW_BASE + f" SELECT refdes, method, stream, parameter, {G} AS report_group FROM failing",
    "instrument_outages": "WITH " + RANGES + "," + CATALOGS + "," + NOTES + " SELECT * FROM outages",
    "missing_stream_triage": WINDOW_BASE + "," + NOTES + f"""
        SELECT refdes, method, stream, {G} AS report_group, refdes IN (SELECT refdes FROM outages) AS annotated
        FROM missing""",
    "stale_annotations": WINDOW_BASE + "," + NOTES + """
        SELECT refdes, report_group FROM outages WHERE refdes NOT IN (SELECT refdes FROM missing)""",
    "new_issues": TWO_RUNS + f"""
        SELECT 'stream' AS level, refdes, method, stream, CAST(NULL AS VARCHAR) AS parameter, {G} AS report_group
        FROM (SELECT * FROM missing_t EXCEPT SELECT * FROM missing_p) s
        UNION ALL
        SELECT 'parameter', refdes, method, stream, parameter, {G}
        FROM (SELECT * FROM failing_t EXCEPT SELECT * FROM failing_p) p""",
    "resumed_issues": TWO_RUNS + f"""
        SELECT 'stream' AS level, refdes, method, stream, CAST(NULL AS VARCHAR) AS parameter, {G} AS report_group
        FROM (SELECT * FROM missing_p EXCEPT SELECT * FROM missing_t) s
        WHERE (refdes, method, stream) IN (SELECT refdes, method, stream FROM exp_now)
        UNION ALL
        SELECT 'parameter', refdes, method, stream, parameter, {G}
        FROM (SELECT * FROM failing_p EXCEPT SELECT * FROM failing_t) p
        WHERE (refdes, method, stream, parameter) IN (SELECT refdes, method, stream, parameter FROM exp_now)""",
}

ENG_EXPECTED = f"""
eng AS (
  SELECT DISTINCT reference_designator AS refdes, method, stream_name AS stream FROM stream_catalog
  WHERE method IS NOT NULL AND method NOT LIKE '%recovered%' AND stream_type IS NOT NULL
    AND stream_type NOT LIKE '%Science%' AND reference_designator IN (SELECT refdes FROM active)
)"""

LIVENESS = "WITH " + ",".join([RECORDS, RANGES, CATALOGS, ENG_EXPECTED]) + f""",
pts AS (
  SELECT DISTINCT a.refdes, a.method, a.stream, a.event_ts AS t, FALSE AS is_end FROM acc a
  JOIN eng e ON a.refdes = e.refdes AND a.method = e.method AND a.stream = e.stream
  WHERE a.event_ts >= TIMESTAMP '2025-02-01 00:00:00' AND a.event_ts < {AS_OF}
  UNION ALL SELECT refdes, method, stream, TIMESTAMP '2025-02-01 00:00:00', FALSE FROM eng
  UNION ALL SELECT refdes, method, stream, {AS_OF}, TRUE FROM eng
),
gaps AS (
  SELECT *, lag(t) OVER (PARTITION BY refdes, method, stream ORDER BY t, is_end) AS prev FROM pts
)
SELECT refdes, method, stream, 'new' AS status, prev + INTERVAL 24 HOUR AS at_ts FROM gaps
WHERE prev IS NOT NULL AND epoch_us(t) - epoch_us(prev) > 86400000000
UNION
SELECT refdes, method, stream, 'resumed', t FROM gaps
WHERE prev IS NOT NULL AND epoch_us(t) - epoch_us(prev) > 86400000000 AND NOT is_end"""

STREAM_DAY_RATES = "WITH " + RECORDS + "," + RANGES + "," + _observations("acc") + """,
cnt AS (SELECT refdes, method, stream, parameter, obs_date AS day, count(*) FILTER (WHERE passed) AS n_pass
        FROM chk GROUP BY ALL),
pts AS (
  SELECT refdes, method, stream, obs_date AS day,
         coalesce(nullif(count(*) FILTER (WHERE is_clock AND parameter = 'met_timeflx'), 0),
                  nullif(count(*) FILTER (WHERE is_clock AND parameter = 'time'), 0), 0) AS n_points
  FROM chk GROUP BY ALL
)
SELECT c.refdes, c.method, c.stream, c.parameter, c.day, c.n_pass, p.n_points,
       CASE WHEN p.n_points > 0 THEN 100.0 * c.n_pass / p.n_points END AS percent
FROM cnt c JOIN pts p ON c.refdes IS NOT DISTINCT FROM p.refdes AND c.method IS NOT DISTINCT FROM p.method
  AND c.stream IS NOT DISTINCT FROM p.stream AND c.day = p.day"""

HISTORY_LEVELS = HISTORY + HISTORY_FLAGS + f"""
SELECT 'parameter' AS level, {G} AS report_group, refdes, CAST(NULL AS VARCHAR) AS method_type, method, stream,
       parameter, date, value FROM pflags
UNION ALL SELECT 'stream', {G}, refdes, NULL, method, stream, NULL, date, value FROM sflags
UNION ALL SELECT 'method', {G}, refdes, method_type, NULL, NULL, NULL, date, value FROM mflags
UNION ALL SELECT 'instrument', {G}, refdes, NULL, NULL, NULL, NULL, date, value FROM iflags"""

METHOD_TYPE = """CASE WHEN method LIKE '%recovered%' THEN 'recovered' WHEN method LIKE '%telemetered%' THEN 'telemetered'
     WHEN method LIKE '%streamed%' THEN 'streamed' ELSE 'other' END"""

# Latest record time per expected key in the 24 hours before the run, landed by then.
ENG_BEATS = "WITH " + ",".join([RECORDS, RANGES, CATALOGS, ENG_EXPECTED]) + f""",
last AS (
  SELECT refdes, method, stream, max(event_ts) AS last_seen FROM acc
  WHERE event_ts >= {PREVIOUS} AND event_ts < {AS_OF} AND ingest_ts <= {AS_OF} GROUP BY ALL
),
beats AS (
  SELECT e.refdes, e.method, e.stream, {G.replace('refdes', 'e.refdes')} AS report_group, l.last_seen,
         l.last_seen IS NOT NULL AS alive
  FROM eng e LEFT JOIN last l ON e.refdes = l.refdes AND e.method = l.method AND e.stream = l.stream
)"""

WATCH_BEATS = "WITH " + RECORDS + f""",
watched AS (SELECT DISTINCT refdes, 'streamed' AS method, stream FROM watch_list),
last AS (
  SELECT refdes, method, stream, max(event_ts) AS last_seen FROM acc
  WHERE event_ts >= {PREVIOUS} AND event_ts < {AS_OF} AND ingest_ts <= {AS_OF} GROUP BY ALL
),
beats AS (
  SELECT w.refdes, w.method, w.stream, 'RS' AS report_group, l.last_seen, l.last_seen IS NOT NULL AS alive
  FROM watched w LEFT JOIN last l ON w.refdes = l.refdes AND w.method = l.method AND w.stream = l.stream
)"""

REFERENCE_SQL.update(
    {
        "stream_heartbeats": ENG_BEATS + " SELECT * FROM beats",
        "engineering_availability_now": ENG_BEATS
        + " SELECT refdes, method, stream, CAST(alive AS INTEGER) AS value FROM beats",
        "watched_heartbeats": WATCH_BEATS + " SELECT * FROM beats",
        "total_outage_alarm": WATCH_BEATS + """
            SELECT report_group, count(*) AS n_watched, count(*) FILTER (WHERE alive) AS n_alive FROM beats
            GROUP BY report_group HAVING count(*) FILTER (WHERE alive) = 0""",
        "method_availability_now": WINDOW_BASE + f"""
            SELECT refdes, {METHOD_TYPE} AS method_type, {G} AS report_group, max(value) AS value
            FROM snow GROUP BY ALL""",
        "instrument_availability_now": WINDOW_BASE + f"""
            SELECT refdes, {G} AS report_group, max(value) AS value FROM snow GROUP BY ALL""",
        "deployment_rejects": """
            SELECT DISTINCT referenceDesignator AS refdes, deploymentNumber AS deployment,
                   eventStartTime AS start_ms, eventStopTime AS stop_ms,
                   CASE WHEN eventStartTime IS NULL THEN 'null_start' ELSE 'stop_before_start' END AS reason
            FROM deployments
            WHERE eventStartTime IS NULL OR eventStopTime < eventStartTime""",
    }
)

# Runs of consecutive expected stream-days before the run date with no record dated that day.
SILENT_SPELLS = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + f""",
sd AS (SELECT DISTINCT s.refdes, s.method, s.stream, d.date FROM sci s JOIN days d USING (refdes)
       WHERE d.date < CAST({AS_OF} AS DATE)),
dl AS (SELECT DISTINCT refdes, method, stream, CAST(event_ts AS DATE) AS date FROM acc WHERE ingest_ts <= {AS_OF}),
sil AS (SELECT * FROM sd WHERE NOT EXISTS (
          SELECT 1 FROM dl WHERE dl.refdes = sd.refdes AND dl.method = sd.method AND dl.stream = sd.stream
                             AND dl.date = sd.date)),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY refdes, method, stream ORDER BY date) AS INTEGER) AS grp
      FROM sil)
SELECT refdes, method, stream, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM g GROUP BY refdes, method, stream, grp"""

REFERENCE_SQL["stream_silent_spells"] = SILENT_SPELLS

# Engineering streams missing at the run and at the run before it, each seeing only records
# landed by its own run time; new = missing now only, resumed = missing before only.
ENG_CHANGES = "WITH " + ",".join([RECORDS, RANGES, CATALOGS, ENG_EXPECTED]) + f""",
seen_now AS (SELECT DISTINCT refdes, method, stream FROM acc
             WHERE event_ts >= {PREVIOUS} AND event_ts < {AS_OF} AND ingest_ts <= {AS_OF}),
seen_prev AS (SELECT DISTINCT refdes, method, stream FROM acc
              WHERE event_ts >= {PREVIOUS} - INTERVAL 24 HOUR AND event_ts < {PREVIOUS} AND ingest_ts <= {PREVIOUS}),
miss_now AS (SELECT * FROM eng EXCEPT SELECT * FROM seen_now),
miss_prev AS (SELECT * FROM eng EXCEPT SELECT * FROM seen_prev)
SELECT 'new' AS change, refdes, method, stream, {G} AS report_group
FROM (SELECT * FROM miss_now EXCEPT SELECT * FROM miss_prev) n
UNION ALL
SELECT 'resumed', refdes, method, stream, {G} FROM (SELECT * FROM miss_prev EXCEPT SELECT * FROM miss_now) r"""

REFERENCE_SQL["engineering_issue_changes"] = ENG_CHANGES

# Method-family and instrument issues of today's window against the window 24 hours earlier.
METHOD_INSTRUMENT_CHANGES = TWO_RUNS + f""",
lv_t AS (
  SELECT 'method' AS level, refdes, {METHOD_TYPE} AS method_type FROM snow_t GROUP BY ALL HAVING max(value) = 0
  UNION ALL SELECT 'instrument', refdes, NULL FROM snow_t GROUP BY refdes HAVING max(value) = 0
),
lv_p AS (
  SELECT 'method' AS level, refdes, {METHOD_TYPE} AS method_type FROM snow_p GROUP BY ALL HAVING max(value) = 0
  UNION ALL SELECT 'instrument', refdes, NULL FROM snow_p GROUP BY refdes HAVING max(value) = 0
),
lv_e AS (
  SELECT DISTINCT 'method' AS level, refdes, {METHOD_TYPE} AS method_type FROM exp_now
  UNION SELECT DISTINCT 'instrument', refdes, NULL FROM exp_now
)
SELECT 'new' AS change, level, refdes, method_type, {G} AS report_group
FROM (SELECT * FROM lv_t EXCEPT SELECT * FROM lv_p) n
UNION ALL
SELECT 'resumed', level, refdes, method_type, {G}
FROM (SELECT * FROM (SELECT * FROM lv_p EXCEPT SELECT * FROM lv_t) r INTERSECT SELECT * FROM lv_e) x"""

REFERENCE_SQL["method_instrument_changes"] = METHOD_INSTRUMENT_CHANGES

# Share of expected keys flagged available per level, reporting group and day (expected set only).
HISTORY_GROUP_SUMMARY = HISTORY + HISTORY_FLAGS + f""",
pe AS (SELECT * FROM pflags WHERE (refdes, method, stream, parameter, date) IN
         (SELECT refdes, method, stream, parameter, date FROM expected)),
se AS (SELECT refdes, method, stream, date, max(value) AS value FROM pe GROUP BY ALL),
me AS (SELECT refdes, {METHOD_TYPE} AS method_type, date, max(value) AS value FROM se GROUP BY ALL),
ie AS (SELECT refdes, date, max(value) AS value FROM me GROUP BY ALL),
lv AS (
  SELECT 'parameter' AS level, refdes, date, value FROM pe
  UNION ALL SELECT 'stream', refdes, date, value FROM se
  UNION ALL SELECT 'method', refdes, date, value FROM me
  UNION ALL SELECT 'instrument', refdes, date, value FROM ie
)
SELECT level, {G} AS report_group, date, sum(value) AS n_available, count(*) AS n_expected,
       sum(value) / count(*) AS share
FROM lv GROUP BY ALL"""

REFERENCE_SQL["history_group_summary"] = HISTORY_GROUP_SUMMARY

REFERENCE_SQL.update(
    {
        "history_run": HISTORY_LEVELS,
        "pass_rates_store": REFERENCE_SQL["daily_pass_rates"],
        "science_alert_run": None,
    }
)
REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v}

# Days of each deployment by how they delivered: live, only through recovery, or not at all.
DEPLOYMENT_DATA_RETURN = HISTORY + HISTORY_FLAGS + f""",
sdep AS (SELECT row_number() OVER () AS id, * FROM dep WHERE refdes IN (SELECT refdes FROM sci)),
dd AS (
  SELECT id, refdes, CAST(CAST(start_ts AS DATE) + CAST(i AS INTEGER) AS DATE) AS date FROM (
    SELECT *, unnest(range(0, CAST(floor((epoch_us(coalesce(end_ts, {AS_OF})) - epoch_us(start_ts)) / 86400000000.0) AS BIGINT))) AS i
    FROM sdep) x
  WHERE CAST(start_ts AS DATE) + CAST(i AS INTEGER) < CAST({AS_OF} AS DATE)
),
got AS (SELECT refdes, date, bool_or(method NOT LIKE '%recovered%') AS live FROM sflags WHERE value = 1 GROUP BY ALL),
n AS (
  SELECT id, count(*) AS expected_days, count(*) FILTER (WHERE live) AS live_days,
         count(*) FILTER (WHERE NOT live) AS recovered_only_days, count(*) FILTER (WHERE live IS NULL) AS lost_days,
         max(date) FILTER (WHERE live IS NOT NULL) AS last_data_date
  FROM dd LEFT JOIN got USING (refdes, date) GROUP BY id
)
SELECT refdes, {G} AS report_group, deployment, start_ts, end_ts, coalesce(expected_days, 0) AS expected_days,
       coalesce(live_days, 0) AS live_days, coalesce(recovered_only_days, 0) AS recovered_only_days,
       coalesce(lost_days, 0) AS lost_days, (live_days + recovered_only_days) / expected_days AS return_ratio,
       last_data_date
FROM sdep LEFT JOIN n USING (id)"""

# Expected stream-days per month: available, covered by an outage note, or unexplained.
MONTHLY_DOWNTIME_CAUSES = HISTORY + HISTORY_FLAGS + f""",
down AS (
  SELECT subsite, node, sensor, CAST(make_timestamp(beginDT * 1000) AS DATE) AS first_day,
         CAST(make_timestamp(endDT * 1000) AS DATE) AS last_day
  FROM annotations WHERE beginDT BETWEEN 1325379601000 AND epoch_ms({AS_OF}) AND qcFlag = 'not_operational'
),
sday AS (
  SELECT f.*, f.value = 0 AND EXISTS (
           SELECT 1 FROM down n WHERE n.subsite = substr(f.refdes, 1, 8)
             AND (n.node IS NULL OR n.node = substr(f.refdes, 10, 5)) AND (n.sensor IS NULL OR n.sensor = substr(f.refdes, 16))
             AND f.date >= n.first_day AND (n.last_day IS NULL OR f.date <= n.last_day)) AS noted
  FROM sflags f JOIN sd USING (refdes, method, stream, date) WHERE date < CAST({AS_OF} AS DATE)
)
SELECT refdes, method, stream, {G} AS report_group, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS expected_days, count(*) FILTER (WHERE value = 1) AS available_days,
       count(*) FILTER (WHERE noted) AS noted_days, count(*) FILTER (WHERE value = 0 AND NOT noted) AS unexplained_days,
       count(*) FILTER (WHERE value = 1) / nullif(count(*) FILTER (WHERE NOT noted), 0) AS adjusted_ratio
FROM sday GROUP BY ALL"""

# Live streams without a landed record in the 24 hours before each daily run, and later landings.
ALERT_HINDSIGHT_AUDIT = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + f""",
runs AS (SELECT CAST(d AS DATE) AS run_date, d + INTERVAL 8 HOUR AS run_ts
         FROM generate_series(TIMESTAMP '2025-02-02', TIMESTAMP '2025-05-01', INTERVAL 1 DAY) t(d)),
seen AS (
  SELECT r.run_date, a.refdes, a.method, a.stream, bool_or(a.ingest_ts <= r.run_ts) AS in_time, min(a.ingest_ts) AS first_landed_ts
  FROM acc a JOIN runs r ON a.event_ts >= r.run_ts - INTERVAL 24 HOUR AND a.event_ts < r.run_ts GROUP BY ALL
)
SELECT run_date, refdes, method, stream, {G} AS report_group, first_landed_ts IS NOT NULL AS false_alarm, first_landed_ts
FROM (SELECT DISTINCT run_date, refdes, method, stream FROM runs, exp_now) e
LEFT JOIN seen USING (run_date, refdes, method, stream) WHERE in_time IS NOT TRUE"""

# Records outside both catalogs, or of instruments that weren't deployed at the time.
UNEXPECTED_DELIVERIES = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + """,
listed AS (SELECT refdes, method, stream FROM sci UNION SELECT reference_designator, method, stream_name FROM stream_catalog),
judged AS (
  SELECT refdes, method, stream, event_ts,
         CASE WHEN NOT EXISTS (SELECT 1 FROM listed l WHERE l.refdes = a.refdes AND l.method = a.method AND l.stream = a.stream)
              THEN 'not_in_catalog'
              WHEN NOT EXISTS (SELECT 1 FROM dep d WHERE d.refdes = a.refdes AND d.start_ts <= a.event_ts
                                 AND (d.end_ts IS NULL OR a.event_ts <= d.end_ts)) THEN 'not_deployed' END AS reason
  FROM acc a
)
SELECT refdes, method, stream, reason, count(*) AS n_records, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

# Stream-days with less than half the median record count of up to 28 earlier days.
THIN_DELIVERY_DAYS = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + f""",
n AS (
  SELECT a.refdes, a.method, a.stream, d.date, count(*) AS n_records
  FROM acc a JOIN (SELECT DISTINCT refdes, method, stream FROM sci) s USING (refdes, method, stream)
  JOIN days d ON d.refdes = a.refdes AND d.date = CAST(a.event_ts AS DATE)
  WHERE d.date < CAST({AS_OF} AS DATE) GROUP BY ALL
),
u AS (SELECT *, median(n_records) OVER w AS usual_records, count(*) OVER w AS n_earlier FROM n
      WINDOW w AS (PARTITION BY refdes, method, stream ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT refdes, method, stream, date, {G} AS report_group, n_records, usual_records
FROM u WHERE n_earlier >= 7 AND n_records < 0.5 * usual_records"""

REFERENCE_SQL.update(
    {
    }
)

# Hourly values from good readings while deployed; recovered readings replace live ones.
CLEAN_HOURLY_SERIES = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + "," + _observations("acc") + """,
good AS (
  SELECT refdes, parameter, date_trunc('hour', obs_ts) AS hour, value,
         CASE WHEN method LIKE '%recovered%' THEN 'recovered' ELSE 'live' END AS source
  FROM chk c WHERE passed AND NOT is_clock AND EXISTS (
    FROM dep d WHERE d.refdes = c.refdes AND d.start_ts <= c.obs_ts AND (d.end_ts IS NULL OR c.obs_ts <= d.end_ts))
)
SELECT refdes, parameter, hour, source, count(*) AS n_readings, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM good GROUP BY refdes, parameter, hour, source
QUALIFY source = max(source) OVER (PARTITION BY refdes, parameter, hour)"""


def _levels_at(as_of: str) -> str:
    """The availability levels of a run that saw only what had landed by its own time."""
    clocked = "FROM sensor_records WHERE time IS NOT NULL OR met_timeflx IS NOT NULL"
    landed = f"FROM sensor_records WHERE (time IS NOT NULL OR met_timeflx IS NOT NULL) AND CAST(ingest_ts AS TIMESTAMP) <= {as_of}"
    return HISTORY_LEVELS.replace(clocked, landed).replace(AS_OF, as_of)


PREVIOUS_WEEK = "TIMESTAMP '2025-04-24 08:00:00'"

# Flags of the run a week ago that differ in this run, on days which that run covered.
HISTORY_RESTATEMENTS = "WITH " + RANGES + "," + CATALOGS.replace(AS_OF, PREVIOUS_WEEK) + f""",
runs AS (
  SELECT *, 1 AS run FROM ({_levels_at(PREVIOUS_WEEK)}) o UNION ALL SELECT *, 2 FROM ({_levels_at(AS_OF)}) n
)
SELECT level, report_group, refdes, method_type, method, stream, parameter, date,
       max(value) FILTER (WHERE run = 1) AS old_value, max(value) FILTER (WHERE run = 2) AS new_value
FROM runs WHERE date < CAST({PREVIOUS_WEEK} AS DATE) AND (refdes, date) IN (SELECT refdes, date FROM days)
GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value"""

# Days on which an instrument delivered nothing live although its node sent engineering data.
POWERED_BUT_MUTE = "WITH " + ",".join([RECORDS, RANGES, CATALOGS]) + f""",
live AS (SELECT DISTINCT refdes, method, stream FROM sci WHERE method NOT LIKE '%recovered%'),
eng AS (
  SELECT substr(refdes, 1, 14) AS node, CAST(event_ts AS DATE) AS date, count(*) AS n_engineering,
         max(event_ts) AS last_engineering_ts
  FROM acc WHERE (refdes, method, stream) IN (
    SELECT (reference_designator, method, stream_name) FROM stream_catalog
    WHERE method NOT LIKE '%recovered%' AND stream_type NOT LIKE '%Science%')
  GROUP BY ALL
),
heard AS (SELECT DISTINCT refdes, CAST(event_ts AS DATE) AS date FROM acc JOIN live USING (refdes, method, stream))
SELECT d.refdes, d.date, n_engineering, last_engineering_ts
FROM days d JOIN eng e ON e.node = substr(d.refdes, 1, 14) AND e.date = d.date
WHERE d.date < CAST({AS_OF} AS DATE) AND d.refdes IN (SELECT refdes FROM live)
  AND NOT EXISTS (FROM heard h WHERE h.refdes = d.refdes AND h.date = d.date)"""

REFERENCE_SQL.update(
    {
        "clean_hourly_series": CLEAN_HOURLY_SERIES,
        "history_restatements": HISTORY_RESTATEMENTS,
        "powered_but_mute": POWERED_BUT_MUTE,
    }
)
