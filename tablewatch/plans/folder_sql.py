"""Reference SQL (DuckDB dialect) for the reports in ``folder``.

Each constant states, in plain SQL over the same tables registered as views
under their own names, what the matching function in ``folder`` returns. The
test suite runs both and compares the results. Timestamps are compared in UTC.
"""

# Per-column null and distinct counts of crm_contacts. Maps compare by their
# sorted entries, so entry order does not matter.
_CRM_COUNTS = """
WITH total AS (SELECT count(*) AS total_rows FROM crm_contacts),
non_null AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM crm_contacts)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
),
distincts AS (
  UNPIVOT (
    SELECT count(DISTINCT COLUMNS(* EXCLUDE (prefs))),
           count(DISTINCT list_sort(map_entries(prefs))) AS prefs
    FROM crm_contacts
  ) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
),
counts AS (
  SELECT n.column_name, t.total_rows, t.total_rows - n.non_null AS null_count, d.distinct_count
  FROM non_null n JOIN distincts d USING (column_name), total t
)
"""

ROW_COUNT_SQL = """
SELECT 'crm_contacts' AS table_name, count(*) AS row_count FROM crm_contacts
UNION ALL SELECT 'contact_feed', count(*) FROM contact_feed
UNION ALL SELECT 'data_profile', count(*) FROM data_profile
UNION ALL SELECT 'lineitem', count(*) FROM lineitem
"""

NULL_COUNT_SQL = _CRM_COUNTS + "SELECT column_name, null_count FROM counts"

NULL_PERCENTAGE_SQL = _CRM_COUNTS + """
SELECT column_name,
       CASE WHEN total_rows = 0 THEN NULL
            ELSE printf('%.2f', null_count::DOUBLE / total_rows * 100)::DOUBLE END AS null_percentage
FROM counts
"""

DISTINCT_COUNT_SQL = _CRM_COUNTS + "SELECT column_name, distinct_count FROM counts"

DUPLICATE_COUNT_SQL = _CRM_COUNTS + "SELECT column_name, total_rows - distinct_count AS duplicate_count FROM counts"

# Minimum and maximum of the numeric columns of crm_contacts; floats are
# widened to double before rendering.
NUMERIC_MIN_MAX_SQL = """
WITH numeric_cols AS (
  UNPIVOT (
    SELECT min(contact_id)::VARCHAR AS contact_id, min(age)::VARCHAR AS age,
           min(household_size)::VARCHAR AS household_size, min(login_streak)::VARCHAR AS login_streak,
           min(balance)::VARCHAR AS balance, min(score)::VARCHAR AS score,
           min(rating::DOUBLE)::VARCHAR AS rating, min(lifetime_orders)::VARCHAR AS lifetime_orders
    FROM crm_contacts
  ) ON COLUMNS(*) INTO NAME column_name VALUE min_value
),
maxes AS (
  UNPIVOT (
    SELECT max(contact_id)::VARCHAR AS contact_id, max(age)::VARCHAR AS age,
           max(household_size)::VARCHAR AS household_size, max(login_streak)::VARCHAR AS login_streak,
           max(balance)::VARCHAR AS balance, max(score)::VARCHAR AS score,
           max(rating::DOUBLE)::VARCHAR AS rating, max(lifetime_orders)::VARCHAR AS lifetime_orders
    FROM crm_contacts
  ) ON COLUMNS(*) INTO NAME column_name VALUE max_value
),
all_cols AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'crm_contacts'
)
SELECT a.column_name, n.min_value, m.max_value
FROM all_cols a LEFT JOIN numeric_cols n USING (column_name) LEFT JOIN maxes m USING (column_name)
"""

# Spark's type text for the DuckDB types of the monitored tables.
_SPARK_LABELS = """
labels AS (
  SELECT table_name, column_name, ordinal_position,
    CASE
      WHEN data_type = 'BIGINT' THEN 'LongType()'
      WHEN data_type = 'INTEGER' THEN 'IntegerType()'
      WHEN data_type = 'SMALLINT' THEN 'ShortType()'
      WHEN data_type = 'TINYINT' THEN 'ByteType()'
      WHEN data_type = 'DOUBLE' THEN 'DoubleType()'
      WHEN data_type = 'FLOAT' THEN 'FloatType()'
      WHEN data_type = 'BOOLEAN' THEN 'BooleanType()'
      WHEN data_type = 'DATE' THEN 'DateType()'
      WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'TimestampType()'
      WHEN data_type = 'TIMESTAMP' THEN 'TimestampNTZType()'
      WHEN data_type = 'VARCHAR' THEN 'StringType()'
      WHEN data_type = 'BLOB' THEN 'BinaryType()'
      WHEN data_type = 'VARCHAR[]' THEN 'ArrayType(StringType(), True)'
      WHEN data_type = 'FLOAT[]' THEN 'ArrayType(FloatType(), True)'
      WHEN data_type = 'MAP(VARCHAR, INTEGER)' THEN 'MapType(StringType(), IntegerType(), True)'
      WHEN data_type = 'STRUCT(city VARCHAR, postcode VARCHAR)'
        THEN 'StructType([StructField(''city'', StringType(), True), StructField(''postcode'', StringType(), True)])'
      WHEN data_type LIKE 'DECIMAL(%' THEN 'DecimalType(' || replace(substr(data_type, 9), ' ', '')
    END AS data_type
  FROM information_schema.columns
)
"""

TABLE_PROFILE_SQL = _CRM_COUNTS + "," + _SPARK_LABELS + """,
mm AS (""" + NUMERIC_MIN_MAX_SQL + """)
SELECT l.ordinal_position::INTEGER AS ordinal, c.column_name,
       CASE WHEN c.total_rows = 0 THEN NULL
            ELSE printf('%.2f', c.null_count::DOUBLE / c.total_rows * 100)::DOUBLE END AS null_percentage,
       c.distinct_count, c.total_rows - c.distinct_count AS duplicate_count,
       mm.min_value, mm.max_value, l.data_type
FROM counts c
JOIN labels l ON l.table_name = 'crm_contacts' AND l.column_name = c.column_name
JOIN mm ON mm.column_name = c.column_name
"""

PROFILE_REPORT_SQL = """
SELECT DISTINCT ON (id) id, table_name, column_name, null_percentage, distinct_count,
       duplicate_count, min_value, max_value
FROM data_profile ORDER BY id
"""

# ---------------------------------------------------------------------------
# Schema history
# ---------------------------------------------------------------------------

# Stored snapshots once each, dated, parsed, paired with their predecessor.
_DRIFT = """
WITH snaps AS (
  SELECT DISTINCT ON (id) id, datasource, table_name, detected_on,
         CAST(json(detected_schema) AS MAP(VARCHAR, VARCHAR)) AS sch
  FROM schema_versions WHERE detected_on IS NOT NULL ORDER BY id
),
paired AS (
  SELECT *, lag(id) OVER w AS previous_id,
         coalesce(lag(sch) OVER w, MAP {}::MAP(VARCHAR, VARCHAR)) AS prev
  FROM snaps WINDOW w AS (PARTITION BY datasource, table_name ORDER BY detected_on, id)
),
drift AS (
  SELECT id, datasource, table_name, detected_on, previous_id, sch, prev,
    list_sort(list_filter(map_keys(sch), lambda k: NOT list_contains(map_keys(prev), k))) AS added,
    list_sort(list_filter(map_keys(prev), lambda k: NOT list_contains(map_keys(sch), k))) AS removed,
    list_sort(list_filter(map_keys(sch),
      lambda k: list_contains(map_keys(prev), k) AND prev[k] IS DISTINCT FROM sch[k])) AS type_changed
  FROM paired
),
flagged AS (
  SELECT *, len(added) + len(removed) + len(type_changed) > 0 AS change_detected FROM drift
)
"""

SCHEMA_DRIFT_SQL = _DRIFT + """
SELECT id, datasource, table_name, previous_id, added, removed, type_changed FROM flagged
"""

ADDED_COLUMNS_SQL = _DRIFT + "SELECT id, added FROM flagged"
REMOVED_COLUMNS_SQL = _DRIFT + "SELECT id, removed FROM flagged"
TYPE_CHANGED_COLUMNS_SQL = _DRIFT + "SELECT id, type_changed FROM flagged"
CHANGE_DETECTED_SQL = _DRIFT + "SELECT id, change_detected OR previous_id IS NULL AS change_detected FROM flagged"

SCHEMA_HISTORY_REPLAY_SQL = _DRIFT + """
SELECT id, datasource, table_name, previous_id, added, removed, type_changed, change_detected FROM flagged
"""

# One row per changed column, with the labels looked up in the snapshot pair.
DRIFT_COLUMN_EVENTS_SQL = _DRIFT + """
, events AS (
  SELECT id, datasource, table_name, detected_on, sch, prev, unnest(added) AS column_name, 'added' AS change FROM flagged
  UNION ALL
  SELECT id, datasource, table_name, detected_on, sch, prev, unnest(removed), 'removed' FROM flagged
  UNION ALL
  SELECT id, datasource, table_name, detected_on, sch, prev, unnest(type_changed), 'type_changed' FROM flagged
)
SELECT id, datasource, table_name, detected_on, column_name, change,
       CASE WHEN change = 'added' THEN NULL ELSE prev[column_name] END AS old_type,
       CASE WHEN change = 'removed' THEN NULL ELSE sch[column_name] END AS new_type
FROM events
"""

SCHEMA_VERSION_COUNTS_SQL = _DRIFT + """
SELECT datasource, table_name, count(*) AS snapshots, count(*) FILTER (WHERE change_detected OR previous_id IS NULL) AS changes,
       min(detected_on) AS first_detected, max(detected_on) AS last_detected
FROM flagged GROUP BY datasource, table_name
"""

DRIFT_ALERTS_SQL = _DRIFT + """
SELECT id, 'schema_change' AS alert_type,
       printf('Schema drift detected in table ''%s'' (%s): added [%s]; removed [%s]; type changed [%s]',
              table_name, datasource, array_to_string(added, ', '), array_to_string(removed, ', '),
              array_to_string(type_changed, ', ')) AS description,
       'warning' AS severity, '00000000-0000-4000-8000-000000000001' AS run_id,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM flagged WHERE change_detected
"""

LATEST_SNAPSHOT_SQL = """
SELECT datasource, table_name, arg_max(id, (detected_on, id)) AS id, max(detected_on) AS detected_on,
       CAST(json(arg_max(detected_schema, (detected_on, id))) AS MAP(VARCHAR, VARCHAR)) AS detected_schema
FROM schema_versions WHERE detected_on IS NOT NULL
GROUP BY datasource, table_name
"""

SNAPSHOT_COLUMNS_SQL = """
WITH snaps AS (
  SELECT DISTINCT ON (id) id, datasource, table_name, detected_on,
         CAST(json(detected_schema) AS MAP(VARCHAR, VARCHAR)) AS sch
  FROM schema_versions ORDER BY id
)
SELECT id, datasource, table_name, detected_on,
       unnest(map_keys(sch)) AS column_name, unnest(map_values(sch)) AS data_type
FROM snaps
"""

COLUMN_TYPE_HISTORY_SQL = """
WITH snaps AS (
  SELECT DISTINCT ON (id) id, datasource, table_name, detected_on,
         CAST(json(detected_schema) AS MAP(VARCHAR, VARCHAR)) AS sch
  FROM schema_versions WHERE detected_on IS NOT NULL ORDER BY id
),
cols AS (
  SELECT id, datasource, table_name, detected_on,
         unnest(map_keys(sch)) AS column_name, unnest(map_values(sch)) AS label
  FROM snaps
),
marked AS (
  SELECT *, lag(label) OVER (PARTITION BY datasource, table_name, column_name ORDER BY detected_on, id) AS prev_label,
         row_number() OVER (PARTITION BY datasource, table_name, column_name ORDER BY detected_on, id) AS rn
  FROM cols
)
SELECT datasource, table_name, column_name,
       list(label ORDER BY detected_on, id) FILTER (WHERE rn = 1 OR prev_label IS DISTINCT FROM label) AS type_sequence,
       min(detected_on) AS first_seen, max(detected_on) AS last_seen
FROM marked GROUP BY datasource, table_name, column_name
"""

SCHEMA_DRIFT_SINCE_SQL = """
WITH snaps AS (
  SELECT DISTINCT ON (id) * FROM schema_versions WHERE detected_on IS NOT NULL ORDER BY id
),
ends AS (
  SELECT datasource, table_name,
         CAST(json(arg_max(detected_schema, (detected_on, id))) AS MAP(VARCHAR, VARCHAR)) AS cur,
         coalesce(CAST(json(arg_max(detected_schema, (detected_on, id))
                  FILTER (WHERE detected_on <= TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS MAP(VARCHAR, VARCHAR)),
                  MAP {}::MAP(VARCHAR, VARCHAR)) AS base
  FROM snaps GROUP BY datasource, table_name
),
d AS (
  SELECT datasource, table_name,
    list_sort(list_filter(map_keys(cur), lambda k: NOT list_contains(map_keys(base), k))) AS added,
    list_sort(list_filter(map_keys(base), lambda k: NOT list_contains(map_keys(cur), k))) AS removed,
    list_sort(list_filter(map_keys(cur),
      lambda k: list_contains(map_keys(base), k) AND base[k] IS DISTINCT FROM cur[k])) AS type_changed
  FROM ends
)
SELECT *, len(added) + len(removed) + len(type_changed) > 0 AS changed FROM d
"""

SCHEMA_VERSION_CHAINS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT ON (id) id, previous_schema_id AS link FROM schema_versions ORDER BY id
),
walk AS (
  SELECT id AS start, id AS cur, 0 AS depth, [id] AS seen, false AS revisit FROM nodes
  UNION ALL
  SELECT w.start, nxt.id, w.depth + 1, list_append(w.seen, nxt.id), list_contains(w.seen, nxt.id)
  FROM walk w JOIN nodes n ON n.id = w.cur JOIN nodes nxt ON nxt.id = n.link
  WHERE NOT w.revisit
),
ends AS (
  SELECT start, bool_or(revisit) AS revisit, arg_max(cur, depth) AS last_id, max(depth) AS depth
  FROM walk GROUP BY start
)
SELECT e.start AS id,
       CASE WHEN e.revisit THEN NULL ELSE e.last_id END AS root_id,
       CASE WHEN e.revisit THEN NULL ELSE e.depth END AS depth,
       e.revisit OR (n.link IS NOT NULL AND n.link NOT IN (SELECT id FROM nodes)) AS broken
FROM ends e JOIN nodes n ON n.id = e.last_id
"""

# ---------------------------------------------------------------------------
# Profile history
# ---------------------------------------------------------------------------

_RUNS = """
WITH dp AS (SELECT DISTINCT ON (id) * FROM data_profile ORDER BY id),
runs AS (
  SELECT run_id, datasource, table_name, max(profile_date) AS run_time, min(id) AS first_id
  FROM dp GROUP BY run_id, datasource, table_name
  HAVING max(profile_date) IS NOT NULL
)
"""

LATEST_RUN_PROFILE_SQL = _RUNS + """
, latest AS (
  SELECT datasource, table_name, arg_max(run_id, (run_time, first_id)) AS run_id, max(run_time) AS run_time
  FROM runs GROUP BY datasource, table_name
)
SELECT dp.datasource, dp.table_name, dp.column_name, dp.id, dp.run_id, l.run_time,
       dp.null_percentage, dp.distinct_count, dp.duplicate_count, dp.min_value, dp.max_value
FROM dp JOIN latest l USING (datasource, table_name, run_id)
"""

PROFILE_METRIC_DELTAS_SQL = _RUNS + """
, ordered AS (
  SELECT *, lag(run_id) OVER (PARTITION BY datasource, table_name ORDER BY run_time, first_id) AS prev_run_id
  FROM runs
),
cols AS (
  SELECT DISTINCT ON (run_id, datasource, table_name, column_name) *
  FROM dp ORDER BY run_id, datasource, table_name, column_name, id
)
SELECT c.run_id, c.datasource, c.table_name, c.column_name, o.prev_run_id AS previous_run_id,
       printf('%.2f', c.null_percentage - p.null_percentage)::DOUBLE AS null_percentage_change,
       c.distinct_count - p.distinct_count AS distinct_count_change,
       (c.distinct_count + c.duplicate_count) - (p.distinct_count + p.duplicate_count) AS row_count_change
FROM cols c
JOIN ordered o USING (run_id, datasource, table_name)
JOIN cols p ON p.run_id = o.prev_run_id AND p.datasource = c.datasource
           AND p.table_name = c.table_name AND p.column_name = c.column_name
"""

PROFILE_ANOMALIES_SQL = _RUNS + """
, cols AS (
  SELECT DISTINCT ON (run_id, datasource, table_name, column_name) *
  FROM dp ORDER BY run_id, datasource, table_name, column_name, id
),
metrics AS (
  SELECT run_id, datasource, table_name, column_name, 'null_percentage' AS metric, printf('%.2f', null_percentage)::DECIMAL(22, 2) AS value
  FROM cols WHERE null_percentage IS NOT NULL
  UNION ALL
  SELECT run_id, datasource, table_name, column_name, 'distinct_count', distinct_count FROM cols WHERE distinct_count IS NOT NULL
  UNION ALL
  SELECT run_id, datasource, table_name, column_name, 'duplicate_count', duplicate_count FROM cols WHERE duplicate_count IS NOT NULL
),
compared AS (
  SELECT m.*, count(*) OVER w AS n, min(value) OVER w AS low, max(value) OVER w AS high
  FROM metrics m JOIN runs r USING (run_id, datasource, table_name)
  WHERE column_name IS NOT NULL
  WINDOW w AS (PARTITION BY datasource, table_name, column_name, metric ORDER BY run_time, first_id
               ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT datasource, table_name, run_id, column_name, metric, value::DOUBLE AS value, low::DOUBLE AS low, high::DOUBLE AS high
FROM compared WHERE n >= 10 AND (value > high + (high - low) OR value < low - (high - low))
"""

COLUMN_FIRST_LAST_SEEN_SQL = """
WITH dp AS (SELECT DISTINCT ON (id) * FROM data_profile ORDER BY id)
SELECT datasource, table_name, column_name, min(profile_date) AS first_seen, max(profile_date) AS last_seen,
       count(DISTINCT run_id) AS runs
FROM dp GROUP BY datasource, table_name, column_name
"""

RUN_SUMMARY_SQL = """
WITH dp AS (SELECT DISTINCT ON (id) * FROM data_profile ORDER BY id)
SELECT run_id, datasource, table_name, max(profile_date) AS run_time, count(DISTINCT column_name) AS columns,
       max(distinct_count + duplicate_count) AS row_count, max(null_percentage) AS max_null_percentage,
       count(*) FILTER (WHERE null_percentage = 100.0) AS all_null_columns
FROM dp GROUP BY run_id, datasource, table_name
"""

REPEATED_RUNS_SQL = _RUNS + """
, results AS (
  SELECT r.run_id, r.datasource, r.table_name, r.run_time, r.first_id,
         list_sort(list(DISTINCT {'c': dp.column_name, 'n': dp.null_percentage, 'd': dp.distinct_count,
                                 'u': dp.duplicate_count, 'lo': dp.min_value, 'hi': dp.max_value})) AS result
  FROM runs r JOIN dp USING (run_id, datasource, table_name)
  GROUP BY r.run_id, r.datasource, r.table_name, r.run_time, r.first_id
),
ordered AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(run_time) OVER w AS prev_run_time, lag(result) OVER w AS prev_result
  FROM results WINDOW w AS (PARTITION BY datasource, table_name ORDER BY run_time, first_id)
)
SELECT run_id, prev_run_id AS previous_run_id, datasource, table_name,
       (epoch_us(run_time) - epoch_us(prev_run_time)) // 1000000 AS gap_seconds
FROM ordered WHERE prev_run_id IS NOT NULL AND result IS NOT DISTINCT FROM prev_result
"""

MISSED_RUNS_SQL = _RUNS + """
, days AS (
  SELECT DISTINCT datasource, table_name, (run_time AT TIME ZONE 'UTC')::DATE AS d FROM runs
),
spans AS (SELECT datasource, table_name, min(d) AS lo, max(d) AS hi FROM days GROUP BY ALL),
candidates AS (
  SELECT datasource, table_name, unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY))::DATE AS missing_date
  FROM spans WHERE hi - lo > 1
)
SELECT * FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.datasource = c.datasource AND d.table_name = c.table_name
                  AND d.d = c.missing_date)
"""

UNMONITORED_TABLES_SQL = """
WITH cat AS (
  SELECT DISTINCT ON (capture_id, ordinal_position) * FROM catalog_columns ORDER BY capture_id, ordinal_position
),
seen AS (
  SELECT datasource, table_name FROM schema_versions UNION SELECT datasource, table_name FROM data_profile
),
latest AS (
  SELECT datasource, table_name, min(captured_at) AS first_captured_at,
         arg_max(capture_id, (captured_at, capture_id)) AS capture_id
  FROM cat GROUP BY datasource, table_name
)
SELECT l.datasource, l.table_name, l.first_captured_at,
       (SELECT count(DISTINCT c.column_name) FROM cat c WHERE c.capture_id = l.capture_id) AS columns
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.datasource = l.datasource AND s.table_name = l.table_name)
"""

# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

_ALERTS = """
WITH a AS (SELECT DISTINCT ON (id) * FROM alert_candidates ORDER BY id),
v AS (
  SELECT * FROM a
  WHERE alert_type IS NOT NULL AND description IS NOT NULL AND run_id IS NOT NULL
    AND (severity IS NULL OR severity IN ('info', 'warning', 'critical'))
)
"""

VALIDATE_RECORDS_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM alert_candidates ORDER BY id),
checked AS (
  SELECT id, list_filter([
      CASE WHEN alert_type IS NULL THEN 'alert_type_null' END,
      CASE WHEN description IS NULL THEN 'description_null' END,
      CASE WHEN run_id IS NULL THEN 'run_id_null' END,
      CASE WHEN severity IS NOT NULL AND severity NOT IN ('info', 'warning', 'critical') THEN 'severity_invalid' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM a
)
SELECT id, len(violations) = 0 AS valid, violations FROM checked
"""

ALERT_NOTIFICATIONS_SQL = _ALERTS + "SELECT id, to_json({'text': description})::VARCHAR AS payload FROM v"

RUN_NOTIFICATIONS_SQL = _ALERTS + """
, per_run AS (
  SELECT run_id, count(*) AS alert_count,
         CASE max(CASE severity WHEN 'info' THEN 1 WHEN 'warning' THEN 2 WHEN 'critical' THEN 3 END)
           WHEN 1 THEN 'info' WHEN 2 THEN 'warning' WHEN 3 THEN 'critical' END AS max_severity
  FROM v GROUP BY run_id
)
SELECT run_id, alert_count, max_severity,
       to_json({'text': printf('Monitor run %s raised %d alert(s); highest severity: %s.',
                               run_id, alert_count, coalesce(max_severity, 'none'))})::VARCHAR AS payload
FROM per_run
"""

ALERT_RESEND_DEDUPE_SQL = """
WITH a AS (SELECT DISTINCT ON (id) * FROM alert_candidates ORDER BY id)
SELECT arg_min(id, (created_at IS NULL, created_at, id)) AS id, alert_type, description, severity, run_id,
       arg_min(created_at, (created_at IS NULL, created_at, id)) AS created_at, count(*) AS copies
FROM a GROUP BY alert_type, description, severity, run_id
"""

ALERT_DAILY_COUNTS_SQL = _ALERTS + """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS alert_date, alert_type, severity, count(*) AS alerts
FROM v WHERE created_at IS NOT NULL GROUP BY ALL
"""

ORPHAN_ALERT_RUNS_SQL = _ALERTS + """
SELECT id, run_id, alert_type FROM v
WHERE run_id NOT IN (SELECT DISTINCT run_id FROM data_profile WHERE run_id IS NOT NULL)
"""

ALERT_SINK_SQL = _ALERTS + """
SELECT id, alert_type, description, coalesce(created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_at,
       severity, run_id
FROM v
"""

ALERT_DELIVERY_JOB_SQL = ALERT_NOTIFICATIONS_SQL

# ---------------------------------------------------------------------------
# Several tables
# ---------------------------------------------------------------------------

# Types that get a minimum and maximum.
_NUMERIC_LABELS = (
    "'LongType()', 'IntegerType()', 'ShortType()', 'ByteType()', 'DoubleType()', 'FloatType()'"
)

# One table's profile; {distinct} and {minmax_cols} let map columns be
# compared by sorted entries and left out of min/max.
_TABLE_BLOCK = """
SELECT '{t}' AS table_name, l.ordinal_position::INTEGER AS ordinal, n.column_name,
       CASE WHEN tot.total_rows = 0 THEN NULL
            ELSE printf('%.2f', (tot.total_rows - n.non_null)::DOUBLE / tot.total_rows * 100)::DOUBLE
       END AS null_percentage,
       d.distinct_count, tot.total_rows - d.distinct_count AS duplicate_count,
       CASE WHEN l.data_type IN ({numeric}) OR l.data_type LIKE 'DecimalType(%' THEN lo.v END AS min_value,
       CASE WHEN l.data_type IN ({numeric}) OR l.data_type LIKE 'DecimalType(%' THEN hi.v END AS max_value,
       l.data_type
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE non_null) n
CROSS JOIN (SELECT count(*) AS total_rows FROM {t}) tot
JOIN (UNPIVOT (SELECT {distinct} FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE distinct_count) d
  USING (column_name)
JOIN labels l ON l.table_name = '{t}' AND l.column_name = n.column_name
LEFT JOIN (UNPIVOT (SELECT min(COLUMNS({minmax_cols}))::VARCHAR FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v) lo
  ON lo.column_name = n.column_name
LEFT JOIN (UNPIVOT (SELECT max(COLUMNS({minmax_cols}))::VARCHAR FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v) hi
  ON hi.column_name = n.column_name
"""


def _table_block(table: str, maps: tuple[str, ...] = (), others: tuple[str, ...] = ()) -> str:
    if maps:
        excluded = ", ".join(maps)
        distinct = f"count(DISTINCT COLUMNS(* EXCLUDE ({excluded})))" + "".join(
            f", count(DISTINCT list_sort(map_entries({m}))) AS {m}" for m in maps
        )
    else:
        distinct = "count(DISTINCT COLUMNS(*))"
    skip = maps + others
    minmax_cols = f"* EXCLUDE ({', '.join(skip)})" if skip else "*"
    return _TABLE_BLOCK.format(t=table, distinct=distinct, minmax_cols=minmax_cols, numeric=_NUMERIC_LABELS)


MULTI_TABLE_PROFILE_SQL = "WITH " + _SPARK_LABELS + "\n" + "\nUNION ALL\n".join(
    [
        _table_block("crm_contacts", maps=("prefs",), others=("tags", "address", "avatar_hash")),
        _table_block("contact_feed"),
        _table_block("data_profile"),
        _table_block("lineitem"),
        _table_block("orders"),
        _table_block("events"),
        _table_block("documents"),
        _table_block("pages"),
        _table_block("embeddings", others=("embedding",)),
    ]
)

SCHEMA_SNAPSHOT_SQL = "WITH " + _SPARK_LABELS + """
SELECT table_name, map_from_entries(list((column_name, data_type) ORDER BY ordinal_position)) AS detected_schema
FROM labels
WHERE table_name IN ('crm_contacts', 'contact_feed', 'lineitem', 'embeddings')
GROUP BY table_name
"""

# Alerts from consecutive runs: rows lost and NULL shares that jumped.
PROFILE_CHANGE_ALERTS_SQL = _RUNS + """
, run_rows AS (
  SELECT r.*, (SELECT max(distinct_count + duplicate_count) FROM dp
               WHERE dp.run_id = r.run_id AND dp.datasource = r.datasource
                 AND dp.table_name = r.table_name) AS row_count
  FROM runs r
),
ordered AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(row_count) OVER w AS prev_row_count
  FROM run_rows WINDOW w AS (PARTITION BY datasource, table_name ORDER BY run_time, first_id)
),
deltas AS (""" + PROFILE_METRIC_DELTAS_SQL + """)
SELECT 'row_count_drop' AS alert_type,
       printf('Row count of table ''%s'' (%s) fell from %d to %d between runs %s and %s',
              table_name, datasource, prev_row_count, row_count, prev_run_id, run_id) AS description,
       CASE WHEN row_count = 0 THEN 'critical' ELSE 'warning' END AS severity,
       run_id, run_time AS created_at
FROM ordered
WHERE prev_run_id IS NOT NULL AND prev_row_count > 0 AND row_count <= prev_row_count * 0.5
UNION ALL
SELECT 'null_spike',
       printf('NULL share of column ''%s'' in table ''%s'' (%s) rose by %.2f points in run %s',
              d.column_name, d.table_name, d.datasource, d.null_percentage_change, d.run_id),
       'warning', d.run_id, o.run_time
FROM deltas d JOIN ordered o USING (run_id, datasource, table_name)
WHERE d.null_percentage_change >= 20.0
"""

# What each CSV export holds, by the types that more than half of all values fit.
CSV_TYPED_LOAD_SQL = """
WITH cells AS (
  UNPIVOT (SELECT feed_file, nullif(trim(COLUMNS(* EXCLUDE (feed_file)), ' '), '') FROM contact_feed)
  ON COLUMNS(* EXCLUDE (feed_file)) INTO NAME column_name VALUE value
),
typed AS (
  SELECT feed_file, column_name,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS as_integer,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END AS as_number,
         CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(value AS DATE) END AS as_date
  FROM cells
),
types AS (
  SELECT column_name,
         CASE WHEN 2 * count(as_integer) > count(*) THEN 'integer' WHEN 2 * count(as_number) > count(*) THEN 'number'
              WHEN 2 * count(as_date) > count(*) THEN 'date' ELSE 'text' END AS detected_type
  FROM typed GROUP BY column_name
),
every AS (
  SELECT DISTINCT feed_file, c.column_name
  FROM contact_feed, (SELECT unnest(['id', 'name', 'email', 'score', 'signup', 'country', 'consent']) AS column_name) c
)
SELECT e.feed_file, e.column_name, coalesce(detected_type, 'text') AS detected_type, count(t.column_name) AS value_count,
       count(t.column_name) - CASE detected_type WHEN 'integer' THEN count(as_integer) WHEN 'number' THEN count(as_number)
                                                 WHEN 'date' THEN count(as_date) ELSE count(t.column_name) END AS misfit_count,
       CASE detected_type WHEN 'integer' THEN min(as_integer)::DOUBLE WHEN 'number' THEN min(as_number) END AS min_value,
       CASE detected_type WHEN 'integer' THEN max(as_integer)::DOUBLE WHEN 'number' THEN max(as_number) END AS max_value
FROM every e LEFT JOIN types USING (column_name) LEFT JOIN typed t USING (feed_file, column_name)
GROUP BY e.feed_file, e.column_name, detected_type
"""
