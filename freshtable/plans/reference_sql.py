"""Reference SQL (DuckDB dialect) stating what the jobs return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs.  Only jobs
whose result is exact have a statement here.  The SQL spells out the rules
directly (window functions, IN subqueries, NOT EXISTS) rather than the
scalable plans the jobs use.
"""

from __future__ import annotations

PREFIX = "ods.v1.prod.crm"


def _long_field(name: str) -> str:
    """DuckDB expressions reading top-level field ``name`` by the key rule.

    Yields ``<name>_null_like`` and ``<name>_val`` over a normalised JSON
    object ``js``.
    """
    t = f"json_type(js, '$.{name}')"
    s = f"json_extract_string(js, '$.{name}')"
    num = (f"regexp_extract(js, '[{{,]\\s*\"{name}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)")
    digits = (f"CASE WHEN {t} = 'VARCHAR' THEN replace({s}, ',', '') "
              f"WHEN {t} IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') "
              f"AND regexp_full_match({num}, '-?[0-9]+(\\.[0-9]*)?') THEN {num} END")
    intpart = (f"regexp_extract({digits}, '^([+-]?)', 1) || CASE WHEN "
               f"regexp_extract({digits}, '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE "
               f"regexp_extract({digits}, '^[+-]?([0-9]*)', 1) END")
    value = (f"CASE WHEN {t} = 'VARCHAR' AND NOT (regexp_full_match({s}, '[+-]?[0-9,]*(\\.[0-9]*)?') "
             f"AND regexp_matches({s}, '[0-9]')) THEN NULL "
             f"WHEN ({digits}) IS NOT NULL THEN TRY_CAST({intpart} AS BIGINT) "
             f"WHEN {t} IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') "
             f"THEN TRY_CAST(trunc(TRY_CAST({num} AS DOUBLE)) AS BIGINT) END")
    null_like = f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND {s} IN ('', 'null')))"
    return f"{null_like} AS {name}_null_like, {value} AS {name}_val"


# Every change message with its key read by the key rule: ``id``, ``reason``
# ('' / not_object / bad_id, NULL when readable), ``corrupt``, plus the
# order mapping's ``user_id`` and ``op`` and the topic's ``table_name``.
PARSED_MESSAGES = rf"""
norm AS (
  SELECT *,
    CASE WHEN value IS NULL OR value = '' THEN NULL
         WHEN regexp_matches(value, '^\s*\{{\s*''') THEN replace(value, '''', '"')
         WHEN regexp_matches(value, '^\s*\{{\s*[A-Za-z_]') THEN
              regexp_replace(value, '([{{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)', '\1"\2"\3', 'g')
         ELSE value END AS js0
  FROM change_messages),
obj AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(js0 AS JSON)) = 'OBJECT' THEN TRY_CAST(js0 AS JSON) END AS js
  FROM norm),
fields AS (
  SELECT *, js IS NOT NULL AS is_obj, {_long_field("id")}, {_long_field("user_id")},
         CASE WHEN json_type(js, '$.op') = 'VARCHAR' THEN json_extract_string(js, '$.op') END AS op
  FROM obj),
parsed AS (
  SELECT topic, kpartition, koffset, msg_key, value, created_ts, arrival_ts,
    CASE WHEN is_obj AND NOT id_null_like THEN id_val END AS id,
    CASE WHEN value IS NULL OR value = '' THEN 'empty'
         WHEN NOT is_obj THEN 'not_object'
         WHEN NOT id_null_like AND id_val IS NULL THEN 'bad_id' END AS reason,
    CASE WHEN is_obj AND NOT user_id_null_like THEN user_id_val END AS user_id,
    op,
    CASE WHEN starts_with(topic, '{PREFIX}.') THEN substr(topic, {len(PREFIX) + 2}) END AS table_name
  FROM fields),
records AS (
  SELECT *, reason IS NOT NULL AS corrupt FROM parsed)"""

WITH_RECORDS = "WITH " + PARSED_MESSAGES + ",\n"

# Readable records of the handled tables' exact topics.
HANDLED = (f"handled AS (SELECT * FROM records WHERE topic IN "
           f"('{PREFIX}.t_user', '{PREFIX}.t_order') AND NOT corrupt)")

# Handled records cut into count-or-time batches (10 s windows, 100 records).
BATCHED = (HANDLED + """,
batched AS (
  SELECT *, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
    CAST((row_number() OVER (PARTITION BY table_name, time_bucket(INTERVAL 10 SECOND, arrival_ts)
                             ORDER BY arrival_ts, kpartition, koffset) - 1) // 100 AS INTEGER) AS batch_no
  FROM handled)""")

CHANGE_KEY_EXTRACT = WITH_RECORDS[:-2] + """
SELECT topic, kpartition, koffset, id, corrupt FROM records"""

CHANGE_TABLE_TAG = f"""
SELECT kpartition, koffset, substr(topic, {len(PREFIX) + 2}) AS table_name
FROM change_messages WHERE starts_with(topic, '{PREFIX}.')"""

CHANGE_STREAM_READ = f"""
SELECT substr(topic, {len(PREFIX) + 2}) AS table_name, kpartition, koffset, arrival_ts, value
FROM change_messages WHERE topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order')"""

DROP_NULL_RECORDS = WITH_RECORDS + HANDLED + """
SELECT table_name, kpartition, koffset, id FROM handled"""

UNION_CHANGE_STREAMS = WITH_RECORDS + HANDLED + """
SELECT table_name, kpartition, koffset, id,
       CASE WHEN table_name = 't_order' THEN user_id END AS user_id
FROM handled"""

CUSTOM_FIELD_MAPPING = WITH_RECORDS[:-2] + f"""
SELECT table_name, kpartition, koffset, id, user_id, op
FROM records WHERE topic = '{PREFIX}.t_order' AND NOT corrupt"""

REDELIVERED_MESSAGE_DEDUP = """
SELECT DISTINCT topic, kpartition, koffset, msg_key, value, created_ts, arrival_ts
FROM change_messages"""

CORRUPT_MESSAGE_QUARANTINE = WITH_RECORDS[:-2] + f"""
SELECT table_name, kpartition, koffset, value, reason
FROM records WHERE topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order') AND corrupt"""

ARRIVAL_WINDOWS = WITH_RECORDS + HANDLED + """
SELECT table_name, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end,
       count(*) AS records
FROM handled GROUP BY ALL"""

COUNT_OR_TIME_BATCHES = WITH_RECORDS + BATCHED + """
SELECT table_name, window_start, batch_no, count(*) AS n,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       CASE WHEN count(*) = 100 THEN 'count' ELSE 'time' END AS fired_by
FROM batched GROUP BY table_name, window_start, batch_no"""

BATCH_KEYS = WITH_RECORDS + BATCHED + """
SELECT table_name, window_start, batch_no,
       list(id ORDER BY arrival_ts, kpartition, koffset) AS ids
FROM batched WHERE table_name = 't_user' GROUP BY table_name, window_start, batch_no"""

COLLECT_BY_TABLE_WINDOW = WITH_RECORDS + HANDLED + """
SELECT table_name, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       count(*) AS n, list(id ORDER BY arrival_ts, kpartition, koffset) AS ids
FROM handled GROUP BY ALL"""

ROUTE_BY_TABLE = WITH_RECORDS[:-2] + f""",
prefixed AS (SELECT * FROM records WHERE starts_with(topic, '{PREFIX}.') AND NOT corrupt),
batched AS (
  SELECT table_name, time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
    CAST((row_number() OVER (PARTITION BY table_name, time_bucket(INTERVAL 10 SECOND, arrival_ts)
                             ORDER BY arrival_ts, kpartition, koffset) - 1) // 100 AS INTEGER) AS batch_no
  FROM prefixed)
SELECT table_name, window_start, batch_no,
       CASE table_name WHEN 't_user' THEN 'user_income' WHEN 't_order' THEN 'order_mirror' END AS handler,
       count(*) AS records
FROM batched GROUP BY table_name, window_start, batch_no"""

BATCH_LOOKUP_STATS = WITH_RECORDS + BATCHED + """
SELECT window_start, batch_no, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM ods_user)) AS found
FROM batched WHERE table_name = 't_user' GROUP BY window_start, batch_no"""

HOT_CHANGED_KEYS = WITH_RECORDS + HANDLED + """,
uniq AS (SELECT DISTINCT table_name, kpartition, koffset, id FROM handled),
totals AS (SELECT table_name, count(*) AS total FROM uniq GROUP BY table_name),
per_key AS (SELECT table_name, id, count(*) AS changes FROM uniq WHERE id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY changes DESC, id) AS rank
           FROM per_key)
SELECT r.table_name, CAST(r.rank AS INTEGER) AS rank, r.id, r.changes,
       r.changes / t.total AS share
FROM ranked r JOIN totals t USING (table_name) WHERE r.rank <= 20"""

CHANGE_VOLUME_HOURLY = WITH_RECORDS[:-2] + """
SELECT topic, date_trunc('hour', arrival_ts) AS hour, count(*) AS records,
       count(*) - count(DISTINCT (kpartition, koffset)) AS copies,
       count(*) FILTER (WHERE corrupt) AS corrupt,
       count(*) FILTER (WHERE NOT corrupt AND id IS NULL) AS null_ids
FROM records GROUP BY ALL"""

OFFSET_CONTINUITY_AUDIT = """
SELECT topic, kpartition, min(koffset) AS min_offset, max(koffset) AS max_offset,
       count(*) AS records, count(DISTINCT koffset) AS distinct_offsets,
       count(*) - count(DISTINCT koffset) AS copies,
       max(koffset) - min(koffset) + 1 - count(DISTINCT koffset) AS missing
FROM change_messages GROUP BY topic, kpartition"""

LATEST_CHANGE_PER_KEY = WITH_RECORDS + HANDLED + """,
uniq AS (SELECT DISTINCT table_name, id, kpartition, koffset, arrival_ts, op FROM handled
         WHERE id IS NOT NULL)
SELECT table_name, id, count(*) AS changes,
       max(arrival_ts) AS last_arrival,
       arg_max({'op': op}, (arrival_ts, kpartition, koffset)).op AS last_op
FROM uniq GROUP BY table_name, id"""

DELETED_SOURCE_KEYS = WITH_RECORDS[:-2] + f"""
SELECT id, count(DISTINCT (kpartition, koffset)) AS changes, max(arrival_ts) AS last_arrival
FROM records WHERE topic = '{PREFIX}.t_user' AND NOT corrupt AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM ods_user)
GROUP BY id"""

CHANGED_IDS = f"""changed AS (
  SELECT id FROM records WHERE topic = '{PREFIX}.t_user' AND NOT corrupt AND id IS NOT NULL)"""

CHANGED_USER_LOOKUP = WITH_RECORDS + CHANGED_IDS + """
SELECT id, name, phone, address FROM ods_user WHERE id IN (SELECT id FROM changed)"""

USER_ENTITY_PROJECTION = "SELECT name, phone, address FROM ods_user"

SOURCE_TABLE_SCAN = "SELECT id, name, phone, address, updated_at FROM ods_user"


def _upsert(fresh_from: str) -> str:
    """Fresh user rows from ``fresh_from`` (id, name, phone, address), the
    highest id per full (name, phone), upserted into ads_user_income."""
    return f"""
fresh_all AS ({fresh_from}),
fresh AS (
  SELECT name, phone, address FROM fresh_all WHERE name IS NULL OR phone IS NULL
  UNION ALL
  SELECT name, phone, address FROM fresh_all WHERE name IS NOT NULL AND phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, phone ORDER BY id DESC) = 1)
SELECT name, phone, address FROM fresh
UNION ALL
SELECT name, phone, address FROM ads_user_income t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.name = t.name AND f.phone = t.phone)"""


USER_INCOME_SYNC = WITH_RECORDS + CHANGED_IDS + "," + _upsert(
    "SELECT id, name, phone, address FROM ods_user WHERE id IN (SELECT id FROM changed)")

SYNC_CHANGE_SUMMARY = WITH_RECORDS + CHANGED_IDS + """,
fresh_all AS (SELECT id, name, phone, address FROM ods_user WHERE id IN (SELECT id FROM changed)),
fresh AS (
  SELECT name, phone, address FROM fresh_all WHERE name IS NULL OR phone IS NULL
  UNION ALL
  SELECT name, phone, address FROM fresh_all WHERE name IS NOT NULL AND phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, phone ORDER BY id DESC) = 1),
marked AS (
  SELECT f.*, EXISTS (SELECT 1 FROM ads_user_income t WHERE t.name = f.name AND t.phone = f.phone) AS hit,
         EXISTS (SELECT 1 FROM ads_user_income t WHERE t.name = f.name AND t.phone = f.phone
                 AND t.address IS DISTINCT FROM f.address) AS moved
  FROM fresh f)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE NOT hit) AS rows,
       CAST(NULL AS BIGINT) AS changed_address FROM marked
UNION ALL
SELECT 'updated', count(*) FILTER (WHERE hit), count(*) FILTER (WHERE hit AND moved) FROM marked
UNION ALL
SELECT 'untouched', count(*), NULL FROM ads_user_income t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.name = t.name AND f.phone = t.phone)"""

FULL_REFRESH_REBUILD = """
SELECT name, phone, address FROM ods_user WHERE name IS NULL OR phone IS NULL
UNION ALL
SELECT name, phone, address FROM ods_user WHERE name IS NOT NULL AND phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, phone ORDER BY id DESC) = 1"""

TARGET_UPSERT_FULL = "WITH " + _upsert("SELECT id, name, phone, address FROM ods_user")

COMMITTED_OFFSETS_CURRENT = """
SELECT group_id, topic, kpartition,
       max(committed_offset) FILTER (WHERE committed_at = (SELECT max(committed_at) FROM offset_commits x
         WHERE x.group_id = o.group_id AND x.topic = o.topic AND x.kpartition = o.kpartition))
         AS committed_offset,
       max(committed_at) AS committed_at
FROM offset_commits o GROUP BY group_id, topic, kpartition"""

CURRENT_OFFSETS = "current AS (" + COMMITTED_OFFSETS_CURRENT + ")"

CONSUMER_LAG = "WITH " + CURRENT_OFFSETS + """,
ends AS (SELECT topic, kpartition, max(koffset) + 1 AS end_offset FROM change_messages GROUP BY ALL)
SELECT c.group_id, c.topic, c.kpartition, c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset AS lag,
       (SELECT count(DISTINCT m.koffset) FROM change_messages m
        WHERE m.topic = c.topic AND m.kpartition = c.kpartition
          AND m.koffset >= c.committed_offset) AS pending
FROM current c LEFT JOIN ends e USING (topic, kpartition)"""

RESUME_MESSAGES = f"""
resumed AS (
  SELECT m.* FROM change_messages m
  JOIN current c ON c.topic = m.topic AND c.kpartition = m.kpartition
  WHERE c.group_id = 'user_handle.v1' AND m.topic = '{PREFIX}.t_user'
    AND m.koffset >= c.committed_offset)"""

START_POSITION_SELECT = "WITH " + CURRENT_OFFSETS + "," + RESUME_MESSAGES + """
SELECT kpartition, koffset, arrival_ts, value FROM resumed"""

USER_INCOME_SYNC_FROM_OFFSETS = (
    "WITH " + CURRENT_OFFSETS + "," + RESUME_MESSAGES + ","
    + PARSED_MESSAGES.replace("FROM change_messages)", "FROM resumed)", 1) + ","
    + CHANGED_IDS + ","
    + _upsert("SELECT id, name, phone, address FROM ods_user WHERE id IN (SELECT id FROM changed)"))

ORDER_MIRROR_SYNC = WITH_RECORDS[:-2] + f"""
SELECT id, user_id, amount, status, created_at, updated_at FROM ods_order
WHERE id IN (SELECT id FROM records WHERE topic = '{PREFIX}.t_order' AND NOT corrupt
             AND id IS NOT NULL)"""

MULTI_TABLE_SYNC = WITH_RECORDS[:-2] + f"""
SELECT table_name,
       CASE WHEN corrupt THEN 'quarantined'
            WHEN table_name IN ('t_user', 't_order') THEN 'written' ELSE 'unrouted' END AS outcome,
       count(*) AS records
FROM records WHERE starts_with(topic, '{PREFIX}.') GROUP BY ALL"""

HANDLER_FAILURE_QUARANTINE = WITH_RECORDS + BATCHED + """
SELECT table_name, window_start, batch_no, kpartition, koffset, id,
       'order_mirror: batch holds a record with a NULL id' AS error
FROM batched b WHERE table_name = 't_order' AND EXISTS (
  SELECT 1 FROM batched x WHERE x.table_name = 't_order' AND x.window_start = b.window_start
    AND x.batch_no = b.batch_no AND x.id IS NULL)"""

REJECT_REPROCESS = ORDER_MIRROR_SYNC

SOURCE_TARGET_RECONCILE = """
WITH src AS (
  SELECT name, phone, address AS source_address FROM ods_user
  WHERE name IS NOT NULL AND phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, phone ORDER BY id DESC) = 1),
tgt AS (
  SELECT name, phone, address AS target_address FROM ads_user_income
  WHERE name IS NOT NULL AND phone IS NOT NULL)
SELECT coalesce(s.name, t.name) AS name, coalesce(s.phone, t.phone) AS phone,
       s.source_address, t.target_address,
       CASE WHEN t.name IS NULL THEN 'missing' WHEN s.name IS NULL THEN 'orphan'
            WHEN s.source_address IS NOT DISTINCT FROM t.target_address THEN 'same'
            ELSE 'differs' END AS status
FROM src s FULL OUTER JOIN tgt t ON s.name = t.name AND s.phone = t.phone"""

STALE_TARGET_ROWS = """
SELECT name, phone, address FROM ads_user_income t
WHERE NOT EXISTS (SELECT 1 FROM ods_user u WHERE u.name = t.name AND u.phone = t.phone)"""

TARGET_KEY_CLASHES = """
SELECT name, phone, list(id ORDER BY id) AS ids, max(id) AS kept_id
FROM ods_user WHERE name IS NOT NULL AND phone IS NOT NULL
GROUP BY name, phone HAVING count(*) >= 2"""

PARALLEL_JOBS_SYNC = f"""
SELECT CASE topic WHEN '{PREFIX}.t_user' THEN 'user_income' ELSE 'order_mirror' END AS job,
       substr(topic, {len(PREFIX) + 2}) AS table_name, count(*) AS records
FROM change_messages WHERE topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order') GROUP BY ALL"""

CUSTOM_BATCH_HANDLER = WITH_RECORDS + CHANGED_IDS + """
SELECT u.id, count(o.amount) AS orders,
       CAST(coalesce(sum(o.amount), 0) AS DECIMAL(24, 2)) AS amount
FROM ods_user u LEFT JOIN ods_order o ON o.user_id = u.id
WHERE u.id IN (SELECT id FROM changed)
GROUP BY u.id"""

MISSED_SOURCE_UPDATES = WITH_RECORDS + CHANGED_IDS.replace(
    "SELECT id FROM records", "SELECT id, arrival_ts FROM records") + """,
last AS (SELECT id, max(arrival_ts) AS last_arrival FROM changed GROUP BY id)
SELECT u.id, u.updated_at, l.last_arrival
FROM ods_user u LEFT JOIN last l USING (id)
WHERE l.last_arrival IS NULL OR u.updated_at > l.last_arrival"""

# Final target of the streaming refresh: per the batches of t_user records,
# among fresh rows sharing a full (name, phone) the id whose last batch is
# latest wins (then the highest id); a row with a NULL name or phone is
# inserted once per batch holding its id.
USER_INCOME_SYNC_STREAM = WITH_RECORDS + BATCHED + """,
tuser AS (SELECT * FROM batched WHERE table_name = 't_user' AND id IS NOT NULL),
per_id AS (SELECT id, max({'w': window_start, 'b': batch_no}) AS last_v FROM tuser GROUP BY id),
found AS (SELECT u.id, u.name, u.phone, u.address, p.last_v FROM ods_user u JOIN per_id p USING (id)),
keyed AS (SELECT name, phone, address FROM found WHERE name IS NOT NULL AND phone IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY name, phone ORDER BY last_v DESC, id DESC) = 1),
loose AS (SELECT u.name, u.phone, u.address FROM ods_user u
          JOIN (SELECT DISTINCT id, window_start, batch_no FROM tuser) b USING (id)
          WHERE u.name IS NULL OR u.phone IS NULL)
SELECT name, phone, address FROM keyed
UNION ALL SELECT name, phone, address FROM loose
UNION ALL
SELECT name, phone, address FROM ads_user_income t
WHERE NOT EXISTS (SELECT 1 FROM keyed f WHERE f.name = t.name AND f.phone = t.phone)"""

USER_ORDER_TOTALS_SYNC = WITH_RECORDS[:-2] + f""",
changes AS (SELECT topic, id, user_id FROM records
            WHERE topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order') AND NOT corrupt),
affected AS (
  SELECT id FROM changes WHERE topic = '{PREFIX}.t_user'
  UNION SELECT user_id FROM changes WHERE topic = '{PREFIX}.t_order'
  UNION SELECT user_id FROM ods_order
        WHERE id IN (SELECT id FROM changes WHERE topic = '{PREFIX}.t_order'))
SELECT u.id, u.name, u.phone, count(o.id) AS orders,
       coalesce(sum(o.amount), 0)::DECIMAL(24,2) AS total_amount, max(o.created_at) AS last_order_at
FROM ods_user u LEFT JOIN ods_order o ON o.user_id = u.id
WHERE u.id IN (SELECT id FROM affected) GROUP BY u.id, u.name, u.phone"""

RESUME_START_OFFSETS = f"""
WITH parts AS (SELECT topic, kpartition FROM change_messages
               UNION SELECT topic, kpartition FROM offset_commits)
SELECT g.group_id, p.topic, p.kpartition, coalesce(
  (SELECT c.committed_offset FROM offset_commits c
   WHERE c.group_id = g.group_id AND c.topic = p.topic AND c.kpartition = p.kpartition
   ORDER BY c.committed_at DESC, c.committed_offset DESC LIMIT 1), -1) AS start_offset
FROM parts p, (SELECT DISTINCT group_id FROM offset_commits) g
WHERE p.topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order')"""

MESSAGE_FIELD_PROFILE = WITH_RECORDS + """
once AS (SELECT DISTINCT topic, kpartition, koffset, arrival_ts, js::VARCHAR AS js FROM obj
         WHERE js IS NOT NULL),
found AS (SELECT topic, arrival_ts, js, unnest(json_keys(js::JSON)) AS field FROM once)
SELECT topic, field,
       CASE json_type(js::JSON, '$."' || field || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM found GROUP BY ALL"""

CHANGE_COMMIT_DELAY = """
WITH once AS (SELECT DISTINCT topic, kpartition, koffset, arrival_ts FROM change_messages),
readers AS (SELECT DISTINCT group_id, topic FROM offset_commits),
done AS (
  SELECT r.group_id, o.topic, o.kpartition, o.koffset, o.arrival_ts, min(c.committed_at) AS done_at
  FROM once o JOIN readers r ON r.topic = o.topic
  LEFT JOIN offset_commits c ON c.group_id = r.group_id AND c.topic = o.topic
       AND c.kpartition = o.kpartition AND c.committed_offset > o.koffset
  GROUP BY ALL)
SELECT group_id, topic, CAST(arrival_ts AS DATE) AS day, count(*) AS records,
       count(*) - count(done_at) AS pending,
       avg(epoch_us(done_at) - epoch_us(arrival_ts)) / 1e6 AS avg_delay_s,
       max(epoch_us(done_at) - epoch_us(arrival_ts)) / 1e6 AS max_delay_s
FROM done GROUP BY ALL"""

USER_TAGS_SYNC = WITH_RECORDS + f"""
described AS (
  SELECT p.id, p.user_id, json_extract_string(f.js, '$.tag') AS tag, p.arrival_ts, p.kpartition, p.koffset
  FROM records p JOIN (SELECT DISTINCT topic, kpartition, koffset, js::VARCHAR AS js FROM obj) f
       USING (topic, kpartition, koffset)
  WHERE topic = '{PREFIX}.t_user_tag' AND NOT corrupt AND id IS NOT NULL AND user_id IS NOT NULL
        AND json_type(f.js, '$.tag') = 'VARCHAR'),
current_rows AS (
  SELECT * FROM described
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts DESC, kpartition DESC, koffset DESC) = 1)
SELECT user_id, list(DISTINCT tag ORDER BY tag) AS tags, max(arrival_ts) AS last_arrival
FROM current_rows GROUP BY user_id"""

ORDER_WIDE_STREAM = WITH_RECORDS + HANDLED + """
SELECT o.id, o.user_id, o.amount, o.status, o.updated_at,
       u.name AS user_name, u.phone AS user_phone, u.address AS user_address
FROM ods_order o LEFT JOIN ods_user u ON u.id = o.user_id
WHERE o.id IN (SELECT id FROM handled WHERE table_name = 't_order')
   OR o.user_id IN (SELECT id FROM handled WHERE table_name = 't_user')"""

INDEXED_USER_LOOKUP = WITH_RECORDS + BATCHED + """
SELECT DISTINCT b.window_start, b.batch_no, u.id, u.name, u.phone, u.address
FROM batched b JOIN ods_user u ON u.id = b.id WHERE b.table_name = 't_user'"""

ORDER_MIRROR_AS_OF = WITH_RECORDS + BATCHED + """,
sizes AS (
  SELECT window_start, batch_no,
         CASE WHEN count(*) = 100 THEN max(arrival_ts) ELSE window_start + INTERVAL 10 SECOND END AS written_at
  FROM batched WHERE table_name = 't_order' GROUP BY window_start, batch_no)
SELECT o.id, o.user_id, o.amount, o.status, o.created_at, o.updated_at, max(s.written_at) AS written_at
FROM batched b JOIN sizes s USING (window_start, batch_no) JOIN ods_order o ON o.id = b.id
WHERE b.table_name = 't_order' AND s.written_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'
GROUP BY ALL"""

VERSION_CATCH_UP_STREAM = f"""
WITH latest AS (
  SELECT group_id, kpartition, arg_max(committed_offset, (committed_at, committed_offset)) AS at
  FROM offset_commits WHERE topic = '{PREFIX}.t_user' GROUP BY ALL)
SELECT m.kpartition, m.koffset, m.arrival_ts, m.value
FROM change_messages m
JOIN latest low ON low.kpartition = m.kpartition AND low.group_id = 'user_handle.v2'
JOIN latest high ON high.kpartition = m.kpartition AND high.group_id = 'user_handle.v1'
WHERE m.topic = '{PREFIX}.t_user' AND m.koffset >= low.at AND m.koffset < high.at"""

CONSISTENT_SYNC_POINT = """
WITH groups AS (SELECT DISTINCT group_id, topic, regexp_extract(group_id, '[^.]*$') AS version FROM offset_commits),
todo AS (
  SELECT DISTINCT g.version, m.topic, m.kpartition, m.koffset, m.arrival_ts
  FROM change_messages m JOIN groups g USING (topic)
  WHERE NOT EXISTS (SELECT 1 FROM offset_commits c WHERE c.group_id = g.group_id AND c.topic = m.topic
                    AND c.kpartition = m.kpartition AND c.committed_offset > m.koffset))
SELECT v.version, v.groups, count(t.koffset) AS pending, min(t.arrival_ts) AS consistent_at
FROM (SELECT version, list(DISTINCT group_id ORDER BY group_id) AS groups FROM groups GROUP BY version) v
LEFT JOIN todo t ON t.version = v.version GROUP BY v.version, v.groups"""

START_OFFSETS_BY_TIME = f"""
WITH handled AS (SELECT * FROM change_messages WHERE topic IN ('{PREFIX}.t_user', '{PREFIX}.t_order')),
hours AS (SELECT DISTINCT topic, kpartition, time_bucket(INTERVAL 1 HOUR, created_ts) AS start_time FROM handled)
SELECT h.topic, h.kpartition, h.start_time, min(m.koffset) AS start_offset
FROM hours h JOIN handled m ON m.topic = h.topic AND m.kpartition = h.kpartition AND m.created_ts >= h.start_time
GROUP BY ALL"""

USER_TAG_HISTORY = USER_TAGS_SYNC.split("current_rows AS")[0] + """
steps AS (
  SELECT *, lag(user_id) OVER w AS user_before, lag(tag) OVER w AS tag_before
  FROM (SELECT DISTINCT * FROM described) WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, kpartition, koffset)),
periods AS (
  SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, tag, arrival_ts AS valid_from,
         lead(arrival_ts) OVER w AS valid_to
  FROM steps WHERE user_before IS DISTINCT FROM user_id OR tag_before IS DISTINCT FROM tag
  WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, kpartition, koffset))
SELECT * FROM periods"""

TAG_ORDER_TOTALS_DAILY = USER_TAG_HISTORY.rsplit("SELECT", 1)[0].rstrip() + """,
tagged AS (
  SELECT DISTINCT o.id, o.created_at, o.amount, p.tag
  FROM ods_order o LEFT JOIN periods p
    ON p.user_id = o.user_id AND p.valid_from <= o.created_at AND (p.valid_to > o.created_at OR p.valid_to IS NULL))
SELECT CAST(created_at AS DATE) AS day, tag, count(*) AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_amount
FROM tagged GROUP BY ALL"""

BATCH_SETTING_COMPARE = WITH_RECORDS + HANDLED + """,
settings AS (SELECT * FROM (VALUES (1), (10), (60)) w(window_s), (VALUES (10), (100), (1000)) m(max_records)),
placed AS (
  SELECT h.*, s.*, epoch_us(arrival_ts) // (window_s * 1000000) AS win,
         (row_number() OVER (PARTITION BY table_name, window_s, max_records, epoch_us(arrival_ts) // (window_s * 1000000)
                             ORDER BY arrival_ts, kpartition, koffset) - 1) // max_records AS batch_no
  FROM handled h, settings s),
batches AS (
  SELECT table_name, window_s, max_records, count(*) AS n, count(DISTINCT id) AS keys, sum(epoch_us(arrival_ts)) AS arrived,
         CASE WHEN count(*) = max_records THEN max(epoch_us(arrival_ts)) ELSE (win + 1) * window_s * 1000000 END AS fired
  FROM placed GROUP BY table_name, window_s, max_records, win, batch_no)
SELECT table_name, window_s, max_records, count(*) AS batches, CAST(sum(keys) AS BIGINT) AS lookup_keys,
       CAST(sum(n * fired - arrived) AS DOUBLE) / sum(n) / 1e6 AS avg_wait_s
FROM batches GROUP BY table_name, window_s, max_records"""
