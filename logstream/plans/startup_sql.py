"""DuckDB statements that state what the start-up log jobs return.

Each constant is a query over views named after the input tables. They are
written independently of the Spark plans (row-at-a-time JSON functions,
``row_number`` and ``lag`` over whole keys) and serve as checks of them.
"""

# Decoding and validity of start-up messages, as two CTEs: ``classified``
# holds every message with its reject reason, ``logs`` the valid decoded rows.
DECODED_LOGS_CTE = r"""
WITH typed AS (
  SELECT kafka_partition, kafka_offset, msg_key, value, arrival_ts,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) END AS top_type
  FROM startup_messages
), classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN top_type IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN json_type(value, '$.ts') IS NULL OR json_type(value, '$.ts') = 'NULL' THEN NULL
         WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
              AND try_cast(json_extract_string(value, '$.ts') AS BIGINT) IS NOT NULL THEN NULL
         WHEN json_type(value, '$.ts') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(value, '$.ts'), '-?[0-9]+')
              AND try_cast(json_extract_string(value, '$.ts') AS BIGINT) IS NOT NULL THEN NULL
         ELSE 'bad_ts' END AS reason
  FROM typed
), logs AS (
  SELECT kafka_partition, kafka_offset, arrival_ts,
         json_extract_string(value, '$.mid') AS mid,
         json_extract_string(value, '$.uid') AS uid,
         json_extract_string(value, '$.appid') AS appid,
         json_extract_string(value, '$.area') AS area,
         json_extract_string(value, '$.os') AS os,
         json_extract_string(value, '$.ch') AS ch,
         json_extract_string(value, '$.logType') AS "logType",
         json_extract_string(value, '$.vs') AS vs,
         json_extract_string(value, '$.logDate') AS "logDate",
         json_extract_string(value, '$.logHour') AS "logHour",
         json_extract_string(value, '$.logHourMinute') AS "logHourMinute",
         coalesce(try_cast(json_extract_string(value, '$.ts') AS BIGINT), 0) AS ts
  FROM classified WHERE reason IS NULL
)
"""

DECODE_STARTUP_LOGS_SQL = DECODED_LOGS_CTE + """
SELECT kafka_partition, kafka_offset, mid, uid, appid, area, os, ch, "logType", vs,
       "logDate", "logHour", "logHourMinute", ts, make_timestamp(ts * 1000) AS event_time
FROM logs
"""

STARTUP_REJECTS_SQL = DECODED_LOGS_CTE + """
SELECT kafka_partition, kafka_offset, value, reason FROM classified WHERE reason IS NOT NULL
"""

STARTUP_DISTINCT_RECORDS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, msg_key, value, arrival_ts FROM startup_messages
"""

STARTUP_LOAD_ROWS_SQL = DECODED_LOGS_CTE + "SELECT mid, uid, ch, ts FROM logs"

ROUTE_CHANNELS_SQL = DECODED_LOGS_CTE + """
SELECT kafka_partition, kafka_offset, mid, uid, ch, ts,
       [CASE WHEN ch IS NOT DISTINCT FROM 'appstore' THEN 'appstore' ELSE 'other' END] AS tags
FROM logs
"""

APPSTORE_LOGS_SQL = DECODED_LOGS_CTE + "SELECT mid, uid, ch, ts FROM logs WHERE ch = 'appstore'"

OTHER_BRANCH_SQL = DECODED_LOGS_CTE + """
SELECT kafka_partition, kafka_offset, mid, uid, ch, ts FROM logs WHERE ch IS DISTINCT FROM 'appstore'
"""

UNION_BRANCHES_SQL = DECODED_LOGS_CTE + """
SELECT kafka_partition, kafka_offset, mid, uid, ch, ts FROM logs
"""

COMAP_CHANNELS_SQL = DECODED_LOGS_CTE + """
SELECT CASE WHEN ch = 'appstore' THEN 'appstore' ELSE 'other' END AS branch, ch FROM logs
"""

BRANCH_FOLDERS_SQL = DECODED_LOGS_CTE + """
SELECT CASE WHEN ch = 'appstore' THEN 'appstore' ELSE 'other' END AS branch,
       kafka_partition, kafka_offset, mid, uid, ch, ts FROM logs
"""

CHANNEL_WINDOW_COUNTS_TABLE_SQL = DECODED_LOGS_CTE + """
SELECT ch, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       count(ch) AS cnt
FROM (SELECT ch, ts - ((ts % 10000) + 10000) % 10000 AS w FROM logs)
GROUP BY ch, w
"""

CHANNEL_COUNTS_SQL_BATCH_SQL = DECODED_LOGS_CTE + """
SELECT ch, count(ch) AS cnt
FROM (SELECT ch, ts - ((ts % 10000) + 10000) % 10000 AS w FROM logs)
GROUP BY ch, w
"""

CHANNEL_ARRIVAL_TUMBLING_SQL = DECODED_LOGS_CTE + """
SELECT ch, make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end,
       count(*) AS cnt
FROM (SELECT ch, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000 AS w FROM logs)
GROUP BY ch, w
"""

CHANNEL_ARRIVAL_SLIDING_SQL = DECODED_LOGS_CTE + """
SELECT ch, make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end,
       count(*) AS cnt
FROM (SELECT ch, (epoch_us(arrival_ts) // 5000000 - i) * 5000000 AS w
      FROM logs CROSS JOIN range(2) r(i))
GROUP BY ch, w
"""

CHANNEL_EVENT_SLIDING_SQL = DECODED_LOGS_CTE + """
SELECT ch, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 4000) * 1000) AS window_end,
       arg_min(ts, (epoch_us(arrival_ts), kafka_partition, kafka_offset)) AS first_ts, count(*) AS cnt
FROM (SELECT *, (ts - ((ts % 2000) + 2000) % 2000) - i * 2000 AS w
      FROM logs CROSS JOIN range(2) r(i))
GROUP BY ch, w
"""

DEVICE_SESSIONS_SQL = DECODED_LOGS_CTE + """
, marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY mid ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 4000 THEN 1 ELSE 0 END AS brk
  FROM logs
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT mid, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 4000) * 1000) AS window_end,
       arg_min(ts, (epoch_us(arrival_ts), kafka_partition, kafka_offset)) AS first_ts, count(*) AS cnt
FROM numbered GROUP BY mid, sid
"""

_ORDINALS = DECODED_LOGS_CTE + """
, numbered AS (
  SELECT kafka_partition, kafka_offset, ch,
         row_number() OVER (PARTITION BY ch ORDER BY arrival_ts, kafka_partition, kafka_offset) AS ordinal
  FROM logs
)
"""

CHANNEL_RUNNING_COUNTS_SQL = _ORDINALS + """
SELECT kafka_partition, kafka_offset, ch, ordinal, ordinal AS running FROM numbered
"""

CHANNEL_COUNT_TUMBLING_SQL = _ORDINALS + """
SELECT ch, ordinal, CAST(10 AS BIGINT) AS total FROM numbered WHERE ordinal % 10 = 0
"""

CHANNEL_COUNT_SLIDING_SQL = _ORDINALS + """
SELECT ch, ordinal, least(ordinal, 10) AS total FROM numbered WHERE ordinal % 2 = 0
"""

CHANNEL_LATEST_COUNTS_SQL = DECODED_LOGS_CTE + "SELECT ch, count(*) AS cnt FROM logs GROUP BY ch"

CHANNEL_COUNT_HASH_SQL = DECODED_LOGS_CTE + """
SELECT 'channel_count' AS hash, ch AS field, CAST(count(*) AS VARCHAR) AS value
FROM logs WHERE ch IS NOT NULL GROUP BY ch
"""

STARTUP_TOPIC_REPUBLISH_SQL = DECODED_LOGS_CTE + """
SELECT 'StartUpLog(' || concat_ws(',', coalesce(mid, 'null'), coalesce(uid, 'null'),
       coalesce(appid, 'null'), coalesce(area, 'null'), coalesce(os, 'null'), coalesce(ch, 'null'),
       coalesce("logType", 'null'), coalesce(vs, 'null'), coalesce("logDate", 'null'),
       coalesce("logHour", 'null'), coalesce("logHourMinute", 'null'), CAST(ts AS VARCHAR)) || ')' AS value
FROM logs
"""

STARTUP_DOCUMENT_INDEX_SQL = DECODED_LOGS_CTE + """
SELECT 'startup_docs' AS "index", value AS source FROM classified WHERE reason IS NULL OR reason = 'bad_ts'
"""

STARTUP_DOCUMENT_INDEX_IDS_SQL = DECODED_LOGS_CTE + """
SELECT DISTINCT 'startup_docs' AS "index", CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR) AS id,
       value AS source
FROM classified WHERE reason IS NULL OR reason = 'bad_ts'
"""

STARTUP_LOAD_IDEMPOTENT_SQL = DECODED_LOGS_CTE + """
SELECT DISTINCT kafka_partition, kafka_offset, mid, uid, ch, ts FROM logs
"""

MESSAGE_ARCHIVE_HOURLY_SQL = """
SELECT bucket, unnest(list_slice(parts, 1, len(parts) - 1)) AS line
FROM (SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
             string_split_regex(value || chr(10), '\\r\\n|\\r|\\n') AS parts
      FROM startup_messages WHERE value IS NOT NULL)
"""

MESSAGE_ARCHIVE_MINUTE_PARQUET_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H%M') AS bucket, value
FROM startup_messages WHERE value IS NOT NULL
"""

MESSAGE_ARCHIVE_SEQUENCE_LA_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d--%H%M') AS bucket,
       kafka_partition AS rec_key, value
FROM startup_messages WHERE value IS NOT NULL
"""

CHANNEL_ACTIVE_DEVICES_SQL = DECODED_LOGS_CTE + """
, ranked AS (SELECT mid, ch, date_trunc('hour', arrival_ts AT TIME ZONE 'UTC') AS hour_start,
                    row_number() OVER (PARTITION BY mid ORDER BY arrival_ts, kafka_partition, kafka_offset) AS n
             FROM logs WHERE mid IS NOT NULL)
SELECT ch, hour_start, count(DISTINCT mid) AS active_devices, count(CASE WHEN n = 1 THEN 1 END) AS new_devices
FROM ranked GROUP BY ch, hour_start
"""

DEVICE_PROFILES_SQL = DECODED_LOGS_CTE + """
SELECT mid, uid, appid, area, os, ch, vs, ts FROM logs WHERE mid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mid
                           ORDER BY ts DESC, arrival_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""

DEVICE_RETENTION_SQL = DECODED_LOGS_CTE + """
, firsts AS (SELECT mid, ch, date_trunc('hour', arrival_ts) AS cohort_hour
             FROM logs WHERE mid IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY mid ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1)
, sizes AS (SELECT ch, cohort_hour, count(*) AS n FROM firsts GROUP BY ALL)
SELECT f.ch, f.cohort_hour,
       CAST(date_diff('hour', f.cohort_hour, date_trunc('hour', l.arrival_ts)) AS INTEGER) AS hours_later,
       any_value(s.n) AS cohort_devices, count(DISTINCT l.mid) AS active_devices
FROM logs l JOIN firsts f USING (mid)
JOIN sizes s ON s.ch IS NOT DISTINCT FROM f.ch AND s.cohort_hour = f.cohort_hour
GROUP BY 1, 2, 3
"""

STARTUP_DELIVERY_REPORT_SQL = DECODED_LOGS_CTE + """
, records AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) arrival_ts, value, top_type, reason FROM classified)
SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS records, count(value) AS archived,
       count(*) FILTER (top_type = 'OBJECT') AS indexed, count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected
FROM records GROUP BY 1
"""
