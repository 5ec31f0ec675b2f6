"""DuckDB statements that state what the event-line jobs return."""

# Parsing of event lines: ``fields`` drops trailing empty fields the way a
# JVM split does; ``events`` holds the valid lines.
PARSED_EVENTS_CTE = r"""
WITH split_lines AS (
  SELECT line_id, batch_no, value,
         CASE WHEN length(value) > 0 AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS fields
  FROM event_lines
), classified AS (
  SELECT *, CASE WHEN len(fields) < 2 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(fields[2], '-?[0-9]+') OR try_cast(fields[2] AS BIGINT) IS NULL
                 THEN 'bad_ts' END AS reason
  FROM split_lines
), events AS (
  SELECT line_id, batch_no, fields[1] AS key, CAST(fields[2] AS BIGINT) AS ts FROM classified
  WHERE reason IS NULL
)
"""

PARSE_EVENT_LINES_SQL = PARSED_EVENTS_CTE + """
SELECT line_id, batch_no, key, ts, CAST(1 AS BIGINT) AS weight, make_timestamp(ts * 1000) AS event_time
FROM events
"""

EVENT_LINE_REJECTS_SQL = PARSED_EVENTS_CTE + """
SELECT line_id, batch_no, value, reason FROM classified WHERE reason IS NOT NULL
"""

EVENT_TUMBLING_COUNTS_SQL = PARSED_EVENTS_CTE + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 2000) * 1000) AS window_end,
       arg_min(ts, line_id) AS first_ts, count(*) AS cnt
FROM (SELECT *, ts - ((ts % 2000) + 2000) % 2000 AS w FROM events)
GROUP BY key, w
"""

EVENT_SLIDING_COUNTS_SQL = PARSED_EVENTS_CTE + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 4000) * 1000) AS window_end,
       arg_min(ts, line_id) AS first_ts, count(*) AS cnt
FROM (SELECT *, ts - ((ts % 2000) + 2000) % 2000 - i * 2000 AS w FROM events CROSS JOIN range(2) r(i))
GROUP BY key, w
"""

EVENT_SESSIONS_SQL = PARSED_EVENTS_CTE + """
, marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY key ORDER BY ts) IS NULL
                  OR ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) > 4000 THEN 1 ELSE 0 END AS brk
  FROM events
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT key, make_timestamp(min(ts) * 1000) AS window_start, make_timestamp((max(ts) + 4000) * 1000) AS window_end,
       arg_min(ts, line_id) AS first_ts, count(*) AS cnt
FROM numbered GROUP BY key, sid
"""

WINDOW_TIMESTAMP_SETS_SQL = PARSED_EVENTS_CTE + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 2000) * 1000) AS window_end,
       list_sort(list(DISTINCT ts)) AS ts_set
FROM (SELECT *, ts - ((ts % 2000) + 2000) % 2000 AS w FROM events)
GROUP BY key, w
"""
