"""DuckDB statements of the event-line streams (one micro-batch per ``batch_no``, 1 s delay)."""

from logstream.plans.events_sql import PARSED_EVENTS_CTE

_MARKS = """
, batch_list AS (SELECT DISTINCT batch_no FROM event_lines)
, batch_max AS (SELECT batch_no, max(ts) AS m FROM events GROUP BY 1)
, running AS (SELECT batch_no, max(m) OVER (ORDER BY batch_no ROWS UNBOUNDED PRECEDING) AS mm
              FROM batch_list LEFT JOIN batch_max USING (batch_no))
, marks AS (SELECT batch_no, lag(mm, 2) OVER (ORDER BY batch_no) - 1000 AS late FROM running)
"""


def _windows(size: int, slide: int) -> str:
    n = size // slide
    return PARSED_EVENTS_CTE + _MARKS + f"""
, win AS (SELECT e.*, (e.ts - ((e.ts % {slide}) + {slide}) % {slide}) - i * {slide} AS w, marks.late
          FROM events e CROSS JOIN range({n}) r(i) JOIN marks USING (batch_no))
, kept AS (SELECT * FROM win WHERE (late IS NULL OR w + {size} > late)
           AND w + {size} <= (SELECT max(ts) FROM events) - 1000)
"""


EVENT_TUMBLING_STREAM_SQL = _windows(2000, 2000) + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 2000) * 1000) AS window_end,
       arg_min(ts, line_id) AS first_ts, count(*) AS cnt
FROM kept GROUP BY key, w
"""

EVENT_SLIDING_STREAM_SQL = _windows(4000, 2000) + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 4000) * 1000) AS window_end,
       arg_min(ts, line_id) AS first_ts, count(*) AS cnt
FROM kept GROUP BY key, w
"""

WINDOW_TIMESTAMP_SETS_STREAM_SQL = _windows(2000, 2000) + """
SELECT key, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 2000) * 1000) AS window_end,
       list_sort(list(DISTINCT ts)) AS ts_set
FROM kept GROUP BY key, w
"""

LATE_EVENT_DROPS_SQL = PARSED_EVENTS_CTE + _MARKS + """
SELECT e.line_id, e.batch_no, e.key, e.ts FROM events e JOIN marks USING (batch_no)
WHERE marks.late IS NOT NULL AND (e.ts - ((e.ts % 2000) + 2000) % 2000) + 2000 <= marks.late
"""

EVENT_STREAM_HEALTH_SQL = PARSED_EVENTS_CTE + _MARKS + """
, late AS (SELECT e.batch_no, count(*) AS n FROM events e JOIN marks USING (batch_no)
           WHERE marks.late IS NOT NULL AND (e.ts - ((e.ts % 2000) + 2000) % 2000) + 2000 <= marks.late GROUP BY 1)
, valid AS (SELECT batch_no, count(*) AS n FROM events GROUP BY 1)
, every AS (SELECT batch_no, count(*) AS n FROM event_lines GROUP BY 1)
SELECT batch_no, every.n AS lines, every.n - coalesce(valid.n, 0) AS rejected, coalesce(late.n, 0) AS late, mm AS newest_ts
FROM every JOIN running USING (batch_no) LEFT JOIN valid USING (batch_no) LEFT JOIN late USING (batch_no)
"""
