"""DuckDB statements of the watermarked start-up streams (one micro-batch per arrival minute).

``M(j)`` is the largest time of valid rows in micro-batches 1..j; a row of
micro-batch ``j`` is dropped from a window ending at or before ``M(j-2)``
(delay 0), and the windows ending at or before ``M(last)`` are emitted.
"""

from logstream.plans.startup_sql import DECODED_LOGS_CTE

_MINUTE = "strftime(arrival_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M')"

# Late marks per micro-batch for a time column ``{t}`` in ms.
_MARKS = f"""
, batch_list AS (SELECT DISTINCT {_MINUTE} AS b FROM startup_messages)
, batch_max AS (SELECT {_MINUTE} AS b, max({{t}}) AS m FROM logs GROUP BY 1)
, running AS (SELECT b, max(m) OVER (ORDER BY b ROWS UNBOUNDED PRECEDING) AS mm
              FROM batch_list LEFT JOIN batch_max USING (b))
, marks AS (SELECT b, lag(mm, 2) OVER (ORDER BY b) AS late FROM running)
"""

_EVENT_MS = "ts"
_ARRIVAL_MS = "(epoch_us(arrival_ts) // 1000)"

_TUMBLE_10S_KEPT = DECODED_LOGS_CTE + _MARKS.format(t=_EVENT_MS) + f"""
, win AS (SELECT l.ch, l.ts - ((l.ts % 10000) + 10000) % 10000 AS w, marks.late
          FROM logs l JOIN marks ON {_MINUTE.replace('arrival_ts', 'l.arrival_ts')} = marks.b)
, kept AS (SELECT * FROM win WHERE (late IS NULL OR w + 10000 > late)
           AND w + 10000 <= (SELECT max(ts) FROM logs))
"""

CHANNEL_COUNTS_SQL_STREAM_SQL = _TUMBLE_10S_KEPT + "SELECT ch, count(ch) AS cnt FROM kept GROUP BY ch, w"

CHANNEL_WINDOW_COUNTS_STREAM_SQL = _TUMBLE_10S_KEPT + """
SELECT ch, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       count(ch) AS cnt
FROM kept GROUP BY ch, w
"""

CHANNEL_ARRIVAL_SLIDING_STREAM_SQL = DECODED_LOGS_CTE + _MARKS.format(t=_ARRIVAL_MS) + f"""
, win AS (SELECT l.ch, ({_ARRIVAL_MS.replace('arrival_ts', 'l.arrival_ts')} // 5000 - i) * 5000 AS w, marks.late
          FROM logs l CROSS JOIN range(2) r(i)
          JOIN marks ON {_MINUTE.replace('arrival_ts', 'l.arrival_ts')} = marks.b)
, kept AS (SELECT * FROM win WHERE (late IS NULL OR w + 10000 > late)
           AND w + 10000 <= (SELECT max({_ARRIVAL_MS}) FROM logs))
SELECT ch, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       count(*) AS cnt
FROM kept GROUP BY ch, w
"""

CHANNEL_COUNT_CORRECTIONS_SQL = _TUMBLE_10S_KEPT + """
, streamed AS (SELECT ch, w, count(ch) AS cnt FROM kept GROUP BY ch, w)
, complete AS (SELECT ch, ts - ((ts % 10000) + 10000) % 10000 AS w, count(ch) AS cnt FROM logs GROUP BY 1, 2)
SELECT ch, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 10000) * 1000) AS window_end,
       coalesce(streamed.cnt, 0) AS streamed_cnt, complete.cnt AS full_cnt
FROM complete LEFT JOIN streamed USING (ch, w)
WHERE w + 10000 <= (SELECT max(ts) FROM logs) AND complete.cnt <> coalesce(streamed.cnt, 0)
"""

CHANNEL_TOTALS_CHANGELOG_SQL = DECODED_LOGS_CTE + """
, minutes AS (SELECT ch, date_trunc('minute', arrival_ts) AS minute, count(*) AS added FROM logs GROUP BY ALL)
, totals AS (SELECT ch, minute, added, sum(added) OVER (PARTITION BY ch ORDER BY minute) AS total FROM minutes)
SELECT minute, true AS is_add, ch, total::BIGINT AS total FROM totals
UNION ALL
SELECT minute, false, ch, (total - added)::BIGINT FROM totals WHERE total > added
"""
