"""DuckDB statements that state what the word-count jobs return."""

TOKENS_CTE = r"""
WITH tokenised AS (
  SELECT line_id,
         CASE WHEN length(value) > 0 AND rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), tokens AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM tokenised
)
"""

WORD_TOKENS_SQL = TOKENS_CTE + "SELECT line_id, pos, word FROM tokens"

WORD_COUNTS_SQL = TOKENS_CTE + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

WORD_COUNT_TEXT_EXPORT_SQL = TOKENS_CTE + r"""
SELECT unnest(list_slice(parts, 1, len(parts) - 1)) AS line
FROM (SELECT string_split_regex(word || ',' || CAST(count(*) AS VARCHAR) || chr(10), '\r\n|\r|\n') AS parts
      FROM tokens GROUP BY word)
"""
