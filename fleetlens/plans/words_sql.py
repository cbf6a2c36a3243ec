"""DuckDB statements that state what the word-count queries return."""

_TOKENS = r"""
WITH split AS (
  SELECT seq, arrival_ts,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines
), tokens AS (
  SELECT seq, arrival_ts, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
  FROM split, range(1, len(words) + 1) AS r(i)
), windowed AS (
  SELECT *, make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start FROM tokens
)
"""

TOKENS_SQL = _TOKENS + "SELECT seq, arrival_ts, pos, word FROM tokens"

WINDOW_TOKEN_TOTALS_SQL = _TOKENS + """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end,
       arg_min(word, (arrival_ts, seq, pos)) AS word, count(*) AS n
FROM windowed GROUP BY window_start"""

WINDOW_WORD_COUNTS_SQL = _TOKENS + """
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS n
FROM windowed GROUP BY window_start, word"""
