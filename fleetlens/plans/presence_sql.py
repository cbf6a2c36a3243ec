"""DuckDB statements that state what the presence queries return.

Independent of the Spark scan: they number runs (a new run starts at a
terminal's first report and after every gap of 60 s or more), give every
run the pending count it inherits (for threshold 2: the parity of the
number of one-report runs since the last run of two or more reports) and
count within the run, with plain windows over each terminal.
"""

from fleetlens.plans.reports_sql import CLASSIFIED_REPORT_LINES_SQL

_RUNS = f"""
WITH classified AS ({CLASSIFIED_REPORT_LINES_SQL}),
r AS (SELECT seq, arrival_ts, epoch_us(arrival_ts) AS t, terminal_id, gps_time, lat, lon
      FROM classified WHERE outcome = 'decoded'),
w AS (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY t, seq) AS idx,
             lag(t) OVER (PARTITION BY terminal_id ORDER BY t, seq) AS prev_t,
             lead(t) OVER (PARTITION BY terminal_id ORDER BY t, seq) AS next_t
      FROM r),
s AS (SELECT *, CASE WHEN prev_t IS NULL OR t - prev_t >= 60000000 THEN 1 ELSE 0 END AS is_start,
             (next_t IS NULL OR next_t - t >= 60000000) AS run_end
      FROM w),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY terminal_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
      FROM s),
sizes AS (SELECT terminal_id, run, count(*) AS size, min(idx) AS first_idx FROM n GROUP BY ALL),
carried AS (SELECT *, coalesce(max(CASE WHEN size >= 2 THEN run END) OVER (
                 PARTITION BY terminal_id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS big
            FROM sizes),
counted AS (SELECT n.*, (c.run - 1 - c.big) % 2 + (n.idx - c.first_idx + 1) AS upload_count
            FROM n JOIN carried c USING (terminal_id, run)),
sessions AS (SELECT o.terminal_id, o.arrival_ts AS online_ts,
                    e.arrival_ts + INTERVAL 60 SECOND AS offline_ts, e.arrival_ts AS last_report_ts,
                    e.idx - o.idx + 1 AS reports, o.gps_time, o.lat, o.lon, o.seq AS online_seq
             FROM counted o JOIN counted e
               ON o.terminal_id = e.terminal_id AND o.run = e.run
             WHERE o.upload_count = 2 AND e.upload_count >= 2 AND e.run_end),
events AS (SELECT terminal_id, 'ONLINE' AS status, online_ts AS event_ts, gps_time, lat, lon, online_seq,
                  '终端' || terminal_id || '上线！' AS message FROM sessions
           UNION ALL
           SELECT terminal_id, 'OFFLINE', offline_ts, gps_time, lat, lon, online_seq,
                  '终端' || terminal_id || '下线！' FROM sessions)
"""

UPLOAD_COUNTS_SQL = _RUNS + """
SELECT seq, terminal_id, arrival_ts, upload_count, upload_count >= 2 AS online FROM counted"""

PRESENCE_SESSIONS_SQL = _RUNS + """
SELECT terminal_id, online_ts, offline_ts, last_report_ts, reports, gps_time, lat, lon FROM sessions"""

PRESENCE_EVENTS_SQL = _RUNS + "SELECT * FROM events"

PRESENCE_MESSAGES_SQL = _RUNS + "SELECT terminal_id, event_ts, message FROM events"

PENDING_TERMINALS_SQL = _RUNS + """
SELECT terminal_id, arg_max(upload_count, idx) AS pending_count, max(arrival_ts) AS last_arrival_ts,
       arg_max(seq, idx) AS last_seq
FROM counted GROUP BY terminal_id HAVING arg_max(upload_count >= 2, idx) = false"""

TERMINAL_ACTIVITY_SUMMARY_SQL = _RUNS + """
SELECT c.terminal_id, count(*) AS reports,
       count(DISTINCT CAST(make_timestamp(epoch_us(c.arrival_ts) // 86400000000 * 86400000000) AS DATE)) AS days,
       coalesce(any_value(s.sessions), 0) AS sessions, coalesce(any_value(s.online_seconds), 0.0) AS online_seconds,
       min(c.arrival_ts) AS first_arrival_ts, max(c.arrival_ts) AS last_arrival_ts
FROM counted c LEFT JOIN (
  SELECT terminal_id, count(*) AS sessions,
         sum(epoch_us(offline_ts) - epoch_us(online_ts)) / 1000000.0 AS online_seconds
  FROM sessions GROUP BY terminal_id) s USING (terminal_id)
GROUP BY c.terminal_id"""

ONLINE_AT_LAST_ARRIVAL_SQL = _RUNS + """
SELECT terminal_id, online_ts AS online_since, online_seq, gps_time, lat, lon FROM sessions
WHERE online_ts <= (SELECT max(arrival_ts) FROM report_lines)
  AND offline_ts > (SELECT max(arrival_ts) FROM report_lines)"""

ONLINE_STATE_LOOKUPS_SQL = _RUNS + """
SELECT q.lookup_id, q.terminal_id, q.asked_at, s.online_ts AS online_since, s.online_seq,
       s.gps_time, s.lat, s.lon
FROM state_lookups q JOIN sessions s
  ON q.terminal_id = s.terminal_id AND s.online_ts <= q.asked_at AND s.offline_ts > q.asked_at"""

DAILY_ONLINE_SECONDS_SQL = _RUNS + """
, spans AS (SELECT terminal_id, epoch_us(online_ts) AS a, epoch_us(offline_ts) AS b FROM sessions)
SELECT terminal_id, CAST(make_timestamp(d * 86400000000) AS DATE) AS day,
       sum(least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000)) / 1000000.0 AS online_seconds,
       count(*) AS sessions
FROM spans, range(a // 86400000000, (b - 1) // 86400000000 + 1) AS r(d)
WHERE least(b, (d + 1) * 86400000000) - greatest(a, d * 86400000000) > 0
GROUP BY terminal_id, d"""
