"""DuckDB statements that state what the report queries return.

They run over views named after the tables and serve as an independent
check of the Spark plans: the decoding rules are written again with
DuckDB's strict JSON functions instead of Spark's parser.
"""

# Report lines with their outcome and decoded fields.
CLASSIFIED_REPORT_LINES_SQL = r"""
WITH t AS (
  SELECT seq, arrival_ts, line, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS x
  FROM report_lines
), o AS (
  SELECT *, CASE WHEN x = '' OR x = 'null' THEN 'dropped'
                 WHEN json_valid(x) AND json_type(x) = 'OBJECT' THEN 'object'
                 ELSE 'malformed' END AS kind,
         lower(x) AS lx
  FROM t
), v AS (
  SELECT seq, arrival_ts, line, kind,
         CASE WHEN kind = 'object' THEN json_extract(lx, '$.tid') END AS v_tid,
         CASE WHEN kind = 'object' THEN json_extract(lx, '$.gpstime') END AS v_gps,
         CASE WHEN kind = 'object' THEN json_extract(lx, '$.lat') END AS v_lat,
         CASE WHEN kind = 'object' THEN json_extract(lx, '$.lon') END AS v_lon
  FROM o
), n AS (
  SELECT seq, arrival_ts, line, kind,
         CASE WHEN v_tid IS NULL OR json_type(v_tid) = 'NULL' THEN 0::BIGINT
              WHEN json_type(v_tid) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_tid::VARCHAR AS BIGINT)
              WHEN json_type(v_tid) = 'VARCHAR' AND regexp_full_match(v_tid ->> '$', '[+-]?[0-9]+')
                THEN TRY_CAST(v_tid ->> '$' AS BIGINT) END AS terminal_id,
         CASE WHEN v_gps IS NULL OR json_type(v_gps) = 'NULL' THEN 0::BIGINT
              WHEN json_type(v_gps) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_gps::VARCHAR AS BIGINT)
              WHEN json_type(v_gps) = 'VARCHAR' AND regexp_full_match(v_gps ->> '$', '[+-]?[0-9]+')
                THEN TRY_CAST(v_gps ->> '$' AS BIGINT) END AS gps_time,
         CASE WHEN v_lat IS NULL OR json_type(v_lat) = 'NULL' THEN 0::INTEGER
              WHEN json_type(v_lat) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_lat::VARCHAR AS INTEGER)
              WHEN json_type(v_lat) = 'VARCHAR' AND regexp_full_match(v_lat ->> '$', '[+-]?[0-9]+')
                THEN TRY_CAST(v_lat ->> '$' AS INTEGER) END AS lat,
         CASE WHEN v_lon IS NULL OR json_type(v_lon) = 'NULL' THEN 0::INTEGER
              WHEN json_type(v_lon) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_lon::VARCHAR AS INTEGER)
              WHEN json_type(v_lon) = 'VARCHAR' AND regexp_full_match(v_lon ->> '$', '[+-]?[0-9]+')
                THEN TRY_CAST(v_lon ->> '$' AS INTEGER) END AS lon
  FROM v
)
SELECT seq, arrival_ts, line,
       CASE WHEN kind = 'dropped' THEN 'dropped'
            WHEN kind = 'object' AND terminal_id IS NOT NULL AND gps_time IS NOT NULL
                 AND lat IS NOT NULL AND lon IS NOT NULL THEN 'decoded'
            ELSE 'malformed' END AS outcome,
       terminal_id, gps_time, lat, lon
FROM n
"""

# UTC hour and day of a timestamp, whatever the session time zone.
_HOUR = "make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000)"
_DAY = "CAST(make_timestamp(epoch_us(arrival_ts) // 86400000000 * 86400000000) AS DATE)"

_REPORTS = f"WITH classified AS ({CLASSIFIED_REPORT_LINES_SQL}), " \
           "reports AS (SELECT seq, arrival_ts, terminal_id, gps_time, lat, lon " \
           "FROM classified WHERE outcome = 'decoded') "

DECODED_REPORTS_SQL = _REPORTS + "SELECT * FROM reports"

MALFORMED_REPORT_LINES_SQL = (f"WITH classified AS ({CLASSIFIED_REPORT_LINES_SQL}) "
                              "SELECT seq, arrival_ts, line FROM classified WHERE outcome = 'malformed'")

REPORT_OUTCOMES_PER_HOUR_SQL = (f"WITH classified AS ({CLASSIFIED_REPORT_LINES_SQL}) "
                                f"SELECT {_HOUR} AS hour_start, outcome, "
                                "count(*) AS lines FROM classified GROUP BY ALL")

REPORTS_PER_TERMINAL_HOUR_SQL = _REPORTS + f"""
SELECT terminal_id, {_HOUR} AS hour_start, count(*) AS reports,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM reports GROUP BY ALL"""

DISTINCT_TERMINALS_PER_HOUR_SQL = _REPORTS + f"""
SELECT {_HOUR} AS hour_start, count(DISTINCT terminal_id) AS terminals
FROM reports GROUP BY ALL"""

LATE_REPORTS_SQL = _REPORTS + """
SELECT seq, terminal_id, arrival_ts, gps_time, epoch_ms(arrival_ts) - gps_time AS delay_ms
FROM reports WHERE gps_time > 0 AND epoch_ms(arrival_ts) - gps_time > 120000"""

TOP_REPORTING_TERMINALS_SQL = _REPORTS + f"""
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY reports DESC, terminal_id) AS INTEGER) AS rank,
         terminal_id, reports
  FROM (SELECT {_DAY} AS day, terminal_id, count(*) AS reports FROM reports GROUP BY ALL)
) WHERE rank <= 10"""

REPORT_RETRANSMISSIONS_SQL = """
SELECT line, count(*) AS copies,
       arg_min(seq, (arrival_ts, seq)) AS first_seq, min(arrival_ts) AS first_arrival_ts,
       arg_max(seq, (arrival_ts, seq)) AS last_seq, max(arrival_ts) AS last_arrival_ts
FROM report_lines GROUP BY line HAVING count(*) >= 2"""

DEDUPLICATED_REPORTS_SQL = _REPORTS + """
SELECT terminal_id, gps_time, lat, lon, arg_min(seq, (arrival_ts, seq)) AS seq,
       min(arrival_ts) AS arrival_ts, count(*) AS copies
FROM reports GROUP BY terminal_id, gps_time, lat, lon"""

LATEST_TERMINAL_POSITION_SQL = _REPORTS + """
SELECT terminal_id, arg_max(gps_time, (gps_time, arrival_ts, seq)) AS gps_time,
       arg_max(lat, (gps_time, arrival_ts, seq)) AS lat, arg_max(lon, (gps_time, arrival_ts, seq)) AS lon,
       arg_max(seq, (gps_time, arrival_ts, seq)) AS seq,
       arg_max(arrival_ts, (gps_time, arrival_ts, seq)) AS arrival_ts, count(*) AS updates
FROM reports WHERE gps_time > 0 GROUP BY terminal_id"""
