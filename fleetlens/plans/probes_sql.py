"""DuckDB statements that state what some probe queries return."""

from fleetlens.plans.fences_sql import ACTIVE_FENCE_IDS_SQL

PARSED_PROBE_IDS_SQL = r"""
SELECT seq, line,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS area_id,
       regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL AS valid
FROM probe_lines"""


_MATCHED = f"WITH active AS ({ACTIVE_FENCE_IDS_SQL}), parsed AS ({PARSED_PROBE_IDS_SQL.replace('seq, line', 'seq, arrival_ts, line', 1)}), " \
           "matched AS (SELECT * FROM parsed WHERE valid AND area_id IN (SELECT area_id FROM active)) "

MATCHING_PROBES_SQL = _MATCHED + "SELECT seq, arrival_ts, line FROM matched"

PROBES_ON_BOTH_BRANCHES_SQL = _MATCHED + """
SELECT seq, arrival_ts, line, branch FROM matched CROSS JOIN (VALUES (1), (2)) AS b(branch)"""

PROBE_OUTCOMES_PER_MINUTE_SQL = _MATCHED + """
SELECT make_timestamp(epoch_us(p.arrival_ts) // 60000000 * 60000000) AS minute_start,
       count(*) AS probes, count(m.seq) AS matched,
       count(*) - count(m.seq) - count(*) FILTER (WHERE NOT p.valid) AS unmatched,
       count(*) FILTER (WHERE NOT p.valid) AS invalid
FROM parsed p LEFT JOIN matched m USING (seq) GROUP BY ALL"""

TOP_PROBED_FENCES_SQL = _MATCHED + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY probes DESC, area_id) AS INTEGER) AS rank, area_id, probes
  FROM (SELECT area_id, count(*) AS probes FROM matched GROUP BY area_id)
) WHERE rank <= 100"""
