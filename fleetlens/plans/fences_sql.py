"""DuckDB statements that state what some fence queries return."""

ACTIVE_WHITELIST_SQL = """
SELECT area_id, terminal_id FROM area_fence_whitelist WHERE del_flg = 0"""

FENCE_CHANGE_AUDIT_SQL = """
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM area_fence_changes)
SELECT area_id, count(*) AS changes, min(changed_at) AS first_changed_at,
       max(changed_at) AS last_changed_at, arg_max(op, (changed_at, change_id)) AS last_op
FROM changes GROUP BY area_id"""

# Fence rows with del_flag = 0 and two checks: the required fields are set,
# and the geometry is blank or a JSON array of objects whose point values
# are integers.
CHECKED_FENCES_SQL = r"""
SELECT area_id, area_data, x,
       area_type IS NOT NULL AND last_update_time IS NOT NULL AND area_prop IS NOT NULL AS fields_ok,
       CASE WHEN x IS NULL OR x = '' THEN true
            WHEN NOT json_valid(x) THEN false
            WHEN json_type(x) <> 'ARRAY' THEN false
            ELSE coalesce(list_bool_and(list_transform(json_extract(x, '$[*]'), lambda e:
              json_type(e) = 'OBJECT'
              AND coalesce(json_type(e, '$.dataSn') IN ('NULL', 'BIGINT', 'UBIGINT')
                           AND TRY_CAST(e ->> '$.dataSn' AS INTEGER) IS NOT NULL
                           OR json_type(e, '$.dataSn') = 'NULL', true)
              AND coalesce(json_type(e, '$.longitude') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(e ->> '$.longitude' AS INTEGER) IS NOT NULL
                           OR json_type(e, '$.longitude') = 'NULL', true)
              AND coalesce(json_type(e, '$.latitude') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(e ->> '$.latitude' AS INTEGER) IS NOT NULL
                           OR json_type(e, '$.latitude') = 'NULL', true)
              AND coalesce(json_type(e, '$.radiusLength') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(e ->> '$.radiusLength' AS INTEGER) IS NOT NULL
                           OR json_type(e, '$.radiusLength') = 'NULL', true)
              AND coalesce(json_type(e, '$.dataStatus') IN ('BIGINT', 'UBIGINT')
                           AND TRY_CAST(e ->> '$.dataStatus' AS BIGINT) IS NOT NULL
                           OR json_type(e, '$.dataStatus') = 'NULL', true))), true) END AS geometry_ok
FROM (
  SELECT area_id, area_type, last_update_time, area_prop, area_data,
         regexp_replace(area_data, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS x
  FROM area_fence WHERE del_flag = 0
)
"""

ACTIVE_FENCE_IDS_SQL = f"SELECT area_id FROM ({CHECKED_FENCES_SQL}) WHERE fields_ok AND geometry_ok"

FENCE_GEOMETRY_QUARANTINE_SQL = f"""
SELECT area_id, CASE WHEN NOT fields_ok THEN 'null_field' ELSE 'bad_geometry' END AS reason, area_data
FROM ({CHECKED_FENCES_SQL}) WHERE NOT (fields_ok AND geometry_ok)"""

FENCE_POINTS_SQL = f"""
WITH pts AS (
  SELECT area_id, CASE WHEN x IS NOT NULL AND x <> '' THEN json_extract(x, '$[*]') END AS points
  FROM ({CHECKED_FENCES_SQL}) WHERE fields_ok AND geometry_ok
)
SELECT area_id, CAST(i AS INTEGER) AS pos,
       coalesce(TRY_CAST(points[i + 1] ->> '$.dataSn' AS INTEGER), 0) AS data_sn,
       coalesce(TRY_CAST(points[i + 1] ->> '$.longitude' AS INTEGER), 0) AS longitude,
       coalesce(TRY_CAST(points[i + 1] ->> '$.latitude' AS INTEGER), 0) AS latitude,
       coalesce(TRY_CAST(points[i + 1] ->> '$.radiusLength' AS INTEGER), 0) AS radius_length,
       coalesce(TRY_CAST(points[i + 1] ->> '$.dataStatus' AS BIGINT), 0) AS data_status
FROM pts, range(coalesce(len(points), 0)) AS r(i)"""

FENCE_BOUNDING_BOXES_SQL = f"""
SELECT area_id, count(*) AS points, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, max(radius_length) AS max_radius
FROM ({FENCE_POINTS_SQL}) GROUP BY area_id"""

_ACTIVE = f"WITH active AS ({ACTIVE_FENCE_IDS_SQL}), " \
          "entries AS (SELECT area_id, terminal_id FROM area_fence_whitelist WHERE del_flg = 0) "

FENCE_WHITELIST_PAIRS_SQL = _ACTIVE + "SELECT * FROM entries WHERE area_id IN (SELECT area_id FROM active)"

WHITELIST_ORPHANS_SQL = _ACTIVE + """
SELECT area_id, terminal_id,
       CASE WHEN area_id IN (SELECT area_id FROM area_fence) THEN 'not_active' ELSE 'no_fence' END AS reason
FROM entries WHERE area_id IS NULL OR area_id NOT IN (SELECT area_id FROM active)"""

FENCE_WHITELIST_COUNTS_SQL = _ACTIVE + """
SELECT a.area_id, count(DISTINCT e.terminal_id) AS terminals, count(e.area_id) AS entries
FROM active a LEFT JOIN entries e ON a.area_id = e.area_id GROUP BY a.area_id"""

# The fence table after every change: the last distinct change of a fence
# in (changed_at, change_id) order replaces the dump row or removes it.
FENCES_AFTER_CHANGES_SQL = """
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM area_fence_changes),
last AS (
  SELECT area_id, arg_max(struct_pack(op := op, area_type := area_type, last_update_time := last_update_time,
                                      del_flag := del_flag, area_prop := area_prop, area_data := area_data),
                          (changed_at, change_id)) AS v
  FROM changes GROUP BY area_id
)
SELECT area_id, area_type, last_update_time, del_flag, area_prop, area_data
FROM area_fence WHERE area_id NOT IN (SELECT area_id FROM last)
UNION ALL
SELECT area_id, v.area_type, v.last_update_time, v.del_flag, v.area_prop, v.area_data
FROM last WHERE v.op <> 'delete'"""

# The fence table at the default moment of the as-of query, 2026-03-03 12:00 UTC.
FENCES_AS_OF_DEFAULT_SQL = FENCES_AFTER_CHANGES_SQL.replace(
    "SELECT DISTINCT ON (change_id) * FROM area_fence_changes",
    "SELECT DISTINCT ON (change_id) * FROM area_fence_changes "
    "WHERE epoch_us(changed_at) <= epoch_us(TIMESTAMPTZ '2026-03-03 12:00:00+00')")
