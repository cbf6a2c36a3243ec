"""Fence geometry: decoding ``area_data`` and point-in-circle tests.

``area_data`` is a JSON array of points
``{"dataSn","longitude","latitude","radiusLength","dataStatus"}``.  The
text is trimmed; NULL, empty or blank text gives a NULL point list and
``[]`` an empty one.  Points keep array order (not ``dataSn`` order) and a
missing field is 0.  Text that is not a JSON array of objects, or a point
value that is not an integer of its field's range, is bad geometry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json_reports import json_trim

# Point fields: (JSON key, output column, Spark type).
POINT_FIELDS = (
    ("dataSn", "data_sn", "int"),
    ("longitude", "longitude", "int"),
    ("latitude", "latitude", "int"),
    ("radiusLength", "radius_length", "int"),
    ("dataStatus", "data_status", "bigint"),
)

_INTEGER_TEXT = "^[+-]?[0-9]+\\z"

OK = "ok"
NULL_FIELD = "null_field"
BAD_GEOMETRY = "bad_geometry"

EARTH_RADIUS_M = 6_371_000.0


def _number(raw: Column, dtype: str) -> Column:
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(dtype))


def classify_fences(fences: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'null_field', 'bad_geometry') and ``points``.

    ``points`` is the decoded list (NULL for blank geometry or when the row
    is not ok).  The parse result is expanded with a generator so that it
    is computed once per row even when callers filter on ``status``.
    """
    cols = fences.columns
    text = F.col("_geo_text")
    staged = fences.select(*cols, json_trim(F.col("area_data")).alias("_geo_text"))
    # The empty list at the end is only met there when the text is one whole JSON value.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",[]]")), "array<array<map<string,string>>>",
                         {"allowSingleQuotes": "false"})
    staged = staged.select(*cols, "_geo_text", F.inline(F.array(F.struct(parsed.alias("_parsed")))))
    whole = (F.size("_parsed") == 2) & (F.size(F.col("_parsed")[1]) == 0)
    pts = F.when(whole, F.col("_parsed")[0])
    blank = F.coalesce(text == F.lit(""), F.lit(True))

    def point_ok(p: Column) -> Column:
        ok = p.isNotNull()
        for key, _, dtype in POINT_FIELDS:
            raw = p.getItem(key)
            ok = ok & (raw.isNull() | _number(raw, dtype).isNotNull())
        return ok

    def to_point(p: Column) -> Column:
        return F.struct(*[F.coalesce(_number(p.getItem(key), dtype), F.lit(0).cast(dtype)).alias(name)
                          for key, name, dtype in POINT_FIELDS])

    geometry_ok = blank | (text.startswith("[") & pts.isNotNull()
                           & F.forall(pts, point_ok))
    null_field = (F.col("area_type").isNull() | F.col("last_update_time").isNull()
                  | F.col("area_prop").isNull())
    status = (F.when(null_field, F.lit(NULL_FIELD))
              .when(~geometry_ok, F.lit(BAD_GEOMETRY)).otherwise(F.lit(OK)))
    points = F.when((status == F.lit(OK)) & ~blank, F.transform(pts, to_point))
    return staged.select(*cols, status.alias("status"), points.alias("points"))


def haversine_m(lat1_deg: Column, lon1_deg: Column, lat2_deg: Column, lon2_deg: Column) -> Column:
    """Great-circle distance in metres between two points in degrees, null without both."""
    lat1, lon1 = F.radians(lat1_deg), F.radians(lon1_deg)
    lat2, lon2 = F.radians(lat2_deg), F.radians(lon2_deg)
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))
