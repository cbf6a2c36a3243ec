"""Lenient decoding of JSON position reports, as Spark column expressions.

A report line is one JSON object such as
``{"tId":7,"gpsTime":1772409779666,"lat":34146927,"lon":102711003}``.

Rules:

* JSON white space around the text is ignored.
* An empty or white-space line, or the literal ``null``, is *dropped*.
* An object decodes to one report.  Keys ``tId``, ``gpsTime``, ``lat`` and
  ``lon`` match ignoring case (the last matching key wins); other keys are
  ignored.  A value is a JSON integer or a string holding a decimal
  integer (optional sign, ASCII digits).  A missing key or JSON ``null``
  gives 0, so ``{}`` is a report of terminal 0.
* ``tId`` and ``gpsTime`` must fit 64 bits, ``lat`` and ``lon`` 32 bits.
* Anything else is *malformed* and goes to a quarantine.

Everything runs inside the JVM, as plain column expressions.  Most senders
write the four fields in the order above as plain integers; such a line is
split at its numbers, which costs far less than the one ``from_json`` that
every other line takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECODED = "decoded"
DROPPED = "dropped"
MALFORMED = "malformed"

# Report fields: (JSON key, output column, Spark type).
REPORT_FIELDS = (
    ("tId", "terminal_id", "bigint"),
    ("gpsTime", "gps_time", "bigint"),
    ("lat", "lat", "int"),
    ("lon", "lon", "int"),
)

# A second array element closes the text: it is only met where it stands
# when the text before it is one whole JSON value.
_CLOSING = ',{"_end":"1"}]'
_JSON_WS = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z"
_INTEGER_TEXT = "^[+-]?[0-9]+\\z"
# Numbers of so few digits always fit, and none begins with a needless zero.
_PLAIN_REPORT = "^\\{" + ", ?".join(
    f'"{key}": ?(?:0|-?[1-9][0-9]{{0,{17 if dtype == "bigint" else 8}}}+)' for key, _, dtype in REPORT_FIELDS) + "\\}\\z"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def json_trim(line: Column) -> Column:
    """Strip JSON white space (space, tab, CR, LF) from both ends."""
    return F.regexp_replace(line, _JSON_WS, "")


def is_plain_report(line: Column) -> Column:
    """Whether a line surely decodes, told without parsing it."""
    return F.coalesce(line.rlike(_PLAIN_REPORT), F.lit(False))


def _last_value(entries: Column, key: str) -> Column:
    """Value of the last entry whose key matches, ignoring case."""
    named = F.filter(entries, lambda entry: F.lower(entry["key"]) == key.lower())
    return F.try_element_at(named, F.lit(-1))["value"]


def classify_reports(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``outcome`` and the report fields to every line.

    ``outcome`` is 'decoded', 'dropped' or 'malformed'; ``terminal_id``,
    ``gps_time``, ``lat`` and ``lon`` are NULL unless decoded.

    The trimmed text of a line that is no plain report is parsed once, as the
    first element of an array whose second is known, so broken JSON and text
    after the object show.  Numbers keep their literal text, and a repeated key
    its last value.
    """
    cols = lines.columns
    text, plain = F.col("_text"), F.col("_plain")
    numbers = F.when(is_plain_report(F.col(line)), F.split(line, "[^0-9-]+"))  # begins with an empty text
    staged = lines.select(*cols, F.inline(F.array(F.struct(numbers.alias("_numbers")))))
    staged = staged.select(*cols, F.when(F.col("_numbers").isNotNull(), F.struct(
        *[F.col("_numbers")[i].cast(dtype).alias(name) for i, (_, name, dtype) in enumerate(REPORT_FIELDS, 1)])).alias("_plain"))
    staged = staged.select(*cols, "_plain", json_trim(F.when(plain.isNull(), F.col(line))).alias("_text"))
    # Expanding the parsed object with a generator materialises it once per
    # line: later filters on the outcome stay above the Generate instead of
    # being inlined (and the JSON re-parsed) at every field reference.
    # A failed parse costs many times a good one, so cut-off lines are spared it.
    parsed = F.when(text.startswith("{") & text.endswith("}"), F.from_json(
        F.concat(F.lit("["), text, F.lit(_CLOSING)), "array<map<string,string>>", _PARSE_OPTIONS))

    def texts(value: Column) -> Column:
        whole = (F.size(value) == 2) & value[0].isNotNull() & (value[1]["_end"] == "1")
        entries = F.map_entries(value[0])
        return F.struct(whole.alias("_whole"), *[_last_value(entries, key).alias(f"_{name}") for key, name, _ in REPORT_FIELDS])

    staged = staged.select(*cols, "_plain", "_text", F.inline(F.transform(F.array(parsed), texts)))
    ok = F.coalesce(F.col("_whole"), F.lit(False))
    values = []
    for _, name, dtype in REPORT_FIELDS:
        raw = F.col(f"_{name}")
        number = F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(dtype))
        ok = ok & (raw.isNull() | number.isNotNull())
        values.append((name, F.coalesce(plain[name], number, F.lit(0).cast(dtype))))
    blank = F.coalesce(text == F.lit(""), F.lit(True)) | (text == F.lit("null"))
    outcome = F.when(plain.isNotNull(), F.lit(DECODED)).when(blank, F.lit(DROPPED)).when(ok, F.lit(DECODED)).otherwise(F.lit(MALFORMED))
    decoded = outcome == F.lit(DECODED)
    return staged.select(*cols, outcome.alias("outcome"),
                         *[F.when(decoded, value).alias(name) for name, value in values])


def malformed_reports(lines: DataFrame, line: str = "line") -> DataFrame:
    """The lines that cannot be decoded; plain reports are passed over without decoding them."""
    others = lines.where(~is_plain_report(F.col(line)))
    return classify_reports(others, line).where(F.col("outcome") == MALFORMED).select(*lines.columns)
