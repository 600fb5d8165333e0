"""Validate raw gateway JSON lines and type the good ones as readings.

A line is good when, after one leading byte-order mark is dropped, it is a
strict RFC 8259 JSON object with

* ``ts``: a string ``YYYY-MM-DD HH:MM:SS`` (or ``T`` for the space), with an
  optional ``.`` and 1-6 fraction digits, naming a real calendar time;
* ``sensor``: a string that is not blank once trimmed;
* ``temperature_value`` / ``sound_value``: absent, null, a JSON number or a
  string holding a plain decimal number.

Spark's own JSON reader is lenient by design (it accepts NaN, single quotes
and trailing text), so the strict parse of one line is a small Python helper
run through an Arrow-batched pandas UDF.  It only classifies the JSON value
and extracts the four fields; every other check runs as a Spark expression.
Bad lines keep the name of the first check they fail, in the order
not_json, not_object, bad_ts, bad_sensor, bad_number.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorslots.functions import strip_unicode_space

# The parser travels with the UDF, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds a JSON field can have, as reported by the strict parser.
MISSING, NULL, NUMBER, STRING, OTHER = "missing", "null", "number", "string", "other"

MEASURES = ("temperature_value", "sound_value")

_FIELD = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)

PARSED_LINE = T.StructType(
    [
        T.StructField("shape", T.StringType()),
        T.StructField("ts", _FIELD),
        T.StructField("sensor", _FIELD),
        T.StructField("temperature_value", _FIELD),
        T.StructField("sound_value", _FIELD),
    ]
)


#: Escapes of half a character are valid JSON but no text; they are read as U+FFFD.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _field(obj: dict, key: str) -> dict:
    if key not in obj:
        return {"kind": MISSING, "text": None, "number": None}
    value = obj[key]
    if value is None:
        return {"kind": NULL, "text": None, "number": None}
    if isinstance(value, bool):
        return {"kind": OTHER, "text": None, "number": None}
    if isinstance(value, (int, float)):
        try:
            number = float(value)
        except OverflowError:
            number = math.copysign(math.inf, value)
        return {"kind": NUMBER, "text": None, "number": number}
    if isinstance(value, str):
        return {"kind": STRING, "text": _LONE_SURROGATE.sub("\ufffd", value), "number": None}
    return {"kind": OTHER, "text": None, "number": None}


def inspect_line(text: str | None) -> dict:
    """Strictly parse one line and report its shape and the four fields."""
    empty = {"ts": None, "sensor": None, "temperature_value": None, "sound_value": None}
    if text is None:
        return {"shape": "not_json", **empty}
    try:
        value = json.loads(text, parse_constant=_reject_constant, parse_int=float)
    except (ValueError, RecursionError):
        return {"shape": "not_json", **empty}
    if not isinstance(value, dict):
        return {"shape": "not_object", **empty}
    return {
        "shape": "object",
        "ts": _field(value, "ts"),
        "sensor": _field(value, "sensor"),
        "temperature_value": _field(value, "temperature_value"),
        "sound_value": _field(value, "sound_value"),
    }


@F.pandas_udf(PARSED_LINE)
def parse_json_line(payload: pd.Series) -> pd.DataFrame:
    """Arrow-batched strict JSON parse of each payload."""
    return pd.DataFrame([inspect_line(p) for p in payload], columns=[f.name for f in PARSED_LINE.fields])


# One evaluation a line: a deterministic function would run again in every pushed-down filter.
parse_json_line = parse_json_line.asNondeterministic()

_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _wall_clock(ts_text: Column) -> Column:
    """The timestamp a valid ``ts`` string names, null when it is no real time.

    Seconds above 59 are rejected before ``make_timestamp_ntz``, which would
    otherwise roll 60 into the next minute.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(ts_text, _TS_PATTERN, i)

    seconds = F.concat(part(6), part(7)).try_cast("decimal(16,6)")
    shaped = ts_text.rlike(_TS_PATTERN) & (part(6).try_cast("int") < 60) & (part(1).try_cast("int") >= 1)
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(
            part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"), part(4).try_cast("int"), part(5).try_cast("int"), seconds
        ),
    )


def _measure_ok(field: Column) -> Column:
    kind = field["kind"]
    return kind.isin(MISSING, NULL, NUMBER) | ((kind == STRING) & field["text"].rlike(_DECIMAL_PATTERN))


def _measure_value(field: Column) -> Column:
    kind = field["kind"]
    return (
        F.when(kind == NUMBER, field["number"])
        .when(kind == STRING, field["text"].try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason``: null when valid, else the first failing check."""
    payload = F.regexp_replace(F.col("payload"), "^\uFEFF", "")
    parsed = lines.withColumn("_p", parse_json_line(payload))
    p = F.col("_p")
    ts_text = F.when(p["ts"]["kind"] == STRING, p["ts"]["text"])
    timestamp = _wall_clock(ts_text)
    sensor = F.when(p["sensor"]["kind"] == STRING, strip_unicode_space(p["sensor"]["text"]))
    reason = (
        F.when(p["shape"] == "not_json", F.lit("not_json"))
        .when(p["shape"] == "not_object", F.lit("not_object"))
        .when(timestamp.isNull(), F.lit("bad_ts"))
        .when(sensor.isNull() | (sensor == ""), F.lit("bad_sensor"))
        .when(~(_measure_ok(p["temperature_value"]) & _measure_ok(p["sound_value"])), F.lit("bad_number"))
    )
    return parsed.select(
        *lines.columns,
        reason.alias("reason"),
        F.upper(sensor).alias("sensor_code"),
        timestamp.alias("timestamp"),
        _measure_value(p["temperature_value"]).alias("temperature_value"),
        _measure_value(p["sound_value"]).alias("sound_value"),
    )


VALID_COLUMNS = (
    "line_id",
    "source_file",
    "line_no",
    "received_at",
    "sensor_code",
    "timestamp",
    "temperature_value",
    "sound_value",
)

QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "reason")


def valid_lines(checked: DataFrame) -> DataFrame:
    """Good lines typed as readings."""
    return checked.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Bad lines with the first check they fail."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
