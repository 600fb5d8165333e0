"""Gateway-line validation against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from sensorslots.operators.lines import quarantined_lines, valid_lines, validate_lines
from sensorslots.plans import jobs

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _no_constants(name):
    raise ValueError(name)


def expected(payload: str):
    """(reason, sensor_code, timestamp, temperature, sound) by the written rules."""
    text = payload[1:] if payload.startswith("\ufeff") else payload
    try:
        value = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return ("not_json", None, None, None, None)
    if not isinstance(value, dict):
        return ("not_object", None, None, None, None)
    ts = value.get("ts")
    if not isinstance(ts, str) or not TS.fullmatch(ts):
        return ("bad_ts", None, None, None, None)
    base, _, fraction = ts.replace("T", " ").partition(".")
    try:
        stamp = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return ("bad_ts", None, None, None, None)
    stamp = stamp.replace(microsecond=int(fraction.ljust(6, "0")) if fraction else 0)
    sensor = value.get("sensor")
    if not isinstance(sensor, str) or not sensor.strip():
        return ("bad_sensor", None, None, None, None)
    measures = []
    for key in ("temperature_value", "sound_value"):
        v = value.get(key)
        if v is None:
            measures.append(None)
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            measures.append(float(v))
        elif isinstance(v, str) and DECIMAL.fullmatch(v):
            measures.append(float(v))
        else:
            return ("bad_number", None, None, None, None)
    return (None, sensor.strip().upper(), stamp, measures[0], measures[1])


# Made-up lines for the test, covering each rule and its edges.
INVENTED = [
    '{"ts":"2024-11-03 14:05:22","sensor":"WS-0000012","temperature_value":21.4,"sound_value":38.2}',
    '\ufeff{"ts":"2024-11-03T14:05:22.123456","sensor":" ws-0000012 ","temperature_value":"21.40"}',
    '{"sensor":"WS-1","ts":"2024-02-29 00:00:00","fw":"1.2","sound_value":null}',
    '{"ts":"2023-02-29 00:00:00","sensor":"WS-1"}',
    '{"ts":"2024-13-35 25:10:00","sensor":"WS-1"}',
    '{"ts":"2024-01-01 10:00:60","sensor":"WS-1"}',
    '{"ts":"2024-01-01 10:00:00.1234567","sensor":"WS-1"}',
    '{"ts":20240101,"sensor":"WS-1"}',
    '{"sensor":"WS-1"}',
    '{"ts":"2024-01-01 10:00:00","sensor":"   "}',
    '{"ts":"2024-01-01 10:00:00","sensor":12}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1","temperature_value":"n/a"}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1","sound_value":true}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1","sound_value":"1e5"}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1","sound_value":-3}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1","sound_value":NaN}',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1"} trailing',
    '{"ts":"2024-01-01 10:00:00","sensor":"WS-1"',
    "[1, 2, 3]",
    "NaN",
    "",
    "   ",
    "{'ts':'2024-01-01 10:00:00','sensor':'WS-1'}",
    '{"ts":"2024-01-01 10:00:00","sensor":"caf\\u00e9"}',
    "\ufeff\ufeff{}",
]


def _lines_frame(spark, payloads):
    rows = [(i, "f.jsonl", i + 1, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "line_id BIGINT, source_file STRING, line_no INT, received_at TIMESTAMP, payload STRING"
    )


def _check(checked_rows, payload_of):
    for row in checked_rows:
        want = expected(payload_of[row["line_id"]])
        got = (row["reason"], row["sensor_code"], row["timestamp"], row["temperature_value"], row["sound_value"])
        if want[0] is not None:
            assert got[0] == want[0], (payload_of[row["line_id"]], got, want)
        else:
            assert got == want, (payload_of[row["line_id"]], got, want)


def test_invented_lines(spark):
    checked = validate_lines(_lines_frame(spark, INVENTED)).collect()
    assert len(checked) == len(INVENTED)
    _check(checked, dict(enumerate(INVENTED)))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_every_stored_line(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(os.path.join(data_dir, "reading_lines.parquet"), columns=["line_id", "payload"])
    payload_of = dict(zip(table.column("line_id").to_pylist(), table.column("payload").to_pylist()))
    lines = spark.read.parquet(os.path.join(data_dir, "reading_lines.parquet"))
    checked = validate_lines(lines).collect()
    assert len(checked) == len(payload_of)
    _check(checked, payload_of)


def test_valid_and_quarantine_split_every_line(spark, sf01):
    checked = validate_lines(spark.read.parquet(os.path.join(sf01, "reading_lines.parquet")))
    good = valid_lines(checked).count()
    bad = quarantined_lines(checked).count()
    assert good + bad == checked.count()
    assert bad > 0 and good > 0


def test_parse_job_writes_readings_and_quarantine(spark, sf001, scratch):
    readings_path = str(scratch / "readings")
    quarantine_path = str(scratch / "quarantine")
    saved = jobs.parse_reading_lines(spark, sf001, readings_path, quarantine_path)
    lines = spark.read.parquet(os.path.join(sf001, "reading_lines.parquet"))
    expected_bad = quarantined_lines(validate_lines(lines)).count()
    assert saved.count() + spark.read.parquet(quarantine_path).count() == lines.count()
    assert spark.read.parquet(quarantine_path).count() == expected_bad
    assert sorted(saved.columns) == sorted(spark.read.parquet(readings_path).columns)
