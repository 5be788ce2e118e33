"""Loads of CSV and JSON text files written for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from depotflow.sources.tables import read_table

# Made-up notes with what text exports get wrong most often.
NOTES = [None, "", " spaces ", 'say "hi"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", "a,b", "\\N", "Straße 📦", "#1"]


def _csv(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_notes_stay_intact_and_bad_times_become_null(spark, fmt):
    columns = ["attempt_id", "package_id", "attempt_number", "attempt_time", "status", "failure_reason", "recorded_at", "note"]
    times = ["unknown", "2026-01-05T09:30:00.000001"]
    rows = [[str(i), "007", "x", times[i % 2], "failed", None, "2026-01-05T10:00:00", note] for i, note in enumerate(NOTES)]
    path = os.path.join(tempfile.mkdtemp(prefix="depotflow-test-"), f"attempts.{fmt}")
    with open(path, "w", encoding="utf-8", newline="") as out:
        if fmt == "csv":
            out.write("\n".join([",".join(columns), *[",".join(map(_csv, row)) for row in rows]]) + "\n")
        else:
            out.writelines(json.dumps(dict(zip(columns, row))) + "\n" for row in rows)
    got = sorted(map(tuple, read_table(spark, path, "delivery_attempts", fmt).collect()))
    readable = dt.datetime(2026, 1, 5, 9, 30, 0, 1)
    assert got == [(i, 7, None, readable if i % 2 else None, "failed", None, dt.datetime(2026, 1, 5, 10), note)
                   for i, note in enumerate(NOTES)]
