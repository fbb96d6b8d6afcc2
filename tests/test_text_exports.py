"""Text exports hold what the tables hold; values that don't fit are set aside."""

import datetime
import os

import pytest

from wardflow.operators.change_feed import changes_between
from wardflow.sources.schemas import BED, DOCTOR, NOTIFICATION
from wardflow.sources.tables import Tables
from wardflow.sources.text_exports import read_text_table, write_csv, write_json

T = datetime.datetime(2025, 3, 30, 2, 30, 0, 120)
# Made up for the test.
TEXTS = ["", " ", None, "a,b", 'say "x"', '"', "\\", '\\"', "one\ntwo", "cr\rlf\r\n", " outer ", "日本 é", "\t", "#x", "\\N", "null", "'", ",\n\"", "﻿x"]


@pytest.mark.parametrize("form", ["csv", "json"])
def test_round_trip(spark, scratch_dir, form):
    rows = [(i, text if text is not None else "x", text, [True, False, None][i % 3], [T, None][i % 2]) for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, NOTIFICATION).coalesce(2)
    path = os.path.join(scratch_dir, form)
    (write_csv if form == "csv" else write_json)(table, path)
    found = read_text_table(spark, path, "notification", form).collect()
    assert all(r.reason is None for r in found) and sorted(tuple(r.row) for r in found) == rows


@pytest.mark.parametrize("form, lines", [
    ("csv", ['bed_id,bed_type,status,ward_id', '1,ICU,,7', 'x2,ICU,"",7', '3,ICU,ok,99999999999999999999', '4,ICU']),
    ("json", ['{"bed_id":1,"bed_type":"ICU","status":null,"ward_id":7}', '{"bed_id":"x2","bed_type":"ICU","status":"","ward_id":7}',
              '{"bed_id":3,"bed_type":"ICU","status":"ok","ward_id":99999999999999999999}', '{"bed_id":4,"bed_ty'])])
def test_what_does_not_fit_is_set_aside(spark, scratch_dir, form, lines):
    with open(os.path.join(scratch_dir, "export"), "w") as file:
        file.write("\n".join(lines) + "\n")
    found = read_text_table(spark, os.path.join(scratch_dir, "export"), "bed", form).collect()
    assert [r.reason for r in found] == [None, "bad_value:bed_id", "bad_value:ward_id", "unreadable_row"]
    assert tuple(found[0].row) == (1, "ICU", None, 7) and [r.row for r in found[1:]] == [None] * 3
    assert found[1].found.bed_id == "x2" and found[1].found.status == "" and found[3].broken == lines[-1]


def test_changes_between_snapshots(spark):
    bed = lambda *rows: spark.createDataFrame(list(rows), BED)
    doctor = lambda *rows: spark.createDataFrame(list(rows), DOCTOR)
    old = Tables(spark, None, {"bed": bed((1, "ICU", "Available", 7), (2, "ICU", None, 7), (3, "ICU", "x", 7)),
                               "doctor": doctor((1, "A", None, "Fatigued", T), (2, "B", None, None, None))})
    new = {"bed": bed((1, "ICU", "available", 7), (3, "ICU", "x", 7), (4, "ICU", None, 8)),
           "doctor": doctor((1, "A", None, "Available", None), (2, "B", None, None, T.replace(microsecond=0)))}
    assert {tuple(r) for r in changes_between(old, new).collect()} == {
        ("bed", 1, "status", "updated", "Available", "available"),
        ("bed", 2, "bed_id", "deleted", "2", None), ("bed", 2, "bed_type", "deleted", "ICU", None),
        ("bed", 2, "ward_id", "deleted", "7", None), ("bed", 4, "bed_id", "inserted", None, "4"),
        ("bed", 4, "bed_type", "inserted", None, "ICU"), ("bed", 4, "ward_id", "inserted", None, "8"),
        ("doctor", 1, "availability_status", "updated", "Fatigued", "Available"),
        ("doctor", 1, "fatigued_until", "updated", "2025-03-30 02:30:00.000120", None),
        ("doctor", 2, "fatigued_until", "updated", None, "2025-03-30 02:30:00.000000")}
