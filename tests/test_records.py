"""Record assembly and the clean/reject split on small line tables built here.

All lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from syncframe.operators import records
from syncframe.operators.records import join_quoted_lines
from syncframe.plans.reports import ReportSet

HEADER = "COD_COTC;ANO_COTC;DT_INIC_VIG;COD_SITU_COTC_ATU;OBS"


def report_set(spark, files: dict[int, list[str]]) -> ReportSet:
    lines = [(d, i, text) for d, rows in files.items() for i, text in enumerate(rows, start=1)]
    deliveries = [
        (d, "S", f"f{d}.csv", dt.date(2025, 1, d), dt.datetime(2025, 1, d, 6, 0, 0)) for d in files
    ]
    return ReportSet(
        join_quoted_lines(spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string")),
        spark.createDataFrame(
            deliveries,
            "delivery_id bigint, report_series string, file_name string, report_date date, delivered_at timestamp",
        ),
    )


FILES = {
    1: [
        HEADER,
        'A1;2024;01/02/2024;X;"first line',
        'second line; with ""quotes"""',
        "",
        "B2;2024;02/02/2024;Y;plain",
        "B2;2024;02/02/2024;Y;plain",
        "C3;bad;03/02/2024;Z;bad year",
        'D4;2024;04/02/2024;W;"never closed',
        "E5;2024;05/02/2024",
    ],
    2: [HEADER, "A1;2024;06/02/2024;Q;ok"],
}


def test_multi_line_records_are_joined_and_counted_once(spark):
    reports = report_set(spark, FILES)
    joined = {(r["delivery_id"], r["line_no"]): r["text"] for r in reports.records.collect()}
    assert joined[(1, 2)] == 'A1;2024;01/02/2024;X;"first line\nsecond line; with ""quotes"""'
    assert (1, 3) not in joined
    assert joined[(1, 8)] == 'D4;2024;04/02/2024;W;"never closed'
    info = {r["delivery_id"]: r for r in reports.deliveries_info.collect()}
    assert info[1]["records"] == 6 and info[1]["accepted"]
    assert info[1]["short_records"] == 1
    assert info[2]["records"] == 1


def test_every_data_record_is_clean_or_rejected_exactly_once(spark):
    reports = report_set(spark, FILES)
    clean = {(r["delivery_id"], r["line_no"]) for r in reports.clean.collect()}
    rejects = {(r["delivery_id"], r["line_no"]): r["reason"] for r in reports.rejects().collect()}
    assert clean.isdisjoint(rejects)
    assert clean | set(rejects) == {(1, 2), (1, 5), (1, 6), (1, 7), (1, 8), (1, 9), (2, 2)}
    assert rejects == {(1, 7): "bad_year"}


def test_parsed_fields_of_a_spanning_record(spark):
    reports = report_set(spark, FILES)
    row = reports.clean.where((F.col("delivery_id") == 1) & (F.col("line_no") == 2)).first()
    assert (row["cod_contrato"], row["ano_contrato"], row["inicio_vigencia"], row["cod_situ"]) == (
        "A1", 2024, dt.date(2024, 2, 1), "X"
    )
    short = reports.clean.where((F.col("delivery_id") == 1) & (F.col("line_no") == 9)).first()
    assert short["cod_situ"] is None


def test_a_delivery_without_lines_is_refused(spark):
    reports = report_set(spark, FILES)
    extra = spark.createDataFrame(
        [(9, "S", "f9.csv", dt.date(2025, 1, 9), dt.datetime(2025, 1, 9, 6, 0, 0))],
        "delivery_id bigint, report_series string, file_name string, report_date date, delivered_at timestamp",
    )
    with_empty = ReportSet(reports.lines, reports.deliveries.unionByName(extra))
    info = {r["delivery_id"]: r for r in with_empty.deliveries_info.collect()}
    assert not info[9]["accepted"]
    assert list(info[9]["missing_columns"]) == ["ano_cotc", "cod_cotc", "dt_inic_vig"]
    assert info[9]["records"] == 0
    assert info[1]["accepted"] and info[2]["accepted"]


def test_only_a_quote_that_opens_a_field_joins_lines(spark):
    rows = [HEADER, 'A1;20"24;x;y;5" pipe', 'B2;2024;x;y;6" pipe', 'C3;2024;x;"a";"b', 'still "" b";c"', 'D4;"x"y"z;1']
    reports = report_set(spark, {1: rows})
    joined = {r["line_no"]: r["text"] for r in reports.records.collect()}
    assert joined == {1: HEADER, 2: rows[1], 3: rows[2], 4: rows[3] + "\n" + rows[4], 6: rows[5]}


def joined_in_order(lines: list[str]) -> dict[int, str]:
    """What one reader makes of a file that it follows character by character from the start."""
    found, start, parts, quoted = {}, 1, [], False
    for number, line in enumerate(lines, start=1):
        at_start, i = not quoted, 0
        while i < len(line):
            if quoted:
                if line[i] == '"' and line[i + 1 : i + 2] == '"':
                    i += 1
                elif line[i] == '"':
                    quoted = False
                at_start = False
            else:
                quoted = at_start and line[i] == '"'
                at_start = line[i] == ";"
            i += 1
        parts.append(line)
        if not quoted:
            found[start], start, parts = "\n".join(parts), number + 1, []
    return found | {start + i: line for i, line in enumerate(parts)}


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_joined_lines_equal_a_sequential_reader(spark, monkeypatch, block):
    monkeypatch.setattr(records, "BLOCK_LINES", block)
    draw = random.Random(8)
    files = {f: ["".join(draw.choices(['"', ";", "a", ""], weights=[3, 2, 3, 4], k=6)) for _ in range(40)] for f in range(60)}
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, start=1)]
    found = join_quoted_lines(spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")).collect()
    assert {(r["delivery_id"], r["line_no"]): r["line"] for r in found} == {(f, n): t for f, lines in files.items() for n, t in joined_in_order(lines).items()}
