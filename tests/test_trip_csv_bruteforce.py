"""The landed-line parser against a line-by-line Python parse of the same tables."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from farebox.schemas import TRIP_FIELDS
from farebox.sources import landing
from farebox.sources.trip_csv import parse_lines, parsed_records, quarantine

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
DATETIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


class Bad(Exception):
    pass


def parse_value(kind, raw):
    if raw is None or raw == "":
        return None
    if kind == "int":
        if not NUMBER.match(raw):
            raise Bad
        value = float(raw)
        if not -2147483649.0 < value < 2147483648.0:
            raise Bad
        return int(value)
    if kind in ("money", "distance"):
        scale = 2 if kind == "money" else 4
        if not NUMBER.match(raw):
            raise Bad
        value = Decimal(raw.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        if len(value.as_tuple().digits) > 12 and abs(value) >= Decimal(10) ** (12 - scale):
            raise Bad
        return value
    if kind == "timestamp":
        m = DATETIME.match(raw.replace("T", " ").split(".")[0])
        if not m:
            raise Bad
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            raise Bad from None
    if len(raw) > 10:
        raise Bad
    return raw


def python_parse(path):
    rows = pq.read_table(path).to_pylist()
    headers = {r["file_name"]: r["line"].split(",") for r in rows if r["line_number"] == 1}
    parsed, bad = {}, set()
    for r in rows:
        if r["line_number"] <= 1:
            continue
        key = (r["file_name"], r["line_number"])
        header = headers.get(r["file_name"])
        fields = r["line"].split(",")
        if header is None or len(fields) != len(header):
            bad.add((*key, None))
            continue
        values, line_bad = [], []
        for f in TRIP_FIELDS:
            raw = fields[header.index(f.source)] if f.source in header else None
            try:
                values.append(parse_value(f.kind, raw))
            except Bad:
                line_bad.append((*key, f.source))
        if line_bad:
            bad.update(line_bad)
        else:
            parsed[key] = tuple(values)
    return parsed, bad


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_parser_matches_python(spark, data_dir, table_set):
    source = f"{data_dir}/{table_set}"
    expected_rows, expected_bad = python_parse(landing.table_path(source, landing.TRIP_FILE_LINES))
    parsed = parse_lines(landing.trip_file_lines(spark, source))
    got_rows = {(r[0], r[1]): tuple(r[2:]) for r in parsed_records(parsed).collect()}
    got_bad = {(r.file_name, r.line_number, r.column_name) for r in quarantine(parsed).collect()}
    assert got_bad == expected_bad
    assert got_rows == expected_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_row_ids_are_positions_in_file_order(spark, data_dir, table_set):
    from farebox.plans import jobs

    source = f"{data_dir}/{table_set}"
    expected_rows, _ = python_parse(landing.table_path(source, landing.TRIP_FILE_LINES))
    expected = {key: i + 1 for i, key in enumerate(sorted(expected_rows))}
    got = {(r.file_name, r.line_number): r.id for r in jobs.load_row_ids(spark, source).collect()}
    assert got == expected
