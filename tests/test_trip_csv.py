"""Landed CSV lines: header binding, lenient types, quarantine and ids."""

import datetime as dt
from decimal import Decimal

from farebox.plans.load import number_lines
from farebox.schemas import TRIP_FIELD_NAMES
from farebox.sources.trip_csv import file_schema_report, parse_lines, parsed_records, quarantine

CANONICAL = ",".join(TRIP_FIELD_NAMES)


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


def full_line(**overrides):
    # Made-up trip values for the test.
    values = {
        "vendorid": "2", "tpep_pickup_datetime": "2023-01-05 08:12:33", "tpep_dropoff_datetime": "2023-01-05 08:30:00",
        "passenger_count": "1", "trip_distance": "2.5", "ratecodeid": "1", "store_and_fwd_flag": "N",
        "pulocationid": "161", "dolocationid": "236", "payment_type": "1", "fare_amount": "14.00", "extra": "1.00",
        "mta_tax": "0.50", "tip_amount": "2.00", "tolls_amount": "0.00", "improvement_surcharge": "1.00",
        "total_amount": "18.50", "congestion_surcharge": "2.50", "airport_fee": "0.00",
    }
    values.update(overrides)
    return values


def as_line(values, header):
    return ",".join(values.get(h, "note") for h in header)


def test_binding_by_header_name(spark):
    reordered = ["fare_amount", "vendorid", *[n for n in TRIP_FIELD_NAMES if n not in ("fare_amount", "vendorid",
                                                                                        "airport_fee")], "driver_note"]
    files = {
        "a.csv": [CANONICAL, as_line(full_line(), TRIP_FIELD_NAMES)],
        "b.csv": [",".join(reordered), as_line(full_line(vendorid="2.0", tpep_pickup_datetime="2023-01-05T08:12:33.000"),
                                               reordered)],
    }
    rows = {r.file_name: r for r in parsed_records(parse_lines(lines_df(spark, files))).collect()}
    assert rows["a.csv"].fare_amount == Decimal("14.00") and rows["a.csv"].airport_fee == Decimal("0.00")
    assert rows["b.csv"].vendorid == 2 and rows["b.csv"].airport_fee is None
    assert rows["b.csv"].tpep_pickup_datetime == dt.datetime(2023, 1, 5, 8, 12, 33)

    report = {r.file_name: r for r in file_schema_report(lines_df(spark, files)).collect()}
    assert report["b.csv"].missing_columns == ["airport_fee"]
    assert report["b.csv"].extra_columns == ["driver_note"]
    assert report["b.csv"].reordered is True
    assert report["a.csv"].reordered is False and report["a.csv"].data_lines == 1


def test_quarantine_and_parse_cover_every_line(spark):
    good = as_line(full_line(), TRIP_FIELD_NAMES)
    files = {
        "c.csv": [
            CANONICAL,
            good,
            good,  # a repeated line is kept twice
            as_line(full_line(fare_amount="abc", extra="#N/A"), TRIP_FIELD_NAMES),
            good + ",extra-field",
            "",
        ],
    }
    parsed = parse_lines(lines_df(spark, files))
    ok = parsed_records(parsed).collect()
    bad = quarantine(parsed).collect()
    assert sorted(r.line_number for r in ok) == [2, 3]
    assert sorted((r.line_number, r.column_name, r.value) for r in bad if r.column_name) == [
        (4, "extra", "#N/A"),
        (4, "fare_amount", "abc"),
    ]
    assert sorted(r.line_number for r in bad if r.column_name is None) == [5, 6]
    assert {r.line_number for r in ok} | {r.line_number for r in bad} == {2, 3, 4, 5, 6}


def test_sequential_ids_follow_file_then_line(spark):
    rows = [(f"f{f:03d}.csv", n) for f in range(30) for n in range(2, 40)]
    df = spark.createDataFrame(rows, "file_name string, line_number bigint").repartition(7)
    got = [(r.file_name, r.line_number, r.id) for r in number_lines(df).collect()]
    got.sort(key=lambda r: r[2])
    assert [r[2] for r in got] == list(range(1, len(rows) + 1))
    assert [(r[0], r[1]) for r in got] == sorted(rows)


def test_read_landed_lines_numbers_every_line(spark, tmp_path):
    from pyspark.sql import functions as F

    from farebox.sources.trip_csv import read_landed_lines

    good = as_line(full_line(), TRIP_FIELD_NAMES)
    for name, n in (("x.csv", 3000), ("y.csv", 5)):
        (tmp_path / name).write_text("\n".join([CANONICAL] + [f"{good}" for _ in range(n)]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_landed_lines(spark, str(tmp_path))
        got = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min("line_number").alias("lo"),
                                             F.max("line_number").alias("hi"),
                                             F.count_distinct("line_number").alias("d")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.file_name: (r.n, r.lo, r.hi, r.d) for r in got} == {"x.csv": (3001, 1, 3001, 3001),
                                                                  "y.csv": (6, 1, 6, 6)}
    headers = lines.where("line_number = 1").select("line").distinct().collect()
    assert [r.line for r in headers] == [CANONICAL]
