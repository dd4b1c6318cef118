"""Landed trip CSV text -> typed trip records.

Input is one row per physical line: (file_name, line_number, line).  Line 1
of a file is its header; fields split on commas without quoting.  Each of the
19 trip fields binds by header name: a name absent from the header gives
null, other header names are ignored.  A line whose field count differs from
its header's, or that holds a field that cannot be read as its staging type,
is malformed: it is kept out of the parsed records and listed in quarantine.

The header of each file is joined to its lines once; field positions are
resolved on the (small) header side, so the line side only indexes arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parsing import (
    FieldParse,
    lenient_decimal,
    lenient_int,
    lenient_timestamp,
    parse_flag,
)
from farebox.operators.joins import join_dimension
from farebox.schemas import TRIP_FIELD_NAMES, TRIP_FIELDS, TripField

HEADER_LINE = 1


def _pos(name: str) -> str:
    return f"_pos_{name}"


def _parse_field(field: TripField, text) -> FieldParse:
    if field.kind == "int":
        return lenient_int(text)
    if field.kind == "timestamp":
        return lenient_timestamp(text)
    if field.kind == "flag":
        return parse_flag(text)
    if field.kind == "distance":
        return lenient_decimal(text, 12, 4)
    return lenient_decimal(text, 12, 2)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header field names and the position of each trip field (0 if absent)."""
    header = lines.where(F.col("line_number") == HEADER_LINE).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("header_fields")
    )
    return header.select(
        "file_name",
        "header_fields",
        F.size("header_fields").alias("_header_size"),
        *[F.array_position("header_fields", F.lit(n)).cast("int").alias(_pos(n)) for n in TRIP_FIELD_NAMES],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields, its malformed fields and a well-formed flag.

    Columns: file_name, line_number, line, the 19 typed trip fields,
    count_ok (field count equals the header's), bad_fields (array of
    struct(column_name, value)) and well_formed.

    The work is staged in separate projections (raw text, typed value,
    malformed flag) so each expression refers to columns of the previous
    stage instead of repeating the text extraction.
    """
    data = lines.where(F.col("line_number") > HEADER_LINE).select(
        "file_name", "line_number", "line", F.split(F.col("line"), ",", -1).alias("_fields")
    )
    headers = file_headers(lines).drop("header_fields")
    joined = join_dimension(data, headers, "file_name", "left")

    raw = joined.select(
        "file_name",
        "line_number",
        "line",
        F.coalesce(F.size("_fields") == F.col("_header_size"), F.lit(False)).alias("count_ok"),
        *[
            F.when(F.col(_pos(f.source)) > 0, F.try_element_at("_fields", F.col(_pos(f.source)))).alias(_raw(f.source))
            for f in TRIP_FIELDS
        ],
    )
    typed = raw.select(
        "*", *[_parse_field(f, F.col(_raw(f.source))).value.alias(f.source) for f in TRIP_FIELDS]
    )

    def malformed(f: TripField) -> Column:
        if f.kind == "flag":  # an over-long flag has a value and is malformed
            return parse_flag(F.col(_raw(f.source))).malformed
        return F.nullif(F.col(_raw(f.source)), F.lit("")).isNotNull() & F.col(f.source).isNull()

    flagged = typed.select("*", *[F.coalesce(malformed(f), F.lit(False)).alias(_bad(f.source)) for f in TRIP_FIELDS])
    entries = [
        F.when(F.col(_bad(f.source)), F.struct(F.lit(f.source).alias("column_name"), F.col(_raw(f.source)).alias("value")))
        for f in TRIP_FIELDS
    ]
    bad_fields = F.when(F.col("count_ok"), F.array_compact(F.array(*entries))).otherwise(F.array())
    any_bad = None
    for f in TRIP_FIELDS:
        any_bad = F.col(_bad(f.source)) if any_bad is None else any_bad | F.col(_bad(f.source))
    # inline() ends the parse: filters on its output (well_formed) stay above it instead of
    # being rewritten into copies of every parse expression.
    row = F.struct(
        *[F.col(c) for c in ("file_name", "line_number", "line", *TRIP_FIELD_NAMES, "count_ok")],
        bad_fields.alias("bad_fields"),
        (F.col("count_ok") & ~any_bad).alias("well_formed"),
    )
    return flagged.select(F.inline(F.array(row)))


def _raw(name: str) -> str:
    return f"_raw_{name}"


def _bad(name: str) -> str:
    return f"_bad_{name}"


def parsed_records(parsed: DataFrame) -> DataFrame:
    """Well-formed data lines as typed trip records (file_name, line_number, 19 fields)."""
    return parsed.where("well_formed").select("file_name", "line_number", *TRIP_FIELD_NAMES)


def quarantine(parsed: DataFrame) -> DataFrame:
    """One row per (malformed line, malformed field); a field-count mismatch gives one row with nulls."""
    bad_lines = parsed.where(~F.col("well_formed"))
    entries = F.when(
        F.col("count_ok"), F.col("bad_fields")
    ).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("value")))
    )
    return bad_lines.select(
        "file_name", "line_number", "line", F.explode(entries).alias("bad")
    ).select("file_name", "line_number", "bad.column_name", "bad.value", "line")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trip records of the well-formed data lines."""
    return parsed_records(parse_lines(lines))


def trip_csv_quarantine(lines: DataFrame) -> DataFrame:
    return quarantine(parse_lines(lines))


def file_schema_report(lines: DataFrame) -> DataFrame:
    """Per file: data lines, trip fields missing from the header, extra header names, reordering."""
    canonical = F.array(*[F.lit(n) for n in TRIP_FIELD_NAMES])
    counts = lines.groupBy("file_name").agg(
        F.count(F.when(F.col("line_number") > HEADER_LINE, 1)).alias("data_lines")
    )
    headers = file_headers(lines).select("file_name", "header_fields")
    joined = join_dimension(counts, headers, "file_name", "left")
    header = F.coalesce(F.col("header_fields"), F.array().cast("array<string>"))
    present_in_header_order = F.filter(header, lambda x: F.array_contains(canonical, x))
    present_in_canonical_order = F.filter(canonical, lambda x: F.array_contains(header, x))
    return joined.select(
        "file_name",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.filter(canonical, lambda x: ~F.array_contains(header, x)).alias("missing_columns"),
        F.filter(header, lambda x: ~F.array_contains(canonical, x)).alias("extra_columns"),
        (present_in_header_order != present_in_canonical_order).alias("reordered"),
    )


def read_landed_lines(spark, paths: str | list[str]) -> DataFrame:
    """Read landed CSV files as (file_name, line_number, line), one row per physical line.

    Files are read as text in splits.  Lines are numbered within each split
    (a window over one split, bounded by the split size), and each split's
    offset inside its file is a running count over the file's splits, one
    row per split, broadcast back.  No file is ever gathered into one task.
    """
    from pyspark.sql import Window

    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "_block").orderBy("_seq")
    numbered = raw.withColumn("_pos", F.row_number().over(in_block))
    sizes = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = join_dimension(numbered, offsets, ["file_name", "_block"])
    return joined.select(
        "file_name", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("line_number"), "line"
    )
