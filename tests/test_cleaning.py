"""Tests for parsing, cleaning and loading raw text. All records are synthetic; many are malformed."""

from __future__ import annotations

import csv
import math
import os
import sys
from datetime import date

import pytest

from ebbwatch.errors import MissingColumnsError, MissingInputError
from ebbwatch.functions.text import WHITE_SPACE, parse_number, parse_time, strip
from ebbwatch.jobs import ingest
from ebbwatch.operators import cleaning, uploads
from ebbwatch.runtime import create_local_df
from ebbwatch.schema import LOG_COLUMNS, REQUIRED_COLUMNS
from ebbwatch.sources.parquet import read_log
from tests.builders import (
    BAD_AMOUNTS,
    BAD_TIMES,
    GOOD_AMOUNTS,
    UPLOADS,
    Event,
    at,
    make_df,
)
from tests.compare import assert_rows_equal, read_csv_records

REQUIRED_HEADER = ",".join(REQUIRED_COLUMNS)


def apply_to_texts(spark, column_fn, texts):
    result_df = create_local_df(spark, zip(texts), "text string").select(
        column_fn("text")
    )
    return [value for (value,) in result_df.collect()]


def test_white_space_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {chr(c) for c in range(sys.maxunicode) if chr(c).isspace()} - set(
        separators
    )
    assert set(WHITE_SPACE) == expected


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    texts = [f"{WHITE_SPACE}a b{WHITE_SPACE}", WHITE_SPACE, None]
    assert apply_to_texts(spark, strip, texts) == ["a b", "", None]


def test_timestamp_parsing_is_strict(spark):
    valid_times = ["2024-02-29", "2024-03-10T02:30:00", "2024-06-11 23:59:59.000001"]
    assert apply_to_texts(spark, parse_time, valid_times) == [
        at(text) for text in valid_times
    ]
    assert apply_to_texts(spark, parse_time, BAD_TIMES) == [None] * len(BAD_TIMES)


def test_amount_parsing_is_strict(spark):
    assert apply_to_texts(spark, parse_number, GOOD_AMOUNTS) == [
        12.5,
        26.0,
        -0.5,
        7.0,
        3.0,
        0.01,
    ]
    assert apply_to_texts(spark, parse_number, BAD_AMOUNTS) == [None] * len(BAD_AMOUNTS)


def test_export_is_read_by_header_name(spark, tmp_path):
    export = tmp_path / "export.csv"
    record = 'Click ,"x, ""y""", 007,2024-01-01\n'
    export.write_text(
        f"interaction_type,note,external_customerkey,event_time\n{record * 2}a,b,c,d"
    )
    for _ in range(2):
        cleaned_df = ingest.clean_export(spark, str(export), str(tmp_path / "log"))
    assert_rows_equal(cleaned_df, [("Click", 'x, "y"', "007", at("2024-01-01"))] * 2)
    assert read_log(spark, str(tmp_path / "log")).first().amount is None


@pytest.mark.parametrize("absent", REQUIRED_COLUMNS)
def test_missing_required_column_is_named_in_error(spark, tmp_path, absent):
    export = tmp_path / "export.csv"
    export.write_text(
        REQUIRED_HEADER.replace(absent, "other") + "\nk,2024-01-01,open\n"
    )
    with pytest.raises(MissingColumnsError, match=absent):
        ingest.clean_export(spark, str(export), str(tmp_path / "log"))


def test_missing_export_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nothing"):
        ingest.clean_export(
            spark, str(tmp_path / "nothing*.csv"), str(tmp_path / "log")
        )


def test_export_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{REQUIRED_HEADER}\nk,2024-01-01,open\n")
    (tmp_path / "b.csv").write_text(
        f"{','.join(REQUIRED_COLUMNS[::-1])}\nopen,2024-01-01,k\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest.clean_export(spark, str(tmp_path / "*.csv"), str(tmp_path / "log"))


def test_extract_writes_values_unchanged(spark, tmp_path):
    event = Event(
        " k ", at("2024-01-01"), None, "incoming", 'a,"b"\\', math.inf, "two\nlines"
    )
    rows = [
        event,
        event._replace(event_time=at("2023-12-31 23:59:59.999999")),
        event._replace(incoming_outgoing="incoming "),
    ]
    for _ in range(2):
        ingest.extract(
            make_df(spark, "interactions", rows), date(2027, 1, 1), str(tmp_path / "x")
        )
    values = [
        " k ",
        "2024-01-01 00:00:00.000000",
        "",
        "incoming",
        'a,"b"\\',
        "Infinity",
        event.shop,
    ]
    assert read_csv_records(tmp_path / "x") == [dict(zip(LOG_COLUMNS, values))]


def test_audit_quarantines_exactly_what_cleaning_drops(spark, awkward_tables, tmp_path):
    raw_df = spark.read.parquet(f"{awkward_tables}/raw_export.parquet")
    ingest.audit_export(raw_df, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("outcome")
    assert (
        quarantined_df.count()
        == raw_df.count() - cleaning.clean_raw_events(raw_df).count()
    )
    assert (
        quarantined_df.exceptAll(raw_df).isEmpty()
        and cleaning.clean_raw_events(quarantined_df).isEmpty()
    )


def test_upload_columns_are_mapped_by_per_file_header(spark, tmp_path):
    uploads_df = make_df(spark, "uploads", UPLOADS)
    events = ingest.ingest_uploads(
        uploads_df, str(tmp_path / "log"), str(tmp_path / "refused")
    )
    assert_rows_equal(
        events.select("upload_id", "external_customerkey", "channel", "amount", "shop"),
        [
            (1, "k1", "web", 1.5, "north"),
            (2, "k2", None, None, None),
            (2, "k2", None, None, None),
            (4, "k,4", None, None, 'x, "y"'),
            (6, "loses-the-tie", None, None, None),
            (7, "k5", None, None, "one"),
            (7, "k6", None, None, None),
            (8, "", None, None, None),
            (11, "k\\9", None, None, None),
        ],
    )
    required_columns = list(REQUIRED_COLUMNS)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "refused")),
        [
            (3, "a.csv", ["event_time"]),
            (9, "d.csv", required_columns),
            (10, "e.csv", required_columns),
        ],
    )


def test_field_counts_match_python_csv_reader(spark):
    expected = []
    for upload_id, _, _, body in UPLOADS:
        n_columns, *fields_per_line = [
            len(line) for line in csv.reader((body or "\n").splitlines())
        ]
        field_counts = [n for n in fields_per_line if n]
        counts = (
            len(field_counts),
            sum(n < n_columns for n in field_counts),
            sum(n > n_columns for n in field_counts),
        )
        expected.append((upload_id, *counts))
    report = uploads.validate_files(make_df(spark, "uploads", UPLOADS))
    assert_rows_equal(
        report.select("upload_id", "n_records", "n_short", "n_long"), expected
    )


def test_sanitize_numeric_preserves_types_and_string_columns(spark):
    schema = "text string, `odd.name` double, single float, whole int"
    rows = [(None, math.nan, -math.inf, None), ("a", 1.5, 2.0, 3)]
    expected = create_local_df(spark, [(None, 0.0, 0.0, 0), rows[1]], schema)
    assert_rows_equal(
        cleaning.sanitize_numeric(create_local_df(spark, rows, schema)), expected
    )


def test_multiline_value_round_trips_through_extract_and_clean(spark, tmp_path):
    order = Event("k", at("2024-01-01"), "order", channel='"two",\nlines', amount=6.31)
    ingest.extract(
        make_df(spark, "interactions", [order]), date(2024, 2, 1), f"{tmp_path}/csv"
    )
    cleaned_df = ingest.clean_export(spark, f"{tmp_path}/csv", f"{tmp_path}/log")
    assert_rows_equal(cleaned_df.select("channel", "amount"), [(order.channel, 6.31)])
