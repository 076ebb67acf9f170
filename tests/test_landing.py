"""Tests for loading and validating landed files and for reporting rejected data."""

from sluiceway.plans.landing.scans import csv_scan_typed
from sluiceway.plans.landing.validation import csv_file_validation
from tests.support import make_timestamp, collect_sorted_rows, table, write_tables


def write_landed_files(tmp_path, dataset, *contents):
    files = [
        (file_id, dataset, "same.csv", "csv", make_timestamp(), content)
        for file_id, content in enumerate(contents)
    ]
    return write_tables(tmp_path, landed_files=files)


def test_typed_scan_counts_invalid_values_and_reports_header_mismatches(
    spark, tmp_path
):
    header = "id,customer_id,product_name,price,quantity"
    contents = [
        f'{header}\n3.0,"NA", x ,1e2,2.5\nten',
        f"{header.upper()}\n1,2,3,4,5",
        None,
    ]
    data_dir = write_landed_files(tmp_path, "purchases", *contents)
    assert collect_sorted_rows(
        csv_scan_typed(spark, data_dir, f"{tmp_path}/refusals")
    ) == [
        (0, 1, 3, None, " x ", 100.0, None, 1),
        (0, 2, None, None, None, None, None, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/refusals").select("file_id")
    ) == [(1,), (2,)]


def test_validation_reports_first_error_and_quarantines_ragged_records(spark, tmp_path):
    data_dir = write_landed_files(
        tmp_path,
        "uploads",
        None,
        None,
        "\n",
        "a,b",
        'a,b\n"1,2"\n1,2\n1,2,3',
        "a,b",
        "a,b",
    )
    validation_df = csv_file_validation(spark, data_dir, f"{tmp_path}/quarantine")
    assert [row[1:] for row in sorted(validation_df.collect())] == [
        ("unreadable", 0, 0, 0, 0, None),
        ("unreadable", 0, 0, 0, 0, None),
        ("empty", 0, 0, 0, 0, None),
        ("header_only", 2, 0, 0, 0, None),
        ("ragged", 2, 3, 1, 1, None),
        ("header_only", 2, 0, 0, 0, 3),
        ("header_only", 2, 0, 0, 0, 3),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_id", "record_no", "record"
    )
    assert collect_sorted_rows(quarantined_df) == [(4, 1, '"1,2"'), (4, 3, "1,2,3")]
