"""Tests for encoding and decoding column-oriented JSON documents."""

import json
import math

import pytest

from sluiceway.operators.json_columns import decode_documents, encode_documents
from sluiceway.plans.landing.scans import json_columns_decode, json_columns_encode
from sluiceway.sources.warehouse import PURCHASE_COLUMNS
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    query_duckdb,
    collect_sorted_rows,
    table,
    write_tables,
)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_encodes_all_rows_in_index_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for row in query_duckdb(
        data_dir, "FROM product_purchases ORDER BY row_id"
    ).to_pylist():
        row["price"] = (
            round(row["price"], 10)
            if row["price"] is not None and math.isfinite(row["price"])
            else None
        )
        columns = expected.setdefault(
            row["row_id"] // 1000, [(name, []) for name in PURCHASE_COLUMNS.names]
        )
        for name, entries in columns:
            entries.append((str(row["row_id"]), row[name]))

    documents = json_columns_encode(spark, data_dir).collect()
    assert {
        doc.document_no: json.loads(doc.document, object_pairs_hook=list)
        for doc in documents
    } == expected
    assert all(
        doc.row_count == len(json.loads(doc.document)["id"]) for doc in documents
    )


def test_encode_decode_round_trip(spark, odd):
    documents_df = json_columns_encode(spark, odd).selectExpr("document AS content")
    expected_sql = """
        SELECT row_id::VARCHAR AS row_index,
            * EXCLUDE (row_id, batch_no) REPLACE (if(isnan(price), NULL, price) AS price)
        FROM product_purchases"""
    assert_matches_sql(
        decode_documents(documents_df, PURCHASE_COLUMNS), odd, expected_sql
    )


def test_floats_round_to_ten_decimals_and_infinities_become_null(spark):
    df = table(
        spark,
        [(10, 55.15 * 9), (9, float("-inf")), (-1, 1e-11)],
        "at BIGINT, price DOUBLE",
    )
    documents = {
        document_no: json.loads(text)
        for document_no, _, text in encode_documents(df, "at").collect()
    }
    assert documents == {
        -1: {"price": {"-1": 0.0}},
        0: {"price": {"9": None, "10": 496.35}},
    }


def test_decodes_numbers_without_precision_loss(spark):
    content = """{
        "note": "1, 2]", "id": {"0": 9007199254740993.0, "1": 9.007199254740993e15, "2": "3.0", "5": 2.5, "7": true},
        "price": {"5": " 1e2", "7": [1], "x": -0.25}, "product_name": {"0": "NA", "x": "5, \\"6\\"} \\u00e9"}}"""
    assert sorted(
        decode_documents(
            table(spark, [(content,)], "content STRING"), PURCHASE_COLUMNS
        ).collect()
    ) == [
        ("0", 2**53 + 1, None, "NA", None, None),
        ("1", 2**53 + 1, None, None, None, None),
        ("2", 3, None, None, None, None),
        ("5", None, None, None, 100.0, None),
        ("7", None, None, None, None, None),
        ("x", None, None, '5, "6"} é', -0.25, None),
    ]


def test_malformed_documents_are_skipped_and_reported(spark, tmp_path):
    # These documents are intentionally malformed.
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"id": {"0": 1}}]',
        '{"id": {"0": 1}',
        '{"id": {"0": 1}} x',
        '{"id": {"0": 1}}, {}',
        '{"id": {"0": 1}, "price": [1]}',
        '{"id": {"0": 1}, "price": 1}',
        '{"id": {"0": NaN}}',
        "{'id': {'0': 1}}",
        '{"id": {0: 1}}',
        '{"id": {"0": 01}}',
        '{"id": {"0": 1,}}',
    ]
    contents = ['{"id": {"0": 1}}', "{}", *malformed]
    files = [
        (file_id, "purchases", "name", "json", make_timestamp(), content)
        for file_id, content in enumerate(contents)
    ]
    decoded_df = json_columns_decode(
        spark, write_tables(tmp_path, landed_files=files), f"{tmp_path}/refusals"
    )
    assert collect_sorted_rows(decoded_df.select("file_id", "id")) == [(0, 1)]
    rejected_df = spark.read.parquet(f"{tmp_path}/refusals").select("file_id")
    assert collect_sorted_rows(rejected_df) == [
        (file_id,) for file_id in range(2, len(contents))
    ]
