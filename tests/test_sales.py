"""Tests for the output files and failure recovery of the customer and purchase jobs."""

import csv
import gzip
import io
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sluiceway.plans.sales import publishing, sql
from sluiceway.plans.sales.incremental_join import IncrementalJoin
from sluiceway.plans.sales.joining import publish_and_join
from sluiceway.plans.sales.merging import (
    append_with_surrogate_keys,
    open_customer_table,
    open_keyed_purchase_table,
    merge_customers,
)
from sluiceway.plans.sales.reports import save_counts
from sluiceway.plans.sales.versioned_join import VersionedJoin
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.versions import VersionedDataset
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    read_table,
    read_tables,
)
from tests.support import (
    assert_matches_sql,
    read_csv_rows,
    collect_sorted_rows,
    stopped_before,
    write_tables,
)

# All names and addresses are synthetic test data.
CUSTOMERS_CSV = """id,name,email,ip_address,city,country
1,"Ada ""A"" Vell",ada@mail.example,10.0.0.1,Östby,Norland
2,Bo Tarn,bo@mail.example,10.0.0.2,,Norland
3,Cy Orm,NA,10.0.0.3,Kell,Sudland
"""

PURCHASES_CSV = """id,customer_id,product_name,price,quantity
1,1,"Tea, green",1.1,3
2,2,Jam,2.5,1
3,99,Jam,2.5,1
4,1,Jam,NaN,1
"""

SPECIAL_CHARS_NAME = ' Thé, "green"\n\\ '


@pytest.fixture
def deliveries(tmp_path):
    """Write batches where customer 2 arrives after their purchase and customer 1 changes address in the last batch."""
    customers = [
        (1, 1, 1, "Ada", "a@", "ip", "Östby", "N"),
        (2, 3, 2, "Bo", "b@", "ip", "Kell", "S"),
    ]
    customers += [
        (3, 4, 1, "Ada", "a@", "ip", "Kell", "S"),
        (4, 4, 2, "Bo", "lost@", "ip", None, "S"),
    ]
    purchases = [
        (1, 1, 1, 1, "Tea", 1.5, 2),
        (2, 1, 2, 2, "Jam", 2.0, 1),
        (3, 2, 3, 1, "NA", 1.0, 1),
    ]
    purchases += [(4, 4, 1, 1, "Tea", 1.5, 2)]
    return write_tables(
        tmp_path / "in", customer_info=customers, product_purchases=purchases
    )


@pytest.fixture
def long_deliveries(tmp_path):
    """Write two batches, each with one synthetic customer and 1,000 purchases by that customer."""
    customers = [(i, i, i, "Ada", "a@", "ip", "Östby", "N") for i in (1, 2)]
    purchases = [
        (i, 1 + i // 1000, i, 1 + i // 1000, SPECIAL_CHARS_NAME, 1.5, 2)
        for i in range(2000)
    ]
    return write_tables(
        tmp_path / "in", customer_info=customers, product_purchases=purchases
    )


def read_gzip_version(dataset, version):
    """Parse a version's gzipped CSV files in Python, check headers, and return the records and compressed/raw size ratio."""
    compressed = [
        Path(urlparse(file).path).read_bytes()
        for file in dataset.read(version).inputFiles()
    ]
    decompressed = [gzip.decompress(content) for content in compressed]
    parsed_files = [
        list(csv.reader(io.StringIO(content.decode(), newline="")))
        for content in decompressed
    ]
    assert parsed_files and all(
        rows[0] == dataset.schema.names for rows in parsed_files
    )
    return [row for rows in parsed_files for row in rows[1:]], sum(
        map(len, compressed)
    ) / sum(map(len, decompressed))


def test_csv_join_is_written_with_header_and_overwritten_on_rerun(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(CUSTOMERS_CSV)
    (tmp_path / "purchases.csv").write_text(PURCHASES_CSV)
    for _ in range(2):
        joined_df = publish_and_join(
            spark,
            f"{tmp_path}/customers.csv",
            f"{tmp_path}/purchases.csv",
            f"{tmp_path}/out",
        )
    assert read_csv_rows(tmp_path / "out/joined", joined_df.columns) == [
        ['Ada "A" Vell', "ada@mail.example", "Norland", "Tea, green", "1.1", "3", "3.3"]
    ]
    assert (
        len(read_csv_rows(tmp_path / "out/clean_purchases", PURCHASE_COLUMNS.names))
        == 3
    )
    assert UpdateLog(spark, f"{tmp_path}/out/updates").read().count() == 4


def test_failed_publish_is_not_recorded_in_update_log(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(PURCHASES_CSV)
    update_log = UpdateLog(spark, f"{tmp_path}/updates")
    with pytest.raises(Exception, match="customers.csv"):
        publishing.publish_clean(
            spark,
            f"{tmp_path}/customers.csv",
            f"{tmp_path}/out",
            CUSTOMER_COLUMNS,
            update_log,
        )
    assert not (tmp_path / "updates").exists()


def test_report_is_globally_sorted_across_part_files(
    spark, sample, tmp_path, as_if_huge
):
    report_df = save_counts(
        read_table(spark, sample, "product_purchases"),
        "customer_id",
        str(tmp_path / "report"),
    )
    saved_rows = [
        (int(key), int(count))
        for key, count in read_csv_rows(tmp_path / "report", ["customer_id", "count"])
    ]
    assert len(list((tmp_path / "report").glob("*.csv"))) > 1
    assert saved_rows == sorted(saved_rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(report_df) == sorted(
        (*row, position) for position, row in enumerate(saved_rows, start=1)
    )


def test_partially_replicated_version_is_completed_on_restart(
    spark, deliveries, tmp_path
):
    purchases_df = read_table(spark, deliveries, "product_purchases")
    update_log = UpdateLog(spark, f"{tmp_path}/updates")
    replicas = [
        VersionedDataset(spark, f"{tmp_path}/{name}", PURCHASE_COLUMNS, "csv")
        for name in ("local", "mirror")
    ]
    with stopped_before("mirror/version=2"):
        publishing.publish_batches(purchases_df, replicas, update_log)
    assert [replica.versions() for replica in replicas] == [[1, 2], [1]]
    assert collect_sorted_rows(update_log.read().select("version")) == [(1,)]

    v1_files = replicas[0].read(1).inputFiles()
    publishing.publish_batches(purchases_df, replicas, update_log)
    assert replicas[0].read(1).inputFiles() == v1_files
    assert collect_sorted_rows(replicas[0].read_versions()) == collect_sorted_rows(
        replicas[1].read_versions()
    )
    totals_df = publishing.describe_purchase_versions(replicas[1])
    assert collect_sorted_rows(totals_df) == [
        (1, 1, 2, 2, 3),
        (2, 2, 2, 2, 3),
        (3, 4, 3, 2, 5),
    ]
    assert collect_sorted_rows(update_log.read().select("version")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_both_destinations_store_full_versions_compressed_below_half_size(
    spark, long_deliveries, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "new_folder", lambda *_: f"{tmp_path}/out")
    totals = collect_sorted_rows(
        publishing.versioned_purchases_publish(spark, long_deliveries)
    )
    assert totals == [
        (n, name, n, 1000 * n, 1, 2000 * n)
        for n in (1, 2)
        for name in ("local", "mirror")
    ]
    for version, name, *_ in totals:
        rows, size_ratio = read_gzip_version(
            VersionedDataset(spark, f"{tmp_path}/out/{name}", PURCHASE_COLUMNS, "csv"),
            version,
        )
        assert sorted((int(row[0]), row[2]) for row in rows) == [
            (n, SPECIAL_CHARS_NAME) for n in range(1000 * version)
        ]
        assert size_ratio < 0.5


def test_shared_version_advances_only_after_join_is_committed(
    spark, deliveries, tmp_path
):
    source_dfs = read_tables(spark, deliveries, "customer_info", "product_purchases")
    with stopped_before("joined/version=2"):
        VersionedJoin(spark, f"{tmp_path}/out").apply_deliveries(*source_dfs)
    restarted_join = VersionedJoin(spark, f"{tmp_path}/out")
    assert restarted_join.current_version() == 2
    restarted_join.apply_deliveries(*source_dfs)
    restarted_join.apply_deliveries(*source_dfs)
    assert restarted_join.joined.versions() == [1, 2, 3]
    assert_matches_sql(
        restarted_join.joined.read_versions(),
        deliveries,
        sql.VERSIONED_CUSTOMER_PURCHASES,
    )


def test_snapshots_and_joins_are_full_csv_with_headers_compressed_below_half_size(
    spark, long_deliveries, tmp_path
):
    store = VersionedJoin(spark, f"{tmp_path}/out")
    store.apply_deliveries(
        *read_tables(spark, long_deliveries, "customer_info", "product_purchases")
    )
    for version in (1, 2):
        assert len(read_gzip_version(store.customers, version)[0]) == version
        purchase_rows, size_ratio = read_gzip_version(store.purchases, version)
        assert (
            sorted(int(row[0]) for row in purchase_rows) == list(range(1000 * version))
            and size_ratio < 0.5
        )
        joined_rows, size_ratio = read_gzip_version(store.joined, version)
        assert (
            joined_rows
            == [["Ada", "a@", "N", SPECIAL_CHARS_NAME, "1.5", "2", "3.0"]]
            * (1000 * version)
            and size_ratio < 0.5
        )


def test_compressed_versions_can_be_appended_to_uncompressed_store(
    spark, deliveries, tmp_path
):
    source_dfs = read_tables(spark, deliveries, "customer_info", "product_purchases")
    VersionedJoin(spark, f"{tmp_path}/out", "csv").apply_deliveries(
        *[df.filter("batch_no <= 2") for df in source_dfs]
    )
    store = VersionedJoin(spark, f"{tmp_path}/out")
    store.apply_deliveries(*source_dfs)
    assert {
        Path(file).suffix for file in store.joined.read_versions().inputFiles()
    } == {".csv", ".gz"}
    assert_matches_sql(
        store.joined.read_versions(), deliveries, sql.VERSIONED_CUSTOMER_PURCHASES
    )


def test_interrupted_customer_upsert_is_atomic_and_completes_on_restart(
    spark, deliveries, tmp_path
):
    customers_df = read_table(spark, deliveries, "customer_info")
    customer_table = open_customer_table(spark, f"{tmp_path}/out")
    with stopped_before("version=4"):
        merge_customers(customers_df, customer_table)
    assert collect_sorted_rows(
        customer_table.read().select("id", "country", "last_batch_no")
    ) == [(1, "N", 1), (2, "S", 3)]
    for _ in range(2):
        merge_customers(customers_df, open_customer_table(spark, f"{tmp_path}/out"))
        assert_matches_sql(customer_table.read(), deliveries, sql.CUSTOMERS_UPSERT)


def test_surrogate_key_sequence_resumes_after_restart(spark, deliveries, tmp_path):
    purchases_df = read_table(spark, deliveries, "product_purchases")
    purchase_table = open_keyed_purchase_table(spark, f"{tmp_path}/out")
    with stopped_before("version=4"):
        append_with_surrogate_keys(purchases_df, purchase_table)
    append_with_surrogate_keys(
        purchases_df, open_keyed_purchase_table(spark, f"{tmp_path}/out")
    )
    assert collect_sorted_rows(
        purchase_table.read_versions().select("purchase_key", "row_id", "product_name")
    ) == [
        (1, 1, "Tea"),
        (2, 2, "Jam"),
        (3, 4, "Tea"),
    ]


def test_incremental_join_handles_late_arriving_and_updated_customers(
    spark, deliveries, tmp_path
):
    source_dfs = read_tables(spark, deliveries, "customer_info", "product_purchases")
    join = IncrementalJoin(spark, f"{tmp_path}/out")
    with stopped_before("joined/version=3"):
        join.apply_deliveries(*source_dfs)
    assert collect_sorted_rows(join.read().select("row_id", "country")) == [(1, "N")]
    assert collect_sorted_rows(join.waiting().select("row_id")) == [(2,)]

    IncrementalJoin(spark, f"{tmp_path}/out").apply_deliveries(*source_dfs)
    join.apply(1, *[df.filter("batch_no = 1") for df in source_dfs])
    assert collect_sorted_rows(join.read().select("row_id", "country")) == [
        (1, "S"),
        (2, "S"),
        (4, "S"),
    ]
    assert join.waiting().isEmpty()
