"""Reading CSV from elsewhere, in one piece and in blocks. All records are made up, and many are broken on purpose."""

import csv
import io
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from sluiceway.plans.landing.file_profiles import grid_of_csv_path, profile_csv_path
from sluiceway.plans.sales.publishing import (
    publish_clean,
    publish_with_ledger,
    get_quarantine_path,
)
from sluiceway.sources.csv_records import read_csv_records
from sluiceway.sources.outside_files import (
    MalformedSourceError,
    read_csv_inferred,
    read_csv_raw,
    read_source,
)
from sluiceway.sources.warehouse import CUSTOMER_COLUMNS, PURCHASE_COLUMNS
from sluiceway.streaming.ingest import FileIngest
from sluiceway.workspace import materialize, session_settings
from tests.support import get_physical_plan, collect_sorted_rows, write_csv_file

PURCHASE_HEADER = "id,customer_id,product_name,price,quantity"

HAND_EDITED_CSV = (
    b"\xef\xbb\xbfid,name,email,ip_address,city,country\r\n1,n,e,i,c,X\r\n2,n,e,i,c,Y\n3,n,e,i,c,\r\n4,n,e,i,c,NA\r\n\n"
    b'5,"a\r\nb",e,i,c,Z\n6,n,e,i,Paris, Texas,US\nx7,n,e,i,c,X\r\n8.0,n,e,i,c,X'
)
EXPECTED_CLEAN_ROWS = [(1, "n", "X"), (2, "n", "Y"), (5, "a\r\nb", "Z"), (8, "n", "X")]
EXPECTED_MALFORMED_ROWS = [
    (6, "ragged", "6,n,e,i,Paris, Texas,US"),
    (7, "bad_number", "x7,n,e,i,c,X"),
]


@pytest.fixture
def in_blocks(spark, monkeypatch):
    """Makes every file a large one, with blocks of a few lines."""
    monkeypatch.setattr("sluiceway.sources.csv_records.SMALL_FILE_BYTES", 0)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "48",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.fixture(params=["whole", "in_blocks"])
def either_way(request):
    if request.param == "in_blocks":
        request.getfixturevalue("in_blocks")


@pytest.fixture
def sorted_per_task(monkeypatch):
    """Cuts every file into pieces of seven lines, and gathers how many lines each sorting task has written."""
    counts = []

    def materialize_counting(rows):
        stored = materialize(rows)
        if "so_far" in stored.columns:
            counts.extend(
                pq.read_metadata(file).num_rows for file in stored.inputFiles()
            )
        return stored

    monkeypatch.setattr(
        "sluiceway.sources.csv_records.materialize", materialize_counting
    )
    for name, value in {
        "SMALL_FILE_BYTES": 0,
        "PIECE_LINES": 7,
        "SORTED_BYTES_PER_TASK": 8000,
    }.items():
        monkeypatch.setattr(f"sluiceway.sources.csv_records.{name}", value)
    return counts


def test_records_are_those_that_pythons_reader_finds(spark, tmp_path, either_way):
    draw = Random(3)
    fields = [
        "",
        "a",
        'b"',
        " x ",
        '""',
        '"a,b"',
        '"\n"',
        '"\r\n\r\n"',
        '"""\n"""',
        '",\n,"',
    ]
    fields.append('"' + "many\n" * 22 + '"')
    expected = []
    for name in ("a.csv", "b.csv"):
        lines = [
            ",".join(draw.choices(fields, k=draw.randint(1, 3)))
            + draw.choice(["\n", "\r\n"])
            for _ in range(25)
        ]
        (tmp_path / name).write_bytes("".join(lines).encode())
        records = [
            record
            for record in csv.reader(io.StringIO("".join(lines), newline=""))
            if record
        ]
        expected += [
            (name, number, record, records[0]) for number, record in enumerate(records)
        ]
    read = read_csv_records(spark, str(tmp_path), with_header=True)
    assert (
        collect_sorted_rows(
            read.selectExpr("right(file, 5)", "record_no", "fields", "header")
        )
        == expected
    )


def test_a_large_file_of_plain_lines_is_numbered_without_shuffling_them(
    spark, tmp_path, in_blocks
):
    (tmp_path / "plain.csv").write_text(
        "".join(f'{number},"a,b"\n' for number in range(40))
    )
    records = read_csv_records(spark, f"{tmp_path}/plain.csv")
    assert collect_sorted_rows(records.selectExpr("record_no", "int(fields[0])")) == [
        (number, number) for number in range(40)
    ]
    assert (
        "hashpartitioning" not in get_physical_plan(records)
        and len(records.inputFiles()) > 5
    )


def test_hand_edited_records_are_published_unchanged_or_quarantined(
    spark, tmp_path, either_way
):
    (tmp_path / "customers.csv").write_bytes(HAND_EDITED_CSV)
    published = publish_clean(
        spark, f"{tmp_path}/customers.csv", f"{tmp_path}/clean", CUSTOMER_COLUMNS
    )
    assert (
        collect_sorted_rows(published.select("id", "name", "country"))
        == EXPECTED_CLEAN_ROWS
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(get_quarantine_path(f"{tmp_path}/clean")).drop("file")
        )
        == EXPECTED_MALFORMED_ROWS
    )


def test_the_stream_treats_hand_edited_records_alike(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/new [1] 100%.csv").write_bytes(HAND_EDITED_CSV)
    ingest = FileIngest(spark, f"{tmp_path}/inbox", CUSTOMER_COLUMNS, f"{tmp_path}/job")
    ingest.start().awaitTermination()
    (tmp_path / "inbox/other.csv").write_text(
        "name,id,email,ip_address,city,country\n9,9,e,i,c,X\n"
    )
    with pytest.raises(Exception, match="other.csv"):
        ingest.start().awaitTermination()
    assert (
        collect_sorted_rows(ingest.read().select("id", "name", "country"))
        == EXPECTED_CLEAN_ROWS
    )
    assert (
        collect_sorted_rows(ingest.quarantined().drop("file"))
        == EXPECTED_MALFORMED_ROWS
    )


def test_the_ledger_accounts_for_every_record_and_a_mended_source_empties_the_quarantine(
    spark, tmp_path
):
    source = tmp_path / "purchases.csv"
    output = f"{tmp_path}/clean"
    source.write_text(
        f'{PURCHASE_HEADER}\n1,2.0,"Tea,\ngreen",3.5, 4\n2,"NA",x,1,1\n3,,x,inf,1\n4,1,x,1,2.5\n5,ten\n'
    )
    assert [
        row[1:]
        for row in sorted(
            publish_with_ledger(spark, str(source), output, PURCHASE_COLUMNS).collect()
        )
    ] == [
        (1, "published", 1, 2, "Tea,\ngreen", 3.5, 4),
        (2, "incomplete", *[None] * 5),
        (3, "bad_number", *[None] * 5),
        (4, "bad_number", *[None] * 5),
        (5, "ragged", *[None] * 5),
    ]
    source.write_text(f"{PURCHASE_HEADER}\n1,2,Tea,-Infinity,4\n")
    assert collect_sorted_rows(
        publish_clean(spark, str(source), output, PURCHASE_COLUMNS)
    ) == [(1, 2, "Tea", float("-inf"), 4)]
    assert spark.read.parquet(get_quarantine_path(output)).isEmpty()


def test_markers_are_null_and_malformed_records_need_a_quarantine(spark, tmp_path):
    source = tmp_path / "purchases.csv"
    source.write_bytes(
        f'{PURCHASE_HEADER}\r\n1,2.0,"Tea, green",3.5,4\r\n2,NA,,n/a,\r\n3,1,x,1,2.5\r\n'.encode()
    )
    rows = read_source(spark, str(source), PURCHASE_COLUMNS, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(rows) == [
        (1, 2, "Tea, green", 3.5, 4),
        (2, None, None, None, None),
    ]
    with pytest.raises(MalformedSourceError, match="3,1,x,1,2.5"):
        read_source(spark, str(source), PURCHASE_COLUMNS)


def test_a_source_may_name_its_columns_like_those_of_the_quarantine(spark, tmp_path):
    (tmp_path / "trials.csv").write_text("file,fields,outcome\nx,1,ragged\n")
    schema = StructType.fromDDL("file STRING, fields INT, outcome STRING")
    assert collect_sorted_rows(
        read_source(spark, f"{tmp_path}/trials.csv", schema)
    ) == [("x", 1, "ragged")]


def test_a_source_with_moved_columns_is_refused_and_the_last_output_stays(
    spark, tmp_path
):
    source = tmp_path / "purchases.csv"
    output = f"{tmp_path}/clean"
    source.write_text(f"{PURCHASE_HEADER}\n1,2,Tea,3.5,4\n")
    published = publish_clean(spark, str(source), output, PURCHASE_COLUMNS)
    source.write_text("customer_id,id,product_name,price,quantity\n5,6,Jam,1,1\n")
    with pytest.raises(MalformedSourceError, match="purchases.csv"):
        publish_clean(spark, str(source), output, PURCHASE_COLUMNS)
    assert collect_sorted_rows(published) == [(1, 2, "Tea", 3.5, 4)]


def test_a_raw_read_pads_short_records_and_widens_for_long_ones(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a.b,c\n007,NA\n x \n1,2,3\n")
    raw = read_csv_raw(spark, f"{tmp_path}/any.csv")
    assert (raw.columns, collect_sorted_rows(raw)) == (
        ["a.b", "c", "_c2"],
        [(" x ", "", ""), ("007", "NA", ""), ("1", "2", "3")],
    )


def test_a_missing_path_is_an_error_unless_allowed(spark, tmp_path):
    for read in (read_csv_raw, grid_of_csv_path, profile_csv_path):
        with pytest.raises(FileNotFoundError, match="absent"):
            read(spark, f"{tmp_path}/absent")
    assert read_csv_raw(spark, f"{tmp_path}/absent", missing_ok=True).isEmpty()


def test_types_are_inferred_from_all_values_that_are_not_missing(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        f"n,x,ip,big,none\n1,2,10.0.0.1,1,\nNA,-inf,5,{2**64},null\n"
    )
    rows = read_csv_inferred(spark, f"{tmp_path}/any.csv")
    assert [kind for _, kind in rows.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert collect_sorted_rows(rows) == [
        (1, 2.0, "10.0.0.1", "1", None),
        (None, float("-inf"), "5", str(2**64), None),
    ]


def test_only_a_column_without_values_takes_the_type_given_for_that_case(
    spark, tmp_path
):
    (tmp_path / "any.csv").write_text("n,none,other\nx,NA,\n")
    rows = read_csv_inferred(
        spark,
        f"{tmp_path}/any.csv",
        if_empty=StructType.fromDDL("n BIGINT, none DOUBLE"),
    )
    assert ([kind for _, kind in rows.dtypes], collect_sorted_rows(rows)) == (
        ["string", "double", "string"],
        [("x", None, None)],
    )


def test_records_keep_their_numbers_and_text_across_the_pieces_of_a_block(
    spark, tmp_path, sorted_per_task
):
    draw, expected = Random(4), []
    fields = [
        "",
        "a",
        'b"',
        '"a,b"',
        '"\n"',
        '"\r\n\r\n"',
        '"""\n"""',
        '",\n,"',
        '"' + "many\n" * 22 + '"',
    ]
    for name, last_line in (("a.csv", '"never\nclosed'), ("b.csv", "")):
        lines = [
            ",".join(draw.choices(fields, k=draw.randint(1, 3)))
            + draw.choice(["\n", "\r\n"])
            for _ in range(300)
        ]
        text = "".join([*lines, last_line])
        (tmp_path / name).write_bytes(text.encode())
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [(name, number, record) for number, record in enumerate(records)]
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        read = read_csv_records(spark, str(tmp_path))
        assert (
            collect_sorted_rows(
                read.selectExpr("right(file, 5)", "record_no", "fields")
            )
            == expected
        )


@pytest.mark.parametrize("size", [500, 2000])
def test_a_task_sorts_no_more_lines_of_a_longer_file(
    spark, tmp_path, sorted_per_task, size
):
    records = [(number, "two\nlines") for number in range(size)]
    source = write_csv_file(tmp_path / "notes.csv", ["id", "note"], records)
    assert collect_sorted_rows(read_csv_inferred(spark, source)) == records
    assert sum(sorted_per_task) == 2 * size + 1 and max(sorted_per_task) < 300


def test_a_long_source_is_published_and_quarantined_from_small_sorts(
    spark, tmp_path, sorted_per_task
):
    purchases = [
        (number, 1, "Tea,\ngreen" if number % 3 else "Jam", 1.5, 2)
        for number in range(2000)
    ]
    source = write_csv_file(
        tmp_path / "purchases.csv",
        PURCHASE_COLUMNS.names,
        [*purchases, ("cut", "sh\nort")],
    )
    assert (
        collect_sorted_rows(
            publish_clean(spark, source, f"{tmp_path}/clean", PURCHASE_COLUMNS)
        )
        == purchases
    )
    quarantined = spark.read.parquet(get_quarantine_path(f"{tmp_path}/clean")).drop(
        "file"
    )
    assert collect_sorted_rows(quarantined) == [(2001, "ragged", 'cut,"sh\nort"')]
    assert max(sorted_per_task) < 300


def test_sorting_tasks_get_equal_shares_of_a_published_source(
    spark, tmp_path, sorted_per_task
):
    purchases = [(number, 1, "Tea,\ngreen", 1.5, 2) for number in range(1000, 3000)]
    source = write_csv_file(
        tmp_path / "purchases.csv", PURCHASE_COLUMNS.names, purchases
    )
    assert (
        collect_sorted_rows(
            publish_clean(spark, source, f"{tmp_path}/clean", PURCHASE_COLUMNS)
        )
        == purchases
    )
    assert max(sorted_per_task) <= sum(sorted_per_task) / len(sorted_per_task) + 7


@pytest.mark.parametrize("size", [500, 2000])
def test_a_task_rejoins_no_more_records_of_a_longer_file(
    spark, tmp_path, sorted_per_task, size
):
    source = write_csv_file(
        tmp_path / "notes.csv",
        ["id", "note"],
        [(number, "two\nlines") for number in range(size)],
    )
    records = read_csv_records(spark, source).filter("record_no > 0")
    found = collect_sorted_rows(
        records.selectExpr("record_no", "fields", "spark_partition_id()")
    )
    assert [row[:2] for row in found] == [
        (number + 1, [str(number), "two\nlines"]) for number in range(size)
    ]
    assert max(Counter(task for *_, task in found).values()) < 100


def test_lines_are_not_sorted_to_meet_pieces_that_are_too_many_to_broadcast(
    spark, tmp_path, in_blocks, as_if_huge
):
    notes = [
        [str(number), "two\nlines" if number % 3 else "one"] for number in range(30)
    ]
    records = read_csv_records(
        spark, write_csv_file(tmp_path / "notes.csv", ["id", "note"], notes)
    )
    assert collect_sorted_rows(records.select("record_no", "fields")) == list(
        enumerate([["id", "note"], *notes])
    )
    assert "SortMergeJoin" not in get_physical_plan(records)


def test_a_file_of_blank_lines_has_no_records(spark, tmp_path, either_way):
    (tmp_path / "blank.csv").write_bytes(b"\n\r\n" * 40)
    assert collect_sorted_rows(read_csv_records(spark, f"{tmp_path}/blank.csv")) == []


def test_the_grid_shows_each_record_with_its_own_fields(spark, tmp_path):
    (tmp_path / "any.csv").write_text('a,b\n"",NA\n\n \n1,"2\n",3\n')
    assert [
        row[1:]
        for row in sorted(grid_of_csv_path(spark, f"{tmp_path}/any.csv").collect())
    ] == [
        (1, 1, "a", "", True),
        (1, 2, "b", "NA", False),
        (2, 1, "a", " ", False),
        (3, 1, "a", "1", False),
        (3, 2, "b", "2\n", False),
        (3, 3, None, "3", False),
    ]


def test_files_on_disk_are_profiled_one_by_one_or_as_one_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("unit.cost,note\n1,\n1.0,NA\n1\n")
    (tmp_path / "b.csv").write_text("unit.cost,note,new\nx,5\n")
    (tmp_path / "c.csv").write_text("bare\n")
    by_file = profile_csv_path(spark, str(tmp_path)).filter(
        "NOT endswith(file, 'b.csv')"
    )
    assert collect_sorted_rows(by_file.drop("file")) == [
        (1, "unit.cost", "int", 2, "1"),
        (1, "unit.cost", "int", 2, "1.0"),
        (2, "note", "str", 1, "NA"),
        (1, "bare", None, 0, ""),
    ]
    assert collect_sorted_rows(
        profile_csv_path(spark, f"{tmp_path}/[ab].csv", pooled=True)
    ) == [
        *[(1, "unit.cost", "int", 3, cell) for cell in ("1", "1.0", "x")],
        *[(2, "note", "str", 2, cell) for cell in ("5", "NA")],
        (3, "new", "str", 0, ""),
    ]
