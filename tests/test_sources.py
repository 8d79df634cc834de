"""Table round trips for every file format, and safe handling of output and scratch tables."""

import csv
import gzip
import json
import random
from types import SimpleNamespace

import pytest

from tallyhouse.errors import ConfigurationError, InputError
from tallyhouse.plans import cancellation, listings
from tallyhouse.sources import storage, tables
from tallyhouse.sources.csv_files import read_csv_files
from tallyhouse.sources.files import scan_csv_pieces
from tallyhouse.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows

NOTES = [
    "plain",
    "a;b,c",
    'say "hi"',
    "two\nlines",
    '"\n\n"\n',
    "back\\slash",
    "é😀",
    None,
]


def write_csv(path, header, rows, **dialect):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, **dialect).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("schema", [None, "id int, note string"])
def test_csv_round_trip(spark, tmp_path, schema):
    path = write_csv(
        tmp_path / "t.csv", ["id", "note"], enumerate(NOTES), delimiter=";"
    )
    assert_same_rows(tables.read_csv(spark, path, ";", schema), enumerate(NOTES))


def test_csv_delimiter_and_header_are_detected_per_file(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["ID", "note"], [(1, "a;b")])
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"other; id \nx,y;2\n"))
    df = tables.read_csv_sniffed(spark, str(tmp_path), "id int").rows
    assert_same_rows(
        df.select("id", "note", "other"), [(1, "a;b", None), (2, None, "x,y")]
    )


def test_malformed_csv_records_are_not_silently_dropped(spark, tmp_path):
    rows = [(1, 0.5), (2, 1, "surplus"), (2, 1, "surplus")]
    path = write_csv(tmp_path / "listings.csv", ["id", "undeclared"], rows)
    assert collect_rows(tables.read_table(spark, tmp_path, "listings", tmp_path)) == [
        (1, 0.5)
    ]
    rejected = OutputFolder(spark, tmp_path).read_table("rejected_listings")
    assert (
        collect_rows(rejected)
        == [("listings.csv", "more fields than the header", "2,1,surplus")] * 2
    )
    with pytest.raises(InputError, match="listings.csv: more fields than the header"):
        tables.read_csv(spark, path)


def test_file_names_are_url_decoded_relative_paths(spark, tmp_path):
    names = ["01/export.csv", "02/export.csv", "my file+100%.csv"]
    (tmp_path / "a delivery").mkdir()
    for name in names:
        write_csv(tmp_path / "a delivery" / name, ["id"], [(1,)])
    files = scan_csv_pieces(spark, str(tmp_path / "a delivery"))
    assert sorted(name for name, _ in collect_rows(files)) == names


def test_single_gzipped_csv_is_parsed_in_parallel(shuffling_spark, tmp_path):
    text = "id|note\n" + "".join(f'{n}|"two\nlines"\n' for n in range(2000))
    (tmp_path / "t.csv.gz").write_bytes(gzip.compress(text.encode()))
    df = tables.read_csv(shuffling_spark, str(tmp_path), "|")
    assert len(df.inputFiles()) > 1
    assert_same_rows(df, [(n, "two\nlines") for n in range(2000)])


def test_explore_listings_tolerates_malformed_csv_records(spark, sample_dir, tmp_path):
    files = [
        f for f in read_rows(sample_dir, "export_files") if f["dataset"] == "listings"
    ]
    write_csv(tmp_path / "listings.csv" / "overlong.csv", ["id"], [(1, 2)])
    for file in files:
        (tmp_path / "listings.csv" / file["file_name"]).write_bytes(
            file["content"].encode()
        )
    output = OutputFolder(spark, tmp_path / "output")
    summary = listings.explore_listings(spark, str(tmp_path), output.root)
    areas = [
        listing[3]
        for listing in brute_force.listing_csv(files)
        if listing[3] is not None
    ]
    assert ("area", len(areas)) in [row[:2] for row in collect_rows(summary)]
    assert "overlong.csv" in [
        row[0] for row in collect_rows(output.read_table("rejected_listings"))
    ]


def test_large_csv_is_split_at_record_boundaries(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (n, rng.choice([*NOTES, "long\r\n" * 400]), rng.choice(NOTES))
        for n in range(300)
    ]
    write_csv(tmp_path / "large.csv", ["id", "a", "b"], rows[1:], delimiter=";")
    write_csv(tmp_path / "small.csv", ["id", "a", "b"], rows[:1])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)

    chunks = scan_csv_pieces(session, str(tmp_path), whole_file_bytes=5000)
    assert max(len(content) for _, content, _ in collect_rows(chunks)) < 5000
    scan = read_csv_files(chunks, "id int, a string, b string")
    assert_same_rows(scan.rows.drop("file_name"), rows)


def test_clean_listings_accepts_csv_with_display_headers(spark, odd_dir, tmp_path):
    rows = read_rows(odd_dir, "listings")
    header = [f" {name.replace('_', ' ').title()} (R$)" for name in rows[0]]
    write_csv(tmp_path / "listings.csv", header, [row.values() for row in rows])
    expected = listings.clean_listings(spark, odd_dir).replace("", None)
    assert_same_rows(
        listings.clean_listings(spark, str(tmp_path)), collect_rows(expected)
    )


def test_cancellation_prep_accepts_semicolon_csv_without_optional_columns(
    spark, tmp_path
):
    orders = [
        (1, 7, "01/03/2024 9:00", "CANCELED", "10"),
        (2, None, None, "PLACED", None),
    ]
    header = ["id", "customer", "createdAt", "status", "totalAmount"]
    write_csv(tmp_path / "order_rows.csv", header, orders, delimiter=";")
    customers = [(7, "29/02/2000")]
    write_csv(
        tmp_path / "customer_rows.csv", ["id", "dateOfBirth"], customers, delimiter=";"
    )
    prepared = cancellation.prepare_cancellation_table(spark, str(tmp_path))
    derived_cols = ["customer_age", "order_day_of_week", "order_hour", "order_month"]
    assert prepared.columns == [
        "order_id",
        "totalamount",
        *derived_cols,
        "is_cancelled",
    ]
    assert_same_rows(
        prepared, [(1, 10.0, 24, 4, 9, 3, 1), (2, 10.0, None, None, None, None, 0)]
    )


def test_json_reader_preserves_corrupt_records(spark, tmp_path):
    (tmp_path / "good.json").write_text(json.dumps([{"id": 1}, {"id": 2}], indent=2))
    # This file is deliberately truncated.
    (tmp_path / "bad.json").write_text('[{"id": 3')
    df = tables.read_json_records(spark, str(tmp_path))
    assert_same_rows(df, [(1, None), (2, None), (None, '[{"id": 3')])


def test_json_file_with_multiple_top_level_values_is_one_corrupt_record(
    spark, tmp_path
):
    # These files are deliberately malformed.
    contents = ['{"id": 1}\n{"id": 2}\n{"id": 3}', '[{"id": 4}][{"id": 5}] junk']
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.json").write_text(content)
    df = tables.read_json_records(spark, str(tmp_path), "id int")
    assert_same_rows(df, [(None, content) for content in contents])
    json_lines_df = tables.read_json_records(spark, str(tmp_path), "id int", lines=True)
    assert_same_rows(
        json_lines_df, [(1, None), (2, None), (3, None), (None, contents[1])]
    )


def test_json_type_mismatch_marks_only_affected_record_as_corrupt(spark, tmp_path):
    records = [{"id": n, "n": n} for n in range(1000)]
    (tmp_path / "t.json").write_text(json.dumps([*records, {"id": "x", "n": 7}, 5]))
    df = tables.read_json_records(spark, str(tmp_path), "id int, n int")
    corrupt_rows = [(None, 7, '{"id":"x","n":7}'), (None, None, "5")]
    assert_same_rows(df, [*((n, n, None) for n in range(1000)), *corrupt_rows])


def test_nested_json_structure_is_preserved(spark, tmp_path):
    (tmp_path / "order.json").write_text(
        json.dumps({"items": [{"name": "tea"}]}, indent=2)
    )
    df = tables.read_json_nested(
        spark, str(tmp_path), "items array<struct<name: string>>"
    )
    assert collect_rows(df) == [([{"name": "tea"}], None, "order.json")]


def test_write_table_overwrites_existing_table(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write_table("numbers", spark.range(5))
    output.write_table("numbers", spark.range(2).toDF(" N "))
    assert output.read_table("numbers").columns == ["n"]
    assert output.read_report("numbers_shape") == {"rows": 2, "columns": 1}


def test_write_parquet_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="not replaced"):
            tables.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_missing_and_incomplete_tables_raise_input_error(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.write_table("numbers", spark.range(5))
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(InputError, match="no finished numbers table"):
        output.read_table("numbers")
    with pytest.raises(InputError, match="neither listings.parquet nor listings.csv"):
        tables.read_table(spark, str(tmp_path), "listings")


def test_materialize_writes_to_shared_folder(spark):
    [file] = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert storage.get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    with storage.ScratchScope(spark) as scratch:
        scratch.claim(str(tmp_path))
        [file] = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert storage.exists(spark, file)
    assert tmp_path.exists() and not storage.exists(spark, file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
