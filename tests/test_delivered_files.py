"""Tests for ingesting CSV files, JSON exports and workbooks."""

from collections import defaultdict
from datetime import date

import pytest

from tallyhouse.plans import exports
from tallyhouse.plans.training_set import training_set_from_files
from tallyhouse.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables
from tests.workbook_builder import workbook

READERS = {
    exports.scan_order_csv: brute_force.order_csv,
    exports.scan_customer_csv: brute_force.customer_csv,
    exports.scan_listing_csv: brute_force.listing_csv,
    exports.scan_json_exports: brute_force.json_exports,
    exports.profile_csv_columns: brute_force.csv_profile,
}


@pytest.mark.parametrize("job", READERS, ids=lambda job: job.__name__)
def test_text_readers_match_reference_implementation(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), READERS[job](read_rows(data_dir, "export_files"))
    )


def test_rejected_files_and_records_are_stored_with_reasons(spark, odd_dir, tmp_path):
    exports.scan_order_csv(spark, odd_dir, tmp_path)
    assert_same_rows(
        OutputFolder(spark, tmp_path).read_table("rejected_orders"),
        [
            (
                "orders-0",
                "more fields than the header",
                "1;5;8;01/01/2024;APP;note;one too many",
            ),
            ("orders-1", "more fields than the header", ",,,,,"),
            ("orders-4", "repeated columns: id", None),
            ("orders-5", "missing columns: createdat, saleschannel, totalamount", None),
            ("orders-7", "no header", None),
        ],
    )


def test_malformed_json_exports_are_reported_by_name(spark, odd_dir, tmp_path):
    exports.scan_json_exports(spark, odd_dir, tmp_path)
    rejected = OutputFolder(spark, tmp_path).read_table("rejected_order_json")
    assert_same_rows(
        rejected.select("file_name"), [(f"order_json-{n}",) for n in range(2, 9)]
    )


def test_workbook_scan_preserves_cell_values(spark, odd_dir, tmp_path):
    assert_same_rows(
        exports.scan_workbooks(spark, odd_dir, tmp_path),
        [
            (
                "full.xlsx",
                2,
                "007",
                " Ana & co ",
                "APP",
                4.5,
                2,
                True,
                date(2024, 2, 29),
            ),
            ("full.xlsx", 4, "8", "Rich", None, 3.0, None, False, date(2023, 3, 15)),
            ("full.xlsx", 5, "8", None, None, None, None, None, None),
            ("full.xlsx", 6, None, None, None, None, 1, True, date(2024, 1, 1)),
            ("full.xlsx", 8, *[None] * 7),
            ("no_id.xlsx", 2, None, "Inline", *[None] * 5),
        ],
    )
    rejected = OutputFolder(spark, tmp_path).read_table("rejected_workbooks")
    file_names = ["repeated.xlsx", "cut_off.xlsx", "bad_xml.xlsx", "empty.xlsx"]
    assert_same_rows(rejected.select("file_name"), [(name,) for name in file_names])


def test_csv_types_are_inferred_across_all_files(spark, data_dir, tmp_path):
    files = read_rows(data_dir, "export_files")
    datasets = ("orders", "customers", "listings")
    expected = [
        field for name in datasets for field in brute_force.infer_fields(files, name)
    ]
    assert_same_rows(exports.infer_csv_types(spark, data_dir, tmp_path), expected)
    assert (
        dict(OutputFolder(spark, tmp_path).read_table("typed_orders").dtypes)["id"]
        == "string"
    )


def test_every_workbook_cell_is_loaded_or_reported_as_type_mismatch(spark, tmp_path):
    sheet = [["id", "note", "rating"], [1, "a", 5], [2, "b", "high"], [3, 7.5, 4]]
    sheet.append([4, True, 3, "x"])
    customer_file = {
        "file_name": "c",
        "dataset": "customers",
        "content": "id\n1\n2\n3\n4\n",
    }
    workbook_file = {"file_name": "w", "content": workbook(sheet)}
    input_dir = write_tables(
        tmp_path, export_files=[customer_file], workbook_files=[workbook_file]
    )
    enriched = exports.enrich_from_open_workbooks(spark, input_dir, tmp_path / "output")
    assert_same_rows(
        enriched.select("note", "rating", "#4"),
        [("a", 5, None), ("b", None, None), ("7.5", 4, None), ("true", 3, "x")],
    )
    mismatched_cells = OutputFolder(spark, tmp_path / "output").read_table(
        "unfit_cells"
    )
    assert collect_rows(mismatched_cells) == [("w", 3, "rating", "text", "high")]


def test_open_schema_workbooks_enrich_customers_with_inferred_types(spark, odd_dir):
    enriched = exports.enrich_from_open_workbooks(spark, odd_dir)
    inferred = {
        "lastcontact": "date",
        "optin": "boolean",
        "rating": "double",
        "tier": "string",
    }
    assert inferred.items() <= dict(enriched.dtypes).items()
    customer_df = enriched.filter("customer_id = '007'").select(
        "name_x", "name_y", "tier"
    )
    assert collect_rows(customer_df) == [(" Ana ", " Ana & co ", "gold")]
    assert enriched.filter("customer_id = '8'").count() == 4


def test_rejected_input_summary_counts_rejects_per_dataset(spark, odd_dir):
    summary = exports.rejected_input_summary(spark, odd_dir)
    assert ("orders", "no header", 1, 1) in collect_rows(summary)
    assert_same_rows(
        summary.groupBy("dataset").sum("reject_count"),
        [
            ("orders", 5),
            ("customers", 1),
            ("listings", 1),
            ("order_json", 7),
            ("workbooks", 4),
        ],
    )


def expected_training_set(spark, data_dir):
    files = read_rows(data_dir, "export_files")
    orders = [(o[1], o[2], o[3], o[5]) for o in brute_force.order_csv(files)]
    metrics = brute_force.compute_order_metrics(orders)
    sheet_rows_by_customer = defaultdict(list)
    for _, _, customer_id, *cells in collect_rows(
        exports.scan_workbooks(spark, data_dir)
    ):
        sheet_rows_by_customer[customer_id].append(cells)
    sheet_rows_by_customer[None] = []
    return [
        (
            customer_id,
            *details,
            *metrics[customer_id][:4],
            *cells,
            metrics[customer_id][4],
        )
        for _, customer_id, *details in brute_force.customer_csv(files)
        for cells in sheet_rows_by_customer[customer_id] or [[None] * 6]
    ]


def test_training_set_from_packed_files(spark, sample_dir):
    assert_same_rows(
        training_set_from_files(spark, sample_dir),
        expected_training_set(spark, sample_dir),
    )


def test_training_set_from_raw_file_directory(shuffling_spark, odd_dir, tmp_path):
    for file in read_rows(odd_dir, "export_files") + read_rows(
        odd_dir, "workbook_files"
    ):
        dataset_dir = tmp_path / file.get("dataset", "workbooks")
        content = file["content"]
        dataset_dir.mkdir(exist_ok=True)
        data = content if isinstance(content, bytes) else content.encode()
        (dataset_dir / file["file_name"]).write_bytes(data)
    assert_same_rows(
        training_set_from_files(shuffling_spark, str(tmp_path)),
        expected_training_set(shuffling_spark, odd_dir),
    )
