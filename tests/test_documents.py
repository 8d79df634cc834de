"""Tests for ingesting nested JSON documents and rent requests."""

import json
from datetime import datetime

from tallyhouse.plans import documents, rent
from tallyhouse.plans.cancellation import cancellation_table_from_documents
from tallyhouse.plans.training_set import document_customer_metrics
from tallyhouse.sources.outputs import OutputFolder
from tests import brute_force, odd_files
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables


def test_orders_are_flattened(spark, data_dir):
    expected = brute_force.parse_order_documents(read_rows(data_dir, "order_docs"))
    assert_same_rows(
        documents.ingest_order_documents(spark, data_dir),
        [tuple(r.values()) for r in expected],
    )


def test_customers_are_flattened(spark, data_dir):
    expected = brute_force.parse_customer_documents(
        read_rows(data_dir, "customer_docs")
    )
    assert_same_rows(
        documents.ingest_customer_documents(spark, data_dir),
        [tuple(r.values()) for r in expected],
    )


def test_malformed_documents_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    documents.ingest_order_documents(spark, odd_dir, tmp_path)
    rejected = OutputFolder(spark, tmp_path).read_table("rejected_order_docs")
    assert_same_rows(
        rejected.select("body"), [(body,) for body in odd_files.INVALID_JSON_OBJECTS]
    )


def test_items_and_options_are_unnested(spark, data_dir):
    expected = brute_force.order_items(read_rows(data_dir, "order_docs"))
    assert_same_rows(documents.flatten_order_items(spark, data_dir), expected)


def test_structure_profile_lists_every_json_path(spark, data_dir):
    expected = [
        (source, *counts)
        for source in ("order_docs", "customer_docs")
        for counts in brute_force.profile_document_structure(
            read_rows(data_dir, source)
        )
    ]
    assert_same_rows(documents.profile_document_structure(spark, data_dir), expected)


def test_metrics_use_latest_document_versions(spark, data_dir):
    orders = brute_force.parse_order_documents(read_rows(data_dir, "order_docs"))
    customers = brute_force.parse_customer_documents(
        read_rows(data_dir, "customer_docs")
    )
    metrics = brute_force.compute_order_metrics(
        [
            (
                order["order_id"],
                order["customer_id"],
                order["created_at"],
                order["order_amount"],
            )
            for order in brute_force.get_latest_records(orders, "order_id")
        ]
    )
    expected = [
        (
            c["customer_id"],
            c["name"],
            c["phone"],
            c["email"],
            *metrics[c["customer_id"]],
        )
        for c in brute_force.get_latest_records(customers, "customer_id")
    ]
    assert_same_rows(document_customer_metrics(spark, data_dir), expected)


def test_normalized_tables_are_complete_and_keep_parent_keys(spark, odd_dir, tmp_path):
    row_counts = documents.normalize_documents(spark, odd_dir, tmp_path)
    assert dict(collect_rows(row_counts.select("table_name", "row_count"))) == {
        "orders": 13,
        "order_items": 7,
        "order_item_options": 3,
        "order_payments": 4,
        "order_actions": 1,
        "order_other_values": 21,
        "customer_other_values": 7,
        "customers": 5,
        "customer_phones": 5,
        "customer_emails": 3,
        "customer_addresses": 1,
        "customer_segments": 1,
        "customer_stores": 2,
        "rejected_order_docs": len(odd_files.INVALID_JSON_OBJECTS),
        "rejected_customer_docs": len(odd_files.INVALID_JSON_OBJECTS),
    }
    read_table = OutputFolder(spark, tmp_path).read_table
    columns = ["order_id", "item_number", "option_number", "name"]
    options = read_table("order_item_options").select(columns)
    assert_same_rows(
        options, [("items", 1, 1, "x"), ("items", 1, 2, None), ("items", 1, 3, None)]
    )
    assert collect_rows(read_table("customer_addresses")) == [
        (0, "c", 1, '{"street":"Rua A"}')
    ]
    assert collect_rows(read_table("customer_segments")) == [
        (0, "c", 1, "s", "inner", None, "New", None)
    ]
    placed_at = datetime(2024, 3, 1, 9, 30)
    assert collect_rows(read_table("order_actions")) == [
        (5, "e", 1, "PLACED", placed_at, "u")
    ]
    unmapped_values = read_table("order_other_values").filter(
        "order_id IN ('b', 'f', 'items')"
    )
    assert dict(collect_rows(unmapped_values.select("json_path", "value"))) == {
        "$.total.orderAmount": '"5"',
        "$.integrationId": "null",
        "$.cancellation": '{"by":[1]}',
        "$.items[0].code": '"k"',
        "$.items[0].options[2]": "4",
        "$.items[1].productId": "1",
        "$.items[1].quantity": '"2"',
        "$.items[1].totalPrice": '"3"',
        "$.items[2].quantity": "2.5",
        "$.items[2].options": '"none"',
        "$.items[3].quantity": "3000000000",
        "$.items[5]": "[[1]]",
    }


def test_large_and_deeply_nested_documents_are_valid(spark, tmp_path):
    bodies = [
        json.dumps({"note": "x" * 21_000_000}),
        '{"a": ' + "[" * 1200 + "]" * 1200 + "}",
    ]
    records = [{"delivery_id": i, "body": body} for i, body in enumerate(bodies)]
    input_dir = write_tables(tmp_path, order_docs=records)
    ingested = documents.ingest_order_documents(spark, input_dir)
    assert collect_rows(ingested.select("is_valid")) == [(True,), (True,)]


def test_builds_cancellation_table_from_document_directory(spark, tmp_path):
    # Synthetic orders and customers; one file is intentionally truncated.
    order_fields = {
        "createdAt": "01/03/2024 9:30",
        "customer": {"id": "c"},
        "containerId": "s",
    }
    files = {
        "order_docs/1/a": {"id": "a", "total": {"orderAmount": 99}},
        "order_docs/2/a": {
            "id": "a",
            "total": {"orderAmount": 10},
            "status": "CANCELED",
        }
        | order_fields,
        "order_docs/b": {
            "id": "b",
            "total": {"orderAmount": 20},
            "takeOutTimeInSeconds": 2**31,
        },
        "order_docs/c": {"id": "c", "version": 2, "delivery": {"preparationTime": 5}},
        "order_docs/no id": {},
        "customer_docs/new": {
            "id": "c",
            "gender": "F",
            "dateOfBirth": "2000-02-29",
            "status": 1,
        },
        "customer_docs/early": {"id": "c", "gender": "M"},
    }
    for name, document in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{name}.json").write_text(json.dumps(document, indent=2))
    (tmp_path / "order_docs" / "cut.json").write_text('{"id": "d"')
    output = OutputFolder(spark, tmp_path / "output")
    assert_same_rows(
        cancellation_table_from_documents(spark, str(tmp_path), output.root),
        [
            (
                "a",
                "s",
                None,
                None,
                None,
                None,
                10.0,
                None,
                None,
                "F",
                1,
                24,
                4,
                9,
                3,
                1,
            ),
            ("b", *[None] * 5, 20.0, None, None, "F", *[None] * 5, 0),
            ("c", None, None, None, 5, None, 15.0, None, None, "F", *[None] * 5, 0),
        ],
    )
    rejected = output.read_table("rejected_order_docs").select("delivery_id", "reason")
    assert_same_rows(
        rejected, [("no id.json", "no id"), ("cut.json", "not one JSON object")]
    )


def test_requests_are_validated(spark, data_dir):
    expected = brute_force.validate_requests(read_rows(data_dir, "rent_requests"))
    assert_same_rows(rent.validate_rent_requests(spark, data_dir), expected)


def test_valid_requests_are_encoded_by_exact_string_match(spark, odd_dir):
    expected = [(0, 0, 1, 1), (1, 0, 1, 1), (2, 6, 0, 0), (3, 0, 0, 1)]
    assert_same_rows(rent.encode_rent_requests(spark, odd_dir), expected)
