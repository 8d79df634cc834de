"""Fuzz tests comparing the readers with brute-force reference implementations.

Inputs are synthetic and deliberately corrupted, using fixed seeds.
"""

import csv
import io
import json
import random
import zipfile

import pyarrow as pa
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import parse_number, strip_currency
from tallyhouse.functions.times import parse_time
from tallyhouse.plans import documents, exports, rent
from tallyhouse.sources import xlsx
from tallyhouse.sources.csv_files import unpivot_fields, read_csv_table
from tallyhouse.sources.files import scan_csv_pieces
from tests import brute_force, odd_files, odd_rows
from tests.support import assert_same_rows, write_tables


def generate_corrupted_texts(originals, alphabet, count):
    """Yield strings with one or two characters replaced, inserted or removed."""
    rng = random.Random(13)
    for _ in range(count):
        text = rng.choice(originals) or ""
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def test_timestamp_parsing_matches_reference(table):
    texts = list(
        generate_corrupted_texts(odd_rows.TIMESTAMPS, "0123456789/-+:. TZ\t", 30_000)
    )
    parsed = table("text string", zip(texts)).select("text", parse_time(col("text")))
    assert_same_rows(
        parsed, [(text, brute_force.parse_timestamp(text)) for text in texts]
    )


def test_number_and_currency_parsing_matches_reference(table):
    originals = odd_rows.AMOUNTS + odd_rows.CURRENCY_AMOUNTS
    texts = list(
        generate_corrupted_texts(originals, "0159+-.,eEdR$ \t\n\xa0\u2009", 20_000)
    )
    text_col = col("text")
    parsed = table("text string", zip(texts)).select(
        text_col, parse_number(text_col), parse_number(strip_currency(text_col))
    )
    assert_same_rows(
        parsed, [(t, brute_force.number(t), brute_force.money(t)) for t in texts]
    )


def test_csv_parsing_matches_reference(spark, tmp_path):
    rng = random.Random(17)

    def make_field():
        return "".join(rng.choices([*'a1 ;,"\n', "\r\n"], k=rng.randint(0, 3)))

    def make_csv():
        header = [
            "ID",
            *rng.sample(["name", " Phone", "status", "other"], rng.randint(1, 4)),
        ]
        # A newline before the first delimiter would break delimiter detection.
        header = rng.sample(header, len(header)) + ["two\nlines"] * rng.randint(0, 1)
        rows = [
            [make_field() for _ in range(rng.randint(0, 5))]
            for _ in range(rng.randint(0, 12))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            delimiter=rng.choice(";,"),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerows([header, *rows])
        prefix = rng.choice(
            ["", "", "\ufeff", "\n\r\n" if ";" not in buffer.getvalue() else ""]
        )
        return prefix + buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))

    names = map(str, range(500))
    files = [
        {"file_name": name, "dataset": "customers", "content": make_csv()}
        for name in names
    ]
    folder = write_tables(tmp_path, export_files=files)
    assert_same_rows(
        exports.scan_customer_csv(spark, folder), brute_force.customer_csv(files)
    )
    assert_same_rows(
        exports.profile_csv_columns(spark, folder), brute_force.csv_profile(files)
    )

    (tmp_path / "loose").mkdir()
    for file in files[:60]:
        (tmp_path / "loose" / file["file_name"]).write_bytes(file["content"].encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 40)
    session.conf.set("spark.sql.files.maxPartitionNum", 8)
    expected = [
        field[1:] for field in brute_force.infer_fields(files[:60], "customers")
    ]
    for whole_file_bytes in (0, 10**6):
        chunks = scan_csv_pieces(session, str(tmp_path / "loose"), whole_file_bytes)
        assert_same_rows(
            unpivot_fields(read_csv_table(chunks, numbered=True).rows), expected
        )


def test_json_parsing_matches_reference(spark, tmp_path):
    def make_corrupted_records(originals, id_col):
        bodies = generate_corrupted_texts(
            list(map(json.dumps, originals)), '{}[]",:\\ 01.e-+\f\n/', 4000
        )
        return [{id_col: index, "body": body} for index, body in enumerate(bodies)]

    orders = make_corrupted_records(odd_files.ORDERS, "delivery_id")
    requests = make_corrupted_records(odd_files.RENT_REQUESTS, "request_id")
    folder = write_tables(tmp_path, order_docs=orders, rent_requests=requests)
    flat_orders = [
        tuple(order.values()) for order in brute_force.parse_order_documents(orders)
    ]
    assert_same_rows(documents.ingest_order_documents(spark, folder), flat_orders)
    assert_same_rows(
        documents.flatten_order_items(spark, folder), brute_force.order_items(orders)
    )
    assert_same_rows(
        rent.validate_rent_requests(spark, folder),
        brute_force.validate_requests(requests),
    )


def test_xlsx_decoder_tolerates_corrupt_workbooks():
    rng = random.Random(19)
    valid_workbook = odd_files.WORKBOOKS["full.xlsx"]

    def corrupt_random_byte():
        content = bytearray(valid_workbook)
        content[-rng.randint(1, 600)] = rng.randrange(256)
        return bytes(content)

    def replace_part(name, xml):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for part in (parts | {name: xml}).items():
                archive.writestr(*part)
        return buffer.getvalue()

    with zipfile.ZipFile(io.BytesIO(valid_workbook)) as workbook:
        parts = {name: workbook.read(name).decode() for name in workbook.namelist()}
    sheet = "xl/worksheets/sheet2.xml"
    contents = [corrupt_random_byte() for _ in range(1500)]
    contents += [
        replace_part(n, xml)
        for n in parts
        for xml in generate_corrupted_texts([parts[n]], '9-"<r', 200)
    ]
    contents += [replace_part(sheet, parts[sheet].replace('r="2"', 'r="99999999999"'))]

    batch = pa.record_batch(
        {"file_name": ["damaged"] * len(contents), "content": contents}
    )
    assert len(list(xlsx.decode_workbooks([batch]))) == len(contents)
