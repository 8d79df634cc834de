"""Small flat test tables with nulls, duplicates, ties, skewed keys and unparseable strings.

All personal data, phone numbers and corrupted values in this module are synthetic.
"""

import math
import random
from datetime import date, datetime

TIMESTAMPS = [
    "03/04/2024",
    "3/4/2024 7:05",
    " 10/03/2024 02:30:00 ",
    "28/02/2023 23:59",
    "01/03/2023",
    "2024-11-03T01:30:00-04:00",
    "2024-10-31T23:30:00-00:45",
    "2024-11-01 12:00:00.1234569",
    "2024-11-01T12:00:00Z",
    "2024-11-01T11:59:59.999999Z",
    "2024-12-01T12:00:00",
    "2024-06-15",
    "15/06/1990",
    "31/02/2024",
    "11/25/2024",
    "01/01/2024 25:00",
    "2024-01-01T10:00",
    "2024-01-01\n",
    "",
    None,
]
AMOUNTS = [
    "10",
    "10.0",
    " 57.9 ",
    "1e2",
    "-5",
    "-0.0",
    "0",
    ".5",
    "7.",
    "+3",
    "123456.78",
    None,
]
AMOUNTS += [
    "57,90",
    "R$\xa01.234,56",
    "1,2,3",
    "NaN",
    "inf",
    "1e999",
    "12d",
    "0x10",
    "٣",
    "",
]
CATEGORIES = [
    "APP",
    "APP",
    "app",
    "APP ",
    "",
    "São",
    "Sa\u0303o",
    "😀",
    "～",
    "it's",
    None,
]
PHONES = [
    "+55 (21) 99876-0001",
    "552133330001",
    "55998760001",
    "5555219987600012",
    "998760001",
]
PHONES += ["33330001", "123", "555555555555555", "0021998760001", "sem telefone", None]
CURRENCY_AMOUNTS = [
    "R$1,200.50",
    "R$ 1.234,56",
    "R$\xa0900",
    "900",
    "0",
    "2500",
    "-40",
    "nan",
    "n/a",
    None,
]


def tables():
    rng = random.Random(7)
    return {
        "order_rows": _add_duplicates(rng, [_order(rng, n) for n in range(150)]),
        "customer_rows": [_make_customer(rng, n) for n in range(1, 41)],
        "sheet_rows": [_make_sheet_row(rng, n) for n in range(2, 32)],
        "listings": _add_duplicates(rng, [_make_listing(rng, n) for n in range(60)]),
        "study_groups": [_group(rng, name) for name in ["", "total", *"abcdefghij"]],
        "matrix_cells": _add_duplicates(
            rng, [_make_matrix_entry(rng) for _ in range(80)]
        ),
    }


def _add_duplicates(rng, rows):
    return rows + rng.sample(rows, 10) + [rows[3]] * (len(rows) // 3)


def _order(rng, order_id):
    return {
        "id": order_id,
        "customer": rng.choice(
            [1, 1, None, 999, *(rng.randint(2, 34) for _ in range(5))]
        ),
        "createdat": rng.choice(TIMESTAMPS),
        "totalamount": rng.choice(AMOUNTS),
        "status": rng.choice(
            ["CANCELED", "CANCELED", "CANCELLED", "canceled", "PLACED", None]
        ),
        "containerid": rng.choice(
            ["a", "a", "a", "b", "B", "", None, f"only {order_id}"]
        ),
        **{
            name: rng.choice(CATEGORIES) for name in ("saleschannel", "version", "city")
        },
        "preparationtime": rng.choice([10, 10, 20, None]),
        "deliverytime": rng.choice([30, 45, 50, 61, None]),
        "updatedat": rng.choice([datetime(2023, 5, 1), datetime(2024, 1, 1), None]),
    }


def _make_customer(rng, customer_id):
    birth_dates = [
        date(2000, 2, 29),
        date(1900, 1, 1),
        date(2030, 1, 1),
        date(2024, 4, 3),
        None,
    ]
    return {
        "id": customer_id,
        "name": rng.choice(["Ana", "ana", None]),
        "gender": rng.choice(["F", "M", "m", None]),
        "dateofbirth": rng.choice(birth_dates),
        "status": 1,
        "phone": PHONES[customer_id % len(PHONES)],
        "email": rng.choice(
            [f"{customer_id}@example.test", "shared@example.test", None]
        ),
    }


def _make_sheet_row(rng, row_number):
    return {
        "sheet_row": row_number,
        "id": rng.choice([5, 5, None, 777, rng.randint(1, 40), rng.randint(1, 40)]),
        "name": "from the sheet",
        "channel": rng.choice(CATEGORIES),
        "rating": rng.choice([1.5, 4.0, math.nan, math.inf, None]),
        "coupons": rng.choice([0, 3, None]),
        "optin": rng.choice([True, False, None]),
    }


def _make_listing(rng, listing_id):
    return {
        "id": listing_id,
        "city": rng.choice([*CATEGORIES, f"only {listing_id}"]),
        "area": rng.choice([30.0, 45.5, 45.5, 900.0, math.nan, -math.inf, None]),
        "rooms": rng.choice([1, 2, 3, None]),
        "bathroom": 1,
        "floor": 7 if listing_id == 5 else None,
        "animal": rng.choice(["acept", "not acept", "Acept", None]),
        "fire_insurance": "0.1",
        **{
            name: rng.choice(CURRENCY_AMOUNTS)
            for name in ("hoa", "rent_amount", "property_tax", "total")
        },
    }


def _group(rng, name):
    counts = [0, 12, 40, 3000, None]
    return {
        "group_name": name,
        "total": rng.choice(counts),
        "passed": rng.choice(counts),
    }


def _make_matrix_entry(rng):
    labels = ["x", "x", "X", "y", "z", ""]
    return {
        "matrix_name": rng.choice(["enrolled", "approved", "credits", "other"]),
        "row_label": rng.choice(labels),
        "col_label": rng.choice(labels),
        "cell_value": rng.choice([2.0, -2.0, 0.0, 0.25, 7.0, math.nan, math.inf, None]),
    }
