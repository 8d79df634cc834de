"""Pure-Python, row-by-row reference implementations of the file and document parsing rules."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

csv.field_size_limit(2**30)


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(value, bits=32):
    limit = 2 ** (bits - 1)
    is_valid = value is not None and value == int(value) and -limit <= value < limit
    return int(value) if is_valid else None


def parse_whole_number(text, bits=32):
    return None if number(text) is None else whole(Decimal(text), bits)


def money(text):
    return None if text is None else number(re.sub(r"[R$,\s]", "", text))


def parse_timestamp(text):
    text = (text or "").strip(" ")
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    day_first = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?", text, re.A
    )
    try:
        if day_first:
            day, month, year, *time_parts = map(int, day_first.groups("0"))
            return datetime(year, month, day, *time_parts)
        if re.fullmatch(iso_pattern, text, re.A):
            parsed = datetime.fromisoformat(text)
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            )
    except ValueError:
        pass
    return None


def day(text):
    return parse_timestamp(text) and parse_timestamp(text).date()


def parse_csv(content):
    """Return the separator, header and null-padded records, skipping empty or overlong rows."""
    content = content.removeprefix("\ufeff")
    separator = ";" if ";" in content.partition("\n")[0] else ","
    reader = csv.reader(io.StringIO(content, newline=""), delimiter=separator)
    header, *records = list(filter(None, reader)) or [[]]
    padded = [
        [field or None for field in record] + [None] * (len(header) - len(record))
        for record in records
        if 0 < len(record) <= len(header)
    ]
    return separator, [name.strip().lower() for name in header], padded


def read_csv_records(files, dataset, required=(), rename=str):
    """Yield ``(file name, record dict)`` from the dataset's files that have a valid header."""
    for file in files:
        if file["dataset"] == dataset:
            _, header, records = parse_csv(file["content"])
            columns = list(map(rename, header))
            if len(set(columns)) == len(columns) and set(required) <= set(columns):
                for record in records:
                    fields = zip(columns, record, strict=True)
                    yield file["file_name"], defaultdict(lambda: None, fields)


def order_csv(files):
    required = ["id", "customer", "createdat", "saleschannel", "totalamount"]
    return [
        (
            name,
            r["id"],
            r["customer"],
            parse_timestamp(r["createdat"]),
            r["saleschannel"],
        )
        + (number(r["totalamount"]),)
        for name, r in read_csv_records(files, "orders", required)
        if r["customer"] is not None
    ]


def customer_csv(files):
    return [
        (
            name,
            r["id"],
            r["name"],
            r["gender"],
            day(r["dateofbirth"]),
            parse_whole_number(r["status"]),
        )
        + (r["phone"], r["email"])
        for name, r in read_csv_records(files, "customers", ["id"])
    ]


def listing_csv(files):
    def to_snake_case(name):
        return re.sub(r"\(r\$\)|[()]", "", name.replace(" ", "_")).strip("_")

    return [
        (name, parse_whole_number(r["id"], 64), r["city"], number(r["area"]))
        + tuple(
            parse_whole_number(r[c])
            for c in ("rooms", "bathroom", "parking_spaces", "floor")
        )
        + (r["animal"], r["furniture"])
        + tuple(
            money(r[c])
            for c in ("hoa", "rent_amount", "property_tax", "fire_insurance")
        )
        + (money(r["total"]),)
        for name, r in read_csv_records(files, "listings", rename=to_snake_case)
    ]


def csv_profile(files):
    def infer_type(values):
        if not values:
            return "empty"
        if all(re.fullmatch(r" *[+-]?[0-9]+ *", value) for value in values):
            return "integer"
        return "float" if all(number(value) is not None for value in values) else "text"

    for file in files:
        if file["dataset"] != "order_json":
            separator, header, records = parse_csv(file["content"])
            for index, name in enumerate(header):
                values = [
                    record[index] for record in records if record[index] is not None
                ]
                counts = len(records), len(values)
                yield file["file_name"], index + 1, separator, name, infer_type(
                    values
                ), *counts


def infer_fields(files, dataset):
    fields, row_numbers = defaultdict(list), Counter()
    for file_name, record in read_csv_records(files, dataset):
        row_numbers[file_name] += 1
        for name, text in record.items():
            if text is not None:
                fields[name].append((file_name, row_numbers[file_name], text))

    def parse_long(text):
        return whole(int(text), 64) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else None

    for name, cells in fields.items():
        parsers = (
            {}
            if name in ("id", "customer")
            else {"integer": parse_long, "float": number}
        )
        valid_types = (
            k
            for k, parse in parsers.items()
            if all(parse(c[2]) is not None for c in cells)
        )
        dtype = next(valid_types, "text")
        for *location, text in cells:
            value = parsers.get(dtype, str)(text)
            values = (
                value if dtype == t else None for t in ("integer", "float", "text")
            )
            yield dataset, *location, name, dtype, *values


def load(text, expected_type=dict):
    """Parse a single JSON value, returning None if it is malformed or has the wrong type."""
    try:
        value = json.loads(text or "", parse_constant=lambda name: int(name))
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def get(value, expected_type, *path):
    """Return the value at a path of keys and indices, or None if missing or of the wrong type."""
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    if expected_type is float:
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    return value if type(value) is expected_type else None


def length(document, name):
    elements = get(document, list, name)
    return None if elements is None else len(elements)


def json_exports(files):
    for file in files:
        if file["dataset"] != "order_json":
            continue
        records = load(file["content"], list)
        if records is None or not all(isinstance(record, dict) for record in records):
            yield file["file_name"], 0, True, *[None] * 6
            continue
        for position, r in enumerate(records, start=1):
            ids = whole(get(r, int, "id"), 64), whole(get(r, int, "customer"), 64)
            string_values = get(r, str, "salesChannel"), get(r, str, "status")
            created = parse_timestamp(get(r, str, "createdAt"))
            amount = get(r, float, "totalAmount")
            yield file[
                "file_name"
            ], position, False, *ids, created, *string_values, amount


def parse_order_documents(deliveries):
    for delivery in deliveries:
        order = load(delivery["body"])
        yield {
            "delivery_id": delivery["delivery_id"],
            "is_valid": order is not None,
            "order_id": get(order, str, "id"),
            "customer_id": get(order, str, "customer", "id"),
            "merchant_name": get(order, str, "merchant", "name"),
            "status": get(order, str, "status"),
            "channel": get(order, str, "salesChannel"),
            "city": get(order, str, "delivery", "deliveryAddress", "city"),
            "payment_method": get(order, str, "payments", "methods", 0, "method"),
            "created_at": parse_timestamp(get(order, str, "createdAt")),
            "updated_at": parse_timestamp(get(order, str, "updatedAt")),
            "order_amount": get(order, float, "total", "orderAmount"),
            "item_count": length(order, "items"),
        }


def parse_customer_documents(deliveries):
    def sort_default_first(contacts):
        return sorted(
            contacts or [], key=lambda contact: not get(contact, bool, "isDefault")
        )

    for delivery in deliveries:
        customer = load(delivery["body"])
        phones = sort_default_first(get(customer, list, "customerPhone"))
        parts = (
            get(phones, str, 0, part)
            for part in ("countryCode", "areaCode", "phoneNumber")
        )
        yield {
            "delivery_id": delivery["delivery_id"],
            "is_valid": customer is not None,
            "customer_id": get(customer, str, "id"),
            "name": get(customer, str, "name"),
            "gender": get(customer, str, "gender"),
            "date_of_birth": day(get(customer, str, "dateOfBirth")),
            "status": whole(get(customer, int, "status")),
            "updated_at": parse_timestamp(get(customer, str, "updatedAt")),
            "phone": "".join(filter(None, parts)) if phones else None,
            "email": get(
                sort_default_first(get(customer, list, "customerEmail")),
                str,
                0,
                "email",
            ),
            "segment_count": length(customer, "segmentCustomer"),
            "store_count": length(customer, "customerStore"),
        }


def order_items(deliveries):
    def parse_line_item(value):
        return get(value, str, "name"), whole(get(value, int, "quantity"))

    for delivery in deliveries:
        order = load(delivery["body"])
        for item_number, item in enumerate(get(order, list, "items") or [], start=1):
            options = list(enumerate(get(item, list, "options") or [], start=1)) or [
                (0, None)
            ]
            for option_number, option in options:
                yield (
                    (
                        delivery["delivery_id"],
                        item_number,
                        option_number,
                        get(order, str, "id"),
                    )
                    + (
                        get(item, str, "productId"),
                        *parse_line_item(item),
                        get(item, float, "unitPrice"),
                    )
                    + (get(item, float, "totalPrice"), *parse_line_item(option))
                    + (get(option, float, "totalPrice"),)
                )


def profile_document_structure(deliveries):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def visit(value, path):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for name, member in value.items():
                yield from visit(member, f"{path}.{name}")
        if isinstance(value, list):
            for element in value:
                yield from visit(element, f"{path}[]")

    documents = (load(delivery["body"]) for delivery in deliveries)
    counts = [
        Counter(visit(document, "$")) for document in documents if document is not None
    ]
    return [
        (*key, n, sum(key in c for c in counts))
        for key, n in sum(counts, Counter()).items()
    ]


def get_latest_records(rows, key):
    ordered = sorted(
        rows, key=lambda r: (r["updated_at"] or datetime.min, r["delivery_id"])
    )
    return list({row[key]: row for row in ordered if row[key] is not None}.values())


def compute_order_metrics(orders):
    """Compute four metrics and a target per customer from ``(order, customer, time, amount)``."""
    timestamps = [ts for _, customer, ts, _ in orders if ts and customer is not None]
    metrics = defaultdict(lambda: (None, None, None, None, 0))
    for customer in {order[1] for order in orders} - {None}:
        customer_orders = [order for order in orders if order[1] == customer]
        amounts = [amount for *_, amount in customer_orders if amount is not None]
        latest_ts = max((ts for _, _, ts, _ in customer_orders if ts), default=None)
        metrics[customer] = (
            sum(order[0] is not None for order in customer_orders),
            float(sum(amounts)),
            sum(amounts) / len(amounts) if amounts else None,
            latest_ts,
            int(
                latest_ts is not None
                and latest_ts >= max(timestamps) - timedelta(hours=720)
            ),
        )
    return metrics


def validate_requests(requests):
    string_fields = ("city", "animal", "furniture")
    integer_fields = ("rooms", "bathroom", "parking_spaces", "floor")
    field_names = ["city", "area", *integer_fields, "animal", "furniture"]
    field_names += ["hoa", "property_tax", "fire_insurance"]

    def parse_field(body, name):
        if name in string_fields:
            return get(body, str, name)
        value = get(body, float, name)
        value = number(get(body, str, name)) if value is None else value
        return whole(value) if name in integer_fields else value

    for request_id, text in {r["request_id"]: r["body"] for r in requests}.items():
        body = load(text)
        values = {name: parse_field(body, name) for name in field_names}
        errors = (
            "body"
            if body is None
            else ",".join(n for n in field_names if values[n] is None)
        )
        yield request_id, not errors, errors, *values.values()
