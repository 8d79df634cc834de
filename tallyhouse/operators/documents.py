"""Flatten nested order and customer documents into tables.

The input is deliveries parsed by ``parse_documents``. Only ``get_latest_versions`` shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.json_values import JsonField
from tallyhouse.sources import schemas
from tallyhouse.sources.json_documents import (
    document_field,
    list_fields,
    parse_documents,
    scalar_fields,
    select_fields,
    find_schema_mismatches,
    explode_with_position,
)
from tallyhouse.sources.rejects import ReadResult
from tallyhouse.sources.storage import materialize

# Sort columns for document versions. The highest value is the latest version.
VERSION_ORDER = ("updated_at", "delivery_id")


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Return one row per delivery with the main order fields, all null unless ``is_valid``."""
    order = document_field(schemas.ORDER_DOCUMENT_SCHEMA)
    fields = {
        "order_id": order["id"],
        "customer_id": order["customer"]["id"],
        "merchant_name": order["merchant"]["name"],
        "status": order["status"],
        "channel": order["salesChannel"],
        "city": order["delivery"]["deliveryAddress"]["city"],
        "payment_method": order["payments"]["methods"][0]["method"],
        "created_at": order["createdAt"],
        "updated_at": order["updatedAt"],
        "order_amount": order["total"]["orderAmount"],
        "item_count": array_size(order["items"].elements()),
    }
    return select_fields(documents, _delivery_columns(documents), fields)


def flatten_customers(documents: DataFrame) -> DataFrame:
    """Return one row per delivery with the customer's details and preferred phone and e-mail."""
    customer = document_field(schemas.CUSTOMER_DOCUMENT_SCHEMA)
    phones = customer["customerPhone"]
    emails = customer["customerEmail"]
    df = documents.withColumns(
        {"_phone": _default_contact(phones), "_email": _default_contact(emails)}
    )
    phone = phones.element(col("_phone"))
    phone_parts = (
        phone[part].value() for part in ("countryCode", "areaCode", "phoneNumber")
    )
    fields = {
        "customer_id": customer["id"],
        "name": customer["name"],
        "gender": customer["gender"],
        "date_of_birth": customer["dateOfBirth"],
        "status": customer["status"],
        "updated_at": customer["updatedAt"],
        "phone": when(col("_phone").isNotNull(), concat_ws("", *phone_parts)),
        "email": emails.element(col("_email"))["email"],
        "segment_count": array_size(customer["segmentCustomer"].elements()),
        "store_count": array_size(customer["customerStore"].elements()),
    }
    return select_fields(df, _delivery_columns(documents), fields)


def flatten_order_items(documents: DataFrame) -> DataFrame:
    """Return one row per item and option. An item without options has ``option_number`` 0."""
    order = document_field(schemas.ORDER_DOCUMENT_SCHEMA)
    orders = documents.withColumn("order_id", order["id"].value())
    items, item = explode_with_position(orders, order["items"], "item_number")
    item_fields = {
        "product_id": item["productId"],
        "item_name": item["name"],
        "item_quantity": item["quantity"],
        "unit_price": item["unitPrice"],
        "item_total": item["totalPrice"],
    }
    items = select_fields(items, items.columns, item_fields)
    options, option = explode_with_position(
        items, item["options"], "option_number", keep_empty=True
    )
    option_fields = {
        "option_name": option["name"],
        "option_quantity": option["quantity"],
        "option_total": option["totalPrice"],
    }
    passthrough_cols = [
        "delivery_id",
        "item_number",
        "option_number",
        "order_id",
        *item_fields,
    ]
    return select_fields(options, passthrough_cols, option_fields)


def normalize_orders(documents: DataFrame) -> dict[str, DataFrame]:
    """Normalize all order fields into tables keyed by delivery and array position."""
    order = document_field(schemas.ORDER_DOCUMENT_SCHEMA)
    shredded = _ShreddedDocuments(documents, order, "order_id")
    items, item = explode_with_position(
        shredded.valid, shredded.lists["items"], "item_number"
    )
    return {
        "orders": shredded.parent_table(),
        "order_items": shredded.child_table("items", "item_number"),
        "order_item_options": _build_child_table(
            items, [*shredded.links, "item_number"], item["options"], "option_number"
        ),
        "order_payments": shredded.child_table("payments__methods", "payment_number"),
        "order_actions": shredded.child_table("actions", "action_number"),
        "order_other_values": shredded.other_values(),
        "rejected_order_docs": filter_malformed_deliveries(shredded.stored),
    }


def normalize_customers(documents: DataFrame) -> dict[str, DataFrame]:
    """Normalize all customer fields into tables keyed by delivery and array position."""
    shredded = _ShreddedDocuments(
        documents, document_field(schemas.CUSTOMER_DOCUMENT_SCHEMA), "customer_id"
    )
    return {
        "customers": shredded.parent_table(),
        "customer_phones": shredded.child_table("customer_phone", "contact_number"),
        "customer_emails": shredded.child_table("customer_email", "contact_number"),
        "customer_addresses": shredded.child_table(
            "customer_address", "contact_number"
        ),
        "customer_segments": shredded.child_table("segment_customer", "segment_number"),
        "customer_stores": shredded.child_table("customer_store", "store_number"),
        "customer_other_values": shredded.other_values(),
        "rejected_customer_docs": filter_malformed_deliveries(shredded.stored),
    }


def filter_malformed_deliveries(deliveries: DataFrame) -> DataFrame:
    """The deliveries that are not one JSON object, as they were received."""
    return deliveries.filter("NOT is_valid").select(
        "delivery_id", "received_at", "body"
    )


def get_latest_documents(
    deliveries: DataFrame, flatten: Callable[[DataFrame], DataFrame], key: str
) -> ReadResult:
    """Return each raw document's latest version, flattened. Reject malformed and null-ID ones."""
    is_null_id = col(key).isNull()
    flat_df = flatten(
        parse_documents(deliveries.withColumn("_text", col("body")), "_text")
    )
    df = materialize(
        flat_df.drop("_text").withColumn("body", when(is_null_id, col("body")))
    )
    reason = (
        when(col("is_valid"), "no id").otherwise("not one JSON object").alias("reason")
    )
    return ReadResult(
        get_latest_versions(df.filter(~is_null_id).drop("body", "is_valid"), [key]),
        df.filter(is_null_id).select("delivery_id", "received_at", "body", reason),
    )


def get_latest_versions(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_by``. Nulls sort lowest.

    Unlike a window function, the aggregation drops older versions before the shuffle.
    """
    latest = df.groupBy(*key).agg(
        max_by(struct("*"), struct(*order_by)).alias("_latest")
    )
    return latest.select(*(col("_latest")[name].alias(name) for name in df.columns))


def _default_contact(contacts: JsonField) -> Column:
    """Return the first contact marked as default, falling back to the first contact."""
    defaults = F.filter(
        contacts.elements(), lambda c: contacts.element(c)["isDefault"].value()
    )
    return coalesce(get(defaults, 0), get(contacts.elements(), 0))


class _ShreddedDocuments:
    """Documents materialized with a column per scalar and array, for per-table column pruning."""

    def __init__(self, documents: DataFrame, root: JsonField, key: str):
        scalars = {
            key if name == "id" else name: f for name, f in scalar_fields(root).items()
        }
        lists = list_fields(root)
        columns = scalars | {name: field.variant() for name, field in lists.items()}
        columns["_other"] = find_schema_mismatches(root.root, root.declared, lit("$"))
        self.stored = materialize(
            select_fields(documents, _delivery_columns(documents), columns)
        )
        self.valid = self.stored.filter("is_valid")
        self.links = ["delivery_id", key]
        self.lists = {
            name: JsonField(col(name), field.declared) for name, field in lists.items()
        }

    def parent_table(self) -> DataFrame:
        return self.valid.drop("body", "is_valid", "_other", *self.lists)

    def other_values(self) -> DataFrame:
        """Return undeclared and type-mismatched values, which have no column in other tables."""
        return self.valid.select(*self.links, inline("_other"))

    def child_table(self, name: str, position_col: str) -> DataFrame:
        return _build_child_table(
            self.valid, self.links, self.lists[name], position_col
        )


def _delivery_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "document"]


def _build_child_table(
    parent_df: DataFrame,
    foreign_keys: list[str],
    array_field: JsonField,
    position_col: str,
) -> DataFrame:
    exploded_df, element = explode_with_position(parent_df, array_field, position_col)
    fields = {
        f"listed_{name}" if name in foreign_keys else name: field
        for name, field in scalar_fields(element).items()
    }
    return select_fields(exploded_df, [*foreign_keys, position_col], fields)
