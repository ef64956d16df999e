"""Schema definitions for the shop tables and the activity-class feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from cartlake.functions.nested import build_nested_schema
from cartlake.functions.values import AMOUNT, TEXT, TIMESTAMP, INTEGER


@dataclass(frozen=True)
class ShopTable:
    """An exported table's expected primary key and raw-layer column types."""

    key: tuple[str, ...]
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.types if name not in self.key]


SHOP_TABLES = {
    "shop_orders": ShopTable(
        key=("order_id",),
        types={
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIMESTAMP,
            "order_approved_at": TIMESTAMP,
            "order_delivered_carrier_date": TIMESTAMP,
            "order_delivered_customer_date": TIMESTAMP,
            "order_estimated_delivery_date": TIMESTAMP,
        },
    ),
    "order_items": ShopTable(
        key=("order_id", "order_item_id"),
        types={
            "order_id": TEXT,
            "order_item_id": INTEGER,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIMESTAMP,
            "price": AMOUNT,
            "freight_value": AMOUNT,
        },
    ),
    "order_payments": ShopTable(
        key=("order_id", "payment_sequential"),
        types={
            "order_id": TEXT,
            "payment_sequential": INTEGER,
            "payment_type": TEXT,
            "payment_installments": INTEGER,
            "payment_value": AMOUNT,
        },
    ),
    # The "lenght" misspelling matches the source exports.
    "products": ShopTable(
        key=("product_id",),
        types={
            "product_id": TEXT,
            "product_category_name": TEXT,
            "product_name_lenght": INTEGER,
            "product_description_lenght": INTEGER,
            "product_photos_qty": INTEGER,
            "product_weight_g": INTEGER,
            "product_length_cm": INTEGER,
            "product_height_cm": INTEGER,
            "product_width_cm": INTEGER,
        },
    ),
    "sellers": ShopTable(
        key=("seller_id",),
        types={
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
    ),
    "customers": ShopTable(
        key=("customer_id",),
        types={
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
    ),
}

PRODUCT_MEASURES = [
    name for name, dtype in SHOP_TABLES["products"].types.items() if dtype == INTEGER
]

# Each feed record is an economic activity class with its ancestors nested inside it:
# group -> division -> section. Every level has an id, a name and notes.
FEED_TABLE = "activities"
FEED_ANCESTORS = ("grupo", "divisao", "secao")
FEED_LEAVES = ("id", "descricao", "observacoes")
FEED_SCHEMA = build_nested_schema(FEED_ANCESTORS, FEED_LEAVES)
# Notes account for most of a record's size, so this schema skips them during parsing.
FEED_OUTLINE_SCHEMA = build_nested_schema(FEED_ANCESTORS, ("id", "descricao"))

LAKE_TABLES = (*SHOP_TABLES, FEED_TABLE)

# The archive stores data as received. Shop table columns are strings, except for product measures.
ARCHIVE_COLUMN_TYPES = {
    **{
        table: {
            name: INTEGER if name in PRODUCT_MEASURES else TEXT for name in spec.columns
        }
        for table, spec in SHOP_TABLES.items()
    },
    "csv_files": {
        "file_id": INTEGER,
        "table_name": TEXT,
        "file_name": TEXT,
        "csv_text": TEXT,
    },
    "activity_responses": {
        "response_id": INTEGER,
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "response_body": TEXT,
    },
    "activity_lines": {"json_line": TEXT},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
