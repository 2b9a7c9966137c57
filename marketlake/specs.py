"""Declarative table specs: schema, key, required columns and fill values.

One spec per source table drives loading, auditing, cleaning and publishing.
Column names, including the spelling ``lenght``, are the source system's.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """How one source table looks and how it is cleaned."""

    name: str                      # name in the warehouse layers
    source_name: str               # name of the raw input table
    schema: T.StructType           # typed (bronze/silver) schema
    key: tuple[str, ...]           # audited key; may be undeclared in the source
    unique: bool = False           # the key names one row, which a later delivery replaces
    required: tuple[str, ...] = ()  # rows missing any of these are dropped in silver
    fills: dict = field(default_factory=dict)  # NULL replacements applied in silver

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def text_schema(self) -> T.StructType:
        """The same columns, all as text: the shape of a delimited file."""
        return _schema(*[(c, STRING) for c in self.columns])


CUSTOMERS = TableSpec(
    "customers", "customers",
    _schema(("customer_id", STRING), ("customer_unique_id", STRING),
            ("customer_zip_code_prefix", INT), ("customer_city", STRING),
            ("customer_state", STRING)),
    key=("customer_id",), unique=True,
)

ORDERS = TableSpec(
    "orders", "shop_orders",
    _schema(("order_id", STRING), ("customer_id", STRING), ("order_status", STRING),
            ("order_purchase_timestamp", TS), ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", TS)),
    key=("order_id",), unique=True,
)

ORDER_ITEMS = TableSpec(
    "order_items", "order_items",
    _schema(("order_id", STRING), ("order_item_id", INT), ("product_id", STRING),
            ("seller_id", STRING), ("shipping_limit_date", TS), ("price", MONEY),
            ("freight_value", MONEY)),
    key=("order_id", "order_item_id"),
)

# Reviews arrive with score and dates as text; silver re-types them.
REVIEWS = TableSpec(
    "reviews", "reviews",
    _schema(("review_id", STRING), ("order_id", STRING), ("review_score", STRING),
            ("review_comment_title", STRING), ("review_comment_message", STRING),
            ("review_creation_date", STRING), ("review_answer_timestamp", STRING)),
    key=("review_id",),
    required=("review_id", "order_id", "review_score"),
    # Placeholders for missing review text.
    fills={"review_comment_title": "no title", "review_comment_message": "no comment"},
)

PRODUCT_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)

PRODUCTS = TableSpec(
    "products", "products",
    _schema(("product_id", STRING), ("product_category_name", STRING),
            *[(c, INT) for c in PRODUCT_MEASURES]),
    key=("product_id",), unique=True,
    # Missing category becomes 'unknown'; missing measures become 0.
    fills={"product_category_name": "unknown", **{c: 0 for c in PRODUCT_MEASURES}},
)

SILVER_REVIEWS_SCHEMA = _schema(
    ("review_id", STRING), ("order_id", STRING), ("review_score", INT),
    ("review_comment_title", STRING), ("review_comment_message", STRING),
    ("review_creation_date", TS), ("review_answer_timestamp", TS),
)

SOURCE_TABLES: dict[str, TableSpec] = {
    s.name: s for s in (CUSTOMERS, ORDERS, ORDER_ITEMS, REVIEWS, PRODUCTS)
}


def spec_for_source(source_table: str) -> TableSpec:
    """Spec by warehouse name ('orders') or raw input name ('shop_orders')."""
    for spec in SOURCE_TABLES.values():
        if source_table in (spec.name, spec.source_name):
            return spec
    raise KeyError(source_table)
