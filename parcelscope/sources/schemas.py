"""Source table schemas. Timestamps are in local time, without a time zone."""

from __future__ import annotations

from collections.abc import Mapping

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"

# Order lifecycle timestamps, and the delivery date estimated at purchase.
PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
ARRIVAL = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASE, APPROVAL, CARRIER, ARRIVAL, ESTIMATE)

ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    **dict.fromkeys(ORDER_TIMES, TIME),
}

SOURCES: dict[str, dict[str, str]] = {
    "market_orders": ORDER_COLUMNS,
    "order_items": {
        "order_id": TEXT,
        "order_item_id": "bigint",
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_weight_g": "int",
    },
    "category_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": "int",
        "review_comment_message": TEXT,
        "review_answer_timestamp": TIME,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": "int",
        "payment_type": TEXT,
        "payment_value": MONEY,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
}

# Child tables with zero or more rows per order.
ORDER_CHILDREN = ("order_items", "order_reviews", "order_payments")

TABLES: dict[str, dict[str, str]] = {
    **SOURCES,
    # Change feed: each row is a full snapshot of the order after one change.
    "order_updates": {
        "update_id": "bigint",
        **ORDER_COLUMNS,
        "changed_at": TIME,
        "received_at": TIME,
    },
    # CSV exports ingested as raw text, one record per row.
    "csv_records": {
        "record_id": "bigint",
        "source_name": TEXT,
        "header_line": TEXT,
        "record_line": TEXT,
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
