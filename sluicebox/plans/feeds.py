"""The four retail feeds and their rules: the single source of truth for cleaning, validation and profiling."""

from sluicebox.functions.parsing import (
    read_date,
    read_id,
    read_number,
    read_strict_date,
    read_time,
)
from sluicebox.functions.text import (
    looks_like_email,
    text_lower,
    text_title,
    text_upper,
)
from sluicebox.operators.prepare import Feed, Field

# Defaults are filled after case normalisation, so this stays lower-case in every column.
UNKNOWN = "unknown"

# Payment status values after normalisation.
SUCCESS, FAILED = "SUCCESS", "FAILED"

CUSTOMERS = Feed(
    name="customers",
    clean_table="customers_clean",
    rejected_table="customers_rejected",
    fields=(
        Field("customer_id", read_id, required=True),
        Field("customer_name", text_lower, required=True),
        Field("email", text_lower, check=looks_like_email),
        Field("region", text_upper, default=UNKNOWN),
        Field("signup_date", read_strict_date),
    ),
)

PRODUCTS = Feed(
    name="products",
    clean_table="products_clean",
    rejected_table="products_rejected",
    fields=(
        Field("product_id", read_id, required=True),
        Field("product_name", text_lower, required=True),
        Field("category", text_lower, default=UNKNOWN),
        # Spark treats NaN as greater than any number, so a NaN price passes the check and is then filled with 0.
        Field("price", read_number, check=lambda price: price > 0, default=0.0),
    ),
)

ORDERS = Feed(
    name="orders",
    clean_table="orders_clean",
    rejected_table="orders_rejected",
    fields=(
        Field("order_id", read_id, required=True),
        Field("order_date", read_date, required=True),
        Field("customer_id", read_id, required=True, parent="customers"),
        Field("product_id", read_id, required=True, parent="products"),
        Field("quantity", read_number, default=0.0),
        Field("status", text_title, default=UNKNOWN),
    ),
)

PAYMENTS = Feed(
    name="payments",
    clean_table="payments_clean",
    rejected_table="payment_rejected",
    keeps_added_columns=False,
    fields=(
        Field("payment_id", read_id, required=True),
        Field("payment_date", read_time, required=True),
        Field("amount", read_number, default=0.0),
        Field("order_id", read_id, required=True, parent="orders"),
        Field("payment_status", text_upper, default=UNKNOWN),
        Field("payment_method", text_upper, default=UNKNOWN),
    ),
)

# In dependency order: parent feeds come before their children.
FEEDS = {feed.name: feed for feed in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)}
