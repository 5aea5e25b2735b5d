"""Gold-layer transformations that build the star schema and the masked customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.operators.masking import mask_unless_allowed
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS


def dim_customer(current_customers: DataFrame) -> DataFrame:
    """Build the customer dimension from the declared columns, leaving the email unmasked."""
    return current_customers.select(*CUSTOMERS.raw_columns)


def dim_products(products_clean: DataFrame) -> DataFrame:
    """Build the product dimension from the declared columns."""
    return products_clean.select(*PRODUCTS.raw_columns)


def dim_payments(payments_clean: DataFrame) -> DataFrame:
    """Return every clean payment attempt. Despite its name, this table is as large as the fact table."""
    return payments_clean.select(*PAYMENTS.raw_columns)


def with_amounts(orders: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``total_amount`` to orders already joined to their product's ``price``."""
    priced_orders = orders.withColumnRenamed("price", "unit_price")
    return priced_orders.withColumn("total_amount", col("quantity") * col("unit_price"))


def fact_orders(orders_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Join clean orders to product prices. Adaptive query execution handles product skew in this join."""
    orders = orders_clean.select(*ORDERS.raw_columns)
    prices = products_clean.select("product_id", "price")
    return with_amounts(orders.join(prices, "product_id")).select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
        "status",
    )


def masked_customers(
    customers: DataFrame, allow_list: DataFrame | None, user: str | None = None
) -> DataFrame:
    """Mask emails unless ``user`` is on the allow list. Call on each read to mask by reader instead of by writer."""
    selected_df = customers.select(
        "customer_id", "customer_name", "region", "signup_date", "email"
    )
    return mask_unless_allowed(selected_df, "email", allow_list, user)
