"""Point-in-time order pricing from product price history, including changes the clean table rejects as duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, to_date, when

from sluicebox.operators.dedup import get_latest_per_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.validate import enforce_references, filter_valid
from sluicebox.plans.batch import WholeFeeds
from sluicebox.plans.feeds import CUSTOMERS, ORDERS, PRODUCTS
from sluicebox.plans.gold import with_amounts


def price_history(feeds: WholeFeeds) -> DataFrame:
    """Return the latest valid price for each product and arrival date, with its validity period.

    A null ``valid_from`` or ``valid_to`` means open-ended, so the first price also applies to earlier dates.
    Deduplicating to one row per product and day bounds the window partition size, however often a product is resent.
    """
    valid_products = filter_valid(feeds.prepared(PRODUCTS), PRODUCTS)
    prices = valid_products.select(
        "product_id", to_date("landed_at").alias("price_date"), "landed_at", "price"
    )
    window = Window.partitionBy("product_id").orderBy("price_date")
    validity_columns = {
        "valid_from": when(row_number().over(window) > 1, col("price_date")),
        "valid_to": lead("price_date").over(window),
    }
    return (
        get_latest_per_key(prices, ["product_id", "price_date"], ["landed_at"])
        .withColumns(validity_columns)
        .drop("landed_at")
    )


def point_in_time_prices(feeds: WholeFeeds) -> DataFrame:
    """Price each valid order from a clean customer using the product price effective on the order date."""
    salted_keys = feeds.keys(ORDERS)
    order_date = col("order_date")
    orders = enforce_references(
        feeds.sound(ORDERS), {CUSTOMERS.key: feeds.clean(CUSTOMERS)}, salted_keys
    )
    is_effective = coalesce(order_date >= col("valid_from"), lit(True)) & coalesce(
        order_date < col("valid_to"), lit(True)
    )
    priced_orders = with_amounts(
        lookup_join(orders, price_history(feeds), salted_keys[PRODUCTS.key]).filter(
            is_effective
        )
    )
    return priced_orders.select(
        "order_id",
        "product_id",
        "order_date",
        "price_date",
        "unit_price",
        "total_amount",
    )
