"""Recommend the products that a customer is most likely to order next.

A product's score is the customer's affinity for its category times its share of that category's buyers. Affinity
is the customer's category distribution, smoothed with the global one. Scores therefore follow popularity within
a category, and also across all categories the customer has never ordered from. The exact top products can thus be
taken from the top of a few popularity rankings (keyed by ``shelf``), without scoring the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, least, lit, sequence, when

from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ordering import POSITION, top_per_group, with_position
from sluicebox.plans.feeds import PRODUCTS
from sluicebox.plans.star import Star
from sluicebox.session import materialize

# Sentinel for the group containing every product. Categories are lower-case, so it cannot collide with one.
_ALL_CATEGORIES = "ALL"
# Weight of the global category distribution, as a pseudo-count added to the customer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 2.0
_SLOTS_PER_RUN = 1000


def _explode_category_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", explode(array("category", lit(_ALL_CATEGORIES))))


def _generate_candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Score enough top products in each of a customer's category groups to include ``count`` unpurchased ones."""
    popularity = _explode_category_groups(
        purchases.groupBy("product_id", "category").agg(F.count("*").alias("buyers"))
    )
    ranked_products = materialize(
        with_position(popularity, ["shelf", desc("buyers"), "product_id"]), "shelves"
    )
    group_stats = ranked_products.groupBy("shelf").agg(
        F.min(POSITION).alias("front"),
        F.max(POSITION).alias("back"),
        F.sum("buyers").alias("shelf_purchases"),
    )
    purchase_counts = (
        _explode_category_groups(purchases)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    customer_affinity = when(col("shelf") == _ALL_CATEGORIES, 0.0).otherwise(
        col("owned") / col("shelf_purchases")
    )
    candidate_ranges = lookup_join(
        materialize(purchase_counts, "visits"), group_stats, "shelf"
    ).select(
        "customer_id",
        (
            customer_affinity + GLOBAL_POPULARITY_WEIGHT / max(purchases.count(), 1)
        ).alias("liking"),
        "front",
        least("back", col("front") + col("owned") + count - 1).alias("back"),
    )
    # A customer who has bought most of a group has a long candidate range, so chunk it across tasks to avoid skew.
    chunks = candidate_ranges.withColumn(
        "front", explode(sequence("front", "back", lit(_SLOTS_PER_RUN)))
    )
    chunk_positions = sequence(
        "front", least("back", col("front") + _SLOTS_PER_RUN - 1)
    )
    candidate_positions = chunks.repartition("customer_id", "front").select(
        "customer_id", "liking", explode(chunk_positions).alias(POSITION)
    )
    candidates = lookup_join(
        candidate_positions,
        ranked_products.select(POSITION, "product_id", "buyers"),
        POSITION,
    )
    return candidates.select(
        "customer_id", "product_id", (col("liking") * col("buyers")).alias("score")
    )


def recommend_products(star: Star, train_before: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with an order before ``train_before``."""
    training_orders = star.orders(PRODUCTS).filter(col("order_date") < train_before)
    purchases = materialize(
        training_orders.select("customer_id", "product_id", "category").distinct(),
        "purchases",
    )
    join_keys = ["customer_id", "product_id"]
    scores = (
        _generate_candidates(purchases, count)
        .groupBy(*join_keys)
        .agg(F.max("score").alias("score"))
    )
    unpurchased = scores.join(purchases, join_keys, "left_anti")
    ranked = top_per_group(
        unpurchased, "customer_id", [desc("score"), "product_id"], count, "rank_no"
    )
    return ranked.select("customer_id", "rank_no", "product_id")
