"""Suggest product categories with naive Bayes, using product name tokens and the price band as features.

The model is a table built from feature counts and joined to the products, so vocabulary size is not limited.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
)

from sluicebox.functions.measures import stable_sum
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ordering import top_per_group
from sluicebox.plans.feeds import UNKNOWN
from sluicebox.plans.star import Star
from sluicebox.session import materialize

# Pseudo-count added to each feature, distributed according to the category priors,
# so a model number seen once carries far less weight than a frequent noun.
_SMOOTHING = 20.0
# Fallback feature that maps only to the majority category, the only one that can be predicted without evidence.
_ANY_PRODUCT = "any product"
_PRICE_BAND = "price band "


def _price_band() -> Column:
    return concat(lit(_PRICE_BAND), floor(2 * log1p("price")).cast("string"))


def _extract_features(products: DataFrame, *constant_features: str) -> DataFrame:
    words = array_distinct(regexp_extract_all("product_name", lit(r"[\p{L}\p{N}]+"), 0))
    return products.withColumn(
        "clue",
        explode(concat(words, array(_price_band(), *map(lit, constant_features)))),
    )


def _fit_naive_bayes(train_df: DataFrame) -> DataFrame:
    """Compute the category's log ``prior`` and the feature's weight (``evidence``) per feature and category."""
    category_share = count("*") / max(train_df.count(), 1)
    priors = train_df.groupBy("category").agg(category_share.alias("share"))
    feature_counts = materialize(
        _extract_features(train_df).groupBy("clue", "category").count(), "clue-counts"
    )
    evidence = log1p(col("count") / (_SMOOTHING * col("share")))
    feature_weights = (
        lookup_join(feature_counts, priors, "category")
        .withColumn("evidence", evidence)
        .drop("count")
    )
    majority_category = priors.orderBy(desc("share"), "category").limit(1)
    model = feature_weights.unionByName(
        majority_category.withColumns({"clue": lit(_ANY_PRODUCT), "evidence": lit(0.0)})
    )
    return model.select(
        "clue",
        col("category").alias("candidate"),
        log("share").alias("prior"),
        "evidence",
    )


def _score_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Compute a ``score`` for each product's candidate categories.

    Candidates are the categories that share a word with the product, the top category for its price band alone,
    and the majority category. A band occurs in nearly every category, so its weight is joined only to candidates.
    """
    is_band = col("clue").startswith(_PRICE_BAND)
    score_order = [desc(col("prior") + col("evidence")), desc("candidate")]
    top_per_band = top_per_group(
        model.filter(is_band), "clue", score_order, 1, "rank"
    ).drop("rank")
    candidate_lookup = model.filter(~is_band).union(
        top_per_band.withColumn("evidence", lit(0.0))
    )
    features = _extract_features(products, _ANY_PRODUCT).select(
        "product_id", _price_band().alias("band"), "clue"
    )
    band_weights = model.filter(is_band).select(
        col("clue").alias("band"), "candidate", col("evidence").alias("of_band")
    )
    weighted_features = lookup_join(features, candidate_lookup, "clue").join(
        band_weights, ["band", "candidate"], "left"
    )
    score = (
        F.max("prior") + stable_sum("evidence") + coalesce(F.max("of_band"), lit(0.0))
    )
    return weighted_features.groupBy("product_id", "candidate").agg(
        score.alias("score")
    )


def suggest_categories(star: Star, hold_out_every: int = 5) -> DataFrame:
    """Return a ``predicted_category`` for each product whose category is unknown or blank.

    Labelled products whose id is a multiple of ``hold_out_every`` form a holdout set. They are excluded from
    training, predicted as well and flagged ``held_out``, so that accuracy can be evaluated.
    """
    is_labelled = ~col("category").isin(UNKNOWN, "")
    is_held_out = is_labelled & (col("product_id") % hold_out_every == 0)
    products = materialize(
        star.products().withColumn("held_out", is_held_out), "products"
    )
    products_to_score = products.filter(col("held_out") | ~is_labelled)

    scores = _score_categories(
        products_to_score,
        materialize(
            _fit_naive_bayes(products.filter(is_labelled & ~col("held_out"))),
            "category-model",
        ),
    )
    top_category = F.max(struct("score", "candidate"))["candidate"]
    predictions = scores.groupBy("product_id").agg(
        top_category.alias("predicted_category")
    )
    return products_to_score.select("product_id", "category", "held_out").join(
        predictions, "product_id", "left"
    )
