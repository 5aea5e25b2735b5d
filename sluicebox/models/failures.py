"""Predict the failure probability of payment attempts with logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log1p,
    pmod,
    rint,
    unix_seconds,
)

from sluicebox.functions.measures import utc_date
from sluicebox.operators.ordering import with_preceding_row_count
from sluicebox.plans.feeds import FAILED, PAYMENTS, SUCCESS
from sluicebox.plans.star import Star
from sluicebox.session import materialize

_CATEGORICAL = ["payment_method", "hour", "earlier_attempts", "is_charge"]
_FEATURES = [*_CATEGORICAL, "log_amount"]


def _build_attempt_features(star: Star, train_before: date) -> DataFrame:
    """Build features for successful and failed attempts, using only information available before the outcome."""
    order_key = star.key(PAYMENTS, "order_id")
    attempts = with_preceding_row_count(
        star.payments(), order_key, ["payment_date", "payment_id"], "earlier"
    )
    return attempts.filter(col("payment_status").isin(SUCCESS, FAILED)).select(
        "payment_id",
        (col("payment_status") == FAILED).alias("failed"),
        (utc_date("payment_date") < train_before).alias("in_training"),
        "payment_method",
        pmod(floor(unix_seconds("payment_date") / 3600), lit(24)).alias("hour"),
        least("earlier", lit(5)).alias("earlier_attempts"),
        (col("amount") > 0).alias("is_charge"),
        (rint(4 * log1p(F.abs("amount"))) / 4).alias("log_amount"),
    )


def score_failures(star: Star, train_before: date) -> DataFrame:
    """Train on attempts before ``train_before`` (UTC) and predict a ``failure_probability`` for each later one.

    Features are discretised, so training uses distinct feature combinations weighted by count. Every payment
    contributes, but the cost per iteration is independent of data size. Without training data, the probability is null.
    """
    attempts = materialize(_build_attempt_features(star, train_before), "attempts")
    attempts_to_score = attempts.filter("NOT in_training")
    label = col("failed").cast("double").alias("label")
    training_counts = materialize(
        attempts.filter("in_training").groupBy(*_FEATURES, label).count(),
        "attempt-counts",
    )
    if training_counts.isEmpty():
        return attempts_to_score.select(
            "payment_id",
            "failed",
            lit(None).cast("double").alias("failure_probability"),
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL,
        outputCol="features",
        numFeatures=2**12,
    )
    classifier = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    model = classifier.fit(hasher.transform(training_counts))
    probability = vector_to_array("probability")[1].alias("failure_probability")
    return model.transform(hasher.transform(attempts_to_score)).select(
        "payment_id", "failed", probability
    )
