"""Segment customers by recency, frequency and monetary value (RFM) with k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from sluicebox.functions.measures import money_total
from sluicebox.plans.star import Star
from sluicebox.session import materialize

_GRID_STEPS_PER_STDDEV = 20
_MIN_STDDEV = 1e-12


def segment_customers(star: Star, as_of: date, segments: int = 5) -> DataFrame:
    """Assign a zero-based ``segment`` to each customer with an order before ``as_of``.

    The RFM features are log-transformed and standardised. Centroids are fitted on a fine grid weighted by customers
    per cell, whose size does not grow with the data. Each customer is then assigned to the nearest centroid.
    """
    orders = star.orders().filter(col("order_date") < as_of)
    rfm_df = orders.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        count("*").alias("order_count"),
        money_total("total_amount").alias("spend"),
    )
    rfm_df = materialize(rfm_df, "buyers")
    log_features = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "spend")
    ]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    num_customers, *feature_stats = rfm_df.agg(count("*"), *stat_exprs).first()
    if num_customers == 0:
        return rfm_df.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    cell = array(
        *(
            rint(feature * _GRID_STEPS_PER_STDDEV) / _GRID_STEPS_PER_STDDEV
            for feature in scaled_features
        )
    )
    cell_counts = (
        rfm_df.groupBy(cell.alias("cell")).count().sortWithinPartitions("cell")
    )
    grid = materialize(cell_counts, "grid").withColumn(
        "features", array_to_vector("cell")
    )
    # The default solver fails if there are fewer distinct cells than segments.
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=5e-3,
        seed=1,
        solver="row",
    )
    return (
        kmeans.fit(grid)
        .transform(
            rfm_df.withColumn("features", array_to_vector(array(*scaled_features)))
        )
        .drop("features")
    )
