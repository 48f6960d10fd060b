"""Cluster symbols by trading behavior, as an alternative to the manually maintained categories."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.functions.numbers import is_non_negative, is_positive
from tickloom.sources.storage import materialize

FEATURE_COLUMNS = ("activity", "log_turnover", "log_swing")


def compute_symbol_features(bars: DataFrame) -> DataFrame:
    """Compute log-scaled activity, turnover and price swing features for each symbol."""
    return (
        bars.filter(is_positive("average_price") & is_positive("total_volume"))
        .filter(is_non_negative("price_swing_pct"))
        .groupBy("symbol")
        .agg(
            *alias_columns(
                activity=F.ln(F.count("*")),
                log_turnover=F.avg(F.ln("average_price") + F.ln("total_volume")),
                log_swing=F.avg(F.log1p("price_swing_pct")),
            )
        )
    )


def cluster_symbols(
    bars: DataFrame, n_clusters: int = 4, n_restarts: int = 6
) -> DataFrame:
    """Return each symbol's features and its k-means ``cluster``, fitted on standardized features.

    A single run can converge to a poor local optimum, so several seeds are fitted in parallel and
    the model with the lowest training cost is used.
    """
    features = materialize(compute_symbol_features(bars))
    feature_stats = features.agg(
        *[
            record(
                mean=F.avg(c), scale=F.stddev_pop(c), varies=F.min(c) < F.max(c)
            ).alias(c)
            for c in FEATURE_COLUMNS
        ]
    ).first()
    if not any(stats.varies for stats in feature_stats):
        return features.withColumn("cluster", F.lit(0))

    def standardize(feature: str) -> Column:
        mean, stddev, varies = feature_stats[feature]
        return (F.col(feature) - mean) / stddev if varies else F.lit(0.0)

    vectors = features.withColumn(
        "features", array_to_vector(F.array(*map(standardize, FEATURE_COLUMNS)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=200, tol=0.002).fit(vectors)

    with ThreadPoolExecutor(n_restarts) as pool:
        futures = [
            pool.submit(inheritable_thread_target(bars.sparkSession)(fit), seed)
            for seed in range(n_restarts)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.setPredictionCol("cluster").transform(vectors).drop("features")
