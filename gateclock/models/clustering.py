"""Cluster airports by their delay causes."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, greatest, lit

from gateclock.functions.measures import safe_divide, row_count
from gateclock.operators.routes import BUSY_ROUTE_THRESHOLD
from gateclock.schema import CAUSES
from gateclock.sources.scratch import materialize

SHARE_COLUMNS = [f"{cause}_share" for cause in CAUSES]


def compute_cause_shares(
    flights: DataFrame, flight_threshold: int = BUSY_ROUTE_THRESHOLD
) -> DataFrame:
    """Return each cause's share of delay minutes per origin.

    Only origins with more than `flight_threshold` flights and a positive total delay are included.
    """
    cause_totals = [
        F.sum(greatest(column, lit(0))).alias(cause) for cause, column in CAUSES.items()
    ]
    origin_delays = (
        flights.dropna(subset=["origin"])
        .groupBy("origin")
        .agg(row_count().alias("num_flights"), *cause_totals)
    )
    total_minutes = sum(col(cause) for cause in CAUSES)
    return origin_delays.filter(
        (col("num_flights") > flight_threshold) & (total_minutes > 0)
    ).select(
        "origin",
        *(
            safe_divide(cause, total_minutes).alias(share_col)
            for cause, share_col in zip(CAUSES, SHARE_COLUMNS)
        ),
    )


def _fit_best_kmeans(features_df: DataFrame, k: int, num_runs: int) -> KMeansModel:
    """Fit k-means with several seeds in parallel, since a single run can converge to a poor local optimum.

    Returns the model with the lowest training cost, preferring models with no empty clusters.
    """

    @inheritable_thread_target(features_df.sparkSession)
    def fit_with_seed(seed: int) -> tuple[bool, float, int, KMeansModel]:
        model = KMeans(
            k=k, seed=seed, tol=1e-9, maxIter=1000, predictionCol="cluster_id"
        ).fit(features_df)
        has_empty_cluster = sum(size > 0 for size in model.summary.clusterSizes) < k
        return has_empty_cluster, model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(num_runs) as pool:
        return min(pool.map(fit_with_seed, range(num_runs)))[-1]


def cluster_airports_by_cause(
    flights: DataFrame,
    k: int = 4,
    flight_threshold: int = BUSY_ROUTE_THRESHOLD,
    num_runs: int = 8,
) -> DataFrame:
    """Return each busy origin's cause shares (see `compute_cause_shares`) and its k-means cluster_id."""
    cause_shares = materialize(compute_cause_shares(flights, flight_threshold))
    share_vector = array(*SHARE_COLUMNS)
    distinct_vectors = sorted(
        row[0] for row in cause_shares.select(share_vector).distinct().take(k + 1)
    )
    if len(distinct_vectors) <= k:
        cluster_id = (
            array_position(
                lit(distinct_vectors).cast("array<array<double>>"), share_vector
            )
            - 1
        )
        return cause_shares.withColumn("cluster_id", cluster_id.cast("int"))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(cause_shares)
    return (
        _fit_best_kmeans(features_df, k, num_runs)
        .transform(features_df)
        .drop("features")
    )
