"""Daily security returns, rolling volatility, PCA factors and k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.decimals import safe_ratio
from daymark.operators.days import broadcast_daily, with_day_index
from daymark.operators.frames import create_small_dataframe
from daymark.quality.market import MAX_PLAUSIBLE_MOVE
from daymark.session import JobPool
from daymark.sources.storage import materialize

_VOLATILITY_WINDOW_SIZE = 20
# Factors below this threshold are floating-point noise from a rank-deficient matrix.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-13
_MAX_ITERATIONS = 100
_NUM_KMEANS_RUNS = 8


def rolling_volatility(closes: DataFrame) -> DataFrame:
    """Return positive closes with their return and the standard deviation of the last 20 returns."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    rolling_window = ticker_window.rowsBetween(
        1 - _VOLATILITY_WINDOW_SIZE, Window.currentRow
    )
    close = F.col("close_price")
    has_full_window = (
        F.count("daily_return").over(rolling_window) == _VOLATILITY_WINDOW_SIZE
    )
    return (
        closes.where(F.col("ticker").isNotNull() & (close > 0))
        .withColumn(
            "daily_return", safe_ratio(close, F.lag(close).over(ticker_window)) - 1
        )
        .withColumn(
            "volatility_20",
            F.when(has_full_window, F.stddev_samp("daily_return").over(rolling_window)),
        )
    )


def _return_matrix(closes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a dense `returns` array for each ticker with a nonzero return, and the date index.

    Returns large enough to be stock splits are excluded, and missing returns are filled with 0.
    Rows stay distributed, and the number of dates bounds the array length.
    """
    is_plausible = F.abs("daily_return") <= float(MAX_PLAUSIBLE_MOVE)
    valid_returns = rolling_volatility(closes).where(is_plausible)
    dates = with_day_index(valid_returns.select("trade_date")).drop("previous")
    sparse_entries = F.col("known")

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0.0), count)

    def pad_leading_zeros(entry: Column, index: Column) -> Column:
        gap_start = F.coalesce(
            F.get(sparse_entries, index - 1).day_number + 1, F.lit(0)
        )
        return F.array_append(zeros(entry.day_number - gap_start), entry.daily_return)

    trailing_zeros = zeros(
        F.col("day_count") - F.element_at(sparse_entries, -1).day_number - 1
    )
    returns = F.concat(
        F.flatten(F.transform(sparse_entries, pad_leading_zeros)), trailing_zeros
    )
    matrix = (
        valid_returns.where(F.col("daily_return") != 0)
        .join(broadcast_daily(dates), "trade_date")
        .groupBy("ticker", "day_count")
        .agg(
            F.sort_array(F.collect_list(F.struct("day_number", "daily_return"))).alias(
                "known"
            )
        )
        .select("ticker", returns.alias("returns"))
    )
    return matrix, dates


def return_factors(closes: DataFrame, num_factors: int = 3) -> DataFrame:
    """Extract the top PCA factors of returns across all securities, with one weight per date.

    The factors are the leading right singular vectors of the return matrix. Only a dates-by-dates
    matrix is decomposed, regardless of the number of tickers.
    """
    matrix, dates = _return_matrix(closes)
    matrix = materialize(matrix)
    factor_rows = []
    if size_row := matrix.select(F.size("returns")).first():
        # PCA subtracts the mean. Including each row's negation makes that mean zero.
        symmetrized = F.explode(
            F.array("returns", F.transform("returns", lambda value: -value))
        )
        vectors = matrix.select(symmetrized.alias("row")).select(
            array_to_vector("row").alias("row")
        )
        model = PCA(k=min(num_factors, size_row[0]), inputCol="row").fit(vectors)
        factors = zip(model.pc.toArray().T, model.explainedVariance, strict=True)
        factor_rows = [
            (factor, vector.tolist(), float(variance_ratio))
            for factor, (vector, variance_ratio) in enumerate(factors, start=1)
            if variance_ratio > _MIN_EXPLAINED_VARIANCE_RATIO
        ]
    schema = "factor int, weights array<double>, explained_share double"
    return (
        create_small_dataframe(closes.sparkSession, factor_rows, schema)
        .select("*", F.posexplode("weights").alias("day_number", "weight"))
        .join(broadcast_daily(dates), "day_number")
        .select("factor", "trade_date", "weight", "explained_share")
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value * value)
    )


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Add each point's Euclidean `distance` to its cluster centroid."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("direction")))
    centroids = assignments.groupBy("cluster").agg(mean.alias("mean"))
    centroid_map = centroids.agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "mean")))
    ).scalar()
    offset = F.zip_with("direction", "mean", lambda value, centre: value - centre)
    with_centroids = assignments.withColumn("mean", centroid_map[F.col("cluster")])
    return with_centroids.withColumn("distance", _l2_norm(offset)).drop("mean")


def _fill_empty_clusters(
    assignments: DataFrame, empty_clusters: list[int]
) -> DataFrame:
    """Fill each empty cluster by reassigning the vector that is farthest from its centroid.

    Vectors are taken only from clusters with more than one distinct vector.
    """
    for cluster in empty_clusters:
        counts = assignments.groupBy("cluster").agg(
            F.count_distinct("direction").alias("directions")
        )
        candidates = _with_centroid_distances(assignments).join(
            counts.where("directions > 1"), "cluster"
        )
        outlier = candidates.orderBy(F.desc("distance"), "ticker").first()
        if outlier is None:
            break
        is_outlier = F.col("direction") == F.lit(outlier.direction)
        assignments = assignments.withColumn(
            "cluster", F.when(is_outlier, cluster).otherwise(F.col("cluster"))
        )
    return assignments


def _fit_best_kmeans(unit_vectors: DataFrame, k: int) -> DataFrame:
    """Assign a `cluster` using the best of several runs, as one often hits a poor local optimum."""
    points = unit_vectors.withColumn("features", array_to_vector("direction"))

    def fit(seed: int) -> KMeansModel:
        # Use k initialization steps to find enough centroids even with few distinct vectors.
        kmeans = KMeans(k=k, initSteps=k, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS)
        return kmeans.setPredictionCol("cluster").fit(points)

    with JobPool(points.sparkSession) as pool:
        model = min(
            pool.map(fit, range(_NUM_KMEANS_RUNS)),
            key=lambda fitted: fitted.summary.trainingCost,
        )
    empty_clusters = [
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if not size
    ]
    return _fill_empty_clusters(
        model.transform(points).drop("features"), empty_clusters
    )


def security_clusters(closes: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster securities by running k-means on their L2-normalized return vectors."""
    matrix, _ = _return_matrix(closes)
    unit_vector = F.transform("returns", lambda value: value / F.col("length")).alias(
        "direction"
    )
    unit_vectors = materialize(
        matrix.withColumn("length", _l2_norm(F.col("returns"))).select(
            "ticker", unit_vector
        )
    )
    num_clusters = (
        unit_vectors.select("direction").distinct().limit(num_clusters).count()
    )
    if num_clusters > 1:
        assignments = _fit_best_kmeans(unit_vectors, num_clusters)
    else:
        assignments = unit_vectors.withColumn("cluster", F.lit(0))
    return _with_centroid_distances(assignments).select("ticker", "cluster", "distance")
