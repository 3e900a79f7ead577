"""Customer segmentation using k-means on transaction features."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.kmeans import Centres, fit_centres, nearest_centre
from logtally.operators.scan import running_count, scan
from logtally.sources.records import create_small_df
from logtally.sources.store import load_table, save_table

FEATURES = ("activity", "debit_share", "amount_size")

# Below this, a standard deviation is rounding noise and the feature is treated as constant.
_MIN_SPREAD = 1e-12
_MODEL_SCHEMA = (
    "means array<double>, weights array<double>, centres array<array<double>>"
)


def customer_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's log transaction count, debit share and mean log absolute amount."""
    amount = F.col("amount").cast("double")
    return transactions.groupBy("customer").agg(
        F.ln(F.count("*")).alias("activity"),
        F.avg((amount < 0).cast("int")).alias("debit_share"),
        F.avg(F.log1p(F.abs(amount))).alias("amount_size"),
    )


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for `FEATURES` and the centroids in the scaled feature space."""

    means: list[float]
    weights: list[float]
    centres: Centres

    @classmethod
    def fit(cls, features: DataFrame, k: int = 4) -> "SegmentModel":
        """Fit `k` segments. `features` is read many times, so it should be materialized.

        K-means is initialized once per feature from that feature's quantile buckets, so the
        within-cluster variance is no worse than that of any single-feature quantile split.
        """
        n_customers, means, stddevs = features.agg(
            F.count("*"),
            F.array(*map(F.avg, FEATURES)),
            F.array(*map(F.stddev_pop, FEATURES)),
        ).first()
        if not n_customers:
            origin = [0.0] * len(FEATURES)
            return cls(origin, origin, [origin] * k)
        weights = [1 / stddev if stddev > _MIN_SPREAD else 0.0 for stddev in stddevs]
        scaled = features.select("customer", *_scale_features(means, weights))
        initial_centroids = _quantile_centroids(scaled, n_customers, k)
        return cls(
            means, weights, fit_centres(scaled.drop("customer"), initial_centroids)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentModel":
        """Load a model written by `save`."""
        return cls(**load_table(spark, folder).first().asDict())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a single-row table."""
        save_table(create_small_df(spark, [asdict(self)], _MODEL_SCHEMA), folder)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment_no`` of the nearest centroid. Also works for unseen customers."""
        point = _scale_features(self.means, self.weights)
        nearest = nearest_centre(point, F.lit(self.centres), len(self.centres))
        return features.withColumn("segment_no", nearest["index"])


def _scale_features(means: list[float], weights: list[float]) -> list[Column]:
    return [
        ((F.col(name) - mean) * weight).alias(name)
        for name, mean, weight in zip(FEATURES, means, weights)
    ]


def _quantile_centroids(scaled: DataFrame, n_customers: int, k: int) -> list[Centres]:
    """For each feature, split customers into `k` quantile buckets and return their centroids."""
    unpivoted = scaled.select(
        "*", F.posexplode(F.array(*FEATURES)).alias("axis", "value")
    )
    ranked = scan(
        unpivoted,
        ["axis"],
        ["value", "customer"],
        identity=["customer"],
        rank=running_count(),
    )
    bucket = F.floor((F.col("rank") - 1) * k / n_customers)
    bucket_means = ranked.groupBy("axis", bucket).agg(F.array(*map(F.avg, FEATURES)))
    centroids = [[[0.0] * len(FEATURES)] * k for _ in FEATURES]
    for axis, bucket_no, mean in bucket_means.collect():
        centroids[axis][bucket_no] = mean
    return centroids
