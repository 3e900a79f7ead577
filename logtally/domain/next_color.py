"""Predict the colour of a user's next vote.

This is a mixture model: a user either repeats their last colour or samples from their own history,
smoothed toward the distribution of first votes. The mixture weight and smoothing strength are
fitted by maximum likelihood.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain.colors import ALLOWED_COLORS, get_latest_favorites
from logtally.operators.lookup import lookup_join
from logtally.operators.scan import max_before, running_sum, scan
from logtally.operators.sizing import materialize, materialize_if_expensive
from logtally.sources.records import POSITION_COLUMNS, create_small_df, log_order_struct
from logtally.sources.store import load_table, save_table

# Grid search values; every combination is evaluated.
_SMOOTHING_GRID = (0.5, 1.0, 1.5, 2.0, 3.0, 4.5, 7.0, 12.0, 25.0)
_STICKINESS_GRID = (0.0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.55, 0.7, 0.85, 0.95)

_MODEL_SCHEMA = "first_shares array<double>, smoothing double, stickiness double"


def hold_out_last(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated votes into a training set and a holdout set of each user's last vote."""
    holdout = materialize_if_expensive(get_latest_favorites(votes))
    last_positions = holdout.select("user_name", log_order_struct().alias("last_at"))
    deduped = votes.select(*POSITION_COLUMNS, "user_name", "color").distinct()
    joined = lookup_join(deduped, last_positions, ["user_name"], "inner")
    return joined.filter(log_order_struct() < F.col("last_at")).drop("last_at"), holdout


@dataclass(frozen=True)
class NextColorModel:
    """Mixture model for a user's next vote.

    `first_shares` is the prior, `smoothing` is its weight as a pseudo-count of votes, and
    `stickiness` is the mixture weight for repeating the last colour.
    """

    first_shares: list[float]
    smoothing: float = 3.0
    stickiness: float = 0.0

    @classmethod
    def fit(cls, votes: DataFrame) -> "NextColorModel":
        """Fit on deduplicated votes, predicting each from the same user's earlier votes.

        Votes are weighted inversely to history length so that a few heavy voters do not dominate.
        """
        examples = materialize(_aggregate_training_examples(votes))
        n_before = F.col("n_before")
        first_vote_counts = dict(
            examples.filter(n_before == 0).select("color_no", "weight").collect()
        )
        total = sum(first_vote_counts.values()) + len(ALLOWED_COLORS)
        shares = [
            (first_vote_counts.get(i, 0) + 1) / total
            for i in range(len(ALLOWED_COLORS))
        ]

        probability = _vote_probability(
            F.col("n_same"),
            n_before,
            F.col("is_repeat"),
            F.get(F.lit(shares), "color_no"),
            F.col("smoothing"),
            F.col("stickiness"),
        )
        best = (
            examples.filter(n_before > 0)
            .withColumn("smoothing", F.explode(F.lit(list(_SMOOTHING_GRID))))
            .withColumn("stickiness", F.explode(F.lit(list(_STICKINESS_GRID))))
            .groupBy("smoothing", "stickiness")
            .agg(F.sum(-F.ln(probability) * F.col("weight")).alias("loss"))
            .orderBy("loss", "smoothing", "stickiness")
            .first()
        )
        return cls(shares, best.smoothing, best.stickiness) if best else cls(shares)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NextColorModel":
        """Load a model written by `save`."""
        return cls(**load_table(spark, folder).first().asDict())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a single-row table."""
        save_table(create_small_df(spark, [asdict(self)], _MODEL_SCHEMA), folder)

    def predict(self, votes: DataFrame) -> DataFrame:
        """Predict each user's next-vote probabilities ``p_<colour>`` from deduplicated votes."""

        def color_probability(color: str, share: float) -> Column:
            n_same = F.count_if(F.col("color") == color)
            is_repeat = F.max_by("color", log_order_struct()) == color
            return _vote_probability(
                n_same, F.count("*"), is_repeat, share, self.smoothing, self.stickiness
            )

        color_priors = zip(ALLOWED_COLORS, self.first_shares)
        return votes.groupBy("user_name").agg(
            *(
                color_probability(color, share).alias(f"p_{color}")
                for color, share in color_priors
            )
        )


def _vote_probability(
    n_same: Column,
    n_before: Column,
    is_repeat: Column,
    prior: Column | float,
    smoothing: Column | float,
    stickiness: Column | float,
) -> Column:
    smoothed_frequency = (n_same + prior * smoothing) / (n_before + smoothing)
    return smoothed_frequency * (1 - stickiness) + is_repeat.cast("int") * stickiness


def _aggregate_training_examples(votes: DataFrame) -> DataFrame:
    """Group votes by colour and history features, summing their sample weights into ``weight``."""
    color = F.col("color")
    running_counts = {
        f"n_{name}": running_sum((color == name).cast("int")) for name in ALLOWED_COLORS
    }
    scanned = scan(
        votes,
        ["user_name"],
        before=max_before(log_order_struct("color")),
        **running_counts,
    )
    color_index = (F.array_position(F.lit(list(ALLOWED_COLORS)), color) - 1).cast("int")
    n_same = F.get(F.array(*running_counts), color_index) - 1
    n_before = sum(map(F.col, running_counts)) - 1
    return scanned.groupBy(
        color_index.alias("color_no"),
        n_same.alias("n_same"),
        n_before.alias("n_before"),
        color.eqNullSafe(F.col("before.color")).alias("is_repeat"),
    ).agg(F.sum(1 / F.greatest(n_before, F.lit(1))).alias("weight"))
