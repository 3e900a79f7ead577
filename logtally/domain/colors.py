"""Favourite colours: vote parsing, the latest vote per user, and counts with retractions.

A statement is a comma-separated message value. The first token is the user name, verbatim; the
last non-empty token, lowercased, is the colour. It is a *vote* if that colour is allowed. A user's
*favourite* is their latest vote in log order, so invalid statements have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.instants import utc_date
from logtally.functions.text import first_token, last_token
from logtally.operators.keyed import latest_by_key
from logtally.operators.scan import max_before, running_sum, scan
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, log_order_struct

# Default allowlist of colours; callers can override it.
ALLOWED_COLORS = ("red", "green", "blue")
# Placeholder colour in reports for a user who has not voted.
NO_COLOR = "none"


def filter_with_comma(records: DataFrame) -> DataFrame:
    """Keep the batch or streaming records whose value contains a comma."""
    return records.filter(F.col("msg_value").contains(","))


def filter_allowed_colors(
    records: DataFrame, allowed: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Add the parsed ``color`` column and keep the records with an allowed colour."""
    return records.withColumn("color", _extract_color()).filter(
        F.col("color").isin(*allowed)
    )


def extract_votes(
    records: DataFrame, allowed: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Extract votes from a log or stream as position, ``msg_ts``, ``user_name`` and ``color``."""
    user = first_token(F.col("msg_value"), ",").alias("user_name")
    valid_records = filter_allowed_colors(filter_with_comma(records), allowed)
    return valid_records.select(*POSITION_COLUMNS, "msg_ts", user, "color")


def extract_rejects(
    records: DataFrame, allowed: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Return the batch or streaming records that are not valid votes, with a ``reason``."""
    reason = _reject_reason(allowed).alias("reason")
    return records.select(*POSITION_COLUMNS, "msg_value", reason).dropna(
        subset="reason"
    )


def is_vote(allowed: Sequence[str] = ALLOWED_COLORS) -> Column:
    """Return a predicate that is true for valid votes."""
    return _reject_reason(allowed).isNull()


def get_latest_favorites(votes: DataFrame) -> DataFrame:
    """Return the ``color`` and log position of each user's latest vote."""
    return latest_by_key(
        votes.select("user_name", "color", *POSITION_COLUMNS), ["user_name"]
    )


def count_favorites(votes: DataFrame) -> DataFrame:
    """Count users per favourite colour. ``n_users`` is 0 for colours with only superseded votes."""
    users = votes.groupBy("user_name").agg(
        F.max_by("color", log_order_struct()).alias("favorite"),
        F.collect_set("color").alias("named"),
    )
    voted_colors = users.select("favorite", F.explode("named").alias("color"))
    return voted_colors.groupBy("color").agg(
        F.count_if(F.col("color") == F.col("favorite")).alias("n_users")
    )


def count_gains_and_losses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count users ``gained`` and ``lost`` per colour between `get_latest_favorites` snapshots."""
    users = after.join(
        before.select("user_name", F.col("color").alias("old")), "user_name", "left"
    )
    changed = users.filter(~F.col("color").eqNullSafe(F.col("old")))
    deltas = changed.select(
        F.posexplode(F.array("old", "color")).alias("side", "color")
    ).dropna()
    return deltas.groupBy("color").agg(
        F.count_if(F.col("side") == 1).alias("gained"),
        F.count_if(F.col("side") == 0).alias("lost"),
    )


def with_previous_color(
    votes: DataFrame, prior_favorites: DataFrame | None = None
) -> DataFrame:
    """Deduplicate votes and add the user's previous colour as ``from_color`` (null if none).

    `prior_favorites` is the `get_latest_favorites` snapshot from before these votes. Votes that
    are not newer than the user's entry in it would have no effect and are dropped.
    """
    vote = log_order_struct("color")
    initial_state = (
        None
        if prior_favorites is None
        else prior_favorites.select("user_name", vote.alias("before"))
    )
    deduped = votes.select(*POSITION_COLUMNS, "user_name", "color").distinct()
    scanned = scan(deduped, ["user_name"], start=initial_state, before=max_before(vote))
    new_votes = scanned.filter(F.col("before").isNull() | (F.col("before") < vote))
    return new_votes.select(*deduped.columns, F.col("before.color").alias("from_color"))


def running_color_counts(
    transitions: DataFrame, initial_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the running ``n_users`` per colour, starting from `initial_counts`.

    Each transition decrements the old colour (``step_no`` 0) and then increments the new one
    (``step_no`` 1), even if the colour is unchanged.
    """
    exploded_colors = F.posexplode(F.array("from_color", "color")).alias(
        "step_no", "color"
    )
    steps = transitions.select(*POSITION_COLUMNS, "user_name", exploded_colors).dropna(
        subset="color"
    )
    delta = F.when(F.col("step_no") == 0, -1).otherwise(1)
    order = [*LOG_ORDER, "step_no"]
    running_counts = scan(
        steps, ["color"], order, start=initial_counts, n_users=running_sum(delta)
    )
    return running_counts.select(
        *POSITION_COLUMNS, "step_no", "user_name", "color", "n_users"
    )


def count_transitions(transitions: DataFrame) -> DataFrame:
    """Count votes and distinct users per colour transition. First votes start from ``none``."""
    group_keys = [
        F.coalesce("from_color", F.lit(NO_COLOR)).alias("from_color"),
        "to_color",
    ]
    return (
        transitions.withColumnRenamed("color", "to_color")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_votes"),
            F.count_distinct("user_name").alias("n_users"),
        )
    )


def daily_counts(
    votes: DataFrame, allowed: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Compute end-of-day ``n_users`` per colour, omitting colours and UTC days with no votes."""
    daily = votes.groupBy("user_name", utc_date(F.col("msg_ts")).alias("log_date")).agg(
        F.max(log_order_struct("color")).alias("vote"),
        F.collect_set("color").alias("named"),
    )
    # Window partitions stay small: even a frequent voter has only one row per day.
    user_window = Window.partitionBy("user_name").orderBy("log_date")
    daily_favorites = daily.withColumn("now", F.max("vote").over(user_window)["color"])
    daily_favorites = daily_favorites.withColumn(
        "before", F.lag("now").over(user_window)
    )

    color = F.col("color")
    changes = (
        daily_favorites.withColumn("color", F.explode(F.lit(list(allowed))))
        .groupBy("log_date", "color")
        .agg(
            (
                F.count_if(color == F.col("now")) - F.count_if(color == F.col("before"))
            ).alias("net"),
            F.bool_or(F.array_contains("named", color)).alias("is_named"),
        )
    )
    color_window = Window.partitionBy("color")
    totals = changes.select(
        "log_date",
        "color",
        F.sum("net").over(color_window.orderBy("log_date")).alias("n_users"),
        F.bool_or("is_named").over(color_window).alias("has_votes"),
    )
    return totals.filter("has_votes").drop("has_votes")


def project_shares(
    transitions: DataFrame, n_rounds: int, allowed: Sequence[str] = ALLOWED_COLORS
) -> DataFrame:
    """Project each colour's ``user_share`` after every user votes 0 to `n_rounds` more times.

    Voting is modelled as a Markov chain with the observed transition probabilities. Its few
    parameters are estimated in a single aggregation over all transitions.
    """
    source = F.col("from_color")
    target = F.col("color")
    indexes = range(len(allowed))

    def count_by_color(color_col: Column, condition: Column | bool = True) -> Column:
        return F.array(
            *(F.count_if((color_col == color) & condition) for color in allowed)
        )

    transition_counts = transitions.agg(
        F.count_if(source.isNull()).alias("voters"),
        count_by_color(target).alias("entered"),
        count_by_color(source).alias("left"),
        F.array(*(count_by_color(target, source == color) for color in allowed)).alias(
            "moved"
        ),
    ).filter(F.col("voters") > 0)
    in_counts = F.col("entered")
    out_counts = F.col("left")
    count_matrix = F.col("moved")

    def append_next_round(history: Column, _round_no: Column) -> Column:
        def transition_share(src: int, dst: int) -> Column:
            probability = F.coalesce(
                F.try_divide(count_matrix[src][dst], out_counts[src]),
                F.lit(float(src == dst)),
            )
            return F.element_at(history, -1)[src] * probability

        shares = F.array(
            *(sum(transition_share(src, dst) for src in indexes) for dst in indexes)
        )
        return F.array_append(history, shares)

    current_shares = F.array(
        *((in_counts[i] - out_counts[i]) / F.col("voters") for i in indexes)
    )
    initial_history = F.array(current_shares).cast("array<array<double>>")
    history = F.aggregate(
        F.array_repeat(F.lit(0), n_rounds), initial_history, append_next_round
    )
    return (
        transition_counts.select(
            "entered", F.posexplode(history).alias("round_no", "shares")
        )
        .select(
            "entered", "round_no", F.posexplode("shares").alias("index", "user_share")
        )
        .filter(F.get(in_counts, "index") > 0)
        .select(
            "round_no",
            F.get(F.lit(list(allowed)), "index").alias("color"),
            "user_share",
        )
    )


def _reject_reason(allowed: Sequence[str]) -> Column:
    value = F.col("msg_value")
    return (
        F.when(value.isNull(), "null_value")
        .when(~value.contains(","), "no_comma")
        .when(_extract_color() == "", "only_commas")
        .when(~_extract_color().isin(*allowed), "bad_color")
    )


def _extract_color() -> Column:
    return F.lower(last_token(F.col("msg_value"), ","))
