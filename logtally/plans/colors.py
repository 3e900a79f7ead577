"""Plans over ``color_votes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.domain import colors
from logtally.domain.next_color import NextColorModel, hold_out_last
from logtally.jobs.catch_up import catch_up, committed_offsets, run_until_caught_up
from logtally.jobs.color_counter import (
    COUNTS,
    FAVORITES,
    ColorChangelog,
    ColorCounter,
    add_statements,
)
from logtally.operators.sizing import removes_its_stages, materialize_if_expensive
from logtally.sources.files import new_work_folder
from logtally.sources.records import POSITION_COLUMNS, read_archive, read_commits
from logtally.sources.store import Store, save_table
from logtally.streaming.replay import in_any_order, run_in_place, run_replayed

VOTES = "color_votes"
LOOKUP_COLORS = ("red", "green", "blue", "Blue", "yellow", "")
MORE_COLORS = (*colors.ALLOWED_COLORS, "yellow", "purple", "mauve")


def fav_filter_valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records whose value contains a comma."""
    return colors.filter_with_comma(read_archive(spark, sf_dir, VOTES))


def fav_filter_allowed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the votes for an allowed colour, with the raw value and the parsed colour."""
    valid_votes = colors.filter_allowed_colors(fav_filter_valid(spark, sf_dir))
    return valid_votes.select(*POSITION_COLUMNS, "msg_value", "color")


def fav_user_color_log(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid votes as a log keyed by user. This is stateless, so duplicates are kept."""
    return save_table(_read_votes(spark, sf_dir), output)


def fav_vote_rejects(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each record that the colour counter drops, with the rejection reason."""
    rejects = colors.extract_rejects(read_archive(spark, sf_dir, VOTES)).distinct()
    return save_table(rejects, output)


def fav_user_table(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the table of each user's current favourite colour."""
    return save_table(colors.get_latest_favorites(_read_votes(spark, sf_dir)), output)


def fav_color_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users by current favourite colour."""
    return colors.count_favorites(_read_votes(spark, sf_dir))


@removes_its_stages
def fav_color_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the colour count changelog, retracting a user's previous vote before adding the new one."""
    return colors.running_color_counts(
        materialize_if_expensive(colors.with_previous_color(_read_votes(spark, sf_dir)))
    )


def fav_color_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users by favourite colour as of the end of each day."""
    return colors.daily_counts(_read_votes(spark, sf_dir))


def fav_color_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the transitions between favourite colours."""
    return colors.count_transitions(
        colors.with_previous_color(_read_votes(spark, sf_dir))
    )


def fav_color_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project colour shares over 20 voting rounds using the observed transition probabilities."""
    return colors.project_shares(
        colors.with_previous_color(_read_votes(spark, sf_dir)), 20
    )


@removes_its_stages
def next_color_model(
    spark: SparkSession, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Hold out each user's last vote, fit and save a model on the rest, and predict the held-out vote."""
    train, holdout = hold_out_last(_read_votes(spark, sf_dir))
    train = materialize_if_expensive(train)
    model_dir = model or new_work_folder(spark, "next-color-model")
    NextColorModel.fit(train).save(spark, model_dir)
    predictions = NextColorModel.load(spark, model_dir).predict(train)
    labels = holdout.select("user_name", F.col("color").alias("actual_color"))
    return labels.join(predictions, "user_name")


def fav_color_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store users and counts as of the colour counter's committed offsets, then upsert the rest."""
    log = read_archive(spark, sf_dir, VOTES)
    store = Store(spark, new_work_folder(spark, "colors"))
    offsets = committed_offsets(read_commits(spark, sf_dir), ColorCounter.job, VOTES)
    catch_up(store, log, add_statements, until=offsets)
    snapshot = store.snapshot()
    run_until_caught_up(catch_up, store, log, add_statements)
    gains_and_losses = colors.count_gains_and_losses(
        snapshot.read(FAVORITES), store.read(FAVORITES)
    )
    counts = _compare_counts(snapshot.read(COUNTS), store.read(COUNTS))
    return counts.join(gains_and_losses, "color", "left").fillna(0)


def fav_color_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the colour counter as a stream, with a restart; return the latest published counts."""
    return run_replayed(
        ColorCounter, spark, votes=in_any_order(spark, sf_dir, VOTES)
    ).counts()


def fav_color_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the colour counter, then look up colours in its state store."""
    return run_in_place(ColorCounter, spark, sf_dir, votes=VOTES).lookup(LOOKUP_COLORS)


def fav_color_changelog_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every retraction and addition from a stream, with a restart; return the changelog."""
    return run_replayed(
        ColorChangelog, spark, votes=read_archive(spark, sf_dir, VOTES)
    ).steps()


def fav_color_reset_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the colour counter, reset it, replay with more colours allowed; compare the counts."""
    initial_counter = run_in_place(ColorCounter, spark, sf_dir, votes=VOTES)
    initial_counts = initial_counter.counts()
    replay_counter = ColorCounter(spark, initial_counter.settings, allowed=MORE_COLORS)
    replay_counter.reset()
    replay_counter.run()
    return _compare_counts(initial_counts, replay_counter.counts())


def _read_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return colors.extract_votes(read_archive(spark, sf_dir, VOTES))


def _compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("n_users", "users_before").join(
        after.withColumnRenamed("n_users", "users_after"), "color", "right"
    )
