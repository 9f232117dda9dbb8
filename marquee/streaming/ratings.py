"""Streaming jobs that apply rating events to the ratings table and its derived statistics.

The ratings in `source` are an immutable initial snapshot. For each (user, movie) pair, a job keeps
only the latest event and the earliest timestamp. It uses this state to compute each micro-batch's
delta, and updates statistics incrementally by retracting the old rows and adding the new ones.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marquee.functions.numbers import is_finite, rounded
from marquee.operators import rating_log, realtime, statistics
from marquee.operators.joins import anti_join, pushdown_filter, semi_join
from marquee.operators.ranking import top_k_lists, explode_lists
from marquee.operators.rating_updates import PAIR, merge, pair_updates
from marquee.plans.statistics import explode_genre_lists
from marquee.session import cached, run_concurrently
from marquee.sources import tables
from marquee.sources.lookup import Lookup, lookup
from marquee.sources.store import TableStore
from marquee.streaming.recommendations import update_queues
from marquee.streaming.runner import CATCH_UP, Intake, run

# Retracting a larger score from a sum of doubles would leave a visible rounding error.
MAX_RETRACTABLE_SCORE = 1e4


class RatingDelta(NamedTuple):
    """Rating rows for the affected (user, movie) pairs, before and after a micro-batch."""

    before: DataFrame
    after: DataFrame

    def signed(self) -> DataFrame:
        """Union both sets of rows, with a `sign` of -1 for old rows and 1 for new rows."""
        return self.before.withColumn("sign", F.lit(-1)).unionByName(
            self.after.withColumn("sign", F.lit(1))
        )


def ingest_rating_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Upsert rating events into a copy of the ratings table and enqueue them, logging only after both succeed.

    Events without a finite score are quarantined. Returns the stored state of every rated pair.
    """
    site = TableStore(spark, source)
    store = TableStore(spark, output)
    with ingestion(site, store, intake) as writer:
        run(store, intake, ingest=writer)
    updates = store.read(tables.PAIR_UPDATES)
    updated_ratings = semi_join(store.read(tables.RATINGS), updates, *PAIR)
    pairs = updated_ratings.groupBy(*PAIR).agg(
        F.max("score").alias("score"), F.min("ts").alias("ts")
    )
    return pairs.join(updates.select(*PAIR, "n_events", "is_new"), PAIR)


def stream_movie_statistics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Maintain each movie's rating count and average. A re-rating replaces the score without changing the count."""
    site = TableStore(spark, source)
    store = TableStore(spark, output)
    with _open_initial_ratings_lookup(site, store, intake) as ratings:
        store.seed(tables.MOVIE_TOTALS, lambda: statistics.movie_totals(ratings.rows))
        writer = intake.each_event_batch(
            site, store, lambda events, step: _update_totals(events, ratings, step)
        )
        run(store, intake, movie_statistics=writer)
    return store.read(tables.MOVIE_TOTALS).select(
        "mid", "n_ratings", rounded(F.col("avg_score")).alias("avg_score")
    )


def stream_monthly_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Maintain monthly rating counts per movie. A late-arriving first rating moves its pair to an earlier month."""
    site = TableStore(spark, source)
    store = TableStore(spark, output)

    def update_counts(events: DataFrame, step: TableStore) -> None:
        user_filter, movie_filter = _build_scan_filters(events)
        stored = (
            step.read(tables.MONTHLY_COUNTS)
            .where(movie_filter)
            .withColumnRenamed("n_ratings", "n_stored")
        )
        with _compute_rating_delta(events, ratings, step, user_filter) as delta:
            count_deltas = statistics.count_monthly_ratings(
                delta.signed(), F.col("sign")
            )
            counts = count_deltas.where("n_ratings != 0").join(
                stored, list(tables.MONTHLY_COUNTS.key), "left"
            )
            counts = counts.withColumn(
                "n_ratings", F.expr("n_ratings + coalesce(n_stored, 0)")
            )
            step.upsert(
                tables.MONTHLY_COUNTS, counts, delete_when=F.col("n_ratings") == 0
            )

    with _open_initial_ratings_lookup(site, store, intake) as ratings:
        store.seed(
            tables.MONTHLY_COUNTS,
            lambda: statistics.count_monthly_ratings(ratings.rows),
        )
        run(
            store,
            intake,
            monthly_counts=intake.each_event_batch(site, store, update_counts),
        )
    return store.read(tables.MONTHLY_COUNTS)


def stream_genre_top_movies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Maintain the top ten movies per genre.

    A micro-batch normally just merges its own movies into the lists. If a listed movie's score drops,
    any other movie could replace it, so that genre is re-ranked in full.
    """
    site = TableStore(spark, source)
    store = TableStore(spark, output)

    def rank_genres(labels: tuple[str, ...] = statistics.GENRE_LABELS) -> DataFrame:
        return statistics.build_genre_lists(
            movies.rows,
            store.read(tables.MOVIE_TOTALS),
            statistics.match_genre_labels(labels),
        )

    def update_lists(events: DataFrame, step: TableStore) -> None:
        totals = _update_totals(events, ratings, step)
        stored = step.read(tables.GENRE_LISTS)
        with cached(
            statistics.get_genre_scores(
                movies.around(events), totals, statistics.match_genre_labels()
            )
        ) as rescored:
            entries = explode_lists(stored).join(
                rescored.withColumnRenamed("r", "new_r"), ["genre", "rid"], "left"
            )
            candidates = (
                entries.where("new_r IS NULL")
                .select(*rescored.columns)
                .unionByName(rescored)
            )
            lists = top_k_lists(candidates, "genre", statistics.GENRE_LIST_SIZE)
            if stale_genres := tuple(
                {entry.genre for entry in entries.where("new_r < r").collect()}
            ):
                lists = lists.where(~F.col("genre").isin(*stale_genres)).unionByName(
                    rank_genres(stale_genres)
                )
            step.upsert(
                tables.GENRE_LISTS, lists.join(stored, ["genre", "recs"], "left_anti")
            )

    with (
        _open_initial_ratings_lookup(site, store, intake) as ratings,
        lookup(
            site,
            tables.MOVIES,
            store,
            intake.layout,
            lambda rows: rows.select("mid", "genres"),
        ) as movies,
    ):
        store.seed(tables.MOVIE_TOTALS, lambda: statistics.movie_totals(ratings.rows))
        store.seed(tables.GENRE_LISTS, rank_genres)
        run(
            store,
            intake,
            genre_lists=intake.each_event_batch(site, store, update_lists),
        )
    return explode_genre_lists(store.read(tables.GENRE_LISTS))


@contextmanager
def ingestion(
    site: TableStore, store: TableStore, intake: Intake
) -> Iterator[DataStreamWriter]:
    """Yield a stream writer that upserts and enqueues rating events, logging them only after both succeed."""

    def upsert_ratings(events: DataFrame, step: TableStore, users: Column) -> None:
        with _compute_rating_delta(events, ratings, step, users) as delta:
            step.upsert(tables.RATINGS, delta.after)

    def process_batch(batch: DataFrame, step: TableStore) -> None:
        events = realtime.filter_valid_events(batch)
        user_filter = pushdown_filter(batch, "uid")
        run_concurrently(
            step.spark,
            lambda: upsert_ratings(events, step, user_filter),
            lambda: update_queues(events, step, user_filter),
            lambda: step.append(
                tables.REJECTED_EVENTS, realtime.filter_invalid_events(batch)
            ),
        )
        step.append(tables.LOG_FILES, rating_log.format_log_lines(events))

    with _open_initial_ratings_lookup(site, store, intake) as ratings:
        store.seed(tables.RATINGS, lambda: ratings.rows)
        store.seed(tables.LOG_FILES)
        yield intake.each_event_batch(site, store, process_batch)


def _open_initial_ratings_lookup(
    site: TableStore, store: TableStore, intake: Intake
) -> AbstractContextManager[Lookup]:
    store.require_apart_from(site)
    return lookup(site, tables.RATINGS, store, intake.layout)


def _build_scan_filters(events: DataFrame) -> list[Column]:
    return run_concurrently(
        events.sparkSession,
        lambda: pushdown_filter(events, "uid"),
        lambda: pushdown_filter(events, "mid"),
    )


@contextmanager
def _compute_rating_delta(
    events: DataFrame, ratings: Lookup, step: TableStore, users: Column
) -> Iterator[RatingDelta]:
    """Upsert the micro-batch into the pair updates table and yield the resulting rating delta.

    Affected rows are cached, not checkpointed: a checkpoint would leave files behind, and a failed batch is retried.
    """
    with cached(semi_join(ratings.around(events), events, *PAIR)) as stored:
        previous_updates = semi_join(
            step.read(tables.PAIR_UPDATES).where(users), events, *PAIR
        )
        updates = step.upsert(
            tables.PAIR_UPDATES, pair_updates(events, stored, previous_updates)
        )
        yield RatingDelta(merge(stored, previous_updates), merge(stored, updates))


def _update_totals(events: DataFrame, ratings: Lookup, step: TableStore) -> DataFrame:
    """Upsert and return the totals for the movies affected by the micro-batch."""
    user_filter, movie_filter = _build_scan_filters(events)
    stored = semi_join(
        step.read(tables.MOVIE_TOTALS).where(movie_filter), events, "mid"
    )
    with _compute_rating_delta(events, ratings, step, user_filter) as delta:
        totals = statistics.sum_totals(
            stored.unionByName(statistics.movie_totals(delta.signed(), F.col("sign")))
        )
        outliers = delta.before.where(
            is_finite("score") & (F.abs("score") > MAX_RETRACTABLE_SCORE)
        )
        if not outliers.isEmpty():
            unchanged = anti_join(
                merge(ratings.rows, step.read(tables.PAIR_UPDATES)), events, *PAIR
            )
            recomputed = statistics.movie_totals(
                semi_join(unchanged.unionByName(delta.after), outliers, "mid")
            )
            totals = anti_join(totals, outliers, "mid").unionByName(recomputed)
        return step.upsert(tables.MOVIE_TOTALS, totals)
