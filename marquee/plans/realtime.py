"""Batch jobs that support the real-time pipeline: backfills, replays and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import evaluation, rating_log, realtime, serving
from marquee.operators.joins import semi_join, skew_join
from marquee.operators.ranking import SHELF_SIZE, explode_lists
from marquee.session import reliable_checkpoint
from marquee.sources import tables
from marquee.sources.neighbours import read_neighbours
from marquee.sources.store import TableStore


def format_rating_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the rating events as log files that the real-time pipeline can replay, and return their messages.

    Only events that aren't already in the log are appended, so a stream reading it sees each event once.
    """
    events = realtime.filter_valid_events(
        TableStore(spark, source).read(tables.RATING_EVENTS)
    )
    output_store = TableStore(spark, output)
    output_store.seed(tables.LOG_FILES)
    logged_seqs = (
        output_store.read(tables.LOG_FILES)
        .select(rating_log.parse_seq_prefix().alias("seq"))
        .dropna()
    )
    output_store.append(
        tables.LOG_FILES,
        rating_log.format_log_lines(events.join(logged_seqs, "seq", "left_anti")),
    )
    return events.select("seq", rating_log.message().alias("message"))


def backfill_recent_ratings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild every user's queue from their 40 most recent stored ratings.

    A stream started with the same `output` resumes from these queues.
    """
    events = realtime.ratings_to_events(TableStore(spark, source).read(tables.RATINGS))
    queue_entries = realtime.explode_queues(
        TableStore(spark, output).replace(
            tables.QUEUES, realtime.build_user_queues(events)
        )
    )
    return queue_entries.select(
        "uid", "rank", "mid", "score", realtime.past_event_milliseconds().alias("ts_ms")
    )


def unseen_candidates(
    spark: SparkSession, source: str, trained: bool = False
) -> DataFrame:
    """For each user and movie in the rating events, find the 20 nearest neighbours that the user has never rated."""
    store = TableStore(spark, source)
    events = realtime.filter_valid_events(store.read(tables.RATING_EVENTS))
    seen = realtime.seen_movies(store.read(tables.RATINGS), events, events)
    candidates = realtime.with_unseen_neighbours(
        events.select("uid", "mid").distinct(), read_neighbours(store, trained), seen
    )
    return explode_lists(candidates.withColumnRenamed("candidates", "recs"))


def replay_realtime_scores(
    spark: SparkSession, source: str, trained: bool = False
) -> DataFrame:
    """Recompute the real-time recommendations produced after each rating event."""
    store = TableStore(spark, source)
    events = store.read(tables.RATING_EVENTS)
    lists = realtime.replay_recs(
        events, store.read(tables.RATINGS), read_neighbours(store, trained)
    )
    return explode_lists(lists).selectExpr("seq", "rank", "uid", "rid", "r AS score")


def realtime_hit_rate(
    spark: SparkSession, source: str, trained: bool = False
) -> DataFrame:
    """Measure how often a user's next rated movie was in their real-time recommendations.

    The hit rate is reported for the top `SHELF_SIZE` entries and for the full list.
    """
    store = TableStore(spark, source)
    events = store.read(tables.RATING_EVENTS)
    lists = realtime.replay_recs(
        events, store.read(tables.RATINGS), read_neighbours(store, trained)
    )
    return evaluation.follow_up_rates(
        realtime.follow_ups(events), lists, [SHELF_SIZE, realtime.N_CANDIDATES]
    )


def stream_lists_for_requests(
    spark: SparkSession, source: str, trained: bool = False
) -> DataFrame:
    """Return the user's real-time recommendations as of each request to the `guess` endpoint."""
    store = TableStore(spark, source)
    requests = serving.get_signed_in_requests(
        serving.filter_list_requests(store.read(tables.REQUESTS), "guess"),
        store.read(tables.USERS),
    )
    events = reliable_checkpoint(
        semi_join(store.read(tables.RATING_EVENTS), requests, "uid")
    )
    requests_with_event = reliable_checkpoint(
        realtime.with_last_event(
            requests.select("request_id", "n", "uid", "ts"), events
        )
    )
    lists = realtime.replay_recs(
        events,
        store.read(tables.RATINGS),
        read_neighbours(store, trained),
        only=requests_with_event,
    )
    entries = explode_lists(
        skew_join(requests_with_event, lists.drop("uid"), "seq"), F.col("n")
    )
    return entries.selectExpr("request_id", "rank", "seq", "rid", "r AS score")
