"""Batch lookup jobs that fetch stored records for a table of requests or events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import serving
from marquee.operators.catalogue import build_movie_records
from marquee.operators.joins import semi_join, skew_join, union_all
from marquee.operators.statistics import movie_totals
from marquee.sources import tables
from marquee.sources.store import TableStore


def movie_info(spark: SparkSession, source: str) -> DataFrame:
    """Return the movie record, average score and a `found` flag for each movie info request."""
    store = TableStore(spark, source)
    requests = serving.filter_requests_by_endpoint(
        store.read(tables.REQUESTS), "info"
    ).select("request_id", "mid")
    records = build_movie_records(
        store.read(tables.MOVIES), movie_totals(store.read(tables.RATINGS))
    )
    results = skew_join(requests, records, "mid", "left").withColumn(
        "found", F.isnotnull("avg_score")
    )
    return results.select(
        "request_id", "mid", "found", *tables.MOVIE_FIELDS, "avg_score"
    )


def user_rated_movies(spark: SparkSession, source: str) -> DataFrame:
    """List the catalogue movies rated by each requesting user, with the user's latest score for each."""
    store = TableStore(spark, source)
    requests = _get_distinct_signed_in_requests(store, "myrate")
    scores = serving.get_latest_scores(
        semi_join(store.read(tables.RATINGS), requests, "uid")
    ).where("score IS NOT NULL")
    scores_with_titles = skew_join(
        scores, store.read(tables.MOVIES).select("mid", "title"), "mid"
    )
    return skew_join(scores_with_titles, requests, "uid").select(
        "username", "mid", "title", "score"
    )


def movie_tags(spark: SparkSession, source: str) -> DataFrame:
    """Fetch all tag rows of the movies whose tags were requested."""
    store = TableStore(spark, source)
    requests = serving.filter_requests_by_endpoint(store.read(tables.REQUESTS), "tag")
    return semi_join(store.read(tables.TAGS), requests, "mid").select(
        "mid", "uid", "tag", "ts"
    )


def user_movie_tags(spark: SparkSession, source: str) -> DataFrame:
    """Fetch each requesting user's own tags for the requested movie."""
    store = TableStore(spark, source)
    user_tags = skew_join(
        store.read(tables.TAGS),
        _get_distinct_signed_in_requests(store, "mytag", "mid"),
        ["uid", "mid"],
    )
    return user_tags.select("username", "mid", "tag", "ts")


def find_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Look up the stored score, if any, for each rating event to distinguish new ratings from updates."""
    store = TableStore(spark, source)
    events = store.read(tables.RATING_EVENTS).select("seq", "uid", "mid")
    stored_scores = serving.get_latest_scores(
        semi_join(store.read(tables.RATINGS), events, "uid", "mid")
    )
    results = skew_join(
        events, stored_scores.withColumn("known", F.lit(True)), ["uid", "mid"], "left"
    )
    return results.selectExpr(
        "seq", "uid", "mid", "known IS NOT NULL AS found", "score AS stored_score"
    )


def find_users(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the usernames in requests and the user IDs in rating events to accounts, flagging unmatched ones."""
    store = TableStore(spark, source)
    users = store.read(tables.USERS)
    results = union_all(
        serving.lookup_profiles_by_name(store.read(tables.REQUESTS), users).withColumn(
            "lookup_by", F.lit("name")
        ),
        serving.lookup_profiles_by_id(
            store.read(tables.RATING_EVENTS), users
        ).withColumn("lookup_by", F.lit("id")),
    )
    return results.selectExpr(
        "lookup_by", "asked", "profile IS NOT NULL AS found", "profile.*"
    )


def _get_distinct_signed_in_requests(
    store: TableStore, endpoint: str, *param_cols: str
) -> DataFrame:
    """Return the signed-in requests to an endpoint, deduplicated by username and `param_cols`."""
    requests = (
        serving.filter_requests_by_endpoint(store.read(tables.REQUESTS), endpoint)
        .select("username", *param_cols)
        .distinct()
    )
    return serving.get_signed_in_requests(requests, store.read(tables.USERS)).drop(
        "genre"
    )
