"""Batch serving of site requests. Lists are built once per user or movie, then joined back to the requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import is_finite
from marquee.functions.times import epoch_milliseconds
from marquee.operators.joins import skew_join, union_all
from marquee.operators.ranking import SHELF_SIZE, first, array_or_empty
from marquee.session import reliable_checkpoint

PROFILE_FIELDS = ("username", "uid", "is_first", "pref_genres")
DEPTH_STEP = 128


def filter_requests_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests to the given endpoint."""
    return requests.where(F.col("endpoint") == endpoint)


def filter_list_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return an endpoint's requests for at least one movie, adding the requested count as `n`."""
    return (
        filter_requests_by_endpoint(requests, endpoint)
        .withColumn("n", F.coalesce("num", F.lit(SHELF_SIZE)))
        .where("n >= 1")
    )


def rank_by_depth_bucket(
    requests: DataFrame, key: str, rank_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Build a ranked list for each `key` in the requests, to a depth of roughly its largest `n`.

    `rank_fn(keys, depth)` is called once per logarithmic depth bucket. This serves a few very large requests
    in full, while all other lists are still truncated before the shuffle.
    """
    depths = requests.groupBy(key).agg(F.max("n").alias("n"))
    depths = reliable_checkpoint(
        depths.withColumn("tier", F.floor(F.log(float(DEPTH_STEP), "n")))
    )
    buckets = depths.groupBy("tier").agg(F.max("n")).collect() or [(0, 1)]
    return union_all(
        *(
            rank_fn(depths.where(F.col("tier") == bucket), depth)
            for bucket, depth in buckets
        )
    )


def get_accounts_with_fallback_genre(users: DataFrame) -> DataFrame:
    """Return each account's `username`, `uid` and fallback `genre`.

    The fallback is the first word of one of the account's preferred genres, chosen deterministically by `uid`.
    """
    genre_index = F.pmod("uid", F.nullif(F.array_size("pref_genres"), F.lit(0))).cast(
        "int"
    )
    return users.select(
        "username",
        "uid",
        F.substring_index(F.get("pref_genres", genre_index), " ", 1).alias("genre"),
    )


def get_signed_in_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the requests whose `username` exactly matches an account, adding its `uid` and fallback `genre`."""
    return skew_join(requests, get_accounts_with_fallback_genre(users), "username")


def with_fallback(
    requests: DataFrame, lists: DataFrame, genre_lists: DataFrame
) -> DataFrame:
    """Return the first `n` entries of each request's list or, if it has none, its genre list, flagged `is_fallback`.

    `lists` holds non-empty lists keyed by any columns of `requests`. Movies are deduplicated, keeping the best rank.
    """
    requests_with_recs = skew_join(
        requests,
        lists,
        [column for column in lists.columns if column != "recs"],
        "left",
    )
    # Safe to broadcast: there is one short list per genre label.
    joined = requests_with_recs.join(
        F.broadcast(genre_lists.withColumnRenamed("recs", "fallback")), "genre", "left"
    )
    resolved = joined.selectExpr(
        *requests.columns,
        "recs IS NULL AS is_fallback",
        "coalesce(recs, fallback) AS recs"
    )
    ranked_entries = F.transform(
        first("recs", F.col("n")),
        lambda entry, i: F.struct(
            entry.rid.alias("mid"), (i + 1).alias("rank"), entry.r.alias("score")
        ),
    )
    deduplicated_entries = F.filter(
        "by_movie", lambda entry, i: ~entry.mid.eqNullSafe(F.get("by_movie", i - 1).mid)
    )
    sorted_by_movie = resolved.withColumn("by_movie", F.sort_array(ranked_entries))
    return sorted_by_movie.select(
        *requests.columns, "is_fallback", F.inline(deduplicated_entries)
    )


def home_pages(
    users: DataFrame,
    personal_shelves: dict[str, DataFrame],
    shared_shelves: dict[str, DataFrame],
    movies: DataFrame,
) -> DataFrame:
    """Build one home page `(username, slots)` per account from its shelves, keeping only movies in the catalogue.

    Args:
        personal_shelves: Maps each shelf name to rows of `(username, rank, mid)`.
        shared_shelves: Maps each shelf name to a small set of `(rank, mid)` rows shown to all users.
    """
    titles = movies.select("mid", "title")
    slots = F.collect_list(F.struct("shelf", "rank", "mid", "title"))

    def build_shelf_entries(shelves: dict[str, DataFrame], *keys: str) -> DataFrame:
        entries = (
            df.select(*keys, F.lit(shelf).alias("shelf"), "rank", "mid")
            for shelf, df in shelves.items()
        )
        return skew_join(union_all(*entries), titles, "mid")

    personal_slots = (
        build_shelf_entries(personal_shelves, "username")
        .groupBy("username")
        .agg(slots.alias("own"))
    )
    page = F.sort_array(
        F.concat(
            array_or_empty("own"),
            build_shelf_entries(shared_shelves).agg(slots).scalar(),
        )
    )
    return users.join(personal_slots, "username", "left").select(
        "username", page.alias("slots")
    )


def get_latest_scores(ratings: DataFrame) -> DataFrame:
    """Return the latest finite `score` per `(uid, mid)`, or null if there is none. Ties go to the higher score."""
    timestamped_score = F.when(
        is_finite("score"),
        F.struct(epoch_milliseconds(F.col("ts")).alias("ts"), "score"),
    )
    return ratings.groupBy("uid", "mid").agg(
        F.max(timestamped_score).score.alias("score")
    )


def lookup_profiles_by_name(usernames: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row `(asked, profile)` per distinct `username`; the profile is null if no account matches."""
    profiles = users.select(
        F.col("username").alias("asked"), F.struct(*PROFILE_FIELDS).alias("profile")
    )
    return (
        usernames.selectExpr("username AS asked")
        .dropna()
        .distinct()
        .join(profiles, "asked", "left")
    )


def lookup_profiles_by_id(user_ids: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row `(asked, profile)` per distinct `uid`, using the oldest account if several share the id."""
    oldest_profile = F.min_by(F.struct(*PROFILE_FIELDS), F.struct("ts", "username"))
    profiles = (
        user_ids.select("uid")
        .distinct()
        .join(users.groupBy("uid").agg(oldest_profile.alias("profile")), "uid", "left")
    )
    return profiles.selectExpr("string(uid) AS asked", "profile")
