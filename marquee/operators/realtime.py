"""Real-time recommender transformations, shared by micro-batches and batch replays.

When a user rates a movie, its nearest neighbours that they have never rated become candidates.
Each is scored against the user's recent ratings: the mean of similarity times score, with a boost for the
number of similar movies they liked and a penalty for the number they didn't.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import is_finite, rounded
from marquee.functions.times import epoch_milliseconds, whole_seconds
from marquee.operators.joins import (
    MAX_HASH_JOIN_ROWS,
    semi_join,
    with_join_hint,
    adaptive_semi_join,
    skew_join,
    union_all,
)
from marquee.operators.pair_search import with_matching_pairs
from marquee.operators.ranking import (
    sort_by_score,
    top_k_lists,
    array_or_empty,
    nest_entries,
    top_per_key,
    explode_lists,
)
from marquee.operators.similarity import SIMILARITY_THRESHOLD
from marquee.operators.timeline import build_timeline_chunks, with_latest, with_recent
from marquee.session import reliable_checkpoint, run_concurrently

QUEUE_SIZE = 40
HISTORY_SIZE = 21
N_CANDIDATES = 20
LIKE_THRESHOLD = 3.0
# Each iteration of the search for unseen neighbours multiplies the search depth by this factor.
DEPTH_GROWTH_FACTOR = 7


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events with a finite score, even if it is outside the rating scale."""
    return events.where(is_finite("score"))


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return events with a null or non-finite score, the complement of `filter_valid_events`."""
    return events.where(~is_finite("score") | F.isnull("score"))


def event() -> Column:
    """Build an event struct that sorts by event time, then by arrival order."""
    return F.struct("ts", "seq", "mid", "score")


def build_user_queues(events: DataFrame, size: int = QUEUE_SIZE) -> DataFrame:
    """Build each user's queue `(uid, events)` of their latest `size` events, newest first."""
    latest_events = top_per_key(
        events, ["uid"], [F.desc(name) for name in ("ts", "seq", "mid", "score")], size
    )
    return latest_events.groupBy("uid").agg(
        F.sort_array(F.collect_list(event()), asc=False).alias("events")
    )


def explode_queues(user_queues: DataFrame) -> DataFrame:
    """Explode queues into one row per event, where `rank` 1 is the latest."""
    entries = user_queues.select("uid", F.posexplode("events").alias("place", "event"))
    return entries.selectExpr(
        "uid", "place + 1 AS rank", "event.seq", "event.mid", "event.score", "event.ts"
    )


def ratings_to_events(ratings: DataFrame) -> DataFrame:
    """Convert stored ratings with a finite score and a non-negative timestamp to events.

    Event timestamps are in seconds, so the milliseconds are encoded in `seq`. It is negative, so a
    stored rating sorts before live events in the same second.
    """
    valid_ratings = (
        filter_valid_events(ratings)
        .where("ts >= 0")
        .withColumn("ts", epoch_milliseconds(F.col("ts")))
    )
    return valid_ratings.selectExpr(
        "ts % 1000 - 1000 AS seq", "uid", "mid", "score", "ts DIV 1000 AS ts"
    )


def past_event_milliseconds() -> Column:
    """Recover the millisecond timestamp of an event produced by `ratings_to_events`."""
    return F.col("ts") * 1000 + (F.col("seq") + 1000)


def seen_movies(ratings: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row `(viewer, seen, since)` per user in `users` and movie they have rated.

    `since` is the user's first event for the movie, or null if there is a stored rating.
    """
    stored = (
        adaptive_semi_join(ratings.select("uid", "mid"), users, "uid")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    live = (
        semi_join(events, users, "uid")
        .groupBy("uid", "mid")
        .agg(F.min(event()).alias("since"))
    )
    joined = stored.join(live, ["uid", "mid"], "full")
    return reliable_checkpoint(
        joined.selectExpr(
            "uid AS viewer", "mid AS seen", "if(is_stored, NULL, since) AS since"
        )
    )


def with_unseen_neighbours(
    triggers: DataFrame,
    neighbours: DataFrame,
    seen: DataFrame,
    until: str | None = None,
    limit: int = N_CANDIDATES,
) -> DataFrame:
    """Add `candidates` to distinct `(uid, mid, ...)` rows: the movie's nearest neighbours that the user hasn't seen.

    A neighbour list can cover much of the catalogue, but a short prefix is usually enough. Only that
    prefix is searched, and only triggers that exhaust it are retried at a greater depth. Triggers
    whose movie has no neighbour list are dropped.

    Args:
        until: Name of the cutoff event column. If given, later events don't count as seen, and `consumed` holds
            the entries `(rid, r, since)` excluded from the prefix by events up to and including the cutoff.
    """
    pending, depth, completed = triggers, limit, []
    while not completed or not pending.isEmpty():
        depth *= DEPTH_GROWTH_FACTOR
        pending_neighbours = neighbours.join(
            with_join_hint(pending.select("mid").distinct()), "mid", "left_semi"
        )
        results = reliable_checkpoint(
            _search_list_prefixes(
                pending,
                top_k_lists(pending_neighbours, "mid", depth),
                seen,
                until,
                limit,
            )
        )
        needs_deeper_search = (F.size("candidates") < limit) & (
            F.col("head_size") == depth
        )
        completed.append(results.where(~needs_deeper_search).drop("head_size"))
        pending = results.where(needs_deeper_search).select(*triggers.columns)
    return union_all(*completed)


def _search_list_prefixes(
    triggers: DataFrame,
    prefixes: DataFrame,
    seen: DataFrame,
    until: str | None,
    limit: int,
) -> DataFrame:
    """Join each trigger to its movie's neighbour list prefix, and filter out movies the user has seen."""
    keys = triggers.columns
    prefixes = prefixes.selectExpr("mid", "recs.rid AS rids", "recs.r AS rs")
    probe_rows = skew_join(triggers, prefixes, "mid").withColumn(
        "viewers", F.array("uid")
    )
    lookup_results = with_matching_pairs(
        probe_rows, keys, "viewers", "rids", seen, triggers.count(), width=1
    )

    def to_seen_entry(match: Column) -> Column:
        rid = F.get("rids", match["place"])
        r = F.get("rs", match["place"])
        return F.struct(rid.alias("rid"), r.alias("r"), match["value"].alias("since"))

    seen_entries = F.transform("found", to_seen_entry)
    unseen_ids = F.slice(F.array_except("rids", "hits.rid"), 1, limit)
    output_columns = [
        F.size("rids").alias("head_size"),
        F.transform(unseen_ids, _candidate_entry).alias("candidates"),
    ]
    if until:
        seen_entries = F.filter(
            seen_entries,
            lambda entry: F.isnull(entry.since) | (entry.since <= F.col(until)),
        )
        output_columns.append(
            F.filter("hits", lambda entry: F.isnotnull(entry.since)).alias("consumed")
        )
    return lookup_results.withColumn("hits", seen_entries).select(
        *keys, *output_columns
    )


def _candidate_entry(rid: Column) -> Column:
    return F.struct(
        rid.alias("rid"),
        F.element_at("rs", F.array_position("rids", rid).cast("int")).alias("r"),
    )


def score_candidates(
    scoring_inputs: DataFrame,
    neighbours: DataFrame,
    *keys: str,
    max_lookups: int = MAX_HASH_JOIN_ROWS,
) -> DataFrame:
    """Score each row's `candidates` against its `history`, returning one list per `keys`.

    Candidates with no similar movie in the history are dropped, and an empty list produces no row.
    """
    history = F.arrays_zip(
        F.col("history.mid").alias("mid"), F.col("history.score").alias("score")
    )
    scoring_inputs = reliable_checkpoint(
        scoring_inputs.select(
            *keys, F.col("candidates.rid").alias("rids"), history.alias("history")
        )
    )
    return _aggregate_scores(
        _matches(scoring_inputs, neighbours, keys, max_lookups), *keys
    )


def _aggregate_scores(matches: DataFrame, *keys: str) -> DataFrame:
    """Aggregate matches (candidate `rid`, similarity `r` to a rated movie, its `score`) into one list per `keys`."""
    is_liked = F.col("score") > LIKE_THRESHOLD
    boost, penalty = (
        F.log2(F.greatest(F.count_if(condition), F.lit(1)))
        for condition in (is_liked, ~is_liked)
    )
    score = rounded(F.avg(F.col("r") * F.col("score")) + boost - penalty)
    return nest_entries(matches.groupBy(*keys, "rid").agg(score.alias("r")), *keys)


def _matches(
    scoring_inputs: DataFrame,
    neighbours: DataFrame,
    keys: tuple[str, ...],
    max_lookups: int,
) -> DataFrame:
    """Look up the similarity of each candidate `rid` to each `mid` in its history, at most a few hundred pairs per row.

    With at most `max_lookups` pairs in total, as in a micro-batch, they are broadcast to avoid shuffling similarities.
    Otherwise each row is shuffled, unexploded, to the similarity partitions that contain its candidates.
    """
    similarities = _similar_pairs(neighbours)

    def explode_lookups(df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, "history", "explode(rids) AS rid").select(
            *keys, "rid", F.inline("history")
        )

    n_rows, n_lookups = scoring_inputs.selectExpr(
        "count(*)", "coalesce(sum(size(rids) * size(history)), 0)"
    ).first()
    if n_lookups <= max_lookups:
        candidates = F.broadcast(scoring_inputs.selectExpr("explode(rids) AS rid"))
        return similarities.join(candidates, "rid", "left_semi").join(
            F.broadcast(explode_lookups(scoring_inputs)), ["rid", "mid"]
        )
    similarities = _prune_similarities(
        similarities, explode_lookups(scoring_inputs), n_lookups
    )
    probe_rows = scoring_inputs.selectExpr(
        *keys, "rids", "history.mid AS mids", "history.score AS scores"
    )
    lookup_results = with_matching_pairs(
        probe_rows, list(keys), "rids", "mids", similarities, n_rows, width=N_CANDIDATES
    )
    matches = lookup_results.select(*keys, "scores", F.inline("found"))
    return matches.selectExpr(
        *keys, "`left` AS rid", "value AS r", "scores[place] AS score"
    )


def _similar_pairs(neighbours: DataFrame) -> DataFrame:
    """Return the similarities above the scoring threshold, from a candidate `rid` to a rated `mid`."""
    return neighbours.where(F.col("r") > SIMILARITY_THRESHOLD).selectExpr(
        "mid AS rid", "rid AS mid", "r"
    )


def _prune_similarities(
    similarities: DataFrame, lookups: DataFrame, n_lookups: int
) -> DataFrame:
    """Filter the similarities to the pairs in `lookups` if there are fewer lookups than similarities."""
    if similarities.count() <= n_lookups:
        return similarities
    lookup_keys = with_join_hint(
        reliable_checkpoint(lookups.select("rid", "mid").distinct())
    )
    return reliable_checkpoint(
        similarities.join(lookup_keys, ["rid", "mid"], "left_semi")
    )


def build_current_recommendations(
    user_queues: DataFrame, seen: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Build the recommendations `(uid, recs)`, possibly empty, as of the latest event in each queue."""
    candidates = with_unseen_neighbours(
        get_latest_rated_movies(user_queues), neighbours, seen
    )
    histories = user_queues.select(
        "uid", F.slice("events", 1, HISTORY_SIZE).alias("history")
    )
    recommendations = score_candidates(
        candidates.join(histories, "uid"), neighbours, "uid"
    )
    return user_queues.join(recommendations, "uid", "left").select(
        "uid", array_or_empty("recs").alias("recs")
    )


def get_latest_rated_movies(user_queues: DataFrame) -> DataFrame:
    """Return the `(uid, mid)` of the latest event in each queue."""
    return user_queues.selectExpr("uid", "events[0].mid AS mid")


def generate_candidates(
    triggers: DataFrame,
    rated_movies: DataFrame,
    similarity_lists: DataFrame,
    n_users: int,
) -> DataFrame:
    """Generate candidates `(uid, rid)` for at most `n_users` triggers, one per user, from sorted `similarity_lists`.

    A user's row count in `rated_movies` bounds the number of excluded entries, so the search depth is known
    up front and the cost is that of scanning those rows. Each list is exploded once and joined to its users
    on rank buckets of doubling size, so a long list is never replicated per user.
    """
    seen = skew_join(
        rated_movies.selectExpr("uid", "mid AS rid"),
        _broadcast_if_few_users(triggers, n_users),
        "uid",
        "left_semi",
    )
    seen_counts = triggers.join(seen.groupBy("uid").count(), "uid", "left")
    depths = seen_counts.selectExpr(
        "uid", "mid", f"coalesce(count, 0) + {N_CANDIDATES} AS depth"
    )
    entries = explode_lists(
        similarity_lists.join(
            _broadcast_if_few_users(triggers, n_users), "mid", "left_semi"
        )
    )
    buckets = _broadcast_if_few_users(
        depths.withColumn(
            "tier", F.explode(F.sequence(F.lit(1), _depth_bucket("depth")))
        ),
        n_users,
    )
    prefix_entries = skew_join(
        buckets, entries.withColumn("tier", _depth_bucket("rank")), ["mid", "tier"]
    ).where("rank <= depth")
    unseen = prefix_entries.selectExpr("uid", "rid", "rank AS place").join(
        seen, ["uid", "rid"], "left_anti"
    )
    return top_per_key(unseen, ["uid"], ["place"], N_CANDIDATES).select("uid", "rid")


def _depth_bucket(position_column: str) -> Column:
    return F.expr(f"length(bin({position_column} DIV {N_CANDIDATES}))")


def recommend_from_candidates(
    user_queues: DataFrame,
    candidates: DataFrame,
    similarity_lists: DataFrame,
    n_users: int,
) -> DataFrame:
    """Like `build_current_recommendations`, but with precomputed candidates, which `similarity_lists` must cover."""
    history = (
        explode_queues(user_queues)
        .where(F.col("rank") <= HISTORY_SIZE)
        .select("uid", "mid", "score")
    )
    candidate_neighbours = similarity_lists.withColumnRenamed("mid", "rid").join(
        _broadcast_if_few_users(candidates, n_users), "rid", "left_semi"
    )
    similarities = candidate_neighbours.selectExpr(
        "rid", "inline(recs) AS (mid, r)"
    ).where(F.col("r") > SIMILARITY_THRESHOLD)
    matches = similarities.join(
        _broadcast_if_few_users(candidates.join(history, "uid"), n_users),
        ["rid", "mid"],
    )
    return user_queues.join(_aggregate_scores(matches, "uid"), "uid", "left").select(
        "uid", array_or_empty("recs").alias("recs")
    )


def _broadcast_if_few_users(df: DataFrame, n_users: int) -> DataFrame:
    """Broadcast `df` if `n_users` is small enough. Assumes at most one row per user, candidate and recent rating."""
    return (
        F.broadcast(df)
        if n_users * N_CANDIDATES * HISTORY_SIZE <= MAX_HASH_JOIN_ROWS
        else df
    )


def compute_final_recs(
    events: DataFrame, ratings: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute, in a single batch, the final recommendations the stream would produce after all `events`."""
    events = filter_valid_events(events)
    user_queues, seen = run_concurrently(
        events.sparkSession,
        lambda: reliable_checkpoint(build_user_queues(events)),
        lambda: seen_movies(ratings, events, events),
    )
    return build_current_recommendations(user_queues, seen, neighbours)


def replay_recs(
    events: DataFrame,
    ratings: DataFrame,
    neighbours: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the non-empty recommendations `(seq, uid, recs)` as of each event, or each whose `seq` is in `only`.

    A user's events for the same movie share one search per timeline chunk. The search finds movies still
    unseen at the last of those events; each earlier event restores the entries consumed after it.
    """
    spark, events = events.sparkSession, filter_valid_events(events)
    timelines, seen = run_concurrently(
        spark,
        lambda: reliable_checkpoint(
            build_timeline_chunks(
                events.select("uid", event().alias("event")),
                "uid",
                "event",
                HISTORY_SIZE,
            )
        ),
        lambda: seen_movies(ratings, events, events),
    )
    all_events = timelines.selectExpr(
        "uid", "stretch", "posexplode(slice(timeline, 1, n_own)) AS (start, event)"
    )
    all_events = all_events.select("*", "event.seq", "event.mid")
    selected_events = all_events if only is None else semi_join(all_events, only, "seq")
    sorted_events = F.sort_array(F.collect_list(F.struct("start", "event"))).alias(
        "moments"
    )
    triggers = reliable_checkpoint(
        selected_events.groupBy("uid", "mid", "stretch").agg(
            sorted_events, F.max("event").alias("last")
        )
    )
    search_results = with_unseen_neighbours(
        triggers, neighbours, seen, until="last"
    ).select("*", F.inline("moments"))
    restored_entries = F.transform(
        _filter_consumed_after("event"), lambda entry: entry.dropFields("since")
    )
    candidates = F.when(F.size("consumed") == 0, F.col("candidates")).otherwise(
        F.slice(
            sort_by_score(F.concat("candidates", restored_entries)), 1, N_CANDIDATES
        )
    )
    event_candidates = search_results.select(
        "uid", "stretch", "start", candidates["rid"].alias("rids")
    )
    return _aggregate_scores(
        _match_timeline_candidates(event_candidates, timelines, neighbours).repartition(
            "seq"
        ),
        "seq",
        "uid",
    )


def _match_timeline_candidates(
    event_candidates: DataFrame, timelines: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Like `_matches`, for candidates `rids` whose history begins at offset `start` in their timeline chunk.

    Consecutive histories overlap in all but one rating, so each chunk is shuffled as one row holding each rating once.
    """
    keys = ["uid", "stretch"]
    candidate_struct = F.struct(
        "rids", F.array_repeat("start", F.size("rids")).alias("starts")
    )
    chunk_candidates = (
        event_candidates.groupBy(*keys)
        .agg(F.collect_list(candidate_struct).alias("offers"))
        .join(timelines, keys)
    )
    probe_rows = chunk_candidates.selectExpr(
        *keys,
        *(f"flatten(offers.{name}) AS {name}" for name in ("rids", "starts")),
        *(f"timeline.{name} AS {name}s" for name in ("seq", "mid", "score")),
    )
    probe_rows = reliable_checkpoint(probe_rows)
    n_rows, n_lookups = probe_rows.selectExpr(
        "count(*)", f"coalesce(sum(size(rids)), 0) * {HISTORY_SIZE}"
    ).first()
    candidates = probe_rows.selectExpr(
        "mids", "inline(arrays_zip(rids, starts)) AS (rid, start)"
    )
    lookups = candidates.selectExpr(
        "rid", f"explode(slice(mids, start + 1, {HISTORY_SIZE})) AS mid"
    )
    similarities = _prune_similarities(_similar_pairs(neighbours), lookups, n_lookups)
    lookup_results = with_matching_pairs(
        probe_rows,
        keys,
        "rids",
        "mids",
        similarities,
        n_rows,
        N_CANDIDATES,
        ("starts", HISTORY_SIZE),
    )
    matches = lookup_results.select("uid", "seqs", "scores", F.inline("found"))
    return matches.selectExpr(
        "seqs[start] AS seq",
        "uid",
        "`left` AS rid",
        "value AS r",
        "scores[place] AS score",
    )


def _filter_consumed_after(event_column: str) -> Column:
    return F.filter("consumed", lambda entry: entry.since > F.col(event_column))


def follow_ups(events: DataFrame) -> DataFrame:
    """Return each event's `seq` with the `mid` the user rated next, omitting each user's last event."""
    timelines = with_recent(
        filter_valid_events(events).select("uid", event().alias("event")),
        "uid",
        "event",
        2,
    )
    return timelines.selectExpr("get(recent, 1).seq AS seq", "event.mid").dropna()


def with_last_event(requests: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join each request `(uid, ts)`, in milliseconds, to the user's latest event `seq`. Drop unmatched rows."""
    event_rows = filter_valid_events(events).selectExpr(
        "uid", "struct(ts, false AS is_request) AS moment", "struct(ts, seq) AS event"
    )
    sort_key = F.struct(
        whole_seconds(F.col("ts")).alias("ts"), F.lit(True).alias("is_request")
    )
    timelines = union_all(
        event_rows, requests.withColumn("moment", sort_key), fill_missing=True
    )
    matched_requests = with_latest(timelines, "uid", "moment", "event").where(
        "moment.is_request AND latest IS NOT NULL"
    )
    return matched_requests.select(*requests.columns, "latest.seq")
