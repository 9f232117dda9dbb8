"""DuckDB reference queries for the lists and pages that the site serves."""

from marquee.plans.content_sql import (
    BUCKET_WEIGHTS,
    CONTENT_TOP_SIMILAR,
    build_similar_pairs_sql,
)
from marquee.plans.realtime_sql import (
    ACCEPTED_EVENTS,
    FINAL_LISTS,
    TS_MILLIS,
    build_signed_in_requests_sql,
)
from marquee.plans.scoring_sql import USER_TOP_MOVIES
from marquee.plans.search_sql import TEXT_RANKINGS
from marquee.plans.statistics_sql import (
    GENRE_TOP_MOVIES,
    HOT_MOVIES,
    MOST_RATED_MOVIES,
    MOVIE_RECORDS,
    NEWEST_MOVIES,
)

SHELF_REQUESTS = "SELECT username AS request_id, username, uid, 6 AS n FROM site_users"

RANKED_NEIGHBOURS = """
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY r DESC, rid) AS INTEGER) AS rank, rid, r
FROM movie_neighbours
"""

SEED_MOVIES = f"""
SELECT uid, coalesce(live, stored) AS mid
FROM (SELECT uid, last(mid ORDER BY ts, seq) AS live FROM ({ACCEPTED_EVENTS}) GROUP BY uid)
FULL JOIN (SELECT uid, last(mid ORDER BY {TS_MILLIS} NULLS FIRST, mid) AS stored FROM ratings GROUP BY uid)
USING (uid)
"""

COLD_START_LISTS = f"""
WITH picks AS (
    SELECT username, len(pref_genres) AS size, split_part(pref_genres[(uid % size + size) % size + 1], ' ', 1) AS genre
    FROM site_users WHERE size > 0)
SELECT username, rank, genre, mid, avg_score FROM picks JOIN ({GENRE_TOP_MOVIES}) USING (genre)
"""

TOP_FOR_GENRES = f"""
SELECT request_id, rank, g.mid, avg_score FROM site_requests JOIN ({GENRE_TOP_MOVIES}) g ON query_text = genre
WHERE endpoint = 'genres' AND rank <= 6
"""

SIMILAR_MOVIES = f"""
SELECT request_id, rank, rid, r, title, avg_score
FROM site_requests JOIN ({RANKED_NEIGHBOURS}) USING (mid) JOIN ({MOVIE_RECORDS}) m ON m.mid = rid
WHERE endpoint = 'same' AND rank <= coalesce(num, 6)
"""

CONTENT_SIMILAR_MOVIES = f"WITH movie_neighbours AS ({build_similar_pairs_sql(BUCKET_WEIGHTS)}) SELECT * FROM ({SIMILAR_MOVIES})"


def build_wish_lists_sql(requests_sql: str) -> str:
    """Build SQL for the wish lists of `(request_id, username, uid, n)` requests."""
    return f"""
    WITH asks AS ({requests_sql}),
    model AS (SELECT request_id, n, rank, 'model' AS source, rid AS mid, r AS score
              FROM asks JOIN ({USER_TOP_MOVIES}) USING (uid)),
    entries AS (
        FROM model UNION ALL
        SELECT request_id, n, rank, 'genre', mid, avg_score
        FROM asks JOIN ({COLD_START_LISTS}) USING (username) ANTI JOIN model USING (request_id))
    SELECT request_id, rank, source, mid, score, title, avg_score
    FROM entries JOIN ({MOVIE_RECORDS}) USING (mid) WHERE rank <= n
    """


def build_weighted_entries_sql(requests_sql: str, content_rankings_sql: str) -> str:
    """Build SQL for the top `n` entries from each of the three hybrid sources, with weighted scores."""
    return f"""
    WITH seeded AS (SELECT * FROM ({requests_sql}) JOIN ({SEED_MOVIES}) USING (uid))
    SELECT request_id, n, rid, 'similar' AS source, r * 0.3 AS weighted
    FROM seeded JOIN ({RANKED_NEIGHBOURS}) USING (mid) WHERE rank <= n
    UNION ALL SELECT request_id, n, rid, 'text', r * 0.3
    FROM seeded JOIN ({content_rankings_sql}) c(mid, rank, rid, r) USING (mid) WHERE rank <= n
    UNION ALL SELECT request_id, n, rid, 'stream', score * 0.4
    FROM seeded JOIN ({FINAL_LISTS}) USING (uid) WHERE rank BETWEEN 1 AND n
    """


def build_hybrid_recs_sql(requests_sql: str) -> str:
    """Build SQL for the interleaved hybrid recommendations of `(request_id, username, uid, n)` requests."""
    return f"""
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(weighted, 9) DESC, rid, source)
                            AS INTEGER) AS rank, rid, source, round(weighted, 9) AS score
    FROM ({build_weighted_entries_sql(requests_sql, TEXT_RANKINGS)}) QUALIFY rank <= n
    """


def guesses(requests_sql: str) -> str:
    """Build SQL for the `guess` endpoint's responses to `(request_id, username, uid, n)` requests."""
    return f"""
    WITH blend AS (SELECT request_id, min(rank) AS rank, rid AS mid, max(score) AS score, false AS is_fallback
                   FROM ({build_hybrid_recs_sql(requests_sql)}) GROUP BY request_id, rid),
    entries AS (
        FROM blend UNION ALL
        SELECT request_id, rank, mid, avg_score, true
        FROM ({requests_sql}) JOIN ({COLD_START_LISTS}) USING (username) ANTI JOIN blend USING (request_id) WHERE rank <= n)
    SELECT entries.*, title, avg_score FROM entries JOIN ({MOVIE_RECORDS}) USING (mid)
    """


WISH_LISTS = build_wish_lists_sql(build_signed_in_requests_sql("wish"))
GUESS_LISTS = guesses(build_signed_in_requests_sql("guess"))
HYBRID_RECOMMENDATIONS = f"SELECT * RENAME (request_id AS username) FROM ({build_hybrid_recs_sql(SHELF_REQUESTS)})"

HYBRID_MERGED = f"""
SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY score DESC, rid) AS INTEGER) AS rank,
       rid, score, n_sources
FROM (SELECT request_id AS username, rid, round(sum(weighted), 9) AS score, CAST(count(*) AS INTEGER) AS n_sources
      FROM ({build_weighted_entries_sql(SHELF_REQUESTS, CONTENT_TOP_SIMILAR)}) GROUP BY ALL)
QUALIFY rank <= 6
"""

HOME_PAGES = f"""
SELECT request_id AS username, 'guess' AS shelf, rank, mid, title FROM ({guesses(SHELF_REQUESTS)})
UNION ALL SELECT request_id, 'wish', rank, mid, title FROM ({build_wish_lists_sql(SHELF_REQUESTS)})
UNION ALL SELECT username, shelf, rank, mid, title FROM site_users JOIN (
    SELECT 'hot' AS shelf, rank, mid, title FROM ({HOT_MOVIES})
    UNION ALL SELECT 'new', rank, mid, title FROM ({NEWEST_MOVIES})
    UNION ALL SELECT 'most_rated', rank, mid, title FROM ({MOST_RATED_MOVIES})) ON rank <= 6
"""

MOVIE_PAGES = f"""
SELECT m.*, coalesce(tag_list, []) AS tag_list, coalesce(similar_ids, []) AS similar_ids
FROM ({MOVIE_RECORDS}) m
LEFT JOIN (SELECT mid, list(tag ORDER BY tag) AS tag_list FROM user_tags WHERE tag IS NOT NULL GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, list(rid ORDER BY rank) AS similar_ids FROM ({RANKED_NEIGHBOURS})
           WHERE rank <= 6 AND rid IN (SELECT mid FROM movies) GROUP BY mid) USING (mid)
"""
