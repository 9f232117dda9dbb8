"""DuckDB reference queries for the final state of the chained streams."""

from marquee.plans.maintenance_sql import MERGED_RATINGS
from marquee.plans.realtime_sql import ACCEPTED_EVENTS, FINAL_LISTS
from marquee.plans.search_sql import FUZZY_GENRE_HITS, SEARCH_HITS
from marquee.plans.serving_sql import GUESS_LISTS, SIMILAR_MOVIES, WISH_LISTS
from marquee.plans.statistics_sql import MOVIE_RECORDS
from marquee.streaming.changes_sql import with_live_tags

RATING_PIPELINE_USER_SUMMARY = f"""
SELECT uid, n_stored, n_relayed, recent_ids, coalesce(rec_ids, []) AS rec_ids, best_score
FROM (SELECT uid, count(*) AS n_relayed, list(mid ORDER BY ts DESC, seq DESC)[:40] AS recent_ids
      FROM ({ACCEPTED_EVENTS}) GROUP BY uid)
JOIN (SELECT uid, count(*) AS n_stored FROM ({MERGED_RATINGS}) GROUP BY uid) USING (uid)
LEFT JOIN (SELECT uid, list(rid ORDER BY rank) AS rec_ids, first(score ORDER BY rank) AS best_score
           FROM ({FINAL_LISTS}) WHERE rank > 0 GROUP BY uid) USING (uid)
"""

SERVED_REQUESTS = f"""
WITH entries AS (
    SELECT request_id, rank, 'guess' AS endpoint, mid, score FROM ({with_live_tags(GUESS_LISTS)})
    UNION ALL SELECT request_id, rank, 'wish', mid, score FROM ({WISH_LISTS})
    UNION ALL SELECT request_id, rank, 'same', rid, r FROM ({SIMILAR_MOVIES})
    UNION ALL SELECT request_id, rank, 'search', mid, score FROM ({SEARCH_HITS})
    UNION ALL SELECT request_id, rank, 'genres', mid, score FROM ({FUZZY_GENRE_HITS}))
SELECT entries.*, title, avg_score FROM entries JOIN ({MOVIE_RECORDS}) USING (mid)
"""
