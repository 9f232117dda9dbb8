"""DuckDB reference queries for the final state of the rating streams: batch statistics on the merged table."""

from marquee.plans.maintenance_sql import MERGED_RATINGS, RATED_PAIRS
from marquee.plans.statistics_sql import GENRE_TOP_MOVIES, MONTHLY_RATING_COUNTS

MERGED_RATINGS_CTE = f"WITH merged AS ({MERGED_RATINGS}), ratings AS (FROM merged)"

INGESTED_PAIRS = f"""
SELECT uid, mid, new_score AS score, if(n_stored IS NULL, first_ts, stored_ts) AS ts, n_events,
       n_stored IS NULL AS is_new
FROM ({RATED_PAIRS})
LEFT JOIN (SELECT uid, mid, min(ts) AS stored_ts, count(*) AS n_stored FROM ratings GROUP BY ALL) USING (uid, mid)
"""

LIVE_MOVIE_STATISTICS = f"""
SELECT mid, count(*) AS n_ratings, round(avg(score) FILTER (isfinite(score)), 9) AS avg_score
FROM ({MERGED_RATINGS}) GROUP BY mid
"""

LIVE_MONTHLY_COUNTS = f"{MERGED_RATINGS_CTE} SELECT * FROM ({MONTHLY_RATING_COUNTS})"
LIVE_GENRE_TOP_MOVIES = f"{MERGED_RATINGS_CTE} SELECT * FROM ({GENRE_TOP_MOVIES})"
