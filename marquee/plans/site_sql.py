"""DuckDB reference query for the row counts of the tables written by a batch refresh."""

from marquee.plans.content_sql import CONTENT_LIST_SUMMARIES
from marquee.plans.loading_sql import LOADED_MOVIES, LOADED_RATINGS, LOADED_TAGS
from marquee.plans.statistics_sql import GENRE_TOP_MOVIES, MONTHLY_RATING_COUNTS

REFRESHED_TABLE_SIZES = f"""
WITH movies AS ({LOADED_MOVIES}), ratings AS ({LOADED_RATINGS})
SELECT unnest(['movies', 'search_documents']) AS table_name, count(*) AS n_rows FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM ({LOADED_TAGS})
UNION ALL SELECT unnest(['rating_counts', 'average_scores', 'movie_vectors']), count(DISTINCT mid) FROM ratings
UNION ALL SELECT 'user_vectors', count(DISTINCT uid) FROM ratings
UNION ALL SELECT 'monthly_rating_counts', count(*) FROM ({MONTHLY_RATING_COUNTS})
UNION ALL SELECT 'genre_top_movies', count(*) FROM ({GENRE_TOP_MOVIES})
UNION ALL SELECT 'content_lists', count(*) FROM ({CONTENT_LIST_SUMMARIES})
"""
