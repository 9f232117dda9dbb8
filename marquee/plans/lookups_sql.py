"""DuckDB reference queries for the lookup jobs."""

from marquee.plans.realtime_sql import TS_MILLIS
from marquee.plans.statistics_sql import MOVIE_RECORDS

LATEST_SCORES = f"""
SELECT uid, mid, last(score ORDER BY {TS_MILLIS} NULLS FIRST, score) FILTER (isfinite(score)) AS score
FROM ratings GROUP BY uid, mid
"""

MOVIE_INFO = f"""
SELECT request_id, q.mid, m.mid IS NOT NULL AS found, m.* EXCLUDE (mid)
FROM site_requests q LEFT JOIN ({MOVIE_RECORDS}) m ON q.mid = m.mid WHERE endpoint = 'info'
"""

USER_RATED_MOVIES = f"""
SELECT username, mid, title, score FROM site_users JOIN ({LATEST_SCORES}) USING (uid) JOIN movies USING (mid)
WHERE score IS NOT NULL AND username IN (SELECT username FROM site_requests WHERE endpoint = 'myrate')
"""

MOVIE_TAGS = """
SELECT mid, uid, tag, ts FROM user_tags WHERE mid IN (SELECT mid FROM site_requests WHERE endpoint = 'tag')
"""

USER_MOVIE_TAGS = """
SELECT username, mid, tag, user_tags.ts FROM (SELECT DISTINCT username, mid FROM site_requests WHERE endpoint = 'mytag')
JOIN site_users USING (username) JOIN user_tags USING (uid, mid)
"""

RATING_LOOKUPS = f"""
SELECT seq, e.uid, e.mid, s.uid IS NOT NULL AS found, s.score AS stored_score
FROM rating_events e LEFT JOIN ({LATEST_SCORES}) s ON e.uid = s.uid AND e.mid = s.mid
"""

USER_LOOKUPS = """
SELECT 'name' AS lookup_by, asked, username IS NOT NULL AS found, username, uid, is_first, pref_genres
FROM (SELECT DISTINCT username AS asked FROM site_requests WHERE username IS NOT NULL)
LEFT JOIN site_users ON asked = username
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), username IS NOT NULL, username, uid, is_first, pref_genres
FROM (SELECT DISTINCT uid AS id FROM rating_events)
LEFT JOIN (FROM site_users QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts, username) = 1) ON id = uid
"""
