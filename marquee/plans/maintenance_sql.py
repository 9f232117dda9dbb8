"""DuckDB reference queries for the maintenance jobs."""

from marquee.plans.realtime_sql import ACCEPTED_EVENTS
from marquee.plans.search_sql import SEARCH_DOCUMENTS

# The 32-bit hash of `username` over its UTF-16 code units.
NAME_HASH = """
(list_reduce(
    [0::BIGINT] || flatten(regexp_extract_all(username, '(?s).').list_transform(lambda c: unicode(c)).list_transform(
        lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024]))),
    lambda h, unit: (h * 31 + unit) % 4294967296) + 2147483648) % 4294967296 - 2147483648
"""
CHOSEN_GENRES = "list_filter(string_split(detail, ','), lambda genre: genre <> '')"

RATED_PAIRS = f"""
SELECT uid, mid, last(score ORDER BY ts, seq) AS new_score, min(ts) AS first_ts, count(*) AS n_events
FROM ({ACCEPTED_EVENTS}) GROUP BY uid, mid
"""

MERGED_RATINGS = f"""
SELECT uid, mid, coalesce(new_score, score) AS score, if(is_stored, ts, first_ts) AS ts
FROM (SELECT *, true AS is_stored FROM ratings) FULL JOIN ({RATED_PAIRS}) USING (uid, mid)
"""

NEW_TAGS = """
SELECT seq, uid, mid, detail AS tag, ts FROM site_changes
WHERE kind = 'newtag' AND uid IS NOT NULL AND mid IS NOT NULL AND detail IS NOT NULL
"""

APPENDED_TAGS = f"SELECT uid, mid, tag, ts FROM user_tags UNION ALL SELECT uid, mid, tag, ts FROM ({NEW_TAGS})"

UPDATED_SEARCH_TAGS = f"""
SELECT mid, coalesce(d.tags || '|' || added, added, d.tags) AS tags, coalesce(n, 0) AS n_added
FROM ({SEARCH_DOCUMENTS}) d
LEFT JOIN (SELECT mid, string_agg(tag, '|' ORDER BY seq) AS added, count(*) AS n FROM ({NEW_TAGS}) GROUP BY mid)
USING (mid)
"""

REGISTRATIONS = f"""
WITH decided AS (
    SELECT seq, username,
           CASE WHEN username IS NULL THEN 'invalid'
                WHEN username IN (SELECT username FROM site_users)
                  OR seq > min(seq) OVER (PARTITION BY username) THEN 'taken'
                ELSE 'added' END AS status
    FROM site_changes WHERE kind = 'register'),
hashed AS (SELECT *, CASE WHEN status = 'added' THEN {NAME_HASH} END AS uid FROM decided)
SELECT *, CASE WHEN status = 'added'
          THEN uid IN (SELECT uid FROM site_users) OR seq > min(seq) OVER (PARTITION BY uid) END AS uid_clash
FROM hashed
"""

UPDATED_PREFERENCES = f"""
SELECT username, uid, if(chosen IS NULL, is_first, false) AS is_first, ts,
       if(chosen IS NULL, pref_genres, coalesce(pref_genres, []) || chosen) AS pref_genres
FROM site_users LEFT JOIN (
    SELECT username, flatten(list({CHOSEN_GENRES} ORDER BY seq)) AS chosen
    FROM site_changes WHERE kind = 'pref' AND detail IS NOT NULL GROUP BY username) USING (username)
"""

REMAINING_ROWS = """
SELECT 'ratings' AS table_name, uid, mid, NULL::VARCHAR AS label, score, ts
FROM ratings ANTI JOIN (FROM site_changes WHERE kind = 'remove_rating') USING (uid, mid)
UNION ALL SELECT 'movies', NULL, mid, title, NULL, NULL
FROM movies ANTI JOIN (FROM site_changes WHERE kind = 'remove_movie') USING (mid)
UNION ALL SELECT 'user_tags', uid, mid, tag, NULL, ts
FROM user_tags ANTI JOIN (SELECT *, detail AS tag FROM site_changes WHERE kind = 'remove_tag') USING (uid, mid, tag)
UNION ALL SELECT 'site_users', uid, NULL, username, NULL, ts
FROM site_users ANTI JOIN (FROM site_changes WHERE kind = 'remove_user') USING (username)
"""
