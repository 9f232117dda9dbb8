"""DuckDB reference queries for the final state of the change streams."""

from marquee.plans.maintenance_sql import (
    APPENDED_TAGS,
    CHOSEN_GENRES,
    NAME_HASH,
    NEW_TAGS,
    UPDATED_SEARCH_TAGS,
)
from marquee.plans.search_sql import MORE_LIKE_THIS, TERM_PATTERN


def with_live_tags(sql: str) -> str:
    """Wrap a query so that `user_tags` has one row per movie, containing its final tag text."""
    return f"WITH user_tags AS (SELECT mid, tags AS tag FROM ({UPDATED_SEARCH_TAGS})) FROM ({sql})"


LIVE_TAG_POSTINGS = f"""
WITH terms AS (
    SELECT unnest(regexp_extract_all(lower(tag), {TERM_PATTERN})) AS term, mid
    FROM (SELECT DISTINCT mid, tag FROM user_tags UNION ALL SELECT mid, tag FROM ({NEW_TAGS}))
    SEMI JOIN movies USING (mid))
SELECT term, mid, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY mid) AS BIGINT) AS dl
FROM terms GROUP BY term, mid
"""

TAGGED_MOVIES = f"""
SELECT mid, coalesce(n_tag_rows, 0) AS n_tag_rows, tags, coalesce(n_terms, 0) AS n_terms, coalesce(dl, 0) AS dl,
       coalesce(similar_ids, []) AS similar_ids
FROM ({UPDATED_SEARCH_TAGS})
FULL JOIN (SELECT mid, count(*) AS n_tag_rows FROM ({APPENDED_TAGS}) GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, count(*) AS n_terms, max(dl) AS dl FROM ({LIVE_TAG_POSTINGS}) GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, list(rid ORDER BY rank) AS similar_ids FROM ({with_live_tags(MORE_LIKE_THIS)}) GROUP BY mid)
USING (mid)
"""

# Replay each username's changes in sequence order. A null uid means the account doesn't exist.
FINAL_ACCOUNTS = f"""
WITH RECURSIVE steps AS (
    SELECT username, row_number() OVER (PARTITION BY username ORDER BY seq) AS step, kind, ts,
           {NAME_HASH} AS uid, {CHOSEN_GENRES} AS chosen
    FROM site_changes WHERE username IS NOT NULL),
states AS (
    SELECT username, 0::BIGINT AS step, uid, is_first, ts, pref_genres
    FROM site_users FULL JOIN (SELECT DISTINCT username FROM steps) USING (username)
    UNION ALL
    SELECT s.username, c.step,
           CASE kind WHEN 'remove_user' THEN NULL WHEN 'register' THEN coalesce(s.uid, c.uid) ELSE s.uid END,
           CASE WHEN s.uid IS NULL THEN true WHEN kind = 'pref' AND chosen IS NOT NULL THEN false ELSE is_first END,
           if(s.uid IS NULL, c.ts, s.ts),
           CASE WHEN s.uid IS NULL THEN []
                WHEN kind = 'pref' AND chosen IS NOT NULL THEN coalesce(pref_genres, []) || chosen ELSE pref_genres END
    FROM states s JOIN steps c ON s.username = c.username AND c.step = s.step + 1)
SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY username) AND uid IS NOT NULL
"""
