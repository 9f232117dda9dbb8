"""DuckDB reference queries for the loading jobs."""


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing characters up to U+0020 from a string."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_bigint_sql(expr: str) -> str:
    """Build SQL that parses a field as a 64-bit integer, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '[+-]?[0-9]+') THEN TRY_CAST({trim_sql(expr)} AS BIGINT) END"


def parse_double_sql(expr: str) -> str:
    """Build SQL that parses a field as a double, returning null if it is invalid."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') THEN TRY_CAST({trim_sql(expr)} AS DOUBLE) END"


MOVIE_LINES = f"""
SELECT line_id, {parse_bigint_sql("f[1]")} AS mid, {trim_sql("f[2]")} AS title, {trim_sql("f[3]")} AS descri,
       {trim_sql("f[4]")} AS timelong, {trim_sql("f[5]")} AS issue, {trim_sql("f[6]")} AS shoot,
       {trim_sql("f[7]")} AS lang, {trim_sql("f[8]")} AS genres, {trim_sql("f[9]")} AS actors,
       {trim_sql("f[10]")} AS directors
FROM (SELECT line_id, string_split(raw_line, '^') AS f FROM import_lines WHERE feed = 'movies')
WHERE len(f) = 10 AND mid IS NOT NULL
"""

LOADED_MOVIES = f"""
SELECT * EXCLUDE (line_id) FROM ({MOVIE_LINES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY mid)
"""

LOADED_RATINGS = f"""
SELECT line_id, {parse_bigint_sql("f[1]")} AS uid, {parse_bigint_sql("f[2]")} AS mid, {parse_double_sql("f[3]")} AS score, {parse_bigint_sql("f[4]")} AS ts
FROM (SELECT line_id, string_split(raw_line, ',') AS f FROM import_lines WHERE feed = 'ratings')
WHERE len(f) = 4 AND uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
"""

LOADED_TAGS = f"""
WITH parts AS (
    SELECT line_id, regexp_extract(raw_line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', ['u', 'm', 'text', 't']) AS f
    FROM import_lines WHERE feed = 'tags'),
typed AS (
    SELECT line_id, {parse_bigint_sql("f.u")} AS uid, {parse_bigint_sql("f.m")} AS mid, {trim_sql("f.text")} AS text,
           {parse_bigint_sql("f.t")} AS ts
    FROM parts)
SELECT line_id, uid, mid, CASE WHEN text LIKE '"%"' THEN replace(text[2:-2], '""', '"') ELSE text END AS tag, ts
FROM typed WHERE uid IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL
"""

LOADED_DOCUMENTS = f"""
SELECT m.*, tags, coalesce(n_ratings, 0) AS n_ratings
FROM ({LOADED_MOVIES}) m
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM ({LOADED_TAGS}) GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, count(*) AS n_ratings FROM ({LOADED_RATINGS}) GROUP BY mid) USING (mid)
"""

REJECTED_LINES = f"""
SELECT line_id, feed,
       CASE WHEN {trim_sql("raw_line")} = '' THEN 'blank'
            WHEN feed = 'movies' AND len(string_split(raw_line, '^')) <> 10
              OR feed = 'ratings' AND len(string_split(raw_line, ',')) <> 4
              OR feed = 'tags' AND len(string_split(raw_line, ',')) < 4 THEN 'field_count'
            ELSE 'bad_number' END AS reason,
       raw_line
FROM import_lines
WHERE feed IN ('movies', 'ratings', 'tags') AND line_id NOT IN (
    SELECT line_id FROM ({MOVIE_LINES})
    UNION ALL SELECT line_id FROM ({LOADED_RATINGS})
    UNION ALL SELECT line_id FROM ({LOADED_TAGS}))
"""

PROMOTION_ATTEMPTS = f"""
WITH live AS (
    SELECT 'movies' AS feed, (SELECT count(*) FROM movies) AS n_old, (SELECT count(*) FROM ({LOADED_MOVIES})) AS n_new
    UNION ALL SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM ({LOADED_RATINGS}))
    UNION ALL SELECT 'tags', (SELECT count(*) FROM user_tags), (SELECT count(*) FROM ({LOADED_TAGS}))),
lines AS (SELECT line_id, feed, reason FROM import_lines LEFT JOIN ({REJECTED_LINES}) USING (line_id, feed)),
offers AS (
    SELECT attempt, live.feed, count(line_id) AS n_lines, count(reason) AS n_invalid,
           min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line, n_old, n_new
    FROM unnest([1, 2]) attempts(attempt) CROSS JOIN live
    LEFT JOIN lines ON lines.feed = live.feed AND (attempt = 1 OR reason IS NULL) GROUP BY ALL)
SELECT * EXCLUDE (n_old, n_new), bool_and(n_lines > 0 AND n_invalid = 0) OVER (PARTITION BY attempt) AS accepted,
       if(accepted, n_new, n_old) AS n_live
FROM offers
"""

MOVIE_IDS = f"""
SELECT line_id, {parse_bigint_sql("string_split(raw_line, '^')[1]")} AS mid FROM import_lines
WHERE feed = 'movies' AND mid IS NOT NULL
"""

LISTED_TAG_LINES = f"""
WITH pieces AS (SELECT unnest(string_split(raw_line, ',')) AS piece FROM import_lines WHERE feed = 'ids')
SELECT line_id, {parse_bigint_sql("string_split(raw_line, ',')[2]")} AS mid, raw_line FROM import_lines
WHERE feed = 'tags' AND mid IN (SELECT {parse_bigint_sql("piece")} FROM pieces)
"""

RATINGS_IN_SECONDS = """
SELECT uid, mid, score, CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS ts FROM ratings
"""

INTEGRITY_VIOLATIONS = """
WITH known AS (SELECT mid FROM movies)
SELECT 'rating_unknown_movie' AS check_name, count(*) AS n_rows FROM ratings WHERE mid NOT IN (FROM known)
UNION ALL SELECT 'rating_bad_score', count(*) FROM ratings
    WHERE score IS NULL OR score NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'rating_no_time', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'rating_milliseconds', count(*) FROM ratings WHERE ts >= 100000000000
UNION ALL SELECT 'rating_repeated_pair', count(*) - count(DISTINCT (uid, mid)) FROM ratings
UNION ALL SELECT 'tag_unknown_movie', count(*) FROM user_tags WHERE mid NOT IN (FROM known)
UNION ALL SELECT 'tag_blank', count(*) FROM user_tags WHERE tag IS NULL OR trim(tag, ' ') = ''
UNION ALL SELECT 'movie_unrated', count(*) FROM movies WHERE mid NOT IN (SELECT mid FROM ratings)
UNION ALL SELECT 'user_shared_uid', count(*) FROM (FROM site_users QUALIFY count(*) OVER (PARTITION BY uid) > 1)
UNION ALL SELECT 'neighbour_unknown_movie', count(*) FROM movie_neighbours
    WHERE mid NOT IN (FROM known) OR rid NOT IN (FROM known)
"""
