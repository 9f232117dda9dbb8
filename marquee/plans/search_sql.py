"""DuckDB reference queries for the search jobs, using plain joins on terms."""

TERM_PATTERN = r"'[\p{L}\p{N}]+'"

SEARCH_DOCUMENTS = """
SELECT movies.*, tags FROM movies
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM user_tags GROUP BY mid) USING (mid)
"""

POSTINGS = f"""
WITH terms AS (
    SELECT field, unnest(regexp_extract_all(lower(text), {TERM_PATTERN})) AS term, mid
    FROM ({SEARCH_DOCUMENTS}) UNPIVOT (text FOR field IN (title, descri, genres, actors, directors, tags)))
SELECT field, term, mid, count(*) AS tf, CAST(sum(count(*)) OVER (PARTITION BY field, mid) AS BIGINT) AS dl
FROM terms GROUP BY field, term, mid
"""

WEIGHTED_POSTINGS = f"""
WITH postings AS ({POSTINGS}),
fields AS (
    SELECT field, count(*) AS n, avg(dl) AS avgdl FROM (SELECT DISTINCT field, mid, dl FROM postings) GROUP BY field),
usage AS (SELECT field, term, count(*) AS df FROM postings GROUP BY ALL)
SELECT field, term, mid, tf, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
       idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
FROM postings JOIN fields USING (field) JOIN usage USING (field, term)
"""

SEARCH_HITS = f"""
WITH asked AS (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), {TERM_PATTERN})) AS term
    FROM site_requests WHERE endpoint = 'search'),
by_field AS (
    SELECT request_id, mid, field, sum(weight) AS total FROM asked JOIN ({WEIGHTED_POSTINGS}) USING (term)
    WHERE field IN ('title', 'descri') GROUP BY ALL)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, mid) AS INTEGER) AS rank,
       mid, score
FROM (SELECT request_id, mid, round(max(total), 9) AS score FROM by_field GROUP BY ALL) QUALIFY rank <= 100
"""

TEXT_RANKINGS = f"""
WITH weighted AS ({WEIGHTED_POSTINGS}),
telling AS (
    SELECT mid, field, term FROM weighted
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY round(tf * idf, 9) DESC, field, term) <= 25),
scores AS (
    SELECT telling.mid, weighted.mid AS rid, round(sum(weight), 9) AS score
    FROM telling JOIN weighted USING (field, term) WHERE telling.mid <> weighted.mid GROUP BY ALL)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY score DESC, rid) AS INTEGER) AS rank, rid, score
FROM scores
"""

MORE_LIKE_THIS = f"SELECT * FROM ({TEXT_RANKINGS}) WHERE rank <= 6"

# DuckDB computes edit distance in bytes, so each pair's characters are first mapped to single bytes.
FUZZY_GENRE_HITS = f"""
WITH asked AS (
    SELECT request_id, lower(trim(query_text, ' ')) AS query
    FROM site_requests WHERE endpoint = 'genres' AND query <> ''),
holders AS (SELECT DISTINCT mid, unnest(regexp_extract_all(lower(genres), {TERM_PATTERN})) AS term FROM movies),
distances AS (
    SELECT query, term, array_to_string(list_distinct(string_split(query || term, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS bytes,
           levenshtein(translate(query, letters, bytes), translate(term, letters, bytes)) AS d
    FROM (SELECT DISTINCT query FROM asked) JOIN (SELECT DISTINCT term FROM holders)
      ON abs(length(query) - length(term)) <= 2),
scores AS (
    SELECT request_id, mid, max(1 - d / greatest(length(query), length(term))) AS score
    FROM asked JOIN distances USING (query) JOIN holders USING (term)
    WHERE d <= CASE WHEN length(query) <= 2 THEN 0 WHEN length(query) <= 5 THEN 1 ELSE 2 END GROUP BY ALL)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, mid) AS INTEGER) AS rank,
       mid, score
FROM scores QUALIFY rank <= 100
"""
