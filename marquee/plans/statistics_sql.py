"""DuckDB reference queries for the statistics jobs."""

YEAR_MONTH = """
CASE WHEN ts BETWEEN 0 AND 253402300799999
THEN CAST(strftime(epoch_ms(CASE WHEN ts >= 100000000000 THEN ts ELSE ts * 1000 END), '%Y%m') AS INTEGER) END
"""

RATING_COUNTS = "SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid"

MONTHLY_RATING_COUNTS = f"""
SELECT year_month, mid, count(*) AS n_ratings
FROM (SELECT {YEAR_MONTH} AS year_month, mid FROM ratings) WHERE year_month IS NOT NULL GROUP BY ALL
"""

AVERAGE_SCORES = """
SELECT mid, avg(score) AS avg_score, count(*) AS n_scores FROM ratings WHERE isfinite(score) GROUP BY mid
"""

MOVIE_RECORDS = f"""
SELECT movies.*, coalesce(avg_score, 0) AS avg_score FROM movies LEFT JOIN ({AVERAGE_SCORES}) USING (mid)
"""

GENRE_TOP_MOVIES = f"""
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(a.avg_score, 9) DESC, mid) AS INTEGER) AS rank,
       mid, round(a.avg_score, 9) AS avg_score
FROM movies JOIN ({AVERAGE_SCORES}) a USING (mid)
JOIN unnest(['Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy',
             'Foreign', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science', 'Tv', 'Thriller', 'War',
             'Western']) labels(genre) ON contains(lower(genres), lower(genre))
QUALIFY rank <= 10
"""

GENRE_TOP_MOVIES_WITH_COUNTS = f"SELECT g.*, n_ratings FROM ({GENRE_TOP_MOVIES}) g JOIN ({RATING_COUNTS}) USING (mid)"

GENRE_TOP_MOVIES_EXACT = f"""
WITH named AS (SELECT DISTINCT mid, trim(unnest(string_split(genres, '|')), ' ') AS genre FROM movies)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(a.avg_score, 9) DESC, mid) AS INTEGER) AS rank,
       mid, round(a.avg_score, 9) AS avg_score
FROM named JOIN ({AVERAGE_SCORES}) a USING (mid) WHERE genre <> '' QUALIFY rank <= 10
"""

RATING_HISTOGRAM = """
WITH binned AS (SELECT uid, round(score * 2) AS bin, count(*) AS n FROM ratings WHERE isfinite(score) GROUP BY ALL),
bars AS (SELECT uid, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM (SELECT DISTINCT uid FROM ratings))
SELECT bars.uid, bars.bin, bars.bin / 2 AS stars, coalesce(n, 0) AS n_ratings
FROM bars LEFT JOIN binned ON bars.uid = binned.uid AND bars.bin = binned.bin
"""

HOT_MOVIES = f"""
WITH latest AS (SELECT * FROM ({MONTHLY_RATING_COUNTS}) QUALIFY year_month = max(year_month) OVER (PARTITION BY mid)),
chart AS (
    SELECT CAST(row_number() OVER (ORDER BY year_month DESC, n_ratings DESC, mid) AS INTEGER) AS rank, * FROM latest)
SELECT rank, mid, year_month, n_ratings, title, avg_score
FROM chart JOIN ({MOVIE_RECORDS}) USING (mid) WHERE rank <= 100
"""

MOST_RATED_MOVIES = f"""
WITH chart AS (
    SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, mid) AS INTEGER) AS rank, * FROM ({RATING_COUNTS}))
SELECT rank, mid, n_ratings, title, avg_score FROM chart JOIN ({MOVIE_RECORDS}) USING (mid) WHERE rank <= 100
"""

NEWEST_MOVIES = f"""
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(trim(issue, ' '), '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
              THEN CAST(try_strptime(trim(issue, ' '), '%B %d, %Y') AS DATE) END AS issue_date
    FROM ({MOVIE_RECORDS}))
SELECT CAST(row_number() OVER (ORDER BY issue_date DESC NULLS LAST, mid) AS INTEGER) AS rank,
       mid, issue_date, title, avg_score
FROM dated QUALIFY rank <= 100
"""
