"""Brute-force DuckDB reference queries for the scoring jobs."""

IS_VALID_VECTOR = (
    "len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50"
)
# DuckDB's dot product fails on a null element even in a row that has been filtered out.
NON_NULL_FEATURES = "list_filter(features, lambda x: x IS NOT NULL)"
USER_VECTORS = f"SELECT uid, {NON_NULL_FEATURES} AS taste FROM user_factors WHERE {IS_VALID_VECTOR}"
MOVIE_VECTORS = f"SELECT mid, {NON_NULL_FEATURES} AS traits FROM movie_factors WHERE {IS_VALID_VECTOR}"

PREDICTED_RATINGS = f"""
SELECT DISTINCT uid, mid, round(list_dot_product(taste, traits), 9) AS prediction
FROM rating_events JOIN ({USER_VECTORS}) USING (uid) JOIN ({MOVIE_VECTORS}) USING (mid)
"""

MODEL_ERRORS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, count(*) AS n_rows, count(list_dot_product(taste, traits)) AS n_scored,
           sqrt(avg(pow(score - list_dot_product(taste, traits), 2))) AS rmse
    FROM {table} LEFT JOIN ({USER_VECTORS}) USING (uid) LEFT JOIN ({MOVIE_VECTORS}) USING (mid) WHERE isfinite(score)
    """ for table in ("ratings", "rating_events"))

POSITIVE_PREDICTIONS = f"""
SELECT uid, mid AS rid, round(list_dot_product(taste, traits), 9) AS r
FROM ({USER_VECTORS}), ({MOVIE_VECTORS} AND mid IN (SELECT mid FROM movies)) WHERE r > 0
"""

USER_TOP_MOVIES = f"""
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY r DESC, rid) AS INTEGER) AS rank, rid, r
FROM ({POSITIVE_PREDICTIONS}) QUALIFY rank <= 20
"""

USER_TOP_UNSEEN = f"""
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY r DESC, rid) AS INTEGER) AS rank, rid, r
FROM ({POSITIVE_PREDICTIONS}) ANTI JOIN (SELECT uid, mid AS rid FROM ratings) USING (uid, rid) QUALIFY rank <= 20
"""

SIMILAR_MOVIE_PAIRS = f"""
WITH vectors AS (SELECT *, sqrt(list_dot_product(traits, traits)) AS norm FROM ({MOVIE_VECTORS}) WHERE norm > 0)
SELECT a.mid, b.mid AS rid, round(list_dot_product(a.traits, b.traits) / (a.norm * b.norm), 9) AS r
FROM vectors a JOIN vectors b ON a.mid <> b.mid WHERE r > 0.6
"""

SIMILARITY_DRIFT = f"""
WITH old AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY r DESC, rid) AS was FROM movie_neighbours),
new AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY r DESC, rid) AS place FROM ({SIMILAR_MOVIE_PAIRS}))
SELECT mid, count(was) AS n_old, count(place) AS n_new, count(was + place) AS n_kept,
       count(*) FILTER (was <= 6 AND place <= 6) AS n_shown_kept
FROM old FULL JOIN new USING (mid, rid) GROUP BY mid
"""

NEIGHBOUR_LISTS = """
SELECT mid, count(*) AS n_recs, list({'rid': rid, 'r': r} ORDER BY r DESC, rid) AS recs
FROM movie_neighbours GROUP BY mid
"""

HIT_RATES = f"""
WITH likes AS (
    SELECT DISTINCT uid, mid AS rid FROM rating_events ANTI JOIN ratings USING (uid, mid)
    WHERE isfinite(score) AND score > 3 AND uid IN (SELECT uid FROM ({USER_VECTORS}))),
places AS (SELECT uid, rank FROM likes LEFT JOIN ({USER_TOP_UNSEEN}) USING (uid, rid))
SELECT list_size, count(DISTINCT uid) AS n_users, count(uid) AS n_likes, count(*) FILTER (rank <= list_size) AS n_hits,
       count(DISTINCT uid) FILTER (rank <= list_size) AS n_hit_users, n_hit_users / nullif(n_users, 0) AS hit_rate
FROM unnest([6, 20]) sizes(list_size) LEFT JOIN places ON true GROUP BY list_size
"""

RECOMMENDATION_EXPOSURE = f"""
SELECT mid, (SELECT count(*) FROM ratings WHERE ratings.mid = movies.mid) AS n_ratings,
       count(rank) AS n_lists, count(*) FILTER (rank <= 6) AS n_shelves
FROM movies LEFT JOIN ({USER_TOP_MOVIES}) ON mid = rid GROUP BY mid
"""
