"""DuckDB reference queries for the content jobs, computed per movie without grouping into profiles."""

GENRE_WORDS = r"SELECT mid, unnest(regexp_extract_all(lower(genres), '[^| \t\n\x0B\f\r]+')) AS word FROM movies"

# MurmurHash3 (x86, 32 bits, seed 42) in Spark's variant, which mixes each trailing byte as a signed block.
WORD_BUCKETS = f"""
WITH encoded AS (
    SELECT word, list_transform(regexp_extract_all(hex(encode(word)), '..'), lambda x: ('0x' || x)::INT::HUGEINT) AS b
    FROM (SELECT DISTINCT word FROM ({GENRE_WORDS}))),
blocks AS (
    SELECT word, len(b) AS n,
           (list_transform(range(1, n - 2, 4), lambda i: b[i] + b[i + 1] * 256 + b[i + 2] * 65536 + b[i + 3] * 16777216)
            || list_transform(b[n - n % 4 + 1:], lambda x: if(x < 128, x, x + 4294967040)))
           .list_transform(lambda k: k * 3432918353 % 4294967296)
           .list_transform(lambda k: (k * 32768 + k // 131072) % 4294967296 * 461845907 % 4294967296) AS mixed
    FROM encoded),
hashed AS (
    SELECT word,
           xor(n, list_reduce([42::HUGEINT] || mixed,
               lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296)) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           (xor(h3, h3 >> 16) + 2147483648) % 4294967296 - 2147483648 AS signed
    FROM blocks)
SELECT word, CAST((signed % 20 + 20) % 20 AS INTEGER) AS bucket FROM hashed
"""


def build_tfidf_sql(movie_terms: str) -> str:
    """Build SQL that computes TF-IDF rows `(mid, term, tf, weight)` from `(mid, term)` occurrences."""
    return f"""
    SELECT *, tf * ln(((SELECT count(*) FROM movies) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM (SELECT mid, term, count(*) AS tf FROM ({movie_terms}) GROUP BY ALL)
    """


def build_similar_pairs_sql(weights: str) -> str:
    """Build SQL that returns `(mid, rid, r)` for all movie pairs with a cosine similarity above 0.6."""
    return f"""
    WITH w AS (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS norm FROM ({weights}) WHERE weight > 0)
    SELECT a.mid, b.mid AS rid, round(sum(a.weight * b.weight / (a.norm * b.norm)), 9) AS r
    FROM w a JOIN w b ON a.term = b.term AND a.mid <> b.mid GROUP BY a.mid, b.mid HAVING r > 0.6
    """


BUCKET_WEIGHTS = build_tfidf_sql(
    f"SELECT mid, bucket AS term FROM ({GENRE_WORDS}) JOIN ({WORD_BUCKETS}) USING (word)"
)
WORD_WEIGHTS = build_tfidf_sql(f"SELECT mid, word AS term FROM ({GENRE_WORDS})")

GENRE_TFIDF = f"""
SELECT mid, term AS bucket, coalesce(tf, 0) AS tf, coalesce(weight, 0) AS weight
FROM (SELECT mid, CAST(unnest(range(20)) AS INTEGER) AS term FROM movies) LEFT JOIN ({BUCKET_WEIGHTS}) USING (mid, term)
"""

CONTENT_LIST_SUMMARIES = f"""
SELECT mid, count(*) AS n_similar, sum(r) AS sum_r, first(rid ORDER BY r DESC, rid) AS best_rid, max(r) AS best_r
FROM ({build_similar_pairs_sql(BUCKET_WEIGHTS)}) GROUP BY mid
"""

CONTENT_TOP_SIMILAR = f"""
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY r DESC, rid) AS INTEGER) AS rank, rid, r
FROM ({build_similar_pairs_sql(WORD_WEIGHTS)}) QUALIFY rank <= 6
"""
