"""Full-text search over the catalogue: an inverted index with BM25 ranking (Robertson and Zaragoza, 2009)."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import rounded
from marquee.functions.text import search_terms
from marquee.operators.catalogue import distinct_tags
from marquee.operators.joins import (
    semi_join,
    shuffle_partitions,
    with_join_hint,
    skew_join,
    repartition_for_fanout,
)
from marquee.operators.ranking import (
    PAGE_SIZE,
    top_k_lists,
    take_excluding_self,
    top_per_key,
)
from marquee.operators.similarity import UNLIMITED, top_k_sparse_dot_products
from marquee.session import reliable_checkpoint, checkpoint_and_clean_shuffle

RECORD_FIELDS = ("title", "descri", "genres", "actors", "directors")
SEARCHED_FIELDS = ("title", "descri")
TAGS_FIELD = "tags"
# BM25 parameters: term frequency saturation (K1) and field length normalisation (B).
K1 = 1.2
B = 0.75
MAX_SEED_TERMS = 25
# Fuzzy matching allows an edit distance of 1 for queries of at least 3 characters, and 2 for at least 6.
ONE_EDIT_MIN_LENGTH = 3
TWO_EDITS_MIN_LENGTH = 6
MAX_EDITS = 2
# Bytes of text indexed per task. Counting and sorting its terms takes about thirty times as much memory.
TEXT_BYTES_PER_TASK = 4 * 2**20
# A hash table of this many terms takes about 130 MB.
MAX_HASHED_TERMS = 1_000_000


def build_record_postings(
    movies: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    task_bytes: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Build postings `(field, term, mid, tf, dl)` for catalogue fields, with term frequency `tf` and field length `dl`.

    Texts are repartitioned before tokenising, which is cheaper than shuffling terms, then counted within partitions.
    """
    map_args = ", ".join(f"'{field}', {field}" for field in fields)
    n_bytes = sum(
        size or 0
        for size in movies.agg(
            *(F.sum(F.octet_length(field)) for field in fields)
        ).first()
    )
    n_partitions = max(shuffle_partitions(movies), math.ceil(n_bytes / task_bytes))
    repartitioned = movies.select("mid", *fields).repartition(n_partitions, "mid")
    texts = repartitioned.selectExpr(
        "mid", f"explode(map({map_args})) AS (field, text)"
    )
    tokenised = texts.withColumn("terms", search_terms("text")).selectExpr(
        "*", "bigint(size(terms)) AS dl"
    )
    terms = tokenised.select(
        "field", F.explode_outer("terms").alias("term"), "mid", "dl"
    ).where("term IS NOT NULL")
    return (
        terms.groupBy(*terms.columns)
        .agg(F.count("*").alias("tf"))
        .select("field", "term", "mid", "tf", "dl")
    )


def build_tag_postings(
    tags: DataFrame, existing_postings: DataFrame | None = None
) -> DataFrame:
    """Build postings for the tags field from `(mid, tag)` rows, merged with any `existing_postings` for that field.

    Tags are never concatenated into one string here, so a movie may have any number of them.
    """
    terms = tags.select(
        "mid", F.explode(search_terms("tag")).alias("term"), F.lit(1).alias("tf")
    )
    if existing_postings is not None:
        terms = terms.unionByName(existing_postings.select(*terms.columns))
    term_counts = terms.groupBy("mid", "term").agg(F.sum("tf").alias("tf"))
    field_lengths = term_counts.groupBy("mid").agg(F.sum("tf").alias("dl"))
    return skew_join(term_counts, field_lengths, "mid").select(
        F.lit(TAGS_FIELD).alias("field"), "term", "mid", "tf", "dl"
    )


def build_catalogue_postings(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the full inverted index from the five record fields and each movie's distinct tags."""
    return build_record_postings(movies).unionByName(
        build_tag_postings(semi_join(distinct_tags(tags), movies, "mid"))
    )


class BM25Index(NamedTuple):
    """The term frequency and inverse document frequency components of BM25.

    Attributes:
        postings: Rows of `(field, term, mid, tf, weight)`, where the weight is the saturated term frequency.
        idfs: Rows of `(field, term, idf)`.
    """

    postings: DataFrame
    idfs: DataFrame

    def best_movies(self, queries: DataFrame) -> DataFrame:
        """Return the top-scoring movies `(id, recs)` for each query, given as rows of `(id, depth, field, term, idf)`."""
        qualified_term = "concat(field, ':', term) AS term"
        postings = self.postings.selectExpr("mid AS id", qualified_term, "weight")
        return top_k_sparse_dot_products(
            queries.selectExpr("id", qualified_term, "idf AS weight", "depth"), postings
        )


def build_bm25_index(postings: DataFrame, only: DataFrame | None = None) -> BM25Index:
    """Compute BM25 weights for all postings, or those whose `term` is in `only`, using whole-field statistics."""
    postings = checkpoint_and_clean_shuffle(
        postings.select("field", "term", "mid", "tf", "dl")
    )
    # One row per field. tf / dl sums to one for each movie, so the total counts movies without a distinct.
    field_stats = postings.groupBy("field").agg(
        F.expr("round(sum(tf / dl)) AS n_movies"), F.sum("tf").alias("n_words")
    )
    field_stats = F.broadcast(reliable_checkpoint(field_stats))
    if only is not None:
        postings = checkpoint_and_clean_shuffle(semi_join(postings, only, "term"))
    tf = F.col("tf")
    relative_length = F.expr("dl / (n_words / n_movies)")
    weight = tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    doc_frequencies = postings.groupBy("field", "term").agg(F.count("*").alias("df"))
    return BM25Index(
        postings.join(field_stats, "field").select(
            "field", "term", "mid", "tf", weight.alias("weight")
        ),
        doc_frequencies.join(field_stats, "field").selectExpr(
            "field", "term", "ln(1 + (n_movies - df + 0.5D) / (df + 0.5D)) AS idf"
        ),
    )


def search(
    requests: DataFrame,
    postings: DataFrame,
    fields: Sequence[str] = SEARCHED_FIELDS,
    k: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top `k` movies `(request_id, recs)` for each `query_text`, ranked by their highest-scoring field.

    Requests with the same terms share one search. A movie in the overall top `k` is also in the top `k`
    of its highest-scoring field, so each field is searched independently for `k` movies.
    """
    request_terms = requests.select(
        "request_id",
        F.sort_array(F.array_distinct(search_terms("query_text"))).alias("terms"),
    )
    field_queries = (
        request_terms.select("terms")
        .distinct()
        .withColumn("field", F.explode(F.lit(list(fields))))
    )
    queries = reliable_checkpoint(
        field_queries.withColumn("id", F.monotonically_increasing_id())
    )
    query_terms = queries.select(
        "id", "field", F.explode("terms").alias("term"), F.lit(k).alias("depth")
    )
    index = build_bm25_index(
        postings.where(F.col("field").isin(*fields)), only=query_terms
    )
    field_results = index.best_movies(
        skew_join(query_terms, index.idfs, ["field", "term"])
    )
    matches = repartition_for_fanout(field_results.join(queries, "id"), "terms").select(
        "terms", F.inline("recs")
    )
    results = top_k_lists(
        matches.groupBy("terms", "rid").agg(F.max("r").alias("r")), "terms", k
    )
    return skew_join(request_terms, results, "terms").select("request_id", "recs")


def find_similar_texts(
    seeds: DataFrame, postings: DataFrame, n_terms: int = MAX_SEED_TERMS
) -> DataFrame:
    """Return `(mid, recs)` with the `n` movies that best match the top TF-IDF terms of each seed `(mid, n)`.

    Duplicate texts have the same top terms and are deduplicated into one query.
    """
    index = build_bm25_index(postings)
    seeds = with_join_hint(checkpoint_and_clean_shuffle(seeds))
    idfs = with_join_hint(checkpoint_and_clean_shuffle(index.idfs), MAX_HASHED_TERMS)
    seed_postings = skew_join(
        skew_join(index.postings, seeds, "mid"), idfs, ["field", "term"]
    )
    seed_postings = seed_postings.withColumn(
        "tf_idf", rounded(F.col("tf") * F.col("idf"))
    )
    top_terms = top_per_key(
        seed_postings, ["mid"], [F.desc("tf_idf"), "field", "term"], n_terms
    )
    terms = F.sort_array(F.collect_list(F.struct("field", "term", "idf")))
    seed_queries = top_terms.groupBy("mid", "n").agg(terms.alias("terms"))
    seed_queries = checkpoint_and_clean_shuffle(
        seed_queries.withColumn("question", F.sha2(F.to_json("terms"), 256))
    )
    # Fetch one extra result, since the seed movie matches its own query.
    depth = F.least(F.max("n"), F.lit(UNLIMITED - 1)) + 1
    distinct_queries = seed_queries.groupBy("question").agg(
        F.min("mid").alias("id"), depth.alias("depth")
    )
    query_terms = (
        seed_queries.selectExpr("mid AS id", "terms")
        .join(distinct_queries, "id")
        .select("id", "depth", F.inline("terms"))
    )
    results = index.best_movies(query_terms).join(distinct_queries, "id")
    return skew_join(seed_queries, results, "question").select(
        "mid", take_excluding_self("recs", "mid", F.col("n")).alias("recs")
    )


def extract_genre_terms(movies: DataFrame) -> DataFrame:
    """Return one row `(mid, term)` per distinct term in each movie's genres."""
    return movies.select(
        "mid", F.explode(F.array_distinct(search_terms("genres"))).alias("term")
    )


def search_genres_fuzzy(
    requests: DataFrame, genre_terms: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return `(request_id, recs)` with the `k` movies whose genre terms most closely match each `query_text`.

    Matching compares distinct queries with distinct terms, rather than requests with movies. All movies with
    a given term get the same score, so only the `k` lowest ids per term can appear in the results.
    """
    request_queries = requests.select(
        "request_id", F.lower(F.trim("query_text")).alias("query")
    ).where("query != ''")
    top_movies_by_term = (
        top_per_key(genre_terms, ["term"], ["mid"], k)
        .groupBy("term")
        .agg(F.collect_list("mid").alias("rids"))
    )
    term_matches = find_fuzzy_term_matches(
        request_queries.select("query").distinct(), top_movies_by_term.select("term")
    )
    movie_matches = (
        skew_join(term_matches, top_movies_by_term, "term")
        .repartition("query")
        .select("query", F.explode("rids").alias("rid"), "r")
    )
    results = top_k_lists(
        movie_matches.groupBy("query", "rid").agg(F.max("r").alias("r")), "query", k
    )
    return skew_join(request_queries, results, "query").select("request_id", "recs")


def find_fuzzy_term_matches(queries: DataFrame, terms: DataFrame) -> DataFrame:
    """Return every `(query, term, r)` within the query's edit distance limit; `r` is 1 minus the normalised distance.

    Two edits leave at least one of a term's three segments intact, shifted by at most two positions
    (Li et al., Pass-Join, 2011), so an equi-join on segments finds every match.
    """
    n_segments = MAX_EDITS + 1
    start = f"size * piece DIV {n_segments}"
    stop = f"size * (piece + 1) DIV {n_segments}"
    segment_index = f"explode(sequence(0, {MAX_EDITS})) AS piece"
    term_segments = terms.selectExpr(
        "term", "length(term) AS size", segment_index
    ).selectExpr("*", f"substr(term, {start} + 1, {stop} - {start}) AS text")
    allowed_edits = f"int(length(query) >= {ONE_EDIT_MIN_LENGTH}) + int(length(query) >= {TWO_EDITS_MIN_LENGTH})"
    query_segments = (
        queries.selectExpr("query", f"{allowed_edits} AS edits", segment_index)
        # Each edit changes at most one segment, so the last `edits + 1` segments, the longest, are enough.
        .where(f"piece >= {MAX_EDITS} - edits")
        .selectExpr(
            "*",
            "explode(sequence(length(query) - edits, length(query) + edits)) AS size",
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest({start} - edits, 0), {start} + edits)) AS at",
        )
        .selectExpr(
            "query",
            "edits",
            "size",
            "piece",
            f"substr(query, at + 1, {stop} - {start}) AS text",
        )
    )
    candidate_pairs = query_segments.join(term_segments, ["size", "piece", "text"])
    distances = candidate_pairs.withColumn(
        "distance", F.levenshtein("query", "term", MAX_EDITS)
    )
    matches = distances.where("distance BETWEEN 0 AND edits")
    return matches.selectExpr(
        "query", "term", "1 - distance / greatest(length(query), size) AS r"
    ).distinct()
