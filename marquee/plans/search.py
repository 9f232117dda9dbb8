"""Jobs that index the catalogue and search it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import search
from marquee.operators.catalogue import build_search_documents
from marquee.operators.ranking import SHELF_SIZE, explode_lists
from marquee.operators.serving import filter_requests_by_endpoint
from marquee.sources import tables
from marquee.sources.store import TableStore


def search_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the search documents: each movie with its distinct user tags."""
    store = TableStore(spark, source)
    documents = build_search_documents(
        store.read(tables.MOVIES), store.read(tables.TAGS)
    )
    return TableStore(spark, output).replace(tables.SEARCH_DOCUMENTS, documents)


def search_postings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the full-text index over titles, plots, genres, people and tags."""
    return TableStore(spark, output).replace(
        tables.POSTINGS, get_site_postings(TableStore(spark, source))
    )


def search_movies(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 100 movies for each search request, ranked by title or plot relevance."""
    store = TableStore(spark, source)
    postings = search.build_record_postings(
        store.read(tables.MOVIES), search.SEARCHED_FIELDS
    )
    return _explode_hits(
        search.search(
            filter_requests_by_endpoint(store.read(tables.REQUESTS), "search"), postings
        )
    )


def more_like_this(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's six most similar movies, based on its top TF-IDF terms (words, people and tags)."""
    store = TableStore(spark, source)
    seeds = store.read(tables.MOVIES).select("mid", F.lit(SHELF_SIZE).alias("n"))
    return explode_lists(
        search.find_similar_texts(seeds, get_site_postings(store))
    ).withColumnRenamed("r", "score")


def fuzzy_genre_search(spark: SparkSession, source: str) -> DataFrame:
    """Return up to 100 movies for each genre request, using fuzzy matching to tolerate typos."""
    store = TableStore(spark, source)
    genre_terms = search.extract_genre_terms(store.read(tables.MOVIES))
    return _explode_hits(
        search.search_genres_fuzzy(
            filter_requests_by_endpoint(store.read(tables.REQUESTS), "genres"),
            genre_terms,
        )
    )


def get_site_postings(store: TableStore) -> DataFrame:
    """Build the full-text index from the site's current movies and tags."""
    return search.build_catalogue_postings(
        store.read(tables.MOVIES), store.read(tables.TAGS)
    )


def _explode_hits(hit_lists: DataFrame) -> DataFrame:
    return explode_lists(hit_lists).withColumnsRenamed({"rid": "mid", "r": "score"})
