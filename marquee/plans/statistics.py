"""Jobs that count and average ratings and rank the catalogue by the results."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import statistics
from marquee.operators.catalogue import build_movie_records
from marquee.operators.joins import pushdown_filter
from marquee.operators.ranking import PAGE_SIZE, explode_lists
from marquee.session import reliable_checkpoint, run_concurrently
from marquee.sources import tables
from marquee.sources.store import TableStore


def refresh_statistics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the tables of counts, monthly counts, averages and genre lists.

    Returns the top 10 movies for each of the site's genres.
    """
    output_store = TableStore(spark, output)
    write_statistics(TableStore(spark, source), output_store)
    top_movies = explode_genre_lists(output_store.read(tables.GENRE_LISTS))
    return top_movies.join(output_store.read(tables.RATING_COUNTS), "mid").select(
        *top_movies.columns, "n_ratings"
    )


def rating_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each movie's all-time rating count."""
    return statistics.movie_totals(
        TableStore(spark, source).read(tables.RATINGS)
    ).select("mid", "n_ratings")


def monthly_rating_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each movie's ratings per calendar month, in UTC."""
    return statistics.count_monthly_ratings(
        TableStore(spark, source).read(tables.RATINGS)
    )


def average_scores(spark: SparkSession, source: str) -> DataFrame:
    """Average each movie's finite scores, with no minimum rating count."""
    return statistics.get_average_scores(
        statistics.movie_totals(TableStore(spark, source).read(tables.RATINGS))
    )


def genre_top_movies_exact(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 movies for each genre in the catalogue, including genres the site doesn't define."""
    store = TableStore(spark, source)
    totals = statistics.movie_totals(store.read(tables.RATINGS))
    return explode_genre_lists(
        statistics.build_genre_lists(
            store.read(tables.MOVIES), totals, statistics.parse_genre_names()
        )
    )


def rating_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Build a histogram of each user's ratings in half-star bins."""
    return statistics.build_star_histogram(
        TableStore(spark, source).read(tables.RATINGS)
    )


def hot_movies(spark: SparkSession, source: str, length: int = PAGE_SIZE) -> DataFrame:
    """Return the top `length` trending movies, ranked by latest rated month and then its rating count."""
    store = TableStore(spark, source)
    ranking = statistics.get_trending_movies(
        statistics.count_monthly_ratings(store.read(tables.RATINGS)), length
    )
    return _build_ranking_page(store, ranking, "year_month", "n_ratings")


def most_rated_movies(
    spark: SparkSession, source: str, length: int = PAGE_SIZE
) -> DataFrame:
    """Return the top `length` movies by rating count for the most-rated page."""
    store = TableStore(spark, source)
    return _build_ranking_page(
        store,
        statistics.most_rated(
            statistics.movie_totals(store.read(tables.RATINGS)), length
        ),
        "n_ratings",
    )


def newest_movies(
    spark: SparkSession, source: str, length: int = PAGE_SIZE
) -> DataFrame:
    """Return the `length` most recently released movies for the new-releases page."""
    store = TableStore(spark, source)
    return _build_ranking_page(
        store,
        statistics.get_latest_releases(store.read(tables.MOVIES), length),
        "issue_date",
    )


def monthly_raters_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct users who rated a movie."""
    return statistics.estimate_monthly_raters(
        TableStore(spark, source).read(tables.RATINGS)
    )


def write_statistics(source_store: TableStore, output_store: TableStore) -> None:
    """Overwrite the statistics tables. All but the monthly counts derive from a single scan of the ratings."""
    ratings = source_store.read(tables.RATINGS)
    movies = source_store.read(tables.MOVIES)
    totals, _ = run_concurrently(
        output_store.spark,
        lambda: output_store.replace(
            tables.MOVIE_TOTALS, statistics.movie_totals(ratings)
        ),
        lambda: output_store.replace(
            tables.MONTHLY_COUNTS, statistics.count_monthly_ratings(ratings)
        ),
    )
    genre_lists = statistics.build_genre_lists(
        movies, totals, statistics.match_genre_labels()
    )
    run_concurrently(
        output_store.spark,
        lambda: output_store.replace(tables.GENRE_LISTS, genre_lists),
        lambda: output_store.replace(tables.RATING_COUNTS, totals),
        lambda: output_store.replace(
            tables.AVERAGE_SCORES, statistics.get_average_scores(totals)
        ),
    )


def explode_genre_lists(genre_lists: DataFrame) -> DataFrame:
    """Explode genre lists into `(genre, rank, mid, avg_score)` rows."""
    return explode_lists(genre_lists).withColumnsRenamed(
        {"rid": "mid", "r": "avg_score"}
    )


def _build_ranking_page(
    store: TableStore, ranking: DataFrame, *ranking_cols: str
) -> DataFrame:
    """Enrich a ranking with titles and average scores. Movies no longer in the catalogue leave gaps in the ranks."""
    ranking = reliable_checkpoint(ranking)
    is_ranked = pushdown_filter(ranking, "mid")
    movies = store.read(tables.MOVIES).where(is_ranked)
    ratings = store.read(tables.RATINGS).where(is_ranked)
    records = build_movie_records(movies, statistics.movie_totals(ratings))
    return ranking.join(records, "mid").select(
        "rank", "mid", *ranking_cols, "title", "avg_score"
    )
