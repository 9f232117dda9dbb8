"""Popularity and score statistics. Counts include every stored row; averages include only finite scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import finite_score, rounded
from marquee.functions.times import release_date, year_month
from marquee.operators.ranking import PAGE_SIZE, top_k_lists, top_overall

# The genres that the site offers, each identified by its first word.
GENRE_LABELS = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)
GENRE_LIST_SIZE = 10
STAR_STEP = 0.5
STAR_BINS = 10
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def movie_totals(ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate ratings per movie into `n_ratings` and, over finite scores, `n_scores`, `score_sum` and `avg_score`.

    Each row counts `weight` times, so a weight of -1 retracts a previously added row.
    """
    weight, score = F.lit(weight), finite_score()
    return sum_totals(
        ratings.select(
            "mid",
            weight.alias("n_ratings"),
            F.when(score.isNull(), 0).otherwise(weight).alias("n_scores"),
            (score * weight).alias("score_sum"),
        )
    )


def sum_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per movie and recompute `avg_score`."""
    sums = [F.sum(name).alias(name) for name in ("n_ratings", "n_scores", "score_sum")]
    return (
        totals.groupBy("mid")
        .agg(*sums)
        .withColumn("avg_score", F.try_divide("score_sum", "n_scores"))
    )


def get_average_scores(totals: DataFrame) -> DataFrame:
    """Return the average score and score count of each movie with at least one finite score."""
    return totals.where("n_scores > 0").select("mid", "avg_score", "n_scores")


def with_month(ratings: DataFrame) -> DataFrame:
    """Add `year_month`, dropping ratings without a valid timestamp."""
    return ratings.withColumn("year_month", year_month(F.col("ts"))).where(
        "year_month IS NOT NULL"
    )


def count_monthly_ratings(ratings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count ratings per month and movie, weighting each row by `weight`."""
    return (
        with_month(ratings)
        .groupBy("year_month", "mid")
        .agg(F.sum(F.lit(weight)).alias("n_ratings"))
    )


def match_genre_labels(labels: tuple[str, ...] = GENRE_LABELS) -> Column:
    """Match labels against a movie's genres by case-insensitive substring, so Musical matches Music."""
    genres = F.lower("genres")
    return F.array(*(F.when(genres.contains(label.lower()), label) for label in labels))


def parse_genre_names() -> Column:
    """Split a movie's pipe-delimited genres into an array of distinct, trimmed names."""
    return F.array_distinct(
        F.transform(F.split("genres", r"\|"), lambda genre: F.trim(genre))
    )


def get_genre_scores(movies: DataFrame, totals: DataFrame, genres: Column) -> DataFrame:
    """Return one `(genre, rid, r)` row per scored movie and genre, where `r` is the movie's average score."""
    scored_movies = movies.select("mid", "genres").join(
        get_average_scores(totals), "mid"
    )
    score = rounded(F.col("avg_score"))
    entries = scored_movies.select(
        F.explode(genres).alias("genre"), F.col("mid").alias("rid"), score.alias("r")
    )
    return entries.where("genre != ''")


def build_genre_lists(
    movies: DataFrame, totals: DataFrame, genres: Column, k: int = GENRE_LIST_SIZE
) -> DataFrame:
    """Build a list of the top `k` movies by average score for each genre."""
    return top_k_lists(get_genre_scores(movies, totals, genres), "genre", k)


def build_star_histogram(ratings: DataFrame) -> DataFrame:
    """Build a score histogram with one row per user for each of the ten half-star bins, rounding half up."""
    counts = [
        F.expr(
            f"count_if(score >= {(bin_number - 0.5) * STAR_STEP}D AND score < {(bin_number + 0.5) * STAR_STEP}D)"
        )
        for bin_number in range(1, STAR_BINS + 1)
    ]
    histograms = ratings.groupBy("uid").agg(F.array(*counts).alias("counts"))
    bins = histograms.select("uid", F.posexplode("counts").alias("place", "n_ratings"))
    bin_number = F.col("place") + 1
    return bins.select(
        "uid",
        bin_number.alias("bin"),
        (bin_number * STAR_STEP).alias("stars"),
        "n_ratings",
    )


def get_trending_movies(monthly_counts: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the top `k` movies by the latest month in which they were rated, then by that month's rating count."""
    latest = monthly_counts.groupBy("mid").agg(
        F.max("year_month").alias("year_month"),
        F.max_by("n_ratings", "year_month").alias("n_ratings"),
    )
    return top_overall(latest, [F.desc("year_month"), F.desc("n_ratings"), "mid"], k)


def most_rated(totals: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the `k` movies with the most ratings."""
    return top_overall(
        totals.select("mid", "n_ratings"), [F.desc("n_ratings"), "mid"], k
    )


def get_latest_releases(movies: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Return the `k` most recently released movies, with null release dates sorted last."""
    release_dates = movies.select("mid", release_date("issue").alias("issue_date"))
    return top_overall(release_dates, [F.desc_nulls_last("issue_date"), "mid"], k)


def estimate_monthly_raters(
    ratings: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each month's rating count, with approximate monthly and cumulative counts of distinct raters.

    Each task shuffles only one HyperLogLog sketch per month, and the cumulative count uses a window over months.
    """
    monthly_sketches = (
        with_month(ratings)
        .groupBy("year_month")
        .agg(
            F.count("*").alias("n_ratings"),
            F.hll_sketch_agg("uid", sketch_bits).alias("raters"),
        )
        .withColumn(
            "raters_to_date",
            F.hll_union_agg("raters").over(Window.orderBy("year_month")),
        )
    )
    # Union each sketch with itself: an unmerged sketch's estimate depends on input order, but a merged one's doesn't.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(f"n_{sketch}")
        for sketch in ("raters", "raters_to_date")
    ]
    return monthly_sketches.select("year_month", "n_ratings", *estimates)
