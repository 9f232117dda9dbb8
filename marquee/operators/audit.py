"""Data quality checks on the stored tables. Each returns violation counts as `(check_name, n_rows)` rows.

A table is scanned once and aggregated to one row per movie before it is joined to the catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.times import is_milliseconds
from marquee.operators.joins import skew_join
from marquee.operators.statistics import STAR_BINS, STAR_STEP


def count_rating_violations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count unrated movies and ratings with an unknown movie, an invalid score or timestamp, or a duplicate key."""
    valid_scores = [i * STAR_STEP for i in range(1, STAR_BINS + 1)]
    count_exprs = {
        "n": F.count("*"),
        "on_scale": F.count_if(F.col("score").isin(valid_scores)),
        "timed": F.count("ts"),
        "in_milliseconds": F.count_if(is_milliseconds(F.col("ts"))),
    }
    per_pair = ratings.groupBy("uid", "mid").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    per_movie = per_pair.groupBy("mid").agg(
        F.count("*").alias("pairs"), *(F.sum(name).alias(name) for name in count_exprs)
    )
    n = F.col("n")
    return _count_violations(
        per_movie.join(_known(movies, "mid"), "mid", "full"),
        rating_unknown_movie=F.when(F.isnull("mid_known"), n),
        rating_bad_score=n - F.col("on_scale"),
        rating_no_time=n - F.col("timed"),
        rating_milliseconds=F.col("in_milliseconds"),
        rating_repeated_pair=n - F.col("pairs"),
        movie_unrated=F.when(n.isNull(), 1),
    )


def count_tag_violations(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Count tags that reference an unknown movie or are blank."""
    per_movie = tags.groupBy("mid").agg(
        F.count("*").alias("n"), F.count_if(F.trim("tag") != "").alias("filled")
    )
    return _count_violations(
        per_movie.join(_known(movies, "mid"), "mid", "left"),
        tag_unknown_movie=F.when(F.isnull("mid_known"), F.col("n")),
        tag_blank=F.col("n") - F.col("filled"),
    )


def count_user_violations(users: DataFrame) -> DataFrame:
    """Count accounts whose id is not unique."""
    per_id = users.groupBy("uid").agg(F.count("*").alias("n"))
    return _count_violations(per_id, user_shared_uid=F.when(F.col("n") > 1, F.col("n")))


def count_neighbour_violations(neighbours: DataFrame, movies: DataFrame) -> DataFrame:
    """Count similarity pairs in which either movie is missing from the catalogue."""
    for key in ("mid", "rid"):
        neighbours = skew_join(neighbours, _known(movies, key), key, "left")
    return _count_violations(
        neighbours,
        neighbour_unknown_movie=F.when(
            F.isnull("mid_known") | F.isnull("rid_known"), 1
        ),
    )


def _known(movies: DataFrame, key: str) -> DataFrame:
    return movies.select(F.col("mid").alias(key), F.lit(True).alias(f"{key}_known"))


def _count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in checks.items()
        )
    )
    return totals.unpivot([], list(checks), "check_name", "n_rows")
