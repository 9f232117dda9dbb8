"""Prediction, recommendation and similarity jobs that use the saved factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import rounded
from marquee.operators import als, evaluation
from marquee.operators.approximate import nearly_all_cosine_pairs, nearly_best_products
from marquee.operators.joins import anti_join, semi_join, union_all
from marquee.operators.products import with_product
from marquee.operators.ranking import (
    SHELF_SIZE,
    top_k_lists,
    nest_entries,
    explode_lists,
)
from marquee.operators.realtime import LIKE_THRESHOLD
from marquee.operators.similarity import (
    SIMILARITY_THRESHOLD,
    top_k_dot_products,
    find_cosine_neighbours,
    normalize_vectors,
)
from marquee.operators.statistics import movie_totals
from marquee.session import reliable_checkpoint
from marquee.sources import tables
from marquee.sources.store import TableStore

USER_LIST_SIZE = 20
# Only a movie with a positive prediction is recommended.
PREDICTION_THRESHOLD = 0.0


def predict_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Predict a score for each distinct user-movie pair in the rating events, if both are in the model."""
    store = TableStore(spark, source)
    pairs = store.read(tables.RATING_EVENTS).select("uid", "mid").distinct()
    predictions = evaluation.with_prediction(pairs, *load_model_vectors(store))
    return predictions.dropna().withColumn("prediction", rounded(F.col("prediction")))


def model_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Compute the model's RMSE on stored and on live ratings. A gap between them calls for retraining."""
    store = TableStore(spark, source)
    vectors = load_model_vectors(store)
    metrics = []
    for table in (tables.RATINGS, tables.RATING_EVENTS):
        predictions = evaluation.with_prediction(
            als.filter_valid_ratings(store.read(table)), *vectors
        )
        metrics.append(
            evaluation.prediction_error(predictions).select(
                F.lit(table.name).alias("source"), "*"
            )
        )
    return union_all(*metrics)


def user_top_movies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each user's top 20 movies from the full catalogue, including those already rated."""
    store = TableStore(spark, source)
    rec_lists = recommend(*load_model_vectors(store), store.read(tables.MOVIES))
    return explode_lists(
        TableStore(spark, output).replace(tables.USER_LISTS, rec_lists)
    )


def user_top_unseen(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's top 20 movies, excluding those already rated."""
    store = TableStore(spark, source)
    return explode_lists(
        recommend(
            *load_model_vectors(store),
            store.read(tables.MOVIES),
            seen=store.read(tables.RATINGS)
        )
    )


def user_top_movies_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate each user's top 20 movies by scoring only a subset of the catalogue."""
    store = TableStore(spark, source)
    user_factors, movie_factors = load_model_vectors(store)
    candidates = movie_factors.join(store.read(tables.MOVIES), "mid", "left_semi")
    rec_lists = nearly_best_products(
        user_factors, "uid", candidates, PREDICTION_THRESHOLD, USER_LIST_SIZE
    )
    return explode_lists(rec_lists).select("uid", "rid", "r", "rank")


def fold_in_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend 20 unseen movies to users missing from the model by folding in their live ratings."""
    store = TableStore(spark, source)
    movie_factors = movie_vectors(store)
    events = anti_join(
        store.read(tables.RATING_EVENTS), store.read(tables.USER_FACTORS), "uid"
    )
    return explode_lists(
        recommend(
            als.fold_in(events, movie_factors),
            movie_factors,
            store.read(tables.MOVIES),
            seen=events,
        )
    )


def movie_similarity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each movie's neighbours with cosine similarity above 0.6 and return the pairs."""
    neighbour_lists = find_cosine_neighbours(movie_vectors(TableStore(spark, source)))
    return explode_lists(
        TableStore(spark, output).replace(tables.NEIGHBOUR_LISTS, neighbour_lists)
    ).drop("rank")


def movie_similarity_approx(spark: SparkSession, source: str) -> DataFrame:
    """Find similar movie pairs by approximate search, comparing each movie with a subset of the catalogue."""
    return nearly_all_cosine_pairs(movie_vectors(TableStore(spark, source)))


def similarity_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure the overlap between each movie's served neighbours and the saved model's, overall and in the top six.

    The model's full lists are counted but never materialized: checking a served entry takes one dot product.
    """
    store = TableStore(spark, source)
    served = store.read(tables.NEIGHBOURS)
    vectors = movie_vectors(store)
    unit_vectors = reliable_checkpoint(normalize_vectors(vectors))
    scored_pairs = with_product(
        served.select("mid", "rid"),
        unit_vectors,
        unit_vectors.toDF("rid", "features"),
        "cosine",
    )
    is_similar = rounded(F.col("cosine")) > SIMILARITY_THRESHOLD
    n_kept = F.count_if(is_similar & (F.col("mid") != F.col("rid")))
    served_counts = scored_pairs.groupBy("mid").agg(
        F.count("*").alias("n_old"), n_kept.alias("n_kept")
    )
    served_top_k = top_k_lists(served, "mid", SHELF_SIZE).selectExpr(
        "mid", "recs.rid AS shown"
    )
    joined = served_counts.join(served_top_k, "mid").join(
        find_cosine_neighbours(vectors, SHELF_SIZE, counting=True), "mid", "full"
    )
    top_k_overlap = (
        F.array_size(F.array_intersect("shown", "recs.rid"))
        .cast("bigint")
        .alias("n_shown_kept")
    )
    return joined.select(
        "mid", "n_old", F.col("n_matches").alias("n_new"), "n_kept", top_k_overlap
    ).fillna(0)


def pack_neighbour_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the similarity table in its serving format: one sorted list per movie."""
    neighbour_lists = nest_entries(
        TableStore(spark, source).read(tables.NEIGHBOURS), "mid"
    )
    published = TableStore(spark, output).replace(
        tables.NEIGHBOUR_LISTS, neighbour_lists
    )
    return published.selectExpr("mid", "bigint(size(recs)) AS n_recs", "recs")


def recommendation_hit_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute the hit rate of unseen recommendations against users' later likes, at shelf and full list size."""
    store = TableStore(spark, source)
    ratings, (user_factors, movie_factors) = store.read(
        tables.RATINGS
    ), load_model_vectors(store)
    like_events = als.filter_valid_ratings(store.read(tables.RATING_EVENTS)).where(
        F.col("score") > LIKE_THRESHOLD
    )
    already_rated = semi_join(ratings, like_events, "uid", "mid")
    new_likes = anti_join(
        like_events.select("uid", "mid").distinct(), already_rated, "uid", "mid"
    )
    ground_truth = reliable_checkpoint(semi_join(new_likes, user_factors, "uid"))
    user_factors = semi_join(user_factors, ground_truth, "uid")
    seen = semi_join(ratings, ground_truth, "uid")
    rec_lists = recommend(user_factors, movie_factors, store.read(tables.MOVIES), seen)
    return evaluation.hit_rates(ground_truth, rec_lists, [SHELF_SIZE, USER_LIST_SIZE])


def recommendation_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Count the user lists and shelves that each catalogue movie appears in, along with its number of ratings.

    This shows which movies the model never recommends, and which it recommends based on very few ratings.
    """
    store = TableStore(spark, source)
    movies = store.read(tables.MOVIES).select("mid")
    exposure = (
        explode_lists(recommend(*load_model_vectors(store), movies))
        .groupBy(F.col("rid").alias("mid"))
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("rank") <= SHELF_SIZE).alias("n_shelves"),
        )
    )
    counts = movie_totals(store.read(tables.RATINGS)).select("mid", "n_ratings")
    return movies.join(counts, "mid", "left").join(exposure, "mid", "left").fillna(0)


def load_factor_count(store: TableStore) -> int:
    """Return the saved model's number of factors. External vectors must have the production dimension."""
    return (
        store.read(tables.MODEL_SIZE).first().n_factors
        if store.has(tables.MODEL_SIZE)
        else als.PRODUCTION_SETTINGS.n_factors
    )


def movie_vectors(store: TableStore) -> DataFrame:
    """Load the saved model's valid movie vectors."""
    return als.filter_valid_vectors(
        store.read(tables.MOVIE_FACTORS), load_factor_count(store)
    )


def load_model_vectors(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Load the saved model's valid user and movie vectors."""
    return als.filter_valid_vectors(
        store.read(tables.USER_FACTORS), load_factor_count(store)
    ), movie_vectors(store)


def recommend(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    catalogue: DataFrame,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top catalogue movies by predicted score, excluding the `seen` pairs."""
    candidates = movie_factors.join(catalogue, "mid", "left_semi")
    excluded = None if seen is None else seen.selectExpr("uid", "mid AS rid")
    return top_k_dot_products(
        user_factors, "uid", candidates, PREDICTION_THRESHOLD, USER_LIST_SIZE, excluded
    )
