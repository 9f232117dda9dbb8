"""Tests that the full-text index is built in tasks of bounded size."""

from pyspark.sql import functions as F

from marquee.operators.search import (
    BM25Index,
    build_record_postings,
    find_similar_texts,
)
from tests.support import assert_same_rows, settings
from tests.test_training_disk import get_scratch_file_sizes


def test_partition_count_scales_with_text_size_without_changing_postings(spark):
    movies = spark.range(1_000, 3_000).selectExpr(
        "id AS mid", "concat('a a b ', id) AS title"
    )
    postings = build_record_postings(movies, ["title"], task_bytes=1_000)
    assert postings.select(F.spark_partition_id()).distinct().count() == 20
    assert_same_rows(postings, build_record_postings(movies, ["title"]))


def test_term_selection_shuffle_files_are_cleaned_up_before_search(spark, monkeypatch):
    words_expr = "transform(sequence(id, id + 19), word -> md5(string(word)))"
    movies = spark.range(500).selectExpr(
        "id AS mid", f"array_join({words_expr}, ' ') AS title", "1 AS n"
    )
    original_best_movies = BM25Index.best_movies
    existing_files = get_scratch_file_sizes(spark)
    shuffle_bytes = []

    def spy_best_movies(*args):
        new_files = {
            path: size
            for path, size in get_scratch_file_sizes(spark).items()
            if path not in existing_files
        }
        shuffle_bytes.append(
            sum(
                size
                for path, size in new_files.items()
                if path.name.startswith("shuffle_")
            )
        )
        return original_best_movies(*args)

    monkeypatch.setattr(BM25Index, "best_movies", spy_best_movies)
    # Disable automatic broadcast joins to simulate a large catalogue.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            find_similar_texts(
                movies.select("mid", "n"), build_record_postings(movies, ["title"])
            ).count()
            == 500
        )
    assert shuffle_bytes[0] < 20_000
