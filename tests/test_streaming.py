"""Tests that streaming jobs produce the same tables regardless of batching, event order or interruptions."""

import shutil
import time
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from marquee.plans.realtime import backfill_recent_ratings, format_rating_log
from marquee.plans.search import search_postings
from marquee.sources import tables
from marquee.sources.neighbours import read_neighbours
from marquee.sources.store import TableStore
from marquee.streaming import (
    log,
    ratings,
    recommendations_sql,
)
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    append_rows,
    collect_sorted_rows,
)

EVENTS = tables.RATING_EVENTS
LOG = tables.APP_LOG
CHANGES = tables.CHANGES
JANUARY, FEBRUARY = 1_704_100_000, 1_706_800_000


def copy_site_without_table(site: str, table: tables.Table, target_dir: Path) -> Path:
    return Path(
        shutil.copytree(
            site, target_dir, ignore=shutil.ignore_patterns(f"{table.name}.parquet")
        )
    )


def split_into_shuffled_batches(duck, table: tables.Table, n_batches: int) -> list:
    rows = duck.sql(f"FROM {table.name} ORDER BY seq").to_arrow_table()
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(rows.num_rows), n_batches
        )
    ]


def fail_after_upsert(patch: pytest.MonkeyPatch, target_table: tables.Table) -> None:
    original_upsert = TableStore.upsert

    def upsert_then_fail(store, table, *args, **kwargs):
        result = original_upsert(store, table, *args, **kwargs)
        if table == target_table:
            raise InterruptedError("stopped on purpose")
        return result

    patch.setattr(TableStore, "upsert", upsert_then_fail)


def wait_until(condition, timeout_seconds: int = 240) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.5)


def test_late_arriving_first_rating_moves_count_to_earlier_month(spark, tmp_path):
    append_rows(tmp_path, tables.RATINGS, [])
    for event, month in (
        ((1, 1, 7, 4.0, FEBRUARY), 202402),
        ((2, 1, 7, 2.0, JANUARY), 202401),
    ):
        append_rows(tmp_path, EVENTS, [event])
        assert collect_sorted_rows(
            ratings.stream_monthly_counts(
                spark, str(tmp_path), str(tmp_path / "output")
            )
        ) == [(month, 7, 1)]


def test_replacing_extreme_score_evicts_top_movie_without_precision_loss(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        tables.MOVIES,
        [(mid, *[None] * 6, "War", None, None) for mid in range(11)],
    )
    append_rows(
        tmp_path,
        tables.RATINGS,
        [(1, mid, 3.0, 0) for mid in range(11)] + [(2, 0, 1e300, 0)],
    )
    append_rows(tmp_path, EVENTS, [(1, 2, 0, 0.5, 1)])
    top_movies = ratings.stream_genre_top_movies(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert collect_sorted_rows(top_movies) == [
        ("War", mid, mid, 3.0) for mid in range(1, 11)
    ]
    assert (
        TableStore(spark, str(tmp_path / "output"))
        .read(tables.MOVIE_TOTALS)
        .where("mid = 0")
        .first()
        .avg_score
        == 1.75
    )


def test_score_increase_adds_movie_to_top_list_and_rewrites_only_that_genre(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        tables.MOVIES,
        [
            (mid, *[None] * 6, "War" if mid < 11 else "Music", None, None)
            for mid in range(12)
        ],
    )
    append_rows(tmp_path, tables.RATINGS, [(1, mid, 3.0, 0) for mid in range(12)])
    append_rows(
        tmp_path, EVENTS, [(1, 2, 10, 5.0, 1), (2, 1, 4, 3.5, 1), (3, 2, 11, 3.0, 1)]
    )
    top_movies = ratings.stream_genre_top_movies(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert [mid for _, _, mid, _ in collect_sorted_rows(top_movies)] == [
        11,
        10,
        4,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]
    last_write_dir = TableStore(spark, str(tmp_path / "output")).folders(
        tables.GENRE_LISTS
    )[-1]
    assert collect_sorted_rows(spark.read.parquet(last_write_dir).select("genre")) == [
        ("War",)
    ]


def test_stream_rejects_source_path_as_output(spark, site):
    with pytest.raises(ValueError, match="other than its source"):
        ratings.ingest_rating_stream(spark, site, f"file:{site}/")


def assert_recommendations_match_stored_similarities(
    spark, site, recommendations, output_dir
):
    duck = connect_duckdb(site)
    neighbours = read_neighbours(TableStore(spark, output_dir), trained=True).toArrow()
    assert neighbours.num_rows > 0
    duck.register("retrained", neighbours)
    sql = f"WITH movie_neighbours AS (FROM retrained) FROM ({recommendations_sql.LISTS_FROM_EVENTS})"
    assert_matches_sql(recommendations, duck, sql)


def test_rating_micro_batch_creates_no_dataframe_checkpoint(spark, tmp_path):
    append_rows(tmp_path, tables.RATINGS, [(1, 7, 2.0, 5)])
    append_rows(tmp_path, EVENTS, [(1, 1, 7, 4.0, 9), (2, 2, 7, 5.0, 9)])
    with mock.patch.object(
        type(spark.range(0)), "checkpoint", side_effect=AssertionError
    ):
        assert collect_sorted_rows(
            ratings.stream_movie_statistics(spark, str(tmp_path))
        ) == [(7, 2, 4.5)]
