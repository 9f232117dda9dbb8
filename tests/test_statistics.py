"""Tests for the persisted statistics tables and approximate distinct rater counts."""

from pyspark.sql import functions as F

from marquee.operators.statistics import estimate_monthly_raters
from marquee.plans import statistics, statistics_sql
from marquee.sources import tables
from marquee.sources.store import TableStore
from tests.support import assert_matches_sql, collect_sorted_rows

THIRTY_ONE_DAYS_IN_SECONDS = 31 * 86_400


def test_refresh_statistics_is_idempotent(spark, site, duck, tmp_path):
    for _ in range(2):
        statistics.refresh_statistics(spark, site, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert_matches_sql(
        store.read(tables.RATING_COUNTS), duck, statistics_sql.RATING_COUNTS
    )
    assert_matches_sql(
        store.read(tables.MONTHLY_COUNTS), duck, statistics_sql.MONTHLY_RATING_COUNTS
    )
    assert_matches_sql(
        store.read(tables.AVERAGE_SCORES), duck, statistics_sql.AVERAGE_SCORES
    )
    assert_matches_sql(
        statistics.explode_genre_lists(store.read(tables.GENRE_LISTS)),
        duck,
        statistics_sql.GENRE_TOP_MOVIES,
    )


def assert_estimates_within_tolerance(estimated, exact):
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(estimated_row[2:], exact_row[2:])
        )


def test_monthly_rater_estimates_are_within_tolerance_on_sample_data(spark, site, duck):
    exact = duck.sql(f"""
        WITH dated AS (SELECT {statistics_sql.YEAR_MONTH} AS month, uid FROM ratings WHERE month IS NOT NULL)
        SELECT month, count(*), count(DISTINCT uid),
               (SELECT count(DISTINCT uid) FROM dated d WHERE d.month <= dated.month)
        FROM dated GROUP BY month ORDER BY month
    """)
    assert_estimates_within_tolerance(
        collect_sorted_rows(statistics.monthly_raters_approx(spark, site)),
        exact.fetchall(),
    )


def test_high_cardinality_estimates_are_accurate_and_unaffected_by_duplicates_or_partitioning(
    spark,
):
    # Three months of 60,000 raters each, half of whom also rated in the previous month.
    base_df = spark.range(180_000).withColumn("month", F.expr("id DIV 60000"))
    ratings = base_df.selectExpr(
        "id - month * 30000 AS uid", f"month * {THIRTY_ONE_DAYS_IN_SECONDS} AS ts"
    )
    estimated = collect_sorted_rows(estimate_monthly_raters(ratings.coalesce(1)))
    assert_estimates_within_tolerance(
        estimated, [(197001 + n, 60_000, 60_000, 60_000 + 30_000 * n) for n in range(3)]
    )
    estimated_with_duplicates = collect_sorted_rows(
        estimate_monthly_raters(ratings.union(ratings).repartition(5))
    )
    assert [row[2:] for row in estimated_with_duplicates] == [
        row[2:] for row in estimated
    ]
