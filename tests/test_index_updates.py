"""Tests that the memory used to read an upserted index scales with the updated movies, not their terms."""

from marquee.sources import tables
from marquee.sources.store import TableStore


def measure_peak_task_memory(spark, action) -> float:
    """Run `action` and return the maximum, across its stages, of the mean peak execution memory per task."""
    sc = spark.sparkContext
    status_store = spark._jsc.sc().statusStore()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    previous_job_ids = set(sc.statusTracker().getJobIdsForGroup())
    action()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        set(sc.statusTracker().getJobIdsForGroup()) - previous_job_ids,
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return max(
        stage.peakExecutionMemory() / stage.numTasks()
        for stage in map(status_store.lastStageAttempt, stage_ids)
    )


def test_read_memory_does_not_grow_with_terms_per_movie(spark, tmp_path):
    def measure_read_memory(n_postings):
        store = TableStore(spark, str(tmp_path / str(n_postings)))
        columns = (
            "'tags' AS field",
            "string(id DIV 1000) AS term",
            "id % 1000 AS mid",
            "1L AS tf",
            "1L AS dl",
        )
        store.replace(tables.POSTINGS, spark.range(0, 1_000, 1, 8).selectExpr(*columns))
        store.upsert(
            tables.POSTINGS, spark.range(0, n_postings, 1, 1).selectExpr(*columns)
        )

        def read_postings():
            assert store.read(tables.POSTINGS).count() == n_postings

        return measure_peak_task_memory(spark, read_postings)

    assert measure_read_memory(1_500_000) < 1.2 * measure_read_memory(1_000)
