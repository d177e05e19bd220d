"""Tests that results stay correct when shuffle output is lost mid-computation."""

import pytest

from shipstop import jobs
from shipstop.definitions import load_job_sql
from tests.support import assert_matches_sql


def lose_shuffle_output(spark) -> None:
    """Unregister all map output to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def finished_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    ]
    return sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("name", ["reconcile_widened", "stock_reallocation"])
def test_recomputed_partitions_are_consistent_with_completed_partitions(
    spark, messy_dir, force_salting, force_slices, name
):
    result = getattr(jobs, name)(spark, messy_dir)
    sc = spark.sparkContext
    partitions = list(range(result.rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(result.rdd, list, partitions[::2])

    lose_shuffle_output(spark)
    sc.setLocalProperty("spark.jobGroup.id", name)
    rows_after_loss = sc.runJob(result.rdd, list, partitions[1::2])
    sc.setLocalProperty("spark.jobGroup.id", None)

    assert (
        rows_before_loss
        and rows_after_loss
        and finished_tasks(spark, name) > len(partitions[1::2])
    )
    combined_df = spark.createDataFrame(
        rows_before_loss + rows_after_loss, result.schema
    )
    assert_matches_sql(combined_df, messy_dir, load_job_sql(name))
