"""Helpers for collecting Spark stage metrics in performance tests."""

from collections.abc import Callable


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for each of its Spark stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty(60_000)
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    action()
    return list(
        map(
            jvm_context.statusStore().lastStageAttempt,
            range(start_stage_id + 1, run_marker_stage()),
        )
    )


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def force_evaluation(df) -> None:
    df.write.format("noop").mode("overwrite").save()
