"""Size checks for choosing between the standard plan and one that splits large groups across tasks.

Both plans return the same rows. The thresholds are read from the session configuration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.quietbid.rowsPerTask"
SMALL_INPUT_BYTES = "spark.quietbid.smallInputBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should sort or buffer."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count for compute-heavy work. AQE sizes partitions by bytes and would use too few."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task(spark)),
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the combined sources of ``df`` would fit in one task, without running a Spark job.

    Sources of unknown size count as large.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return total_bytes < int(
        df.sparkSession.conf.get(SMALL_INPUT_BYTES, str(16 * 2**20))
    )
