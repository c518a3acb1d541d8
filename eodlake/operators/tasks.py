"""Numbers of tasks that grow with the rows, for steps that hold a task's rows in memory.

Rows of a series take few bytes in a shuffle but many in a sort or window, so partitions that are
cut or merged by their shuffled bytes get too large for one task.  A partition count given to
``repartition`` is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, keys: list[str], n_rows: int | None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` partitioned by ``keys`` into tasks of about ``rows_per_task`` of the ``n_rows`` expected rows.

    There are never fewer partitions than tasks can run at once.  Without ``n_rows`` Spark chooses their number.
    """
    if n_rows is None:
        return rows.repartition(*keys)
    tasks = max(-(-n_rows // rows_per_task), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)
