"""Backfill a streaming job by replaying historical data in arrival order."""

import uuid
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from stakeline.functions.values import load_time_literal
from stakeline.runtime import files
from stakeline.runtime.concurrency import map_concurrently
from stakeline.sources.tables import read_table
from stakeline.streaming.job import StreamingJob

DEFAULT_REPLAY_BATCHES = 3


def replay(
    job: StreamingJob, data_dir: str, deliveries: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Write the input tables to the job's inbox in roughly equal batches, running it after each.

    The job stops once it has caught up, so every batch after the first resumes from the checkpoint.
    Pending batches are staged in directories with an underscore prefix, which Spark ignores. Each
    is written while the job processes the previous one, since its short stages leave cores idle.
    """
    spark = job.project.spark
    inputs = {table: read_table(spark, data_dir, table) for table in job.inputs}
    filters = _build_arrival_range_filters(inputs.values(), job.arrival, deliveries)
    batch_filters = {f"replay-{uuid.uuid4().hex}": condition for condition in filters}

    def stage_batch(task: tuple[str, str]) -> None:
        name, table = task
        inputs[table].where(batch_filters[name]).write.parquet(
            f"{job.project.inbox(table)}/_{name}"
        )

    names = list(batch_filters)
    map_concurrently(spark, stage_batch, product(names[:1], inputs))
    for next_idx, name in enumerate(names, 1):
        for inbox in map(job.project.inbox, inputs):
            files.commit_path(spark, f"{inbox}/_{name}", f"{inbox}/{name}")
        query = job.start()
        try:
            map_concurrently(
                spark, stage_batch, product(names[next_idx : next_idx + 1], inputs)
            )
        finally:
            query.awaitTermination()


def _build_arrival_range_filters(
    tables: Iterable[DataFrame], arrival_col: str, num_batches: int
) -> list[Column]:
    """Build filters that split rows into consecutive time ranges with roughly equal row counts."""
    times_df = reduce(DataFrame.union, (df.select(arrival_col) for df in tables))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = times_df.agg(
        percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    is_after = [
        col(arrival_col) > load_time_literal(bound) for bound in (bounds or [])[:-1]
    ]
    return [
        after_start & ~after_end
        for after_start, after_end in pairwise([lit(True), *is_after, lit(False)])
    ]
