"""Replay stored responses through streaming jobs to backfill their tables and state."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from roadlens.schemas import Schema
from roadlens.session import run_concurrently, new_scratch_path, session_settings
from roadlens.sources.dataset import Dataset
from roadlens.sources.folders import Folder
from roadlens.sources.warehouse import Warehouse
from roadlens.streaming.runtime import Feeds, StreamJob

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_to_completion(
    jobs: Sequence[StreamJob], feeds: Feeds, warehouse: Warehouse
) -> None:
    """Run jobs concurrently from their checkpoints until they terminate. If one fails, stop them all."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.start(feeds, warehouse))
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay(
    jobs: Sequence[StreamJob],
    dataset: Dataset,
    warehouse: Warehouse,
    num_batches: int = 3,
    state_partitions: int | None = None,
) -> None:
    """Replay all of the dataset's responses through ``jobs`` in ``num_batches`` out-of-order input batches.

    The jobs stop after the first input batch and resume from their checkpoints for the rest. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change once a checkpoint exists.
    """
    spark = dataset.spark
    input_schemas = list(
        {schema.name: schema for job in jobs for schema in job.inputs}.values()
    )
    staging = Dataset(spark, new_scratch_path(spark))

    def stage_input(schema: Schema) -> int:
        df = dataset.read(schema).withColumn(
            "delivery", pmod(xxhash64("response_id"), lit(num_batches))
        )
        df.write.partitionBy("delivery").parquet(staging.path(schema))
        return len(staging.read(schema).inputFiles())

    max_file_count = max(
        1,
        *run_concurrently(
            spark, [partial(stage_input, schema) for schema in input_schemas]
        ),
    )
    files_per_batch = min(
        math.ceil(max_file_count / num_batches), Feeds.max_files_per_batch
    )
    feeds = Feeds(new_scratch_path(spark), max_files_per_batch=files_per_batch)
    with session_settings(
        spark,
        {
            _SHUFFLE_PARTITIONS: str(
                state_partitions or spark.conf.get(_SHUFFLE_PARTITIONS)
            )
        },
    ):
        for batch_ids in (range(1), range(1, num_batches)):
            for batch_id, schema in product(batch_ids, input_schemas):
                Folder(spark, f"{staging.path(schema)}/delivery={batch_id}").move_into(
                    feeds.path(schema)
                )
            run_to_completion(jobs, feeds, warehouse)
