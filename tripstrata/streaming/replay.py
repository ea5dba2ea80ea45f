"""Backfill tables by replaying stored input through their streaming jobs.

The input is split into several deliveries. For each one, the jobs resume from their checkpoints,
process the new data and stop, just as scheduled runs would.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, pmod, rand, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tripstrata.sources.layers import write_partitioned
from tripstrata.sources.lines import restore_files
from tripstrata.sources.storage import Storage, join

Job = Callable[[], StreamingQuery]


def replay_rows(
    df: DataFrame, input_dir: str, *jobs: Job, num_deliveries: int = 2, seed: int = 0
) -> None:
    """Write rows to the input directory as Parquet, running the jobs after each delivery.

    Rows are assigned at random, which balances the deliveries without a shuffle. The jobs
    tolerate out-of-order messages and duplicates across deliveries.
    """
    storage = Storage(df.sparkSession, input_dir)
    staging = storage.new_folder(input_dir, "_waiting")
    assigned_df = df.withColumn("delivery", floor(rand(seed) * num_deliveries))
    write_partitioned(assigned_df, staging.location, "delivery", clustered=True)
    for partition in (
        f"delivery={delivery_id}" for delivery_id in range(num_deliveries)
    ):
        if storage.exists(join(staging.location, partition)):
            storage.move(join(staging.location, partition), join(input_dir, partition))
        run_to_completion(*jobs)
    staging.remove()


def replay_files(
    lines: DataFrame, input_dir: str, *jobs: Job, num_deliveries: int = 3
) -> None:
    """Restore complete CSV files from a line archive, running the jobs after each delivery."""
    for delivery_id in range(num_deliveries):
        delivery_lines = lines.filter(
            pmod(xxhash64("file_name"), num_deliveries) == delivery_id
        )
        restore_files(delivery_lines, join(input_dir, f"delivery={delivery_id}"))
        run_to_completion(*jobs)


def run_to_completion(*jobs: Job) -> None:
    """Run jobs concurrently and await termination. If one fails, the others are stopped too."""
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
