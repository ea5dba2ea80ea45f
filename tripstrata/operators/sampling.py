"""Reproducible fixed-size random sampling, over a whole table or per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripstrata.functions.sql import quoted

# Targeting twice the sample size plus this margin gives a 1 in 10^40 chance of too few rows.
_OVERSAMPLE_ROWS = 200


def sample_by_hash(df: DataFrame, hash_col: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``hash_col``, or all rows if there are fewer.

    ``hash_col`` must be a 64-bit hash of a unique key. A plain sort and limit sends ``size`` rows
    from every partition to one task. Hashes are uniform, so the row count gives a threshold that
    prefilters to about twice ``size`` rows in total. The input is read twice, so it should be
    materialized.
    """
    fraction = (2 * size + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(col(hash_col) <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(size)
    )


def sample_per_group(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per non-null key (all if fewer), with the group size in ``group_rows``.

    Sampling is uniform, and exact duplicates count as separate rows. The result depends only on
    the row values and the seed, not on row order, partitioning or task retries.

    Each row gets a random arrival time and the earliest are selected. Duplicates are counted
    rather than numbered: among ``n`` duplicates, the time to the next arrival is exponential with
    rate ``n``, so at most ``size`` times are drawn per distinct row, however often it repeats.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in df.columns
    )
    uniform = f"((xxhash64(_fingerprint, nth) >>> 11) + 1) / {2**53}"
    arrival_time = f"""
        aggregate(sequence(1, _copy), 0D,
                  (waited, nth) -> waited - ln({uniform}) / (_copies - nth + 1))"""
    row_counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    # Spark keeps only each task's top rows per key before shuffling for this window.
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy("_waited", *df.columns)
    )
    sampled = (
        row_counts.withColumn("_fingerprint", expr(f"xxhash64({seed}, {hash_inputs})"))
        .withColumn("_copy", expr(f"explode(sequence(1, least(_copies, {size})))"))
        .withColumn("_waited", expr(arrival_time))
        .withColumn("_place", row_number)
        .filter(f"_place <= {size}")
        .select(df.columns)
    )
    return (
        row_counts.groupBy(key)
        .agg(F.sum("_copies").alias("group_rows"))
        .join(sampled, key)
    )
