"""Top-N rows per group, including ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tripstrata.operators.joins import lookup_join


def top_with_ties(df: DataFrame, key: str, value_col: str, max_rank: int) -> DataFrame:
    """Return each group's rows with a descending ``rank`` up to ``max_rank``, plus ``group_sum``.

    Distinct values are ranked and then joined back to the rows, so a heavily tied value cannot
    skew a single task. Rows with a null key or value are not ranked.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    sums = counts.groupBy(key).agg(
        F.sum(col(value_col) * col("count")).alias("group_sum")
    )
    window = Window.partitionBy(key).orderBy(desc(value_col))
    top_values = (
        counts.withColumn("level", row_number().over(window))
        .filter(f"level <= {max_rank}")
        .withColumn("rank", F.sum("count").over(window) - col("count") + 1)
        .filter(f"rank <= {max_rank}")
        .select(key, value_col, col("rank").cast("int"))
    )
    return lookup_join(df, top_values.join(sums, key), [key, value_col])
