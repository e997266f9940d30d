"""Running maxima over a total order without funnelling rows through one task.

Rows are range-partitioned on (group keys, order keys) into chunks of similar size, so
a hot group spreads over several chunks. Each chunk computes its local running maximum
with a window; the maxima of earlier chunks of the same group are carried in through a
small table with one row per (chunk, group) pair. The chunk ids come from the range
exchange and are frozen by a reliable checkpoint so every later read agrees on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.operators.relational import small_side
from tripflow.session import freeze, shuffle_partitions


def prefix_max(df: DataFrame, value: Column | str, order: Sequence[str], partition_by: Sequence[str] = (),
               inclusive: bool = False, out: str = "prefix_max", chunks: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows before each row (``inclusive``
    adds the row itself) in ``order``, within each ``partition_by`` group. NULL when no
    earlier non-NULL value exists. ``order`` should be a total order (unique tuples)."""
    spark = df.sparkSession
    n = chunks or shuffle_partitions(spark)
    val = F.col(value) if isinstance(value, str) else value
    base = df.withColumn("_pm_value", val)
    ranged = freeze(base.repartitionByRange(n, *partition_by, *order).withColumn("_chunk", F.spark_partition_id()))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_chunk", *partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumn("_local", F.max("_pm_value").over(w))
    per_chunk = ranged.groupBy("_chunk", *partition_by).agg(F.max("_pm_value").alias("_cmax"))
    wc = Window.partitionBy(*partition_by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        F.col("_chunk").alias("_c_chunk"),
        *[F.col(c).alias(f"_c_{c}") for c in partition_by],
        F.max("_cmax").over(wc).alias("_carry"),
    )
    cond = [F.col("_chunk") == F.col("_c_chunk")] + [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in partition_by]
    joined = local.join(small_side(carry), reduce(lambda a, b: a & b, cond), "left")
    result = joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
    return result.drop("_pm_value", "_chunk", "_local", "_c_chunk", "_carry", *[f"_c_{c}" for c in partition_by])
