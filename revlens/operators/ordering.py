"""Numbering rows inside groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` puts every row of
a group into one task.  When one user or one ID holds a large share of the
data that task becomes the job.  Here the rows are range-partitioned on
``(g, o)`` instead, so a large group spreads over several partitions; each
partition numbers its own stretch, and a small table of per-partition
counts (at most one row per group and partition) supplies the offsets.

The partitioned rows are written once and both steps read them: range limits
come from a random sample, so computing them again could deal rows differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import stored

_PART = "_seq_part"
_POS = "_seq_pos"
_FIRST = "_seq_first"
_COUNT = "_seq_count"
_OFFSET = "_seq_offset"


def number_within(df: DataFrame, by: list[str], order: list[Column], name: str = "seq",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group ``by`` in ``order`` (dense, no gaps).

    ``order`` must be a total order up to rows whose remaining columns do not
    matter to the caller; ties among them are numbered in any order.
    With ``by=[]`` the whole table is one group.  The range partitioning has
    ``num_partitions`` ranges, by default the session's shuffle width.
    """
    keys = [F.col(c) for c in by] + list(order)
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(parts, 1), *keys).sortWithinPartitions(*keys)
    tagged = stored(ranged.withColumn(_PART, F.spark_partition_id())
                    .withColumn(_POS, F.monotonically_increasing_id()), "numbered")
    spans = tagged.groupBy(*by, _PART).agg(F.min(_POS).alias(_FIRST),
                                            F.count(F.lit(1)).alias(_COUNT))
    earlier = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
    spans = spans.select(*[F.col(c).alias(f"_span_{c}") for c in by],
                         F.col(_PART).alias("_span_part"), _FIRST, _OFFSET)
    same = F.col(_PART) == F.col("_span_part")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_span_{c}"))
    joined = tagged.join(spans, same).drop("_span_part", *[f"_span_{c}" for c in by])
    seq = (F.col(_OFFSET) + F.col(_POS) - F.col(_FIRST) + 1).cast("int")
    return joined.withColumn(name, seq).drop(_PART, _POS, _FIRST, _OFFSET)


def running_total(df: DataFrame, order: list[Column], weight: str, name: str = "running",
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned on the
    order, summed within each range, and each range adds the totals of the
    ranges before it, so no task ever holds more than one range.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(max(parts, 1), *order)
                    .withColumn(_PART, F.spark_partition_id()), "totals")
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run_local", F.sum(weight).over(within))
    spans = ranged.groupBy(_PART).agg(F.sum(weight).alias("_run_span"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(_PART, F.coalesce(F.sum("_run_span").over(earlier), F.lit(0))
                         .alias("_run_offset"))
    return (local.join(spans, _PART)
            .withColumn(name, F.col("_run_offset") + F.col("_run_local"))
            .drop(_PART, "_run_local", "_run_offset"))
