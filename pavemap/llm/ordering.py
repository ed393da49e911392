"""Global positions of rows in a sort order, without one task seeing them all."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

PART = "shiftright(place, 33)"


def placed(df, *order):
    """Sort df into range partitions and number the rows: `place` rises along the whole order.

    Equal keys stay in one partition, so the order should end with columns that
    tell rows apart.  Store the result before using `place` more than once.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id())


def part_offsets(df, amount):
    """(part, offset) of each partition that placed() made: the sum of `amount` in the partitions before it."""
    parts = df.groupBy(F.expr(PART).alias("part")).agg(F.sum(amount).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))


def totals_before(df, amount):
    """Add `before`: the sum of `amount` over all rows with a smaller `place`.

    Sums run within the partitions that placed() made; only one row for each
    partition goes through a common window.
    """
    offsets = part_offsets(df, amount)
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("part", F.expr(PART)).join(offsets, "part").withColumn(
        "before", (F.col("offset") + F.coalesce(F.sum(amount).over(within), F.lit(0))).cast("long")).drop(
        "part", "offset")
