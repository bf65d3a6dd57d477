"""Joins on time: the latest row known at a moment, and time ranges that overlap.

An as-of join sorts the rows of both sides together, cuts the order into ranges of about
equal size, and carries the last known row from one range to the next. Its tasks follow the
number of rows and not the keys, so a key with most of the rows fills several of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.operators.ranks import with_ranges

_ORDER = ("_key", "_at", "_side", "_tie")


def dealt_events(left: DataFrame, right: DataFrame, key: str | Column, at: str | Column, ties: Sequence[str] = (), same_time: bool = True) -> DataFrame:
    """Rows of both sides in one order, dealt into ranges; store the result before ``latest_known`` reads it.

    ``key`` and ``at`` are in both tables. Of ``right`` rows at one time, the one with the largest ``ties`` comes
    last. ``same_time`` tells whether a ``right`` row of the same time is known already.
    """
    key, at = (F.col(c) if isinstance(c, str) else c for c in (key, at))
    tie = F.struct(*ties) if ties else F.lit(0)
    known = right.where(key.isNotNull() & at.isNotNull())
    events = known.select(key.alias("_key"), at.alias("_at"), F.lit(0 if same_time else 2).alias("_side"), tie.alias("_tie"), F.struct("*").alias("_known"))
    events = events.unionByName(left.select(key.alias("_key"), at.alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_row")), allowMissingColumns=True)
    return with_ranges(events, [F.col(c) for c in _ORDER])


def latest_known(events: DataFrame) -> DataFrame:
    """Each left row as ``row``, with the latest right row of its key up to its time as ``known`` (null if none)."""
    order = Window.partitionBy("range_no").orderBy(*_ORDER)
    entry = F.when(F.col("_known").isNotNull(), F.struct("_key", "_known"))
    within = events.withColumn("_last", F.last(entry, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # one row for each range: the last known row of all ranges before it
    ends = events.groupBy("range_no").agg(F.max_by(entry, F.when(entry.isNotNull(), F.struct(*_ORDER))).alias("_end"))
    carried = ends.select("range_no", F.last("_end", ignorenulls=True).over(Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    asked = within.where("_row is not null").join(F.broadcast(carried), "range_no").withColumn("_last", F.coalesce("_last", "_carried"))
    # the last known row of the whole order is the one looked for, if it has the same key
    return asked.select(F.col("_row").alias("row"), F.when(F.col("_last._key") == F.col("_key"), F.col("_last._known")).alias("known"))


def overlapping(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of time ranges with more than an instant in common: all columns of both, and ``overlap_s`` in seconds.

    Each table has its range in the two first columns, as timestamps; all column names differ. Ranges are dealt
    to time slots about as long as an average range. A pair that meets in several slots is returned
    from the one in which its common time begins.
    """
    (a, b), (c, d) = left.columns[:2], right.columns[:2]
    micros = lambda name: F.unix_micros(F.col(name))
    # two numbers reach the driver
    lengths = [table.agg(F.avg(micros(end) - micros(start))).first()[0] or 0 for table, start, end in ((left, a, b), (right, c, d))]
    slot = max(1_000_000, int(max(lengths)))
    dealt = [
        table.where(micros(start) < micros(end)).withColumn("_slot", F.explode(F.sequence(F.floor(micros(start) / slot), F.floor(micros(end) / slot))))
        for table, start, end in ((left, a, b), (right, c, d))
    ]
    begin, stop = F.greatest(micros(a), micros(c)), F.least(micros(b), micros(d))
    met = dealt[0].join(dealt[1], "_slot").where((begin < stop) & (F.col("_slot") == F.floor(begin / slot)))
    return met.withColumn("overlap_s", (stop - begin) / 1e6).drop("_slot")
