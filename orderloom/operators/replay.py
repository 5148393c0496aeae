"""Replay nightly export runs over past orders without running them.

What a run records depends on the runs before it: with too few pending lines it
records nothing, and the lines wait.  Only the number of lines per night decides
that, so the orders are first reduced to one row per night.  The nights are then
walked in order, and each order finds its run by joining the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_time(night: Column, at: dt.time) -> Column:
    """The time of the run on a date."""
    return night.cast("timestamp_ntz") + F.lit(dt.timedelta(hours=at.hour, minutes=at.minute, seconds=at.second))


def first_run_after(moment: Column, at: dt.time) -> Column:
    """The date of the first nightly run later than ``moment``."""
    return F.date_add(F.to_date(moment - F.lit(dt.timedelta(hours=at.hour, minutes=at.minute, seconds=at.second))), 1)


def recording_nights(arrivals: DataFrame, min_pending: int) -> DataFrame:
    """(night, recorded_on): for the lines first seen on a night, the night that records them.

    ``arrivals`` is (night, recordable, stuck): how many lines of each kind a
    run sees for the first time.  Stuck lines are never recorded and count again
    every night.  A night with fewer than ``min_pending`` pending lines records
    nothing; ``recorded_on`` is NULL if no later night does.

    The walk is a fold over one row per date with orders, so its size is that of
    the calendar, not of the shop.
    """
    nights = arrivals.groupBy().agg(F.array_sort(F.collect_list(F.struct("night", "recordable", "stuck"))).alias("nights"))
    start = F.struct(F.lit(0).cast("long").alias("waiting"), F.lit(0).cast("long").alias("stuck"),
                     F.array().cast("array<date>").alias("open"))

    def one_night(state: Column, night: Column) -> Column:
        waiting, stuck = state["waiting"] + night["recordable"], state["stuck"] + night["stuck"]
        runs = waiting + stuck >= min_pending
        return F.struct(F.when(runs, F.lit(0)).otherwise(waiting).cast("long").alias("waiting"), stuck.alias("stuck"),
                        F.when(runs, F.array_append(state["open"], night["night"])).otherwise(state["open"]).alias("open"))

    walked = nights.select("nights", F.aggregate("nights", start, one_night)["open"].alias("open"))
    each = walked.select("open", F.explode("nights").alias("n")).select(F.col("n.night").alias("night"), F.array_contains("open", F.col("n.night")).alias("runs"))
    onwards = Window.orderBy("night").rowsBetween(0, Window.unboundedFollowing)
    return each.select("night", F.min(F.when(F.col("runs"), F.col("night"))).over(onwards).alias("recorded_on"))
