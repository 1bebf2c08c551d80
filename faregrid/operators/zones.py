"""Rankings of pick-up zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions import utc_date
from faregrid.schemas import PICKUP


def busiest_zones(trips: DataFrame, places: int = 10) -> DataFrame:
    """The zones of the first ``places`` ranks of each UTC pick-up month, with their share of its trips and last month's rank.

    Equal counts share a rank, so a month can have more rows. ``previous_rank`` reaches beyond ``places``; it is NULL for a
    zone without trips in the month before. Trips without a pick-up time or zone don't count. Only counts per month and zone
    are shuffled and ranked.
    """
    month = F.trunc(utc_date(PICKUP), "month").alias("pickup_month")
    counts = trips.where(F.col(PICKUP).isNotNull() & F.col("puLocationId").isNotNull()).groupBy(month, "puLocationId").agg(
        F.count("*").alias("trip_count"))
    of_month = Window.partitionBy("pickup_month")
    ranked = counts.withColumns({"zone_rank": F.rank().over(of_month.orderBy(F.desc("trip_count"))),
                                 "trip_share": F.col("trip_count") / F.sum("trip_count").over(of_month)})
    before = ranked.select(F.add_months("pickup_month", 1).alias("pickup_month"), "puLocationId", F.col("zone_rank").alias("previous_rank"))
    return ranked.where(F.col("zone_rank") <= places).join(before, ["pickup_month", "puLocationId"], "left").select(
        "pickup_month", "puLocationId", "zone_rank", "trip_count", "trip_share", "previous_rank")
