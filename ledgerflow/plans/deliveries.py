"""Checks of a delivery's amounts against all earlier deliveries, from stored summaries alone.

Each delivery leaves a quantile sketch (KLL) of its amounts. Sketches merge, so
the distribution of everything delivered before is known without reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans.warehouse import Warehouse

#: Size of a sketch; its ranks are off by about 0.2 percent.
SKETCH_SIZE = 2048
#: Shares of the amounts at which two distributions are compared.
GRID = [i / 250 for i in range(251)]


def summarise_deliveries(wh: Warehouse, feed: str, amounts: DataFrame) -> None:
    """Store a summary of each delivery in ``amounts`` (``delivered_for`` date, ``amount``); null amounts don't count."""
    value = F.col("amount").cast("double")
    wh.append(schemas.DELIVERY_SUMMARY, amounts.where("amount is not null").groupBy("delivered_for").agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch")).withColumn("feed", F.lit(feed)))


def delivery_drift(wh: Warehouse, feed: str, limit: float = 0.2) -> DataFrame:
    """Each delivery's largest distance between its distribution of amounts and that of all earlier ones.

    ``distance`` is the greatest difference of the shares of amounts at or
    below any value; ``drifted`` says whether it exceeds ``limit``. The first
    delivery has nothing to be compared with. There is one row per delivery,
    so one task orders them.
    """
    earlier = Window.orderBy("delivered_for").rowsBetween(Window.unboundedPreceding, -1)
    stored = wh.table(schemas.DELIVERY_SUMMARY).where(F.col("feed") == feed)
    rows = stored.select("delivered_for", "amounts", "sketch", F.coalesce(F.sum("amounts").over(earlier), F.lit(0)).alias("baseline_amounts"),
                         F.kll_merge_agg_double("sketch").over(earlier).alias("baseline"))

    def quantiles(sketch: str) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, GRID)))
    known = rows.where("baseline_amounts > 0").withColumns({"own": quantiles("sketch"), "before": quantiles("baseline")})

    def at_or_below(x: Column, values: str) -> Column:
        return F.size(F.filter(values, lambda v: v <= x))
    apart = F.array_max(F.transform(F.array_union("own", "before"), lambda x: F.abs(at_or_below(x, "own") - at_or_below(x, "before")))) / len(GRID)
    first = rows.where("baseline_amounts = 0").withColumn("distance", F.lit(None).cast("double"))
    columns = ["delivered_for", "amounts", "baseline_amounts", "distance"]
    return known.withColumn("distance", apart).select(*columns).unionByName(first.select(*columns)).withColumn("drifted", F.col("distance") > limit)
