"""Following links to their end, for any length of chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.blocks import saved


def chain_ends(links: DataFrame) -> DataFrame:
    """For every link (``item``, ``next``) the ``last`` item that it leads to, and after how many ``steps``.

    An item has one link at most, and links never lead back to where they began. Each round follows twice as many
    links as the one before, so a chain of a million links takes twenty rounds. An empty table stays empty.
    """
    far = saved(links.select("item", F.col("next").alias("last"), F.lit(1).cast("long").alias("steps")), "chains")
    while True:
        on = far.select(F.col("item").alias("last"), F.col("last").alias("further"), F.col("steps").alias("more"))
        step = far.join(on, "last", "left").select(
            "item", F.coalesce("further", "last").alias("last"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("further").isNotNull().alias("moved"))
        step = saved(step, "chains")
        far = step.drop("moved")
        if step.where("moved").isEmpty():
            return far
