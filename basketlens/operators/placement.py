"""Placing customers in segments that were found earlier, without clustering again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Segments:
    """Scaling statistics of the known customers and the centre of every segment, in scaled figures."""

    features: list[str]
    scale: dict[str, tuple[float, float]]
    centres: dict[int, list[float]]

    def _scaled(self, feature: str):
        mean, deviation = self.scale[feature]
        if not deviation:
            return F.lit(0.0)
        return F.coalesce((F.col(feature).cast("double") - mean) / deviation, F.lit(0.0))

    @classmethod
    def fit(cls, known: DataFrame, features: list[str], segment: str = "Cluster") -> Segments:
        """From customers with their segment; missing figures count as the mean, constant ones as 0."""
        value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        stats = known.agg(*[F.struct(F.avg(value(c)), F.stddev_pop(value(c)), F.min(value(c)), F.max(value(c))).alias(c) for c in features]).first()
        scale = {c: (stats[c][0] or 0.0, 0.0 if stats[c][2] == stats[c][3] else stats[c][1]) for c in features}
        fitted = cls(features, scale, {})
        rows = known.groupBy(segment).agg(*[F.avg(fitted._scaled(c)).alias(c) for c in features]).collect()
        return cls(features, scale, {r[segment]: [r[c] for c in features] for r in rows})

    def place(self, customers: DataFrame, segment: str = "Cluster") -> DataFrame:
        """``customers`` with the segment whose centre is nearest (of several the lowest) and the ``distance`` to it."""
        scaled = customers.withColumn("_scaled", F.array(*[self._scaled(c) for c in self.features]))
        away = lambda centre: F.sqrt(F.aggregate(F.zip_with("_scaled", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b)),
                                                 F.lit(0.0), lambda total, x: total + x))
        nearest = F.array_min(F.array(*[F.struct(away(centre).alias("distance"), F.lit(number).alias("segment"))
                                        for number, centre in sorted(self.centres.items())]))
        return scaled.withColumn("_nearest", nearest).withColumns(
            {segment: F.col("_nearest.segment"), "distance": F.col("_nearest.distance")}).drop("_scaled", "_nearest")
