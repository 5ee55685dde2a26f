"""Pairwise-complete Pearson correlation, collinear pairs and collinearity resolution.

Every pair is one guarded expression inside a single aggregate, so the whole matrix costs
one pass. ``corr`` itself raises on a constant column under ANSI mode; here the covariance
is divided by the two spreads with ``try_divide`` and an undefined correlation is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.core import round_half_even


def pair_correlation(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are known; NULL if constant or under two rows."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    cov = F.covar_pop(xs, ys)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    denom = F.sqrt(vx * vy)
    r = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(cov, denom))
    # Clamp rounding noise so a perfect relationship reads exactly +/-1 (greatest/least skip
    # NULLs, so an undefined correlation must bypass the clamp).
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long form (feature_a, feature_b, correlation) for every ordered pair, diagonal included."""
    feats = list(features)
    pairs = [(i, j) for i in range(len(feats)) for j in range(i, len(feats))]
    one = df.agg(*[pair_correlation(feats[i], feats[j]).alias(f"_c{i}_{j}") for i, j in pairs])
    rows = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            key = f"_c{min(i, j)}_{max(i, j)}"
            rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                 F.col(key).alias("correlation")))
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def collinear_pairs(df: DataFrame, features: Sequence[str], threshold: float = 0.80) -> DataFrame:
    """Upper-triangle pairs with |r| strictly above the threshold, r rounded to 3 places."""
    feats = list(features)
    order = {f: i for i, f in enumerate(feats)}
    m = correlation_matrix(df, feats)
    idx = F.create_map(*[x for f in feats for x in (F.lit(f), F.lit(order[f]))])
    return (m.where((idx[F.col("feature_a")] < idx[F.col("feature_b")]) & (F.abs("correlation") > threshold))
             .select("feature_a", "feature_b", round_half_even("correlation", 3).alias("correlation")))


def collinear_drop_plan(df: DataFrame, features: Sequence[str], target: str | None,
                        threshold: float = 0.80) -> list[tuple[str, int]]:
    """Greedy resolution: strongest pair first, drop the member less correlated with the target.

    Ties (and undefined target correlations) drop ``feature_b``; pairs with a member already
    dropped are skipped; without a target nothing is dropped. Works on the small matrix of
    aggregates only.
    """
    feats = list(features)
    cols = feats + ([target] if target else [])
    pairs_aggs = [pair_correlation(feats[i], feats[j]).alias(f"p_{i}_{j}")
                  for i in range(len(feats)) for j in range(i + 1, len(feats))]
    target_aggs = [pair_correlation(f, target).alias(f"t_{i}") for i, f in enumerate(feats)] if target else []
    row = df.select(*cols).agg(*pairs_aggs, *target_aggs).first()
    dropped: set[str] = set()
    if target:
        cand = []
        for i in range(len(feats)):
            for j in range(i + 1, len(feats)):
                r = row[f"p_{i}_{j}"]
                if r is not None and abs(r) > threshold:
                    cand.append((-abs(r), i, j))
        for _, i, j in sorted(cand):
            a, b = feats[i], feats[j]
            if a in dropped or b in dropped:
                continue
            ta, tb = row[f"t_{i}"], row[f"t_{j}"]
            if ta is None or tb is None or abs(ta) == abs(tb):
                dropped.add(b)
            elif abs(ta) < abs(tb):
                dropped.add(a)
            else:
                dropped.add(b)
    return [(f, int(f in dropped)) for f in feats]


def drop_collinear(df: DataFrame, features: Sequence[str], target: str | None,
                   threshold: float = 0.80) -> DataFrame:
    """Drop the features chosen by ``collinear_drop_plan``."""
    plan = collinear_drop_plan(df, features, target, threshold)
    return df.drop(*[f for f, d in plan if d])
