"""Column statistics that reach the driver as a handful of scalars.

Exact quantiles interpolate linearly between order statistics (position p*(n-1)). Spark's ``percentile`` does that in
one pass but keeps every *distinct* value in one task: right for prices in cents and counts. Columns with more distinct
values than ``DISTINCT_IN_TASK`` are searched instead: each pass narrows the interval around an order statistic by
counting, some thousandfold at a time, until a few values are left in it. ``percentile_approx`` is offered where a rank
error of n / accuracy is good enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_IN_TASK = 1_000_000
# Order statistics are looked up directly once so few rows are left around them.
ROWS_TO_SORT = 100_000


def order_statistics(df: DataFrame, ranks: dict[str, Sequence[int]], rows_to_sort: int = ROWS_TO_SORT,
                     accuracy: int = 10_000) -> dict[tuple[str, int], float]:
    """The values at these places (from 0) of each column's known values in order, as ``{(column, place): value}``.

    Places must exist. Every pass is one aggregate over the table for all open places; no task holds more than
    ``rows_to_sort`` values for each of them, however many rows or equal values there are.
    """
    found: dict[tuple[str, int], float] = {}
    # For each open place: the interval (both ends excluded) it lies in, and the rows below and in that interval.
    n = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(ranks)]).first()
    around = {(c, r): (None, None, 0, n[f"n{i}"]) for i, c in enumerate(ranks) for r in ranks[c]}

    def inside(column: str, low: float | None, high: float | None):
        x = F.col(column).cast("double")
        kept = x.isNotNull()
        if low is not None:
            kept = kept & (x > F.lit(low))
        if high is not None:
            kept = kept & (x < F.lit(high))
        return F.when(kept, x)

    while around:
        places = list(around)
        looks = []
        for i, (c, r) in enumerate(places):
            low, high, below, size = around[c, r]
            x = inside(c, low, high)
            if size <= rows_to_sort:
                looks.append(F.element_at(F.sort_array(F.collect_list(x)), r - below + 1).alias(f"v{i}"))
            else:
                at, slack = (r - below) / size, 2 / accuracy
                ends = F.array(F.lit(max(0.0, at - slack)), F.lit(min(1.0, at + slack)))
                looks.append(F.percentile_approx(x, ends, accuracy).alias(f"v{i}"))
        seen = df.agg(*looks).first()
        open_now = {}
        for i, place in enumerate(places):
            if around[place][3] <= rows_to_sort:
                found[place] = float(seen[f"v{i}"])
            else:
                open_now[place] = [float(v) for v in seen[f"v{i}"]]
        if not open_now:
            break
        counts = []
        for i, ((c, _), ends) in enumerate(open_now.items()):
            x = F.col(c).cast("double")
            for j, end in enumerate(ends):
                counts += [F.count_if(x < F.lit(end)).alias(f"b{i}_{j}"), F.count_if(x <= F.lit(end)).alias(f"t{i}_{j}")]
        counted = df.agg(*counts).first()
        around_next = {}
        for i, ((c, r), ends) in enumerate(open_now.items()):
            low, high, below, size = around[c, r]
            above = below + size  # rows below the upper end
            for j, end in enumerate(ends):
                less, up_to = counted[f"b{i}_{j}"], counted[f"t{i}_{j}"]
                if less <= r < up_to:
                    found[c, r] = end
                elif up_to <= r and up_to > below:
                    low, below = end, up_to
                elif r < less and less < above:
                    high, above = end, less
            if (c, r) not in found:
                around_next[c, r] = (low, high, below, above - below)
        around = around_next
    return found


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], method: str = "exact",
              accuracy: int = 10_000, distinct_in_task: int = DISTINCT_IN_TASK) -> dict[str, list[float | None]]:
    """Quantiles of every column; NULLs are ignored.

    Returns ``{column: [q for each prob]}`` with ``None`` for a column with no known value.
    """
    if method not in ("exact", "approx"):
        raise ValueError(f"unknown quantile method {method!r}")
    if not columns:
        return {}
    wide = {}
    if method == "exact":
        sizes = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(columns)
                         for name, f in (("n", F.count), ("d", F.approx_count_distinct))]).first()
        wide = {c: sizes[f"n{i}"] for i, c in enumerate(columns) if sizes[f"d{i}"] > distinct_in_task}
    out: dict[str, list[float | None]] = {}
    direct = [c for c in columns if c not in wide]
    if direct:
        probs_arr = F.array(*[F.lit(float(p)) for p in probs])
        row = df.agg(*[(F.percentile(F.col(c).cast("double"), probs_arr) if method == "exact" else
                        F.percentile_approx(F.col(c).cast("double"), probs_arr, accuracy)).alias(f"q{i}")
                       for i, c in enumerate(direct)]).first()
        for i, c in enumerate(direct):
            v = row[f"q{i}"]
            out[c] = [None] * len(probs) if v is None else [None if x is None else float(x) for x in v]
    if wide:
        at = {c: [(n - 1) * float(p) for p in probs] for c, n in wide.items()}
        value = order_statistics(df, {c: sorted({f(x) for x in xs for f in (math.floor, math.ceil)}) for c, xs in at.items()})
        for c, xs in at.items():
            out[c] = []
            for x in xs:
                low, high = value[c, math.floor(x)], value[c, math.ceil(x)]
                out[c].append(low if low == high else (math.ceil(x) - x) * low + (x - math.floor(x)) * high)
    return {c: out[c] for c in columns}


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
               method: str = "exact", accuracy: int = 10_000) -> dict[str, dict[str, float | None]]:
    """Q1, Q3, IQR and the k*IQR fences per column (unrounded)."""
    qs = quantiles(df, columns, [0.25, 0.75], method, accuracy)
    out = {}
    for c in columns:
        q1, q3 = qs[c]
        if q1 is None or q3 is None:
            out[c] = dict(q1=None, q3=None, iqr=None, lower=None, upper=None)
        else:
            iqr = q3 - q1
            out[c] = dict(q1=q1, q3=q3, iqr=iqr, lower=q1 - k * iqr, upper=q3 + k * iqr)
    return out


def lit_or_null(v: float | None):
    return F.lit(v).cast("double") if v is not None else F.lit(None).cast("double")
