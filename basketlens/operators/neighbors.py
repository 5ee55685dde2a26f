"""Exact k-nearest-neighbour search as Spark joins, with missing coordinates allowed.

Distance between a query q and a donor p uses the coordinates S both have:
``sqrt(d / |S| * sum over S of (q_j - p_j)^2)`` (plain Euclidean when nothing is missing);
pairs sharing no coordinate are not neighbours. Ties go to the smaller donor id.

How it scales
-------------
* Queries are told apart by which coordinates they know. For each such pattern the donors are
  reduced to these coordinates and equal ones are collapsed: a group keeps its size and only its
  ``need`` smallest ids (a group-limited window, combined map-side). Donors that look the same
  to a query are thus one candidate, however many tie.
* Each dimension is cut at approximate quantiles of the donors. A query group looks into the
  3^|S| cells around it. Fine cells are searched by blocks of neighbouring cells: an Arrow task is sent the
  queries of a block and the donors in and right around it, and only the nearest ones become rows. Every pattern has
  its own cell width.
* Exactness certificate: any donor outside the 3x3x3 block is at least ``margin`` away,
  margin being the distance from the query to the block's edge. A query whose ``need``-th
  candidate is strictly closer than the margin is final. The rest go to the next round
  with every other cut removed (cells twice as wide).
* The few queries left when cells get coarse lie far out. Their neighbours cannot be farther away than those found so
  far, so they are looked up within that distance, along the coordinate where the fewest donors are that close. A query
  that has not found enough donors goes on with wider cells; with two cells per dimension the block covers all donors.
* ``approximate=True`` stops after the first round: candidates come only from the
  neighbouring cells (the bucketed approximate search).
"""

from __future__ import annotations

import itertools
import logging
import math
import time
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")
# Cells are searched together in blocks 2^BLOCK cells wide, as long as there are 2^MANY blocks per dimension.
BLOCK, MANY = 3, 3
# So many rows of queries at most are sent to every task; the donors then stay where they are.
SENT_WHOLE = 200_000
_log = logging.getLogger(__name__)


def _key_str(cols: Sequence[str]) -> Column:
    """A string key of the coordinates (NULL-safe), used to group and join identical points."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in cols])


def _mask(cols: Sequence[str]) -> Column:
    m = F.lit(0)
    for j, c in enumerate(cols):
        m = m + F.when(F.col(c).isNotNull(), F.lit(1 << j)).otherwise(F.lit(0))
    return m


def _with_bins(df: DataFrame, xs: list[str], cuts: list[list[float]], prefix: str = "_b") -> DataFrame:
    """Add ``<prefix>j`` = number of cuts <= x_j (NULL stays NULL), by binary search on the JVM."""
    from pyspark.ml.feature import Bucketizer
    out = df
    plain = [j for j in range(len(xs)) if not cuts[j]]
    out = out.withColumns({f"{prefix}{j}": F.when(F.col(xs[j]).isNotNull(), F.lit(0)) for j in plain}) if plain else out
    todo = [j for j in range(len(xs)) if cuts[j]]
    if todo:
        splits = [[-_INF, *cuts[j], _INF] for j in todo]
        b = Bucketizer(splitsArray=splits, inputCols=[xs[j] for j in todo],
                       outputCols=[f"{prefix}{j}_f" for j in todo], handleInvalid="keep")
        out = b.transform(out).withColumns({f"{prefix}{j}": F.col(f"{prefix}{j}_f").cast("int") for j in todo})
        out = out.drop(*[f"{prefix}{j}_f" for j in todo])
    return out


def _edge(cuts: list[float], idx: Column, level: Column) -> Column:
    """The upper edge of cell ``idx`` at this level: -inf before the first cell, +inf for the last."""
    if not cuts:
        return F.when(idx < 0, F.lit(-_INF)).otherwise(F.lit(_INF))
    # One folded literal, however many cuts there are.
    arr = F.split(F.lit(",".join(repr(float(c)) for c in cuts)), ",").cast("array<double>")
    at = (idx + F.lit(1)) * F.pow(F.lit(2), level).cast("int")  # counted from 1
    return (F.when(idx < 0, F.lit(-_INF)).when(at > len(cuts), F.lit(_INF)).otherwise(F.element_at(arr, at)))


def _quantile_cuts(donors: DataFrame, features: Sequence[str], n_bins: int) -> list[list[float]]:
    if n_bins <= 1:
        return [[] for _ in features]
    probs = F.split(F.lit(",".join(repr(i / n_bins) for i in range(1, n_bins))), ",").cast("array<double>")
    row = donors.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, max(10_000, 4 * n_bins)).alias(f"q{j}")
                       for j, c in enumerate(features)]).first()
    return [sorted({float(v) for v in (row[f"q{j}"] or []) if v is not None}) for j in range(len(features))]


def knn(queries: DataFrame, donors: DataFrame, features: Sequence[str], k: int,
        query_id: str = "qid", donor_id: str = "did", payload: Sequence[str] = (),
        exclude_self: bool = False, approximate: bool = False, points_per_cell: int = 8) -> DataFrame:
    """k nearest donors of every query.

    ``queries`` has ``query_id`` and the feature columns; ``donors`` has ``donor_id``, the
    features and any ``payload`` columns to carry along (for example the value to impute).
    With ``exclude_self`` a donor whose id equals the query id is skipped (self-join).
    Returns (query_id, rank, donor_id, distance, *payload); a query with fewer usable donors
    gets all of them, one with none gets no rows.
    """
    spark = queries.sparkSession
    from basketlens.session import shared_dir
    shared_dir(spark)  # the rounds checkpoint into the shared folder
    feats = list(features)
    d = len(feats)
    need = k + (1 if exclude_self else 0)
    xs = [f"_x{j}" for j in range(d)]

    q = queries.select(F.col(query_id).alias("_qid"), *[F.col(c).cast("double").alias(x) for c, x in zip(feats, xs)])
    p = donors.select(F.col(donor_id).alias("_did"), *[F.col(c).cast("double").alias(x) for c, x in zip(feats, xs)],
                      *[F.col(c) for c in payload])
    q = q.withColumns({"_qkey": _key_str(xs), "_qmask": _mask(xs)})
    p = p.withColumns({"_dkey": _key_str(xs), "_dmask": _mask(xs)}).where(F.col("_dmask") > 0)

    qgroups = q.select("_qkey", "_qmask", *xs).where(F.col("_qmask") > 0).dropDuplicates(["_qkey"]).persist()
    patterns = sorted(r[0] for r in qgroups.select("_qmask").distinct().collect())
    if not patterns:
        return spark.createDataFrame([], _out_schema(queries, donors, query_id, donor_id, payload))
    # Donors as each pattern sees them: other coordinates count as missing, and equal ones are collapsed.
    seen = p.withColumn("_pat", F.explode(F.array(*[F.lit(m) for m in patterns])))
    seen = seen.withColumns({x: F.when(F.col("_pat").bitwiseAND(F.lit(1 << j)) > 0, F.col(x)) for j, x in enumerate(xs)})
    seen = seen.withColumns({"_dmask": F.col("_dmask").bitwiseAND(F.col("_pat")),
                             "_dkey": F.concat_ws("|", F.col("_pat").cast("string"), _key_str(xs))}).where(F.col("_dmask") > 0)
    w_grp = Window.partitionBy("_dkey").orderBy("_did")
    members = (seen.withColumn("_r", F.row_number().over(w_grp)).where(F.col("_r") <= need)
                   .groupBy("_dkey").agg(F.sort_array(F.collect_list(F.struct("_did", *payload))).alias("_members")))
    # The key alone deals both sides, so that their join moves nothing again.
    groups = (seen.groupBy("_dkey").agg(*[F.max(c).alias(c) for c in ("_pat", "_dmask", *xs)], F.count(F.lit(1)).alias("_cnt"))
                  .join(members, "_dkey")).persist()
    masks = groups.groupBy("_dmask").agg(F.count(F.lit(1)).alias("n")).collect()
    subsets = sorted(r["_dmask"] for r in masks)
    if not subsets:
        groups.unpersist()
        return spark.createDataFrame([], _out_schema(queries, donors, query_id, donor_id, payload))

    # Fine quantile cuts once. A cell at level L covers 2^L fine ones, so its index is the fine index shifted right.
    fine_bins = max(2, math.ceil(sum(r["n"] for r in masks) ** 0.5))
    cuts = _quantile_cuts(groups, xs, fine_bins)
    last = max(0, max(len(c) for c in cuts).bit_length() - 1)  # two cells per dimension: every block covers all donors
    binned = _with_bins(groups.select("_dkey", "_pat", "_dmask", "_cnt", *xs), xs, cuts)
    _t = time.time()
    start = _start_levels(binned, d, last, points_per_cell, need)
    _log.debug("knn start levels %s of %d, %.1fs", start, last, time.time() - _t)

    pending = _with_bins(qgroups.withColumn("_bound", F.lit(_INF)), xs, cuts)
    found: list[DataFrame] = []
    bounded: list[DataFrame] = []
    step = 0
    while True:
        levels = {m: min(last, start.get(m, last) + step) for m in patterns}
        final = approximate or all(v == last for v in levels.values())
        _t = time.time()
        res, still = _round(pending, binned, xs, cuts, subsets, levels, need, d, final, max(levels.values()) + BLOCK + MANY <= last)
        if _log.isEnabledFor(logging.DEBUG):
            _log.debug("knn round %s pending %s %.1fs", levels, None if still is None else still.count(), time.time() - _t)
        found.append(res)
        if final:
            break
        if max(min(last, start.get(m, last) + step + 1) for m in patterns) + BLOCK + MANY > last:
            bounded.append(still.where(F.col("_bound") < _INF))
            still = still.where(F.col("_bound") == _INF)
        if still.isEmpty():
            break
        pending = _with_bins(qgroups.join(still, "_qkey"), xs, cuts)
        step += 1

    if bounded:
        left = qgroups.join(reduce(DataFrame.unionByName, bounded), "_qkey")
        _t = time.time()
        found.append(_keep_nearest(_pairs_within_bound(left, binned, xs, cuts, subsets), xs, need).select("_qkey", "_dkey", "_dist"))
        _log.debug("knn within bounds %.1fs", time.time() - _t)

    resolved = found[0]
    for r in found[1:]:
        resolved = resolved.unionByName(r)
    # Expand kept donor groups to ids, attach query ids by coordinate key, rank by (distance, id).
    cand = (resolved.join(groups.select("_dkey", "_members"), "_dkey")
                    .select("_qkey", "_dist", F.explode("_members").alias("_m"))
                    .select("_qkey", "_dist", F.col("_m._did").alias("_did"),
                            *[F.col(f"_m.{c}").alias(c) for c in payload]))
    joined = q.select("_qid", "_qkey").join(cand, "_qkey")
    if exclude_self:
        joined = joined.where(F.col("_qid") != F.col("_did"))
    w = Window.partitionBy("_qid").orderBy("_dist", "_did")
    out = joined.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return out.select(F.col("_qid").alias(query_id), F.col("_rank").cast("int").alias("rank"),
                      F.col("_did").alias(donor_id), F.col("_dist").alias("distance"), *payload)


def _out_schema(queries, donors, query_id, donor_id, payload):
    from pyspark.sql import types as T
    fields = [T.StructField(query_id, queries.schema[query_id].dataType), T.StructField("rank", T.IntegerType()),
              T.StructField(donor_id, donors.schema[donor_id].dataType), T.StructField("distance", T.DoubleType())]
    fields += [T.StructField(c, donors.schema[c].dataType) for c in payload]
    return T.StructType(fields)


def _start_levels(binned: DataFrame, d: int, last: int, points_per_cell: int, need: int) -> dict[int, int]:
    """For each query pattern the finest level whose cells hold ``points_per_cell`` points, as a random donor sees it.

    That occupancy (sum of n_c^2 over the sum of n_c) adapts to correlated and heavy-tailed coordinates. A group of equal
    donors counts for at most the ``need`` of them that a query can use.
    """
    use = F.least(F.col("_cnt"), F.lit(need))
    levels = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_lv")
    cells = binned.select("_pat", "_dmask", use.alias("_n"), *[f"_b{j}" for j in range(d)], levels)
    cells = cells.groupBy("_pat", "_dmask", "_lv", *[F.expr(f"shiftright(_b{j}, _lv)").alias(f"_b{j}") for j in range(d)]
                          ).agg(F.sum("_n").alias("n"))
    occupancy = cells.groupBy("_pat", "_lv").agg((F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).alias("occ")).collect()
    start: dict[int, int] = {}
    for r in occupancy:
        if r["occ"] >= points_per_cell:
            start[r["_pat"]] = min(r["_lv"], start.get(r["_pat"], last))
    return start


def _distance(xs: list[str]) -> Column:
    """Distance of a pair over the coordinates of its subset.

    Rounded to 1e-9 so that distances equal in exact arithmetic tie (and fall back to the id)
    instead of being ordered by floating-point noise.
    """
    sq = sum((F.when(F.col("_s").bitwiseAND(F.lit(1 << j)) > 0, F.pow(F.col(x) - F.col(f"_p{j}"), 2)).otherwise(0.0)
              for j, x in enumerate(xs)), F.lit(0.0))
    return F.round(F.sqrt(F.lit(float(len(xs))) / F.bit_count(F.col("_s")).cast("double") * sq), 9)


def _nearest_in_block(xs: list[str], need: int, around: bool):
    """Pairs of a block's queries with their ``need`` nearest donors there, and all that tie with the last of them.

    With ``around`` a donor counts only in the query's own cell and those next to it.
    """
    d = len(xs)

    def pairs(queries: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        names = ["_qkey", "_dkey", "_cnt", "_s", *xs, *[f"_p{j}" for j in range(d)]]
        if queries.empty or donors.empty:
            return pd.DataFrame(columns=names)
        subset = int(donors["_s"].iloc[0])
        dims = [j for j in range(d) if subset >> j & 1]
        x, p = queries[xs].to_numpy(dtype=float), donors[[f"_p{j}" for j in range(d)]].to_numpy(dtype=float)
        near, cell = queries[[f"_b{j}" for j in range(d)]].to_numpy(dtype=float), donors[[f"_b{j}" for j in range(d)]].to_numpy(dtype=float)
        which, other = [], []
        step = max(1, 1_000_000 // len(p))
        for start in range(0, len(x), step):
            part = slice(start, start + step)
            d2 = sum((x[part, j, None] - p[None, :, j]) ** 2 for j in dims)
            if around:
                for j in dims:
                    d2[np.abs(near[part, j, None] - cell[None, :, j]) > 1] = np.inf
            last = min(need, len(p)) - 1
            limit = np.sqrt(np.partition(d2, last, axis=1)[:, last])
            # A little more than the last distance: the join's rounded distances decide about ties.
            q, o = np.nonzero((d2 <= ((limit + 1e-8) * (1 + 1e-12))[:, None] ** 2) & np.isfinite(d2))
            which.append(q + start)
            other.append(o)
        which, other = np.concatenate(which), np.concatenate(other)
        out = {"_qkey": queries["_qkey"].to_numpy()[which], "_dkey": donors["_dkey"].to_numpy()[other],
               "_cnt": donors["_cnt"].to_numpy()[other], "_s": subset}
        return pd.DataFrame(out | {c: x[which, j] for j, c in enumerate(xs)} | {f"_p{j}": p[other, j] for j in range(d)})[names]
    return pairs


def _block_pairs(pending: DataFrame, groups: DataFrame, xs: list[str], subsets: list[int], need: int, around: bool) -> DataFrame:
    """Each pending query with its nearest donors of every subset, found block by block."""
    from basketlens.session import ship_package
    ship_package(pending.sparkSession)
    cells = [f"_b{j}" for j in range(len(xs))]
    known = [F.col("_s").bitwiseAND(F.lit(1 << j)) > 0 for j in range(len(xs))]
    queries = pending.select("_qkey", F.col("_qmask").alias("_pat"), *xs, *cells, F.explode(F.array(*[F.lit(s) for s in subsets])).alias("_s"))
    queries = queries.where(F.col("_pat").bitwiseAND(F.col("_s")) == F.col("_s")).withColumns(
        {f"_k{j}": F.when(known[j], F.expr(f"shiftright({c}, {BLOCK})")).otherwise(-1) for j, c in enumerate(cells)})
    donors = groups.select("_dkey", "_pat", F.col("_dmask").alias("_s"), "_cnt", *[F.col(x).alias(f"_p{j}") for j, x in enumerate(xs)], *cells)
    for j, c in enumerate(cells):  # a donor at a block's edge is also sent to the next block
        reach = F.array_distinct(F.array(*[F.expr(f"shiftright({c} + {o}, {BLOCK})") for o in (-1, 1)]))
        donors = donors.withColumn(f"_k{j}", F.explode(F.when(known[j], reach).otherwise(F.array(F.lit(-1)))))
    keys = ["_pat", "_s", *[f"_k{j}" for j in range(len(xs))]]
    places = ", ".join(f"{c} double" for c in [*xs, *[f"_p{j}" for j in range(len(xs))]])
    return queries.groupBy(*keys).cogroup(donors.groupBy(*keys)).applyInPandas(
        _nearest_in_block(xs, need, around), f"_qkey string, _dkey string, _cnt long, _s int, {places}")


def _cell_pairs(pending: DataFrame, groups: DataFrame, xs: list[str], subsets: list[int]) -> DataFrame:
    """Each pending query with all donors of the cells around it.

    The pending queries (the side that shrinks round by round) are copied to the 3^|S| cells
    around them; each donor group appears once, in its own cell. Donors farther away than the last
    neighbour found in an earlier round are left out at once.
    """
    d = len(xs)
    combos = []
    for s in subsets:
        dims = [j for j in range(d) if s >> j & 1]
        for offs in itertools.product((-1, 0, 1), repeat=len(dims)):
            o = [0] * d
            for j, v in zip(dims, offs):
                o[j] = v
            combos.append(F.struct(F.lit(s).alias("s"), *[F.lit(o[j]).alias(f"o{j}") for j in range(d)]))
    qcells = (pending.select("_qkey", "_qmask", "_bound", *xs, *[f"_b{j}" for j in range(d)],
                             F.explode(F.array(*combos)).alias("_c"))
                     .where((F.col("_qmask").bitwiseAND(F.col("_c.s"))) == F.col("_c.s"))
                     .select("_qkey", "_bound", F.col("_qmask").alias("_pat"), *xs, F.col("_c.s").alias("_s"),
                             *[F.when((F.col("_c.s").bitwiseAND(F.lit(1 << j))) > 0,
                                      F.col(f"_b{j}") + F.col(f"_c.o{j}")).otherwise(F.lit(-1)).alias(f"_k{j}")
                               for j in range(d)]))
    dcells = groups.select("_dkey", "_pat", F.col("_dmask").alias("_s"), "_cnt", *[F.col(x).alias(f"_p{j}") for j, x in enumerate(xs)],
                           *[F.coalesce(f"_b{j}", F.lit(-1)).alias(f"_k{j}") for j in range(d)])
    return _sent_whole(qcells).join(dcells, ["_pat", "_s", *[f"_k{j}" for j in range(d)]]).where(_distance(xs) <= F.col("_bound"))


def _sent_whole(queries: DataFrame) -> DataFrame:
    return F.broadcast(queries) if queries.limit(SENT_WHOLE + 1).count() <= SENT_WHOLE else queries


def _pairs_within_bound(pending: DataFrame, groups: DataFrame, xs: list[str], cuts: list[list[float]], subsets: list[int]) -> DataFrame:
    """Each pending query with all donors at most ``_bound`` away.

    Such a donor differs by no more than that in any coordinate. For each subset the coordinate is taken where the fewest
    donors do, and the query is copied to the fine cells that it reaches there.
    """
    d = len(xs)
    cell = F.explode(F.array(*[F.struct(F.lit(j).alias("_j"), F.col(f"_b{j}").alias("_k")) for j in range(d)])).alias("_c")
    held = {(r["_j"], r["_k"]): r["count"] for r in groups.select(cell).select("_c.*").groupBy("_j", "_k").count().collect()}
    reach = F.col("_bound") * (1 + 1e-9) + 1e-8  # distances are rounded
    ends = pending.select("_qkey", "_qmask", "_bound", *xs, *[(F.col(x) - reach).alias(f"_from{j}") for j, x in enumerate(xs)],
                          *[(F.col(x) + reach).alias(f"_to{j}") for j, x in enumerate(xs)])
    ends = _with_bins(ends, [f"_from{j}" for j in range(d)], cuts, "_lo")
    ends = _with_bins(ends, [f"_to{j}" for j in range(d)], cuts, "_hi")
    ways = []
    for j in range(d):
        below = np.cumsum([0, *[held.get((j, b), 0) for b in range(len(cuts[j]) + 1)]])
        below = F.split(F.lit(",".join(map(str, below))), ",").cast("array<bigint>")
        ways.append(F.struct((F.element_at(below, F.col(f"_hi{j}") + 2) - F.element_at(below, F.col(f"_lo{j}") + 1)).alias("n"),
                             F.lit(j).alias("j"), F.col(f"_lo{j}").alias("lo"), F.col(f"_hi{j}").alias("hi")))
    best = [F.struct(F.lit(s).alias("s"), F.array_min(F.array(*[w for j, w in enumerate(ways) if s >> j & 1])).alias("way")) for s in subsets]
    queries = ends.select("_qkey", "_qmask", "_bound", *xs, F.explode(F.array(*best)).alias("_c")).where(
        F.col("_qmask").bitwiseAND(F.col("_c.s")) == F.col("_c.s"))
    queries = queries.select("_qkey", "_bound", F.col("_qmask").alias("_pat"), *xs, F.col("_c.s").alias("_s"), F.col("_c.way.j").alias("_j"),
                             F.explode(F.sequence("_c.way.lo", "_c.way.hi")).alias("_k"))
    donors = groups.select("_dkey", "_pat", F.col("_dmask").alias("_s"), "_cnt", *[F.col(x).alias(f"_p{j}") for j, x in enumerate(xs)], cell)
    donors = donors.select("*", "_c.*").drop("_c").where(F.col("_k").isNotNull())
    return _sent_whole(queries).join(donors, ["_pat", "_s", "_j", "_k"]).where(_distance(xs) <= F.col("_bound"))


def _keep_nearest(pairs: DataFrame, xs: list[str], need: int) -> DataFrame:
    """Of each query's pairs the nearest groups up to ``need`` points, and every group tied with the last one kept.

    Ties at the cut are thus later broken by donor id, not by coordinates.
    """
    cand = pairs.select("_qkey", "_dkey", "_cnt", _distance(xs).alias("_dist"))
    w = Window.partitionBy("_qkey").orderBy("_dist", "_dkey")
    cand = cand.withColumn("_before", F.coalesce(
        F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w_all = Window.partitionBy("_qkey")
    cand = cand.withColumn("_cut", F.max(F.when(F.col("_before") < need, F.col("_dist"))).over(w_all))
    return cand.where(F.col("_dist") <= F.col("_cut")).select("_qkey", "_dkey", "_cnt", "_dist")


def _round(pending: DataFrame, groups: DataFrame, xs: list[str], cuts: list[list[float]], subsets: list[int],
           levels: dict[int, int], need: int, d: int, final: bool, blocks: bool) -> tuple[DataFrame, DataFrame | None]:
    """One search round: candidates from neighbouring cells, certified queries out, the rest pending."""
    def coarse(rows: DataFrame, pattern: str) -> DataFrame:
        """Cell indices at the level of the row's pattern."""
        level = F.lit(0)
        for m, lv in levels.items():
            level = F.when(F.col(pattern) == m, F.lit(lv)).otherwise(level)
        return rows.withColumn("_lv", level).withColumns({f"_b{j}": F.expr(f"shiftright(_b{j}, _lv)") for j in range(d)})

    pending, groups = coarse(pending, "_qmask"), coarse(groups, "_pat")
    pairs = _block_pairs(pending, groups, xs, subsets, need, around=final) if blocks else _cell_pairs(pending, groups, xs, subsets)
    kept = _keep_nearest(pairs, xs, need)
    if final:
        return kept.select("_qkey", "_dkey", "_dist"), None
    kept = kept.persist()
    # Distance from each pending query to the edge of its block, smallest over its known coordinates.
    margin = None
    for j, x in enumerate(xs):
        b = F.col(f"_b{j}")
        lo = F.col(x) - _edge(cuts[j], b - F.lit(2), F.col("_lv"))
        hi = _edge(cuts[j], b + F.lit(1), F.col("_lv")) - F.col(x)
        mj = F.when(F.col(x).isNotNull(), F.least(lo, hi)).otherwise(F.lit(_INF))
        margin = mj if margin is None else F.least(margin, mj)
    margins = pending.select("_qkey", margin.alias("_margin"))
    summary = kept.groupBy("_qkey").agg(F.sum("_cnt").alias("_have"), F.max("_dist").alias("_far"))
    status = (margins.join(summary, "_qkey", "left")
                     .withColumn("_ok", F.coalesce((F.col("_have") >= need)
                                                   & (F.col("_far") + F.lit(1e-9) < F.col("_margin")),
                                                   F.lit(False)))
                     .select("_qkey", "_ok", F.when(F.col("_have") >= need, F.col("_far")).otherwise(F.lit(_INF)).alias("_bound")))
    # A reliable checkpoint (one small row per pending query) cuts the lineage, so the plan of
    # round r does not contain every earlier round.
    status = status.checkpoint(eager=True)
    res = kept.join(status.where("_ok").select("_qkey"), "_qkey", "left_semi").select("_qkey", "_dkey", "_dist")
    still = status.where(~F.col("_ok")).select("_qkey", "_bound")
    return res, still


def knn_blocked(points: DataFrame, id_col: str, features: Sequence[str], k: int,
                block_size: int = 2000) -> DataFrame:
    """Exact k nearest other points (Euclidean, ties by id) for many dimensions, all known.

    The grid search needs 3^d cells and suits a handful of dimensions; this one splits the
    points into B blocks by a hash of the id, sends each block pair to one Arrow task that keeps
    a local top-k per point in numpy, and merges the B local lists per point with a group-limited
    window. No pair of points becomes a row. Work is quadratic in the number of points.
    Returns (id, rank, neighbour id, distance).
    """
    from pyspark.sql import types as T
    from basketlens.session import ship_package
    ship_package(points.sparkSession)
    feats = list(features)
    base = points.select(F.col(id_col).cast("string").alias("_id"),
                         *[F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(feats)]).persist()
    n = base.count()
    nb = max(1, math.ceil(n / block_size))
    tagged = base.withColumn("_blk", F.pmod(F.xxhash64("_id"), F.lit(nb)).cast("int"))
    seq = F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("_o")
    xs = [f"_x{j}" for j in range(len(feats))]
    left = tagged.select("*", F.lit(0).alias("_side"), seq).select(
        (F.col("_blk") * nb + F.col("_o")).alias("_pair"), "_side", "_id", *xs)
    right = tagged.select("*", F.lit(1).alias("_side"), seq).select(
        (F.col("_o") * nb + F.col("_blk")).alias("_pair"), "_side", "_id", *xs)

    def local_topk(pdf):
        import numpy as np
        import pandas as pd
        lf, rt = pdf[pdf["_side"] == 0], pdf[pdf["_side"] == 1]
        if lf.empty or rt.empty:
            return pd.DataFrame({"_id": [], "_nid": [], "_dist": []})
        xl, xr = lf[xs].to_numpy(float), rt[xs].to_numpy(float)
        il, ir = lf["_id"].to_numpy(), rt["_id"].to_numpy()
        order_r = np.argsort(ir, kind="stable")
        xr, ir = xr[order_r], ir[order_r]
        out_id, out_nid, out_d = [], [], []
        step = max(1, 2_000_000 // max(1, len(ir)))
        for s0 in range(0, len(il), step):
            d = np.sqrt(((xl[s0:s0 + step, None, :] - xr[None, :, :]) ** 2).sum(axis=2))
            d = np.round(d, 9)
            d[il[s0:s0 + step, None] == ir[None, :]] = np.inf
            kk = min(k, len(ir))
            # Stable sort on distance keeps the id order (ids are sorted) for equal distances.
            idx = np.argsort(d, axis=1, kind="stable")[:, :kk]
            for r in range(idx.shape[0]):
                for c in idx[r]:
                    if np.isfinite(d[r, c]):
                        out_id.append(il[s0 + r])
                        out_nid.append(ir[c])
                        out_d.append(float(d[r, c]))
        return pd.DataFrame({"_id": out_id, "_nid": out_nid, "_dist": out_d})

    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_nid", T.StringType()),
                           T.StructField("_dist", T.DoubleType())])
    cand = left.unionByName(right).groupBy("_pair").applyInPandas(local_topk, schema)
    w = Window.partitionBy("_id").orderBy("_dist", "_nid")
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select(F.col("_id").alias(id_col), F.col("rank").cast("int"), F.col("_nid").alias("neighbour_id"),
                      F.col("_dist").alias("distance"))
