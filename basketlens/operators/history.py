"""What was known about a customer at the moment an order was placed, for models that must not look ahead.

An order line counts from the moment after it was loaded until a later version of the same order replaces it. Each version
thus adds its figures to its customer's at one moment and takes them away at another, and what was known at an order's date
is a running sum. Sums run within an hour first and then over the hours, so a customer with a large share of all orders is
spread over many tasks. The date of the last order isn't a sum. It is a running maximum for versions that were never
replaced by another date or customer; the few others are looked up by the stretches of time in which they held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.core import is_return, missing_as_null

HOUR = 3_600_000_000
DAY = 24 * HOUR
_FAN = 16  # a stretch of time has so many parts, and so on down to the microsecond
_LEVELS = 13
_SUMS = ["n", "returns", "spend"]
_MONEY = "decimal(28,8)"


def _micros(moment: str) -> Column:
    """Microseconds since 1970 of a timestamp without a zone, whatever the session's zone is."""
    return F.expr(f"unix_date(CAST({moment} AS date)) * {DAY} + hour({moment}) * {HOUR} + minute({moment}) * 60000000L "
                  f"+ CAST(extract(SECOND FROM {moment}) * 1000000 AS bigint)")


def _versions(lines: DataFrame) -> DataFrame:
    """Every version of every order with the time it held, and the customer and date of the order's latest version."""
    rows = lines.select("OrderID", F.col("CustomerID").alias("customer"), _micros("LoadedAt").alias("loaded"), _micros("Date").alias("date"),
                        is_return("OrderStatus").alias("returns"), missing_as_null("TotalPrice").cast(_MONEY).alias("spend"))
    rows = rows.dropDuplicates(["OrderID", "loaded"]).withColumns({"since": F.col("loaded") + 1, "n": F.lit(1), "spend": F.coalesce("spend", F.lit(0).cast(_MONEY))})
    order = Window.partitionBy("OrderID").orderBy("loaded")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"until": F.lead("since").over(order), "latest": F.last(F.struct("customer", "date")).over(whole)})
    other = ~F.struct("customer", "date").eqNullSafe(F.col("latest"))
    replaced = F.max(other).over(order.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("replaced", replaced).withColumn(
        "lasting", ~F.col("replaced") & F.coalesce(F.lag("replaced").over(order), F.lit(True)))


def _both(a: Column, b: Column) -> Column:
    """The lesser of two if there are two."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def _running(rows: DataFrame, by: list[str], order: list[str], first: str, second: Column | None, before: bool) -> DataFrame:
    """Running sums, and the two greatest of ``first``, up to each row or up to the one before it."""
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    frame = earlier if before else earlier.rowsBetween(Window.unboundedPreceding, 0)
    beaten = _both(F.col(first), F.max(first).over(earlier))  # whatever isn't the greatest any more, or never was
    rows = rows.withColumn("beaten", beaten if second is None else F.greatest(beaten, second))
    return rows.withColumns({**{f"sum_{c}": F.sum(c).over(frame) for c in _SUMS}, "top": F.max(first).over(frame), "next": F.max("beaten").over(frame)})


def _stretches(start: Column, end: Column) -> Column:
    """The fewest aligned stretches of time that make up ``start`` to before ``end``, as (level, place)."""
    out = []
    inner = None
    for level in range(_LEVELS, -1, -1):
        size = _FAN ** level
        low, high = F.ceil(start / size).cast("long"), F.floor(end / size).cast("long")
        span = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
        if inner is None:
            places = span(low, high)
        else:
            a, b = inner[0] * _FAN, inner[1] * _FAN
            places = F.when(a < b, F.concat(span(low, a), span(b, high))).otherwise(span(low, high))
        out.append(F.arrays_zip(F.array_repeat(F.lit(level), F.size(places)).alias("level"), places.alias("place")))
        inner = low, high
    return F.concat(*out)


def _last_of_replaced(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """Per asked order the latest date, not after its own, among versions that held then but were replaced later."""
    held = versions.where("replaced AND until IS NOT NULL AND date IS NOT NULL AND customer IS NOT NULL").withColumn("start", F.greatest("since", "date")).where("start < until")
    held = held.select("customer", "OrderID", "date", F.inline(_stretches(F.col("start"), F.col("until"))))
    # The latest two orders of a stretch are enough: one of them isn't the order that asks.
    best = held.groupBy("customer", "level", "place", "OrderID").agg(F.max("date").alias("date"))
    rank = F.row_number().over(Window.partitionBy("customer", "level", "place").orderBy(F.desc("date"), "OrderID"))
    best = best.withColumn("rank", rank).where("rank <= 2").select("customer", "level", "place", F.col("OrderID").alias("other"), "date")
    looked = asked.join(held.select("customer").distinct(), "customer", "left_semi").select(
        "OrderID", "customer", F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("t") / _FAN ** k).cast("long").alias("place"))
                                                  for k in range(_LEVELS + 1)])))
    return looked.join(best, ["customer", "level", "place"]).where("other <> OrderID").groupBy("OrderID").agg(F.max("date").alias("replaced_date"))


def order_history(lines: DataFrame) -> DataFrame:
    """Per order what was known of its customer's other orders when it was placed.

    ``lines`` are all loaded versions of all orders; the greatest LoadedAt is an order's current version, whose Date and
    CustomerID count for the question. Only versions loaded strictly before that Date answer it, each order by its latest one.
    Returns PriorOrders, PriorReturns, PriorReturnRate, PriorSpend and DaysSinceLastOrder; all null without date or customer.
    """
    versions = _versions(lines)
    held = (F.col("customer") == F.col("latest.customer")) & (F.col("since") <= F.col("latest.date")) & (
        F.col("until").isNull() | (F.col("latest.date") < F.col("until")))
    asked = versions.groupBy("OrderID").agg(F.first("latest").alias("latest"), *[
        F.sum(F.when(held, F.col(c)).otherwise(F.lit(0).cast(_MONEY if c == "spend" else "int"))).alias(f"own_{c}") for c in _SUMS])
    asked = asked.select("OrderID", "latest.customer", F.col("latest.date").alias("t"), *[f"own_{c}" for c in _SUMS])
    questions = asked.where("customer IS NOT NULL AND t IS NOT NULL")

    none = {"n": F.lit(0), "returns": F.lit(0), "spend": F.lit(0).cast(_MONEY)}
    last = F.when(F.col("lasting"), F.struct("date", "OrderID"))
    last = F.when(F.col("date").isNotNull(), last)
    late = F.col("date") > F.col("since")
    event = lambda t, sums, best: F.struct(t.alias("t"), *[sums[c].cast(_MONEY if c == "spend" else "int").alias(c) for c in _SUMS], best.alias("best"))
    events = F.array(event(F.col("since"), {c: F.col(c) for c in _SUMS}, F.when(~late, last)),
                     F.when(F.col("until").isNotNull(), event(F.col("until"), {c: -F.col(c) for c in _SUMS}, F.when(F.lit(False), last))),
                     F.when(late & F.col("lasting"), event(F.col("date"), none, last)))
    known = versions.where("customer IS NOT NULL").select("customer", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")).select(
        "customer", F.lit(0).alias("asks"), F.lit(None).cast("string").alias("OrderID"), "e.*")
    rows = known.unionByName(questions.select("customer", F.lit(1).alias("asks"), "OrderID", "t", *[c.alias(k) for k, c in none.items()]),
                             allowMissingColumns=True).withColumn("hour", F.floor(F.col("t") / HOUR).cast("long"))
    inside = _running(rows, ["customer", "hour"], ["t", "asks"], "best", None, before=False)
    hours = inside.groupBy("customer", "hour").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("best").alias("best"), F.max("beaten").alias("second"))
    before = _running(hours, ["customer"], ["hour"], "best", F.col("second"), before=True).select(
        "customer", "hour", *[F.col(f"sum_{c}").alias(f"before_{c}") for c in _SUMS], F.col("top").alias("before_top"), F.col("next").alias("before_next"))
    answers = inside.where("asks = 1").join(before, ["customer", "hour"])
    top, second = F.greatest("top", "before_top"), F.greatest(F.col("next"), F.col("before_next"), _both(F.col("top"), F.col("before_top")))
    answers = answers.select("OrderID", *[(F.col(f"sum_{c}") + F.coalesce(f"before_{c}", F.lit(0))).alias(f"all_{c}") for c in _SUMS],
                             F.when(top["OrderID"] == F.col("OrderID"), second["date"]).otherwise(top["date"]).alias("last_date"))
    answers = asked.join(answers, "OrderID", "left").join(_last_of_replaced(versions, questions), "OrderID", "left")
    prior = {c: F.col(f"all_{c}") - F.col(f"own_{c}") for c in _SUMS}
    return answers.select(
        "OrderID", prior["n"].cast("long").alias("PriorOrders"), prior["returns"].cast("long").alias("PriorReturns"),
        F.try_divide(prior["returns"].cast("double"), prior["n"].cast("double")).alias("PriorReturnRate"),
        prior["spend"].cast("double").alias("PriorSpend"),
        F.floor((F.col("t") - F.greatest("last_date", "replaced_date")) / DAY).cast("long").alias("DaysSinceLastOrder"))
