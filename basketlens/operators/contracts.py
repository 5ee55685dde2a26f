"""Data contracts: per-column rules checked against a table, failures reported, data untouched.

Rules are a small table (RuleSet, ColumnName, DtypeCheck, MinValue, MaxValue, AllowedValues,
Nullable). Presence and type come from the schema; every other check is a ``count_if`` in
one aggregate over the data, so validating costs a single pass however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURE_SCHEMA = "column string, check string, n_bad bigint, detail string"


@dataclass(frozen=True)
class ColumnRule:
    name: str
    dtype_check: str  # 'numeric', 'datetime' or 'string'
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: tuple[str, ...] | None = None
    nullable: bool = False


def load_rules(rules_df: DataFrame, rule_set: str) -> list[ColumnRule]:
    """Rules of one set, in column-name order; duplicate rule rows count once."""
    rows = (rules_df.where(F.col("RuleSet") == rule_set)
                    .select("ColumnName", "DtypeCheck", "MinValue", "MaxValue", "AllowedValues", "Nullable")
                    .dropDuplicates(["ColumnName"]).orderBy("ColumnName").collect())
    return [ColumnRule(r["ColumnName"], r["DtypeCheck"],
                       None if r["MinValue"] is None or r["MinValue"] != r["MinValue"] else float(r["MinValue"]),
                       None if r["MaxValue"] is None or r["MaxValue"] != r["MaxValue"] else float(r["MaxValue"]),
                       None if r["AllowedValues"] is None else tuple(r["AllowedValues"]),
                       bool(r["Nullable"])) for r in rows]


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _datetime(dt: T.DataType) -> bool:
    return isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType))


def _missing(df: DataFrame, c: str):
    x = F.col(c)
    dt = df.schema[c].dataType
    return (x.isNull() | F.isnan(x)) if isinstance(dt, (T.DoubleType, T.FloatType)) else x.isNull()


def validate(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """One row per failure: column, check, n_bad (0 for presence and dtype), detail.

    Check order per rule: presence (absent column skips the rest), nullability, dtype
    (a failed type check skips the bounds), min_bound, max_bound, allowed_values.
    """
    spark = df.sparkSession
    present = set(df.columns)
    plan: list[tuple[ColumnRule, str, object]] = []  # (rule, check, aggregate or None)
    for r in rules:
        if r.name not in present:
            plan.append((r, "presence", None))
            continue
        dt = df.schema[r.name].dataType
        x = F.col(r.name)
        if not r.nullable:
            plan.append((r, "nullability", F.count_if(_missing(df, r.name))))
        type_ok = True
        if r.dtype_check == "numeric" and not _numeric(dt):
            plan.append((r, "dtype", None))
            type_ok = False
        elif r.dtype_check == "datetime" and not _datetime(dt):
            plan.append((r, "dtype", None))
            type_ok = False
        if type_ok and _numeric(dt):
            v = F.when(~_missing(df, r.name), x.cast("double"))
            if r.min_value is not None:
                plan.append((r, "min_bound", F.count_if(v < F.lit(r.min_value))))
            if r.max_value is not None:
                plan.append((r, "max_bound", F.count_if(v > F.lit(r.max_value))))
        if r.allowed_values is not None:
            allowed = F.array(*[F.lit(a) for a in r.allowed_values])
            xs = x.cast("string")
            plan.append((r, "allowed_values", F.count_if(xs.isNotNull() & ~F.array_contains(allowed, xs))))
    aggs = [(i, a) for i, (_, _, a) in enumerate(plan) if a is not None]
    counts = df.agg(*[a.alias(f"c{i}") for i, a in aggs]).first() if aggs else None
    failures = []
    for i, (r, check, a) in enumerate(plan):
        if a is None:
            detail = ("column is missing" if check == "presence"
                      else f"expected {r.dtype_check}, found {df.schema[r.name].dataType.simpleString()}")
            failures.append((r.name, check, 0, detail))
            continue
        n = int(counts[f"c{i}"])
        if n == 0:
            continue
        if check == "nullability":
            detail = f"{n} null values in a non-nullable column"
        elif check == "min_bound":
            detail = f"{n} values below {r.min_value}"
        elif check == "max_bound":
            detail = f"{n} values above {r.max_value}"
        else:
            detail = f"{n} values outside the allowed list"
        failures.append((r.name, check, n, detail))
    return spark.createDataFrame(failures, FAILURE_SCHEMA)


def unexpected_values(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Per rule with an allowed list on a present column: values outside it, with their counts."""
    parts = []
    for r in rules:
        if r.allowed_values is None or r.name not in df.columns:
            continue
        xs = F.col(r.name).cast("string")
        allowed = F.array(*[F.lit(a) for a in r.allowed_values])
        parts.append(df.where(xs.isNotNull() & ~F.array_contains(allowed, xs))
                       .groupBy(xs.alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(r.name).alias("column"), "value", F.col("n_rows").cast("bigint")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, value string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_failures(failures: DataFrame, path: str) -> None:
    """Write the failure report as CSV with a header, even when there are no failures."""
    failures.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
