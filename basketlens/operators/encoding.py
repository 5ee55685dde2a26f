"""One-hot encoding with a learned vocabulary.

Fit: unpivot the category columns and count each (column, value); the vocabulary is every
distinct non-NULL value, sorted in binary string order. Apply: one 0/1 column per level,
``<column>_<value>``; NULL and unseen values encode as all zeros, so the fitted encoder
also applies to new or streaming rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.reports import unpivot_values


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, level, n_rows) for every non-NULL value."""
    long = unpivot_values(df, [], columns, "column", "level").where(F.col("level").isNotNull())
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct values per column."""
    rows = level_counts(df, columns).select("column", "level").collect()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        vocab[r["column"]].append(r["level"])
    for c in columns:
        vocab[c] = sorted(vocab[c], key=lambda s: s.encode("utf-8"))
    return vocab


def dummy_names(vocab: dict[str, list[str]]) -> dict[tuple[str, str], str]:
    """``column_level`` per level. Spark resolves names case-insensitively, so a name that
    collides with an earlier one ignoring case (``vip25`` after ``VIP25``) gets ``__2``, ``__3``..."""
    seen: dict[str, int] = {}
    out = {}
    for c, levels in vocab.items():
        for lv in levels:
            name = f"{c}_{lv}"
            k = name.lower()
            seen[k] = seen.get(k, 0) + 1
            out[(c, lv)] = name if seen[k] == 1 else f"{name}__{seen[k]}"
    return out


def one_hot(df: DataFrame, vocab: dict[str, list[str]], drop_source: bool = True,
            dtype: str = "int") -> DataFrame:
    """Append one 0/1 column per learned level; unseen and NULL values give all zeros."""
    names = dummy_names(vocab)
    exprs = []
    for c, levels in vocab.items():
        for lv in levels:
            exprs.append(F.when(F.col(c) == F.lit(lv), F.lit(1)).otherwise(F.lit(0)).cast(dtype)
                         .alias(names[(c, lv)]))
    keep = [F.col(x) for x in df.columns if not (drop_source and x in vocab)]
    return df.select(*keep, *exprs)


def one_hot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Vocabulary report: column, level, dummy_name, position (binary order, from 1), n_rows."""
    from pyspark.sql import Window
    counts = level_counts(df, columns)
    # Rank levels within their column; a category column's level list is small.
    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary"))
    return counts.select("column", "level", F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("dummy_name"),
                         F.row_number().over(w).cast("int").alias("position"), "n_rows")
