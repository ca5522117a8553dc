"""Counting, share, top-k and roll-up operators over incident rows.

Every count is a row count: repeated rows each count and ``CANTIDAD`` is
ignored unless a report says otherwise. Groups compare exactly as stored,
and a null key is a group of its own. All operators aggregate with Spark's
partial/final hash aggregation, so a hot key (one department holding a
large share of rows) is collapsed map-side before the shuffle; windows only
ever run over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numeric import percent_half_up, ratio_half_up


def _rows() -> Column:
    return F.count(F.lit(1))


def _key_order(keys: list[str]) -> list[Column]:
    """Ascending code-point order with nulls first, for deterministic ties."""
    return [F.col(k).asc_nulls_first() for k in keys]


def count_by(df: DataFrame, keys: str | list[str], name: str = "TOTAL") -> DataFrame:
    """Number of rows per distinct key, unordered."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(_rows().alias(name))


def share_by(
    df: DataFrame,
    keys: str | list[str],
    *,
    name: str = "TOTAL",
    share: str = "PORCENTAJE",
    digits: int = 2,
    ordered: bool = True,
) -> DataFrame:
    """Rows per key and their percentage of all rows, rounded half up.

    The denominator is the sum of the group counts, taken by a scalar
    subquery over the same aggregate, so the input is scanned once and no
    row is moved to a single partition. Sorted by count descending, then by
    key ascending with nulls first, unless ``ordered`` is false.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = count_by(df, keys, name)
    whole = counts.agg(F.sum(name)).scalar()
    out = counts.withColumn(share, percent_half_up(F.col(name), whole, digits))
    if ordered:
        out = out.orderBy(F.col(name).desc(), *_key_order(keys))
    return out


def top_k(df: DataFrame, keys: str | list[str], k: int, name: str = "TOTAL") -> DataFrame:
    """The ``k`` most frequent keys, ties broken by key ascending, nulls first.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``k`` and only those are merged, with no full sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return count_by(df, keys, name).orderBy(F.col(name).desc(), *_key_order(keys)).limit(k)


def sorted_counts(df: DataFrame, keys: str | list[str], name: str = "TOTAL") -> DataFrame:
    """Every key with its count, largest first, ties by key ascending, nulls first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return count_by(df, keys, name).orderBy(F.col(name).desc(), *_key_order(keys))


def ordered_counts(df: DataFrame, key: str, order: list[str], name: str = "TOTAL") -> DataFrame:
    """Count per key, listed in a fixed order of key values; absent keys stay absent."""
    rank = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(key))
    return count_by(df, key, name).orderBy(rank, F.col(key).asc_nulls_first()).select(key, name)


def share_within(
    df: DataFrame,
    keys: list[str],
    within: list[str],
    *,
    name: str = "TOTAL",
    share: str = "PORCENTAJE",
    digits: int = 2,
) -> DataFrame:
    """Rows per ``keys`` and their percentage of the rows of their ``within`` group.

    The group total is a window sum over the aggregated counts, partitioned
    by ``within``; it never touches raw rows.
    """
    counts = count_by(df, keys, name)
    group_total = F.sum(name).over(Window.partitionBy(*within))
    return counts.withColumn(share, percent_half_up(F.col(name), group_total, digits))


def top_per_group(
    df: DataFrame,
    group: str | list[str],
    value: str,
    *,
    name: str = "TOTAL",
    group_total: str = "TOTAL_GRUPO",
) -> DataFrame:
    """Most frequent ``value`` per ``group``; ties go to the smallest value, nulls first.

    Counts (group, value) pairs with partial aggregation, then ranks the
    few values of each group with a window over that small result.
    """
    groups = [group] if isinstance(group, str) else list(group)
    counts = count_by(df, [*groups, value], name)
    w = Window.partitionBy(*groups)
    ranked = counts.withColumns(
        {
            "_rank": F.row_number().over(w.orderBy(F.col(name).desc(), F.col(value).asc_nulls_first())),
            group_total: F.sum(name).over(w),
        }
    )
    return ranked.where(F.col("_rank") == 1).select(*groups, value, name, group_total)


def rollup_counts(df: DataFrame, keys: list[str], *, name: str = "TOTAL", level: str = "NIVEL") -> DataFrame:
    """Counts per full key, per key prefix and overall, in one aggregate.

    ``level`` is the number of rolled-up keys (0 for full keys), which tells
    a subtotal row from a real null key.
    """
    depth = sum((F.grouping(k) for k in keys[1:]), F.grouping(keys[0]))
    rolled = df.rollup(*keys).agg(_rows().alias(name), depth.cast("int").alias(level)).select(level, *keys, name)
    # ROLLUP gives no grand-total row for an empty input. Adding a zero grand-total
    # row and summing again over the small rolled-up result keeps one scan of the
    # input and always yields that row.
    zero = df.sparkSession.range(1).select(
        F.lit(len(keys)).alias(level),
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit(0).cast("long").alias(name),
    )
    return rolled.unionByName(zero).groupBy(level, *keys).agg(F.sum(name).alias(name))


def change_over_previous(
    df: DataFrame,
    group: str,
    period: str,
    *,
    name: str = "TOTAL",
    previous: str = "TOTAL_ANTERIOR",
    change: str = "VARIACION_PCT",
    digits: int = 2,
) -> DataFrame:
    """Rows per (group, integer period) with the count of period - 1 and the change in percent.

    The previous count comes from ``lag`` over the aggregated counts and is
    kept only when the prior row is exactly the preceding period.
    """
    counts = count_by(df.where(F.col(period).isNotNull()), [group, period], name)
    w = Window.partitionBy(group).orderBy(period)
    prior = F.when(F.lag(period).over(w) == F.col(period) - 1, F.lag(name).over(w))
    out = counts.withColumn(previous, prior)
    return out.withColumn(
        change, ratio_half_up(F.col(name) - F.col(previous), F.col(previous), 100, digits)
    ).select(group, period, name, previous, change)


def count_and_sum(df: DataFrame, keys: str | list[str], measure: str, *, name: str = "TOTAL", total: str) -> DataFrame:
    """Rows per key and the sum of ``measure`` (nulls skipped, null if all null)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(_rows().alias(name), F.sum(measure).cast("long").alias(total))


def approx_distinct_by(
    df: DataFrame, keys: str | list[str], value: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct ``value``s per key.

    The sketch is merged map-side, so a hot key costs one small sketch per
    task; ``rsd`` is the relative standard deviation of the estimate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def spelling_variants(df: DataFrame, columns: list[str], key, *, name: str = "TOTAL") -> DataFrame:
    """Each distinct spelling of ``columns`` with its count, grouped under a matching key.

    ``key`` maps a text column to the key that groups spellings read as the
    same value. The columns are stacked (one row per column and value), so
    the table scan happens once; the variant count per key is a window over
    the aggregated spellings only.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("COLUMNA"), F.col(c).alias("VARIANTE")) for c in columns]))
    stacked = df.select(pairs.alias("_v")).select("_v.COLUMNA", "_v.VARIANTE").where(F.col("VARIANTE").isNotNull())
    counts = stacked.groupBy("COLUMNA", "VARIANTE").agg(_rows().alias(name)).withColumn("CLAVE", key(F.col("VARIANTE")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("COLUMNA", "CLAVE"))
    return counts.withColumn("VARIANTES", variants).select("COLUMNA", "CLAVE", "VARIANTE", name, "VARIANTES")


def label_consistency(df: DataFrame, entity: str, columns: list[str], key, *, name: str = "TOTAL") -> DataFrame:
    """Per entity: rows, distinct exact spellings of ``columns``, and distinct values after folding.

    ``key`` folds a text column (case, blanks, accents). More spellings than
    folded values means inconsistent spelling; more than one folded value
    means the entity really reported different labels. Spellings are
    counted per entity first (partial aggregation), so the distinct count
    runs over that small table, never over raw rows.
    """
    spelled = df.groupBy(entity, *columns).agg(_rows().alias("_n"))
    folded = F.struct(*[key(F.col(c)).alias(c) for c in columns])
    return spelled.groupBy(entity).agg(
        F.sum("_n").alias(name),
        _rows().alias("GRAFIAS"),
        F.count_distinct(folded).alias("LUGARES"),
    )
