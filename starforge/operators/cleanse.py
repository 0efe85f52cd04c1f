"""Cleansing, imputation and entity extraction.

The order of the rules is part of their meaning: exact duplicates are removed before any
normalisation (rows differing only in code case both survive), then null keys go, codes
are upper-cased, missing medals become the no-medal marker, body measures become
integers, and finally nulls are imputed with means taken over exactly those rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.scalars import lenient_int, round_half_up_int


def dedupe_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all columns by default), nulls equal to nulls.

    Planned as a hash aggregate with a map-side partial step, so a row repeated many
    times collapses before the shuffle.
    """
    return (df.select(*columns) if columns else df).distinct()


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all non-null; the filter reaches the Parquet scan."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def upper_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Upper-case code columns letter by letter; spaces are kept, null stays null."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns with constants; other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def lenient_ints(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn text columns into ints; plain decimals truncate, anything else is null."""
    return df.withColumns({c: lenient_int(c) for c in columns})


def mean_name(column: str) -> str:
    return f"{column.lower()}_mean"


def fill_name(column: str) -> str:
    return f"{column.lower()}_fill"


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the null-skipping mean of each column and that mean rounded half up.

    All means come from a single aggregate (one pass, partial aggregation per task).
    The mean is weighted by row; a column without values gives null for both.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(mean_name(c)) for c in columns])
    return means.select(
        *[F.col(mean_name(c)) for c in columns],
        *[round_half_up_int(mean_name(c)).alias(fill_name(c)) for c in columns],
    )


def measure_sums(df: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """The sum and the number of recorded values of each column, per group: ``<column>_sum``
    and ``<column>_recorded``, with ``rows`` beside them.

    Unlike means, these can be kept and added up: a new delivery brings its own sums, and no
    older one is read again.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(f"{c}_sum") for c in columns),
        *(F.count(c).alias(f"{c}_recorded") for c in columns),
    )


def fill_value(total: int, recorded: int) -> int | None:
    """The mean of ``recorded`` values that add up to ``total``, rounded half up; None for none."""
    return int(Decimal(str(total / recorded)).quantize(Decimal(1), ROUND_HALF_UP)) if recorded else None


def impute_mean(
    df: DataFrame,
    columns: list[str],
    fixed: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Fill nulls with each column's rounded mean, or with a caller-fixed value.

    ``fixed`` maps a column to an integer fill; a missing entry or None means "use the
    computed mean".  The computed fills are one row, read into the plan as a single scalar
    subquery: it runs once (sharing the input's shuffle with the main plan) and, unlike a
    join, leaves the planner's size estimate of the rows unchanged.  When every column has
    a fixed fill, no mean is computed at all.
    """
    fixed = dict(fixed or {})
    computed = [c for c in columns if fixed.get(c) is None]
    fills = None
    if computed:
        packed = column_means(df, computed).select(F.struct(*[fill_name(c) for c in computed]).alias("fills"))
        fills = packed.scalar()
    return df.withColumns(
        {
            c: F.coalesce(
                F.col(c),
                fills.getField(fill_name(c)) if c in computed else F.lit(int(fixed[c])).cast("int"),
            )
            for c in columns
        }
    )


def prepare_entries(
    raw: DataFrame,
    columns: list[str],
    key_columns: list[str],
    code_columns: list[str],
    constants: Mapping[str, object],
    int_columns: list[str],
) -> DataFrame:
    """Dedupe, drop null keys, upper-case codes, fill constants, cast to int, in order."""
    df = dedupe_rows(raw, columns)
    df = drop_null_keys(df, key_columns)
    df = upper_codes(df, code_columns)
    df = fill_constants(df, constants)
    return lenient_ints(df, int_columns)


def extract_entity(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``: the members of one entity."""
    return df.select(*columns).distinct()


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    columns: list[str],
) -> DataFrame:
    """One row per key: the row greatest in ``order_by`` (all descending, nulls last).

    Computed as ``max(struct(...))`` per key.  Struct ordering compares field by field with
    null lowest and text by binary value, which is exactly "descending, nulls last".  A
    max is a partial aggregate, so a key holding a large share of the rows is reduced on
    the map side instead of being sorted in a single task.
    """
    rest = [c for c in columns if c not in keys and c not in order_by]
    fields = order_by + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in fields]).select(
        *columns
    )
