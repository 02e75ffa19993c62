"""Skew-aware joins that preserve each row of a large table exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    broadcast,
    col,
    desc,
    last,
    lit,
    struct,
)

from tiermart.operators.latest import window_by_key
from tiermart.operators.skew import SALT, find_all_hot_keys, find_hot_keys
from tiermart.schemas import quoted
from tiermart.storage.sizing import is_small, materialize


def lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
    computed: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join a dimension that has at most one row per key; see `lookup_all`."""
    return lookup_all(
        df,
        (dimension_df, join_keys),
        keys_from=keys_from,
        computed=computed,
        tasks=tasks,
    )


def lookup_all(
    df: DataFrame,
    *dimensions: tuple[DataFrame, Sequence[str]],
    keys_from: DataFrame | None = None,
    computed: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join several dimensions to `df`, each on its own join keys.

    Small dimensions are broadcast. Larger ones use a shuffle join in which hot keys are salted
    and only those keys' dimension rows are replicated across the salt buckets.

    Hot keys are detected in the key columns of `df`, or of `keys_from`, the stored table they
    derive from. If there is no such table, set `computed` to materialize narrow inputs instead of
    computing them twice. `tasks` overrides Spark's partition count for shuffle joins.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, keys, "left")

    small_dims, large_dims = [], []
    for dimension_df, join_keys in dimensions:
        lookup_df = materialize(dimension_df) if computed else dimension_df
        (small_dims if is_small(lookup_df) else large_dims).append(
            (lookup_df, list(join_keys))
        )

    joined_df = materialize(df) if computed and large_dims else df
    key_source_df = joined_df if keys_from is None else keys_from
    hot_keys_per_dim = find_all_hot_keys(
        key_source_df, [join_keys for _, join_keys in large_dims]
    )
    for (lookup_df, join_keys), hot_keys in zip(large_dims, hot_keys_per_dim):
        if hot_keys:
            joined_df = shuffle_join(
                hot_keys.scatter(joined_df),
                hot_keys.replicate(lookup_df),
                [*join_keys, SALT],
            )
            joined_df = joined_df.drop(SALT)
        else:
            joined_df = shuffle_join(joined_df, lookup_df, join_keys)
    for lookup_df, join_keys in small_dims:
        joined_df = joined_df.join(broadcast(lookup_df), join_keys, "left")

    dimension_cols = (
        name for dimension_df, _ in dimensions for name in dimension_df.columns
    )
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *dimension_cols]))
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    join_keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
    *,
    same_day: bool = True,
    one_row_per_day: bool = False,
) -> DataFrame:
    """Join each row to its key's latest history record on or before `date_col`.

    If `same_day` is false, only earlier dates match. Null dates sort before all others. Unmatched
    rows and rows with a null key get nulls. `history_df` must be unique by key and `valid_from_col`.

    Both sides are unioned, sorted and forward-filled, which avoids joining each row to its key's
    full history. Hot keys are salted, with their history replicated to each bucket. Hot key
    detection materializes `df` if it is large. Set `one_row_per_day` to skip both detection and
    materialization when `df` has at most one row per key and day.
    """
    if not one_row_per_day:
        df = materialize(df)
    state_cols = [column for column in history_df.columns if column not in join_keys]
    states_df = history_df.dropna(subset=list(join_keys)).select(
        *join_keys,
        col(valid_from_col).alias("_day"),
        lit(False).alias("_asks"),
        struct(*state_cols).alias("_state"),
    )
    probe_df = df.withColumns({"_day": col(date_col), "_asks": lit(True)})
    partition_cols = list(join_keys)
    if not one_row_per_day and (hot_keys := find_hot_keys(df, join_keys)):
        probe_df = hot_keys.scatter(probe_df)
        states_df = hot_keys.replicate(states_df)
        partition_cols = [*join_keys, SALT]

    fill_window = (
        window_by_key(partition_cols)
        .orderBy(asc_nulls_first("_day"), asc("_asks") if same_day else desc("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        probe_df.unionByName(states_df, allowMissingColumns=True)
        .withColumn("_state", last("_state", ignorenulls=True).over(fill_window))
        .filter("_asks")
        .select(*df.columns, "_state.*")
    )
