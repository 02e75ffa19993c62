"""Derive a change data capture (CDC) feed from a series of full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from tiermart.operators.joins import lookup
from tiermart.operators.latest import latest_by_key
from tiermart.operators.ordering import number_rows


def diff_snapshots(
    snapshots_df: DataFrame,
    time_col: str,
    key: str,
    attributes: Sequence[str],
    tiebreaker: str,
) -> DataFrame:
    """Diff each snapshot against the previous one, treating all keys in the first as added.

    Rows with the same `time_col` form a snapshot, which is deduplicated by key, keeping the highest
    `tiebreaker`. The result has `time_col`, `key`, a `change_type` of 'added', 'changed' or
    'removed', and the before and after attributes as the structs `old` and `new`. All snapshots
    are compared in a single sort, with at most one row per key and snapshot.
    """
    snapshot_index_df = number_rows(
        snapshots_df.select(time_col).distinct(), [time_col], "nth"
    )
    states_df = lookup(
        latest_by_key(snapshots_df, [key, time_col], [tiebreaker]),
        snapshot_index_df,
        [time_col],
    )

    index = col("nth")
    state = struct(*attributes)
    old = col("old")
    new = col("new")
    key_window = Window.partitionBy(key).orderBy(index)
    transitions_df = states_df.select(
        key,
        index,
        when(
            lag(index).over(key_window) == index - 1, lag(state).over(key_window)
        ).alias("old"),
        state.alias("new"),
        lead(index).over(key_window).eqNullSafe(index + 1).alias("stays"),
    )
    upsert_event = struct(index, old, new)
    delete_event = struct(
        (index + 1).alias("nth"), new.alias("old"), lit(None).alias("new")
    )
    changes_df = transitions_df.select(
        key, inline(array(upsert_event, when(~col("stays"), delete_event)))
    ).filter(~old.eqNullSafe(new))

    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        lookup(changes_df, snapshot_index_df, ["nth"])
        .filter(col(time_col).isNotNull())
        .select(time_col, key, change_type.alias("change_type"), old, new)
    )
