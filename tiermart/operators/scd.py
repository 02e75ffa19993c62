"""Slowly changing dimensions: Type 1 (overwrite in place) and Type 2 (keep history).

Each merge takes the target dimension and a source with one row per natural key, and returns the
updated dimension with a `merge_action` column recording the outcome for each row. An initial load
is a merge into an empty target. Merges are idempotent.

A merge first computes the change set, then applies only those changes to the target. Most nightly
change sets are small enough to broadcast, so the history is rewritten without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    every,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from tiermart.operators.joins import lookup
from tiermart.operators.ordering import number_rows
from tiermart.storage.sizing import materialize

MERGE_ACTION = "merge_action"
_SOURCE = "_source"
_NEEDS_ROW = "_needs_row"

Comparison = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Dimension:
    """A dimension's columns and its Type 2 change detection rules.

    A change in a `tracked` column creates a new version; changes to or from null count only if
    `nulls_differ` is set. `corrected` columns are overwritten on current rows instead. With
    `close_absent`, members missing from the source are closed.
    """

    key: str
    surrogate: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    corrected: tuple[str, ...] = ()
    nulls_differ: bool = False
    close_absent: bool = False

    def __post_init__(self):
        unknown_cols = {*self.tracked, *self.corrected} - set(self.attributes)
        if unknown_cols:
            raise ValueError(
                f"{sorted(unknown_cols)} are not attributes of the dimension"
            )

    def differs(self, old: Column, new: Column) -> Column:
        """Return whether changing a tracked column from `old` to `new` creates a new version."""
        return (
            _is_distinct(old, new)
            if self.nulls_differ
            else _is_distinct_non_null(old, new)
        )


def _is_distinct(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def _is_distinct_non_null(old: Column, new: Column) -> Column:
    return coalesce(old != new, lit(False))


def _any_differs_from_source(columns: Sequence[str], compare: Comparison) -> Column:
    conditions = (compare(col(name), col(_SOURCE)[name]) for name in columns)
    return isnotnull(_SOURCE) & reduce(or_, conditions, lit(False))


def _any_current_differs_from_source(
    columns: Sequence[str], compare: Comparison
) -> Column:
    return _any_differs_from_source(
        columns, lambda values, new: exists(values, lambda x: compare(x, new))
    )


def _pack_attributes(
    df: DataFrame, dimension: Dimension, struct_col: str = _SOURCE
) -> DataFrame:
    return df.select(dimension.key, struct(*dimension.attributes).alias(struct_col))


def _build_source_updates(
    columns: Sequence[str], condition: Column
) -> dict[str, Column]:
    return {
        name: when(condition, col(_SOURCE)[name]).otherwise(col(name))
        for name in columns
    }


def _join_current_with_source(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Full-outer-join the target's current values with the source, giving one row per member.

    Corrupt history may have any number of current rows per member. For each attribute, only the
    min, the max and a null (if present) are kept: a current row differs from the source if and
    only if one of these does.
    """
    current_values = (
        array(F.min(name), F.max(name), when(every(isnotnull(name)), F.min(name)))
        for name in dimension.attributes
    )
    return (
        target_df.filter("is_current")
        .groupBy(dimension.key)
        .agg(count("*"), *current_values)
        .toDF(dimension.key, "current_rows", *dimension.attributes)
        .join(_pack_attributes(source_df, dimension), dimension.key, "full")
    )


def assign_surrogate_keys(
    new_df: DataFrame,
    order_by: Sequence[Column | str],
    surrogate_key: str,
    target_df: DataFrame,
) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys starting after the target's maximum."""
    max_row = target_df.select(surrogate_key).orderBy(desc(surrogate_key)).first()
    return number_rows(
        new_df,
        order_by,
        surrogate_key,
        start=max_row[surrogate_key] + 1 if max_row else 1,
    )


def _with_next_keys(
    changes_df: DataFrame, target_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Assign surrogate keys to the changes, numbering inserts first so their keys have no gaps."""
    return assign_surrogate_keys(
        changes_df, [desc(_NEEDS_ROW), dimension.key], dimension.surrogate, target_df
    )


def _build_inserts(changes_df: DataFrame, dimension: Dimension) -> DataFrame:
    return changes_df.filter(_NEEDS_ROW).select(
        dimension.surrogate,
        dimension.key,
        f"{_SOURCE}.*",
        lit("inserted").alias(MERGE_ACTION),
    )


def merge_scd1(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Apply a Type 1 upsert, marking members 'inserted', 'updated' or 'kept'.

    Source nulls overwrite existing values, and members are never deleted. Target columns other
    than the keys and attributes are preserved on existing rows and null on inserted rows.
    """
    key = dimension.key
    is_updated = isnotnull(_SOURCE)
    diff_df = (
        _pack_attributes(source_df, dimension)
        .join(_pack_attributes(target_df, dimension, "_held"), key, "left")
        .filter(_is_distinct(col("_held"), col(_SOURCE)))
        .select(key, _SOURCE, isnull("_held").alias(_NEEDS_ROW))
    )
    changes_df = _with_next_keys(diff_df, target_df, dimension)
    existing_df = target_df.join(
        changes_df.select(key, _SOURCE), key, "left"
    ).withColumns(
        {
            **_build_source_updates(dimension.attributes, is_updated),
            MERGE_ACTION: when(is_updated, "updated").otherwise("kept"),
        }
    )
    merged_df = existing_df.unionByName(
        _build_inserts(changes_df, dimension), allowMissingColumns=True
    )
    return merged_df.select(*target_df.columns, MERGE_ACTION)


def _find_changed_members(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members affected by a Type 2 merge, flagging those that need a new version."""
    is_outdated = _any_current_differs_from_source(dimension.tracked, dimension.differs)
    should_correct = _any_current_differs_from_source(dimension.corrected, _is_distinct)
    should_close = isnull(_SOURCE) & lit(dimension.close_absent)
    return (
        _join_current_with_source(target_df, source_df, dimension)
        .withColumn(_NEEDS_ROW, isnull("current_rows") | is_outdated)
        .filter(col(_NEEDS_ROW) | should_correct | should_close)
        .select(dimension.key, _SOURCE, _NEEDS_ROW)
    )


def merge_scd2(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension, load_date: date
) -> DataFrame:
    """Apply a Type 2 merge.

    Existing rows are marked 'closed', 'corrected' or 'kept', and new versions 'inserted'. A source
    member gets a new version if it has no current row or one of its current rows is closed.
    Corrupt history, such as multiple current rows, is processed row by row rather than repaired.
    """
    changes_df = _with_next_keys(
        _find_changed_members(target_df, source_df, dimension), target_df, dimension
    )

    is_current = col("is_current")
    action = col(MERGE_ACTION)
    is_absent = isnotnull(_NEEDS_ROW) & isnull(_SOURCE)
    is_outdated = _any_differs_from_source(dimension.tracked, dimension.differs)
    classified_df = lookup(
        target_df, changes_df.drop(dimension.surrogate), [dimension.key]
    ).withColumn(
        MERGE_ACTION,
        when(is_current & (is_outdated | is_absent), "closed")
        .when(
            is_current & _any_differs_from_source(dimension.corrected, _is_distinct),
            "corrected",
        )
        .otherwise("kept"),
    )
    existing_df = classified_df.withColumns(
        {
            **_build_source_updates(dimension.corrected, action == "corrected"),
            "end_date": when(action == "closed", lit(load_date)).otherwise(
                col("end_date")
            ),
            "is_current": is_current & (action != "closed"),
        }
    )
    inserts_df = _build_inserts(changes_df, dimension).withColumns(
        {"start_date": lit(load_date), "is_current": lit(True)}
    )
    merged_df = existing_df.unionByName(inserts_df, allowMissingColumns=True)
    return merged_df.select(*target_df.columns, MERGE_ACTION)


def classify_changes(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the change type of each member in the source or target, without merging."""
    tracked_cols = dimension.tracked
    untracked_cols = [name for name in dimension.attributes if name not in tracked_cols]
    change_type = (
        when(isnull("current_rows"), "new")
        .when(isnull(_SOURCE), "absent")
        .when(
            _any_current_differs_from_source(tracked_cols, _is_distinct_non_null),
            "changed",
        )
        .when(
            _any_current_differs_from_source(tracked_cols, _is_distinct), "null_change"
        )
        .when(
            _any_current_differs_from_source(untracked_cols, _is_distinct),
            "untracked_change",
        )
        .otherwise("unchanged")
    )
    return _join_current_with_source(target_df, source_df, dimension).select(
        dimension.key,
        coalesce("current_rows", lit(0)).alias("current_rows"),
        change_type.alias("change_type"),
    )


def replay_versions(
    target_df: DataFrame, daily_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compute in one batch the versions that sequential daily merges would insert or close.

    `daily_df` must have at most one row per member and `start_date`, none older than the member's
    current version in `target_df`. `version_no` starts at 1.

    Each day is compared with the version current at the time, not with the previous day, so a
    member's records are processed in date order. Even a hot key has at most one per calendar day.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate
    state_cols = [
        "start_date",
        "_fresh",
        surrogate_key,
        "version_no",
        *dimension.attributes,
    ]
    current_df = target_df.filter("is_current").join(
        daily_df.select(key), key, "left_semi"
    )
    timelines_df = (
        current_df.withColumn("_fresh", lit(False))
        .unionByName(daily_df.withColumn("_fresh", lit(True)), allowMissingColumns=True)
        .groupBy(key)
        .agg(sort_array(collect_list(struct(*state_cols))).alias("days"))
    )

    def append_if_changed(versions: Column, record: Column) -> Column:
        latest = element_at(versions, -1)
        changes = (
            dimension.differs(latest[name], record[name]) for name in dimension.tracked
        )
        error_message = concat(lit("a day older than the open version of "), col(key))
        return (
            when(~record["_fresh"], raise_error(error_message))
            .when(reduce(or_, changes), concat(versions, array(record)))
            .otherwise(versions)
        )

    later_records = F.slice("days", 2, size("days"))
    version_array = aggregate(later_records, F.slice("days", 1, 1), append_if_changed)
    first_version = col("versions")[0]
    next_version = get("versions", col("index") + 1)
    versions_df = (
        timelines_df.select(key, version_array.alias("versions"))
        .select("*", posexplode_outer("versions").alias("index", "version"))
        .select(
            col("version")[surrogate_key].alias("_stored_key"),
            key,
            (coalesce(first_version["version_no"], lit(1)) + col("index")).alias(
                "version_no"
            ),
            *(
                col("version")[name].alias(name)
                for name in (*dimension.attributes, "start_date")
            ),
            next_version["start_date"].alias("end_date"),
            next_version.isNull().alias("is_current"),
        )
    )
    changed_df = versions_df.filter(isnull("_stored_key") | ~col("is_current"))
    # Nulls sort first, so new versions get the next keys and closed existing ones leave no gaps.
    numbered_df = assign_surrogate_keys(
        changed_df, ["_stored_key", key, "version_no"], surrogate_key, target_df
    )
    return numbered_df.select(
        coalesce("_stored_key", surrogate_key).alias(surrogate_key),
        *versions_df.columns[1:],
    )


def find_history_violations(history_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member and violation type in a Type 2 dimension; empty if it is valid.

    Versions are first aggregated by member and start date, so the window that detects overlaps and
    gaps processes at most one row per calendar day for each member.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate
    is_current = col("is_current")
    end_date = col("end_date")
    duplicate_keys_df = (
        history_df.groupBy(surrogate_key)
        .agg((count("*") > 1).alias("reused"))
        .filter("reused")
    )
    start = unix_date("start_date")
    end = coalesce(unix_date(end_date), lit(2**31 - 1))
    intervals_df = (
        lookup(history_df, materialize(duplicate_keys_df), [surrogate_key])
        .groupBy(key, "start_date")
        .agg(
            count("*").alias("total_rows"),
            count_if(is_current).alias("current_rows"),
            count_if(end > start).alias("covering"),
            F.max(when(end > start, end)).alias("covered_until"),
            bool_or(is_current == end_date.isNotNull()).alias("flag_mismatch"),
            bool_or(end < start).alias("negative_span"),
            bool_or("reused").alias("shared_key"),
        )
    )

    key_window = Window.partitionBy(key).orderBy("start_date")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    interval_count = col("covering")
    max_prior_end = col("reach")
    checks = {
        "no_current": F.sum("current_rows") == 0,
        "many_current": F.sum("current_rows") > 1,
        "flag_mismatch": bool_or("flag_mismatch"),
        "negative_span": bool_or("negative_span"),
        "overlap": bool_or(
            (interval_count > 1) | ((interval_count > 0) & (start < max_prior_end))
        ),
        "gap": bool_or((interval_count > 0) & (start > max_prior_end)),
        "shared_key": bool_or("shared_key"),
    }
    violations = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return (
        intervals_df.withColumn("reach", F.max("covered_until").over(preceding_window))
        .groupBy(key)
        .agg(
            violations.alias("violations"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("current_rows").alias("current_rows"),
        )
        .select(
            key,
            explode("violations").alias("violation"),
            "total_rows",
            "current_rows",
            (col("total_rows") - col("current_rows")).alias("historical_rows"),
        )
    )


def version_counts() -> list[Column]:
    """Return aggregates counting the total, current and historical rows of a Type 2 dimension."""
    return [
        count("*").alias("total_rows"),
        count_if("is_current").alias("current_rows"),
        count_if(~col("is_current")).alias("historical_rows"),
    ]
