"""Single-pass column profiling with aggregation state that does not grow with the row count."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
    xxhash64,
)

# 2**14 registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


class Pattern(NamedTuple):
    """A regex with minimum-length and substring prefilters that let most values skip matching."""

    regex: str
    least_length: int = 0
    containing: str = ""

    def found_in(self, text: Column) -> Column:
        """Return whether the regex matches anywhere in `text`."""
        could_match = (octet_length(text) >= self.least_length) & text.contains(
            self.containing
        )
        return could_match & text.rlike(self.regex)


def fingerprint(column: str) -> Column:
    """Hash non-null values of any type for sketches, which would otherwise skip empty strings."""
    return when(isnotnull(column), xxhash64(column))


def distinct_sketch(fingerprint_col: str) -> Column:
    """Build a mergeable HyperLogLog sketch from a fingerprint column.

    Fingerprints are precomputed because the sketch's arguments are evaluated without codegen.
    """
    return hll_sketch_agg(fingerprint_col, _SKETCH_BITS)


def _aggregate_summaries(
    rows: DataFrame, summaries: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute several summaries with the same schema in a single aggregation."""
    structs = (
        struct(*(summary[name].alias(name) for name in summary))
        for summary in summaries
    )
    return rows.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's row count, null count, max string length and distinct estimate."""
    row_count = count("*")
    null_length = lit(None).cast("int")
    profile_cols = {}
    for name, dtype in rows.dtypes:
        profile_cols[name] = fingerprint(name)
        profile_cols[f"{name}_length"] = (
            length(name) if dtype == "string" else null_length
        )
    return _aggregate_summaries(
        rows.withColumns(profile_cols),
        [
            {
                "column_name": lit(name),
                "row_count": row_count,
                "null_count": row_count - count(name),
                "max_length": F.max(f"{name}_length"),
                "distinct_estimate": hll_sketch_estimate(distinct_sketch(name)),
            }
            for name in rows.columns
        ],
    )


def count_pattern_matches(
    rows: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Count the non-null and matching values for each string column and named pattern."""
    return _aggregate_summaries(
        rows,
        [
            {
                "column_name": lit(name),
                "pattern": lit(label),
                "values_checked": count(name),
                "values_matched": count_if(pattern.found_in(col(name))),
            }
            for name, dtype in rows.dtypes
            if dtype == "string"
            for label, pattern in patterns.items()
        ],
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the non-null values of string columns that occur in at least `share` of the rows.

    The first pass finds candidates with 2/share counters per column and has no false negatives.
    The second counts only those candidates, so neither pass shuffles all distinct values.
    """
    candidates = rows.freqItems(list(columns), share / 2).first()
    candidate_structs = (
        struct(
            lit(column).alias("key_column"),
            when(col(column).isin(values), col(column)).alias("key_value"),
        )
        for column, values in zip(columns, candidates)
    )
    grouped = (
        rows.select(inline(array(*candidate_structs)))
        .dropna()
        .groupBy("key_column", "key_value")
    )
    row_count = rows.select(count("*")).scalar()
    return grouped.agg(count("*").alias("key_rows")).filter(
        try_divide(col("key_rows"), row_count) >= share
    )
