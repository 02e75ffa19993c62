"""Governance reports for the data catalogue: column profiling and PII detection."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from tiermart.operators.profiling import Pattern, column_profile, count_pattern_matches

# A value containing one of these patterns is flagged as PII. Each matches only the shortest
# substring needed for detection, which keeps the search linear in the length of long notes.
PII_PATTERNS = {
    "email": Pattern(r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}", containing="@"),
    "phone": Pattern(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", least_length=12),
    "card": Pattern(
        r"[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}", least_length=16
    ),
    "ipv4": Pattern(r"[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]", containing="."),
}


def _summarise_tables(
    tables: Mapping[str, DataFrame], summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    summaries = (
        summarise(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def scan_for_pii(
    tables: Mapping[str, DataFrame], patterns: Mapping[str, Pattern] = PII_PATTERNS
) -> DataFrame:
    """Scan every string value in full for PII. Return only counts, never the matched values."""
    tables_with_strings = {
        name: df for name, df in tables.items() if "string" in dict(df.dtypes).values()
    }
    counts = _summarise_tables(
        tables_with_strings, lambda df: count_pattern_matches(df, patterns)
    )
    return counts.withColumnRenamed("pattern", "pii_type").withColumns(
        {
            "match_rate": try_divide("values_matched", "values_checked"),
            "has_pii": col("values_matched") > 0,
        }
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns for nulls, maximum length and approximate distinct count."""
    return _summarise_tables(tables, column_profile)
