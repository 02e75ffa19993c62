"""Parse unquoted CSV files and validate each file against a declared header.

Spark's CSV reader applies one header to all files, and so would load a file with swapped columns
into the wrong fields. Here every line is validated using the header of its own file.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tiermart.functions.conversion import from_text
from tiermart.functions.dates import day_of, to_utc_ntz
from tiermart.schemas import STOCK_FIELDS
from tiermart.storage.scratch import pin

DRIFTED_HEADER = "drifted_header"

# A byte-order mark and empty lines before the header.
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+"
_LINE_END_PATTERN = r"\r?\n"


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files in the `explode_lines` format, splitting large files across tasks.

    Per-split line counts and per-file headers are computed, then joined back to the lines.
    The lines are checkpointed first, because input splits change with the number of executors.
    """
    line, row_id = col("line"), col("_place")
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("dropped_at"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines_df = pin(lines_df)
    splits_df = lines_df.groupBy("file_id", "_split").agg(
        count("*").alias("lines"),
        F.min(row_id).alias("start"),
        F.min(when(line != "", struct(row_id, line))).alias("top"),
    )
    file_window = Window.partitionBy("file_id")
    line_offset = F.sum("lines").over(file_window.orderBy("_split")) - col("lines")
    first_line = struct((col("top._place") + col("_shift")).alias("index"), "top.line")
    header = F.min(when(isnotnull("top"), first_line)).over(file_window)
    splits_df = splits_df.withColumn("_shift", line_offset - col("start")).select(
        "file_id",
        "_split",
        (col("_shift") - header["index"] + 1).alias("_shift"),
        header["line"].alias("header_line"),
    )
    return (
        lines_df.filter(line != "")
        .join(pin(splits_df), ["file_id", "_split"])
        .withColumn("line_number", row_id + col("_shift"))
        .drop("_split", "_place", "_shift")
    )


def _extract_header_line() -> Column:
    return regexp_extract(
        "file_text", rf"{_PREAMBLE_PATTERN}([^\n]*?)(?:{_LINE_END_PATTERN}|\z)", 1
    )


def _parse_header() -> Column:
    """Split a file's first non-empty line into fields; return an empty array if there is none."""
    return when(
        _extract_header_line() != "", split(_extract_header_line(), ",")
    ).otherwise(array())


def explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per non-empty `line`, with the file's `header_line`.

    The header has `line_number` 1 and is emitted even if the file is empty.
    """
    text = regexp_replace(coalesce("file_text", lit("")), _PREAMBLE_PATTERN, "")
    return (
        files_df.withColumn("header_line", coalesce(_extract_header_line(), lit("")))
        .select(
            "*", posexplode(split(text, _LINE_END_PATTERN)).alias("line_number", "line")
        )
        .filter((col("line_number") == 0) | (col("line") != ""))
        .withColumn("line_number", col("line_number").cast("bigint") + 1)
        .drop("file_text")
    )


def _get_trimmed_field(index: Column | int) -> Column:
    """Return the trimmed field at `index`, or null if it is blank."""
    return nullif(trim(get("fields", index)), lit(""))


@dataclass(frozen=True)
class FileFormat:
    """The expected schema of a CSV file: column names and types, in order."""

    fields: Mapping[str, str]

    def judged(self, lines_df: DataFrame) -> DataFrame:
        """Parse and validate data lines; for files with header drift, return only the header.

        Drifted headers and lines with the wrong field count or an unparseable value keep their
        raw `line` and get a `reject_reason`.
        """
        raw = {
            name: _get_trimmed_field(index) for index, name in enumerate(self.fields)
        }
        typed_cols = [
            from_text(raw[name], dtype).alias(name)
            for name, dtype in self.fields.items()
        ]
        is_header = col("line_number") == 1
        reject_reason = coalesce(
            when(is_header, DRIFTED_HEADER),
            when(size("fields") != len(self.fields), "wrong_field_count"),
            *(
                when(raw[name].isNotNull() & isnull(name), f"bad_{name}")
                for name in raw
            ),
        )
        return (
            lines_df.filter(is_header != (col("header_line") == ",".join(self.fields)))
            .withColumn("fields", split("line", ","))
            .select("*", *typed_cols)
            .withColumn("reject_reason", reject_reason)
            .withColumn("line", when(isnotnull("reject_reason"), col("line")))
            .drop("fields", "header_line")
        )

    def drift(self, files_df: DataFrame) -> DataFrame:
        """Report each file's 'missing', 'unexpected' and 'moved' columns with 1-based positions."""
        expected_header = lit(list(self.fields))
        column_name = col("column_name")
        expected_pos, actual_pos = (
            nullif(array_position(header, column_name), lit(0)).cast("int")
            for header in (expected_header, col("header"))
        )
        drift = when(actual_pos.isNull(), "missing").when(
            expected_pos.isNull(), "unexpected"
        )
        return (
            files_df.withColumn("header", _parse_header())
            .filter(col("header") != expected_header)
            .withColumn("column_name", explode(array_union(expected_header, "header")))
            .filter(~expected_pos.eqNullSafe(actual_pos))
            .select(
                "file_id",
                column_name,
                drift.otherwise("moved").alias("drift"),
                expected_pos.alias("expected_position"),
                actual_pos.alias("actual_position"),
            )
        )

    def conversion_report(self, files_df: DataFrame) -> DataFrame:
        """Count empty, converted and failed values per `dropped_at` date and non-string column.

        Columns are resolved by name, so files with header drift are included. Lines with the wrong
        field count are excluded.
        """
        column_types = {
            name: dtype for name, dtype in self.fields.items() if dtype != "string"
        }
        indices = {
            name: array_position("header", name).cast("int") - 1
            for name in column_types
        }
        indexed_df = files_df.withColumn("header", _parse_header()).withColumns(
            {**indices, "width": size("header"), "drop_date": day_of("dropped_at")}
        )
        field_structs = (
            struct(
                when(col(name) >= 0, name).alias("column_name"),
                _get_trimmed_field(col(name)).alias("text"),
            )
            for name in column_types
        )
        column_name = col("column_name")
        raw_value = col("text")
        failed_value = col("failure")
        failure_exprs = (
            when(
                (column_name == name) & from_text(raw_value, dtype).isNull(), raw_value
            )
            for name, dtype in column_types.items()
        )
        # Pre-aggregate identical outcomes so the sort-based string min processes far fewer rows.
        outcomes_df = (
            explode_lines(indexed_df)
            .withColumn("fields", split("line", ","))
            .filter(col("line_number") > 1)
            .filter(size("fields") == col("width"))
            .select("drop_date", inline(array(*field_structs)))
            .filter(column_name.isNotNull())
            .withColumns(
                {"empty": raw_value.isNull(), "failure": coalesce(*failure_exprs)}
            )
            .groupBy("drop_date", column_name, "empty", failed_value)
            .count()
        )
        metrics = {
            "empty_values": col("empty"),
            "converted_values": ~col("empty") & failed_value.isNull(),
            "failed_values": failed_value.isNotNull(),
        }
        return outcomes_df.groupBy("drop_date", column_name).agg(
            *(
                F.sum(col("count") * metrics[name].cast("int")).alias(name)
                for name in metrics
            ),
            F.min(failed_value).alias("smallest_failure"),
        )


STOCK_FILES = FileFormat(STOCK_FIELDS)
