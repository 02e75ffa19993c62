"""Read and parse paginated JSON API responses shaped as `{"page": 1, "<records>": [{...}, ...]}`."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    explode_outer,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    regexp_replace,
    size,
    substr,
    try_parse_json,
    when,
    xxhash64,
)

from tiermart.functions.conversion import from_text
from tiermart.functions.dates import to_utc_ntz
from tiermart.schemas import ORDER_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# With a string schema, nested objects look like strings and numbers round-trip through floating
# point. To avoid both, scalar field values are quoted and prefixed with a marker before parsing.
_SCALAR_MARKER = "="
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_SCALAR_PATTERN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false"
)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_UP_TO_SCALAR_PATTERN = (
    rf'(?:[^":]++|"{_STRING_CONTENT_PATTERN}"|:(?={_WHITESPACE_PATTERN}[\[{{n]))*+'
)
_NEXT_SCALAR_PATTERN = rf'\G({_UP_TO_SCALAR_PATTERN}):{_WHITESPACE_PATTERN}(?:"({_STRING_CONTENT_PATTERN})"|({_UNQUOTED_SCALAR_PATTERN}))'


def read_saved_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Read response bodies saved one per file into the schema that `PageFormat` expects."""
    return spark.read.text(directory, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


@dataclass(frozen=True)
class PageFormat:
    """The format of an API page: the name of its record array and the schema of each record.

    Input rows must have `http_status` and `body`; other columns are passed through.
    """

    array: str
    fields: Mapping[str, str]

    def _parsed(self) -> Column:
        """Parse the body into `pages[0]`, appending a sentinel page to detect trailing content."""
        fields_ddl = ", ".join(f"{name}: string" for name in self.fields)
        page_ddl = f"struct<{self.array}: array<struct<{fields_ddl}>>, last: string>"
        marked_body = regexp_replace(
            "body", _NEXT_SCALAR_PATTERN, f'$1:"{_SCALAR_MARKER}$2$3"'
        )
        wrapped_body = concat(lit('{"pages":['), marked_body, lit(',{"last":"page"}]}'))
        options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
        return from_json(
            wrapped_body, f"pages array<{page_ddl}>, corrupt string", options
        )

    def _typed(self, name: str) -> Column:
        value = col("_element")[name]
        scalar = when(
            value.startswith(_SCALAR_MARKER),
            substr(value, lit(len(_SCALAR_MARKER) + 1)),
        )
        return from_text(scalar, self.fields[name]).alias(name)

    def judged(self, pages: DataFrame) -> DataFrame:
        """Parse each page once, returning one typed row per record and one row per rejected page.

        Rejected pages keep their `body` and have a `reject_reason`. Missing, nested or uncastable
        fields become null and never cause the record or page to be rejected.
        """
        parsed_pages = col("_parsed.pages")
        records = get(parsed_pages, 0)[self.array]
        is_valid = (
            isnull("_parsed.corrupt")
            & (size(parsed_pages) == 2)
            & (get(parsed_pages, 1)["last"] == "page")
            & forall(records, lambda record: record.isNotNull())
        )
        # The body is a single JSON value only if `[body]` has length 1 and `[body,0]` has length 2.
        wrapped_length = json_array_length(concat(lit("["), "body", lit("]")))
        padded_length = json_array_length(concat(lit("["), "body", lit(",0]")))
        is_single_value = (wrapped_length == 1) & (padded_length == 2)
        reject_reason = (
            when(~col("http_status").eqNullSafe(200), "http_error")
            .when(is_valid, None)
            .when(
                is_single_value & try_parse_json("body").isNotNull(), "unexpected_shape"
            )
            .otherwise("malformed_json")
        )
        is_rejected = isnotnull("reject_reason")
        # Exploding a one-element array stops Spark from re-parsing the page for every reference.
        return (
            pages.withColumn("_parsed", explode(F.array(self._parsed())))
            .withColumn("reject_reason", reject_reason)
            .withColumn("body", when(is_rejected, col("body")))
            .withColumn("_element", explode_outer(when(~is_rejected, records)))
            .filter(is_rejected | isnotnull("_element"))
            .select(*pages.columns, *map(self._typed, self.fields), "reject_reason")
        )


ORDER_PAGES = PageFormat("orders", ORDER_FIELDS)
