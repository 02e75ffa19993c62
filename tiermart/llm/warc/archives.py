"""Write pages to `.warc.zst` files and read them back."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, starmap
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermart.llm.corpus import bounded_sample
from tiermart.llm.warc import frames
from tiermart.llm.warc.records import (
    RECORD_SCHEMA,
    Capture,
    format_record,
    parse_record,
)
from tiermart.operators.joins import lookup
from tiermart.storage import files
from tiermart.storage.scratch import pin, release_checkpoints

SUFFIX = ".warc.zst"
SUCCESS_MARKER = "_SUCCESS"
# Zstandard dictionary training only benefits from the start of each record.
_SAMPLE_BYTES = 16 << 10
_RECORDS_PER_BATCH = 500


def _to_captures(pages: DataFrame) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    return pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))


def _train_dictionary_from_pages(
    pages: DataFrame, date: str, n_samples: int, max_bytes: int
) -> bytes:
    truncated = _to_captures(pages).withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = bounded_sample(
        truncated, xxhash64("page_id", "url"), n_samples, pages.count()
    )
    records = [
        format_record(Capture(*row, None, None), date) for row in sample.collect()
    ]
    return frames.train_dictionary(records, max_bytes)


def _batch_by_size(records: Iterable[bytes], file_bytes: int) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= file_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so readers never see a partial file."""
    fs, path = pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    dictionary_samples: int = 2_000,
    dictionary_bytes: int = 112 << 10,
    file_bytes: int = 32 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder on shared storage.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    gets a response record and the others get revisit records. The dictionary is trained on a
    deterministic sample of `dictionary_samples` pages. Returns the `archive`, `records` and `bytes`
    of each file.

    A task's output depends only on its input rows, so retries are idempotent. The success marker is
    written last, and the folder cannot be read until it exists.

    Null html becomes an empty payload, and payloads are never truncated. URLs are percent-encoded; a
    null or empty URL reads back as null. A page with a null id is never the target of a revisit.
    Every row gets a record, and all rows tied for the largest id are responses. Empty input produces
    no archive files.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    dictionary = _train_dictionary_from_pages(
        pages, date, dictionary_samples, dictionary_bytes
    )

    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    content_hash = when(
        length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))
    )
    captures = _to_captures(pages).withColumn("content", content_hash)
    originals = pin(
        captures.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where((col("copies") > 1) & col("content").isNotNull())
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    sorted_df = (
        lookup(captures, originals, ["content"])
        .select(
            "page_id",
            "url",
            "payload",
            when(is_revisit, col("original.page_id")).alias("original_id"),
            col("original.url").alias("original_url"),
        )
        .sortWithinPartitions("page_id", "url", "payload")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        compress = frames.create_record_compressor(dictionary, level).compress
        records = (
            compress(format_record(capture, date)) for capture in starmap(Capture, rows)
        )
        for file_index, file_records in enumerate(_batch_by_size(records, file_bytes)):
            name = f"pages-{TaskContext.get().partitionId():06}-{file_index:04}{SUFFIX}"
            archive = b"".join(
                [frames.build_dictionary_frame(dictionary), *file_records]
            )
            _write_atomically(folder, name, archive)
            file_stats = {
                "archive": name,
                "records": len(file_records),
                "bytes": len(archive),
            }
            yield pa.RecordBatch.from_pylist([file_stats])

    manifest = pin(
        sorted_df.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )
    files.write_text_atomically(spark, f"{folder}/{SUCCESS_MARKER}", "")
    release_checkpoints(originals)
    return manifest


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `Record` from a completed folder, with its `archive` name and frame `offset`.

    Checksums and payload digests are verified; a corrupt file fails the job.
    """
    if not files.exists(spark, f"{folder}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no finished archives")
    schema = StructType.fromDDL(f"{RECORD_SCHEMA}, archive string, offset long")
    row_type = pa.struct(to_arrow_schema(schema))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (*parse_record(data), name, offset)
            for batch in batches
            for name, content in zip(batch["name"].to_pylist(), batch["content"])
            for offset, data in frames.decompress_records(content.as_py())
        )
        for rows in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    files_df = archives.select(
        substring_index("path", "/", -1).alias("name"), "content"
    )
    return files_df.mapInArrow(read_partition, schema)
