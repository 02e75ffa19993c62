"""Helpers for applying Python functions to Arrow text batches in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` each, without splitting any text."""
    if len(texts):
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        yield from (
            texts[start:stop]
            for start, stop in pairwise([0, *split_indices, len(texts)])
        )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield each slice from `iter_text_slices` as a list of UTF-8 bytes. Nulls become empty."""
    for text_slice in iter_text_slices(texts.cast(pa.large_binary()), chunk_bytes):
        yield [text or b"" for text in text_slice.to_pylist()]


def make_text_udf(
    function: Callable[[list[bytes]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts to one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)
