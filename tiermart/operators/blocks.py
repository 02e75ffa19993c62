"""Shuffle DataFrames in compressed blocks instead of row by row."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Approximate number of bytes a task buffers before emitting one block per target partition.
_GATHERED_BYTES = 16 << 20


def repartition_in_blocks(
    df: DataFrame, num_partitions: int, part: str, sort_col: str
) -> DataFrame:
    """Repartition into `num_partitions`, using the `part` column as each row's partition id.

    In a row-based shuffle, rows with many narrow columns take several times their on-disk size.
    Parquet blocks stay close to it. Blocks are sorted by `sort_col` so similar rows compress together.
    """
    max_buffer_bytes = _GATHERED_BYTES

    def build_blocks(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer).combine_chunks()
        table = table.take(
            np.lexsort((table[sort_col].to_numpy(), table[part].to_numpy()))
        )
        partition_ids = table[part].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(partition_ids)) + 1, len(table)]
        ):
            block = pa.BufferOutputStream()
            pq.write_table(
                table[start:stop], block, compression="zstd", use_dictionary=False
            )
            content = [block.getvalue().to_pybytes()]
            yield pa.record_batch(
                {"part": partition_ids[start : start + 1], "block": content}
            )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from build_blocks(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from build_blocks(buffer)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(block.as_buffer()).iter_batches(
                    use_threads=False
                )

    shuffled = df.mapInArrow(pack, "part int, block binary").repartitionById(
        num_partitions, "part"
    )
    return shuffled.mapInArrow(unpack, df.schema)
