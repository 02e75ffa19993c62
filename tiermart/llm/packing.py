"""Pack documents into fixed-length context windows using best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a window are split, into full windows plus one remainder. Remainders are placed longest first,
each into the open window with the least remaining capacity that fits it.

The corpus is randomly partitioned into pools of thousands of documents, one pool per task. This
mixes the sources and gives each pool enough short pieces to fill its windows.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermart.llm.corpus import (
    count_shards,
    repartition_into_shards,
    with_sampling_hash,
)
from tiermart.llm.tokens import ID_TYPE, Encoder

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
_SEQUENCES_PER_POOL = 2**32
_PIECES_PER_BATCH = 1_000


class OpenWindows:
    """Partially filled windows, stored in a segment tree indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node //= 2

    def add(self, window: int, remaining: int) -> None:
        """Register `window` as having capacity for `remaining` more tokens."""
        self._windows.setdefault(remaining, []).append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for `length` tokens as (window, remaining capacity), or return None."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._windows[remaining].pop(), remaining


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int, int]]:
    """Pack items and return sorted (window, offset, item index) tuples. Ties keep input order."""
    open_windows = OpenWindows(capacity)
    window_ids = count()
    placements = []
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, remaining = open_windows.take_tightest(lengths[index]) or (
            next(window_ids),
            capacity,
        )
        placements.append((window, capacity - remaining, index))
        if remaining > lengths[index]:
            open_windows.add(window, remaining - lengths[index])
    return sorted(placements)


class _Piece(NamedTuple):
    doc_id: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _split_into_pieces(doc_id: object, ids: bytes, window: int) -> Iterator[_Piece]:
    itemsize = ID_TYPE.itemsize
    for start in range(0, len(ids) // itemsize, window):
        piece_ids = ids[start * itemsize : (start + window) * itemsize]
        yield _Piece(
            doc_id, start, len(piece_ids) // itemsize, len(ids) // itemsize, piece_ids
        )


def _pack_pool(
    pieces: Iterable[_Piece], window: int, sequence_id: int
) -> Iterator[tuple]:
    """Assign each piece a sequence id and offset, buffering only the remainders in memory."""
    remainders = []
    for piece in pieces:
        if piece.length < window:
            remainders.append(piece)
        else:
            yield *piece, sequence_id, 0
            sequence_id += 1
    for window_id, offset, index in best_fit_decreasing(
        [p.length for p in remainders], window
    ):
        yield *remainders[index], sequence_id + window_id, offset


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    *,
    by_word: bool = False,
    pool_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    the token `ids`, and its `sequence_id` and `offset`. Sequence ids are unique but not consecutive.

    `by_word` is several times faster, but produces the same ids only if the tokenizer drops
    whitespace and never merges across it.

    Null or empty text is encoded as `eos_id` alone. All rows are packed, including those with null
    or duplicate ids. Equal-length pieces are placed deterministically. Empty input yields no pieces.
    """
    if window < 1:
        raise ValueError("window must be positive")
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType.fromDDL(
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[_Piece]:
        encoder = Encoder(tokenizer_config)
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        encode = encoder.by_word if by_word else encoder.by_text
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                yield from _split_into_pieces(doc_id, ids + eos_bytes, window)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_POOL
        for rows in batched(
            _pack_pool(iter_pieces(batches), window, first_sequence_id),
            _PIECES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sharded_df = repartition_into_shards(
        with_sampling_hash(docs), count_shards(docs, pool_bytes)
    )
    return sharded_df.withColumn("text", make_valid_utf8("text")).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into training rows of `sequence_id`, padded `ids` and piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )
