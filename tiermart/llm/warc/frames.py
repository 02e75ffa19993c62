"""The `.warc.zst` file format, per the IIPC's "Zstandard Compression for WARC Files 1.0".

A file starts with a skippable frame containing the dictionary. Each record is a separate frame,
which allows random access, while the dictionary captures redundancy across records.
"""

import struct
from collections.abc import Iterator, Sequence

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
# With fewer samples than this, no dictionary is trained and the dictionary frame is omitted.
_MIN_SAMPLES = 8
_READ_BYTES = 16 << 10


def train_dictionary(samples: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a dictionary capped at `max_bytes` and at 10% of the sample bytes (1 KiB if larger)."""
    if len(samples) < _MIN_SAMPLES:
        return b""
    max_bytes = min(max_bytes, max(1024, sum(map(len, samples)) // 10))
    return zstandard.train_dictionary(max_bytes, list(samples), k=256, d=8).as_bytes()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that starts a file; empty if there is no dictionary."""
    header = struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
    return header + dictionary if dictionary else b""


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the size, checksum and dictionary id the spec requires."""
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def decompress_records(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and content of each record. Raises if the file is truncated or corrupt."""
    data = memoryview(archive)
    offset = 0
    dictionary = b""
    magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, data)
    if magic == DICTIONARY_MAGIC:
        offset = _FRAME_HEADER_BYTES + size
        dictionary = bytes(data[_FRAME_HEADER_BYTES:offset])
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    while offset != len(data):
        frame = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame.eof:
            if not (chunk := data[end : end + _READ_BYTES]):
                raise ValueError(f"the archive is cut off in the record at {offset}")
            parts.append(frame.decompress(chunk))
            end += len(chunk)
        yield offset, b"".join(parts)
        offset = end - len(frame.unused_data)
