"""Pointers: small metadata files that map a run, a load date or a whole table to its data folder.

A pointer is named `<version>.<part>` and describes only its own write, so its size doesn't grow
with the table's history.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from tiermart.storage import files


class Batch(NamedTuple):
    """The idempotency key of a write."""

    writer: str
    number: int = 0

    @property
    def part(self) -> str:
        """The name of the table part that this batch writes."""
        return f"run-{files.encode_path_segment(f'{self.writer}/{self.number}')[-120:]}"


@dataclass(frozen=True)
class Pointer:
    """The location and commit metadata of one table part.

    It supersedes earlier pointers for the same part, and all earlier pointers from version `since`
    onward. `added` is the version that added its latest rows. `load_date` is the date on which the
    table was last loaded.
    """

    version: int
    part: str
    since: int
    added: int
    written_at: datetime
    load_date: date | None
    columns: Mapping[str, str]
    folders: Sequence[str] = ()
    rows: int = 0
    layout: str | None = None
    buckets: int = 0
    runs: Sequence[str] = ()


class PointerLog:
    """A commit log of pointers in one folder. Pointers are immutable, so reads are cached."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._known: dict[tuple[int, str], Pointer] = {}

    def _path(self, version: int, part: str) -> str:
        return f"{self._folder}/{version:012d}.{part}"

    def names(self) -> list[tuple[int, str]]:
        """List the version and part of every pointer, newest first."""
        split_names = (
            name.partition(".") for name in files.list_names(self._spark, self._folder)
        )
        return [(int(version), part) for version, _, part in split_names if version][
            ::-1
        ]

    def get(self, version: int, part: str) -> Pointer:
        """Return the pointer for the given version and part."""
        if (version, part) not in self._known:
            fields = json.loads(files.read_text(self._spark, self._path(version, part)))
            fields["written_at"] = datetime.fromisoformat(fields["written_at"])
            fields["load_date"] = fields["load_date"] and date.fromisoformat(
                fields["load_date"]
            )
            fields["folders"], fields["runs"] = tuple(fields["folders"]), tuple(
                fields["runs"]
            )
            self._known[version, part] = Pointer(**fields)
        return self._known[version, part]

    def newest(self) -> Pointer | None:
        """Return the latest pointer, or None if the log is empty."""
        return next((self.get(*name) for name in self.names()), None)

    def in_force(self, version: int | None = None) -> list[Pointer]:
        """Return the pointers not superseded as of `version` (default: latest), oldest first."""
        active = {}
        upper_bound = float("inf") if version is None else version + 1
        for pointer_version, part in self.names():
            if pointer_version < upper_bound and part not in active:
                active[part] = pointer = self.get(pointer_version, part)
                if pointer.since < pointer_version:
                    upper_bound = pointer.since
        return list(active.values())[::-1]

    def add(self, pointer: Pointer) -> None:
        """Atomically write a pointer to the log."""
        payload = json.dumps(asdict(pointer), default=lambda value: value.isoformat())
        files.write_text_atomically(
            self._spark, self._path(pointer.version, pointer.part), payload
        )
        self._known[pointer.version, pointer.part] = pointer
