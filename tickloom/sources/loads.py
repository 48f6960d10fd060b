"""Atomic, idempotent writes to a folder, for clusters without a transactional table format.

A table is a folder of numbered *loads*. Each load is written to a staging folder and committed by
an atomic rename, so readers never see a partial write. It carries a writer-supplied id, so a retry
is a no-op. A load can supersede earlier ones, which is how a table is overwritten, truncated or
compacted.

Files are immutable. A writer deletes its own loads once they have been superseded for
``retention``, so an existing DataFrame remains readable for at least that long.
"""

import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.sources.storage import Location, generate_unique_name

LOAD_COLUMN = "load"
RETENTION = timedelta(hours=1)

_LOAD_NUMBER_WIDTH = 10
_RESET_MARKER_PREFIX = "fresh."

Writer = Callable[[Location], None]


class Load(NamedTuple):
    """A committed write that covers ``span`` consecutive load numbers, ending at ``number``."""

    number: int
    span: int
    load_id: str

    @property
    def folder_name(self) -> str:
        return f"{LOAD_COLUMN}={self.number:0{_LOAD_NUMBER_WIDTH}d}-{self.span:0{_LOAD_NUMBER_WIDTH}d}-{self.load_id}"

    @classmethod
    def parse(cls, folder_name: str) -> "Load":
        number, span, load_id = folder_name.removeprefix(f"{LOAD_COLUMN}=").split(
            "-", 2
        )
        return cls(int(number), int(span), load_id)

    @property
    def starts_afresh(self) -> bool:
        return self.load_id.startswith(_RESET_MARKER_PREFIX)

    def covers(self, earlier: "Load") -> bool:
        """Return whether this load supersedes ``earlier``.

        Concurrent writes that were assigned the same number do not supersede each other.
        """
        return (
            self.span > earlier.span
            and self.number - self.span <= earlier.number - earlier.span
        )


class LoadFolder:
    """Manages the loads of one table, independent of file format."""

    def __init__(self, location: Location, retention: timedelta = RETENTION):
        self.location = location
        self._retention = retention
        # Loads written by this instance, mapped to the time each was first seen to be superseded.
        self._written: dict[Load, float | None] = {}

    def loads(self) -> list[Load]:
        return [
            Load.parse(name)
            for name in self.location.names()
            if name.startswith(f"{LOAD_COLUMN}=")
        ]

    def live(self, before: str | None = None) -> list[Load]:
        """Return the active loads, optionally as of just before the load with id ``before``."""
        return get_active_loads(
            list(takewhile(lambda load: load.load_id != before, self.loads()))
        )

    def uri_of(self, load: Load) -> str:
        return f"{self.location}/{load.folder_name}"

    def superseded_uris(self) -> list[str]:
        """Return the URIs of superseded loads, including those left by earlier writers."""
        loads = self.loads()
        active_loads = set(get_active_loads(loads))
        return [self.uri_of(load) for load in loads if load not in active_loads]

    def commit(self, write: Writer, load_id: str | None = None) -> list[Load] | None:
        """Commit the output of ``write`` as a new load and return all loads.

        Output with no data files is discarded. Returns None without calling ``write`` if
        ``load_id`` was already committed since the table was last overwritten.
        """
        if load_id is not None:
            loads_since_reset = takewhile(
                lambda load: not load.starts_afresh, reversed(self.loads())
            )
            if any(load.load_id == load_id for load in loads_since_reset):
                return None
        staging_dir = self.draft(write)
        loads = self.loads()
        if all(name.startswith(("_", ".")) for name in staging_dir.names()):
            staging_dir.remove()
            return loads
        return [
            *loads,
            self._place(
                staging_dir,
                Load(_newest(loads) + 1, 1, load_id or generate_unique_name()),
            ),
        ]

    def replace(self, write: Writer) -> None:
        """Overwrite the table with the output of ``write``, superseding all earlier loads."""
        staging_dir = self.draft(write)
        number = self.newest_number() + 1
        self._place(
            staging_dir,
            Load(number, number, _RESET_MARKER_PREFIX + generate_unique_name()),
        )

    def commit_in_place_of(self, loads: Sequence[Load], write: Writer) -> Load:
        """Commit a load that supersedes ``loads``. Concurrently added loads still sort after it."""
        span = loads[-1].number - loads[0].number + loads[0].span
        return self._place(
            self.draft(write), Load(loads[-1].number, span, generate_unique_name())
        )

    def clear_expired(self, loads: Sequence[Load]) -> None:
        """Delete this writer's superseded loads whose retention period has expired.

        The latest load is kept because its write may be retried.
        """
        active_loads = set(get_active_loads(loads))
        now = time.monotonic()
        for load, superseded_at in list(self._written.items()):
            if (
                load in active_loads
                or load.starts_afresh
                or load.number == _newest(loads)
            ):
                continue
            self._written[load] = superseded_at = superseded_at or now
            if now - superseded_at >= self._retention.total_seconds():
                (self.location / load.folder_name).remove()
                del self._written[load]

    def draft(self, write: Writer) -> Location:
        """Call ``write`` on a new staging folder, hidden from readers, and return the folder."""
        staging_dir = self.location / f"_draft-{generate_unique_name()}"
        write(staging_dir)
        return staging_dir

    def newest_number(self) -> int:
        return _newest(self.loads())

    def _place(self, staging_dir: Location, load: Load) -> Load:
        staging_dir.move_to(self.location / load.folder_name)
        self._written[load] = None
        return load


def get_active_loads(loads: Sequence[Load]) -> list[Load]:
    """Return the loads that no later load supersedes. ``loads`` must be sorted."""
    active_loads: list[Load] = []
    for load in loads:
        while active_loads and load.covers(active_loads[-1]):
            active_loads.pop()
        active_loads.append(load)
    return active_loads


def load_number() -> Column:
    """Extract each row's load number from the load partition column."""
    return F.substring(LOAD_COLUMN, 1, _LOAD_NUMBER_WIDTH).cast("long")


def _newest(loads: Sequence[Load]) -> int:
    return loads[-1].number if loads else 0
