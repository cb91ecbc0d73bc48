"""Fault injection helpers for testing job recovery."""

from __future__ import annotations

from collections.abc import Container, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from spillway.sources.keyed_log import FileLog
from spillway.sources.locations import Location


class FlakyLog(FileLog):
    """A log that raises `ConnectionError` on the `send` calls whose zero-based index is in `refuses`."""

    def __init__(self, spark: SparkSession, path: str, refuses: Container[int]):
        super().__init__(spark, path)
        self._refuses = refuses
        self._sends = 0

    def send(self, records: DataFrame, label: str) -> None:
        self._sends += 1
        if self._sends - 1 in self._refuses:
            raise ConnectionError("The log is unavailable")
        super().send(records, label)


@contextmanager
def watched_writes(fail_at: int | None = None) -> Iterator[list[str]]:
    """Record the path of each commit marker write, raising `OSError` on write number `fail_at` (one-based)."""
    marker_paths = []
    original_write_text = Location.write_text

    def patched_write_text(marker: Location, text: str = "") -> None:
        marker_paths.append(marker.path)
        if len(marker_paths) == fail_at:
            raise OSError("The job dies here")
        original_write_text(marker, text)

    with patch.object(Location, "write_text", patched_write_text):
        yield marker_paths


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    ).unlink()
