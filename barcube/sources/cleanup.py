"""Garbage collection of unused files in a table store.

A process deletes only the paths it wrote itself, which it tracks in memory. Deletion is never based on
directory listings or commit files, so a wrong path or a corrupt commit can't destroy data.
"""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

from barcube.sources.files import FileSystem


@dataclass(frozen=True)
class CleanupResult:
    files: int = 0
    bytes: int = 0
    left_over: tuple[str, ...] = ()
    """Orphaned paths written by other runs. They can be deleted manually while no job is using the store."""


class WriteTracker:
    """Tracks the paths this process has written to one store, and when each became unused."""

    def __init__(self) -> None:
        self._for_commit: dict[str, int] = {}
        self._published: set[str] = set()
        self._unused_since: dict[str, float] = {}
        self._lock = threading.Lock()

    @staticmethod
    @cache
    def of(store_dir: str) -> WriteTracker:
        return WriteTracker()

    def __contains__(self, path: str) -> bool:
        return path in self._for_commit or path in self._unused_since

    def add(self, path: str, commit: int) -> None:
        with self._lock:
            self._unused_since.pop(path, None)
            self._for_commit[path] = commit

    def give_up(self, paths: Collection[str]) -> None:
        """Start the grace period for paths that no later commit will use. Unpublished paths expire immediately."""
        with self._lock:
            for path in self._for_commit.keys() & set(paths):
                del self._for_commit[path]
                self._unused_since[path] = (
                    time.monotonic() if path in self._published else -math.inf
                )
                self._published.discard(path)

    def settle(self, last_commit: int, in_use: Collection[str]) -> None:
        """Release the paths that `last_commit` doesn't use. Skip writes for the next commit, which may be in progress."""
        with self._lock:
            finalized = {
                path
                for path, commit in self._for_commit.items()
                if commit <= last_commit
            }
            self._published |= finalized.intersection(in_use)
            self._unused_since = {
                path: since
                for path, since in self._unused_since.items()
                if path not in in_use
            }
        self.give_up(finalized.difference(in_use))

    def remove_unused(self, fs: FileSystem, grace_seconds: float) -> CleanupResult:
        total_files = total_bytes = 0
        with self._lock:
            cutoff = time.monotonic() - grace_seconds
            for path in [
                path for path, since in self._unused_since.items() if since <= cutoff
            ]:
                if fs.exists(path):
                    num_files, num_bytes = fs.usage(path)
                    fs.remove(path)
                    total_files, total_bytes = (
                        total_files + num_files,
                        total_bytes + num_bytes,
                    )
                del self._unused_since[path]
        return CleanupResult(total_files, total_bytes)
