"""Crash-safe commit protocol that stages files and then renames them into place.

Spark's overwrite mode deletes first and cannot read the data it replaces. Instead, changes are
written to a hidden staging directory with a manifest of renames. Moving that directory into
``_pending`` commits the change, and the next access to the table completes it if it was
interrupted. No version history is kept.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import RLock

from kelvinlake.storage.files import Files

_locks: dict[str, RLock] = defaultdict(RLock)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job replaced files that this job was rewriting."""


class Staging:
    """Manages the hidden working directories alongside the data in ``root``."""

    def __init__(self, files: Files, root: str):
        self._files = files
        self._root = root
        self._lock = _locks[root]
        self.retired = f"{root}/_retired"

    @contextmanager
    def folder(self) -> Iterator[str]:
        """Yield a staging directory that is deleted on exit unless it was committed."""
        staging_dir = self._files.fresh(f"{self._root}/_staging")
        try:
            yield staging_dir
        finally:
            self._files.remove_if_own(staging_dir)

    def publish(
        self,
        staging_dir: str,
        renames: Mapping[str, str],
        replaced_paths: Sequence[str],
    ) -> None:
        """Commit staged files by applying ``renames`` and removing ``replaced_paths``.

        ``renames`` maps paths relative to ``staging_dir`` to their target paths.
        """
        self._files.write_text(
            f"{staging_dir}/_renames", json.dumps([renames, list(replaced_paths)])
        )
        with self._lock:
            self.complete()
            if not all(map(self._files.exists, replaced_paths)):
                raise ConcurrentWriteError(f"{self._root} changed during the rewrite")
            self._files.rename(staging_dir, self._files.fresh(f"{self._root}/_pending"))
            self.complete()

    def complete(self) -> None:
        """Finish applying any pending commits."""
        with self._lock:
            for name in self._files.names(f"{self._root}/_pending"):
                pending_dir = f"{self._root}/_pending/{name}"
                renames, replaced_paths = json.loads(
                    self._files.read_text(f"{pending_dir}/_renames")
                )
                for source, target in renames.items():
                    if self._files.exists(f"{pending_dir}/{source}"):
                        self._files.rename(f"{pending_dir}/{source}", target)
                for path in (*replaced_paths, pending_dir):
                    self._discard(path)

    def _discard(self, path: str) -> None:
        """Delete a path this process owns; move any other to ``_retired`` for manual cleanup."""
        if not self._files.remove_if_own(path) and self._files.exists(path):
            self._files.rename(path, f"{self.retired}/{posixpath.basename(path)}")
