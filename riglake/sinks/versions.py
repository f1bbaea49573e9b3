"""Versioned manifests that list the data folders for a set of tables.

Jobs write Parquet to new folders and then commit the next manifest. Readers use the latest manifest, so
changes are atomic and an interrupted job leaves only unreferenced folders.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from riglake.storage import UniqueFolder, OwnPath, StoragePath, escape_glob

# Number of recent snapshots a long-running job retains for in-flight queries.
RETAINED_VERSIONS = 10


class VersionLog:
    """Manifest log in ``<root>/_<kind>_versions``. Versions start at 1; version 0 is the empty initial state.

    ``kind`` prevents a job configured with the wrong root from appending to another job's log.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = f"{self.root}/_{kind}_versions"
        self._own_manifests: dict[int, OwnPath] = {}
        self._own_folders: dict[str, OwnPath] = {}
        self._states: dict[int, set[str]] = {}

    def _manifest(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self._folder}/{version:012d}.json")

    def latest(self) -> int:
        latest_file = StoragePath(
            self.spark, f"{escape_glob(self._folder)}/*.json"
        ).last_match()
        return int(latest_file.removesuffix(".json")) if latest_file else 0

    def read(self, version: int) -> dict:
        return json.loads(self._manifest(version).read_text()) if version else {}

    def append(self, version: int, manifest: dict) -> None:
        """Commit a version. Raises ``FileExistsError`` if another writer already committed that version number."""
        self._own_manifests[version] = self._manifest(version).create_text(
            json.dumps(manifest, indent=1)
        )

    def new_folder(self, table: str, prefix: str = "batch") -> str:
        """Return a unique data folder path, relative to the root."""
        folder = UniqueFolder(self.spark, self.locate(table), prefix)
        self._own_folders[f"{table}/{folder.name}"] = folder
        return f"{table}/{folder.name}"

    def locate(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def expire(self, keep: int, get_folders: Callable[[dict], Iterable[str]]) -> None:
        """Record the latest version as a snapshot and delete files not referenced by the last ``keep`` snapshots.

        Files written by earlier runs or other jobs are never deleted. Manifests are deleted first, so an interrupted
        cleanup leaves none of this log's manifests pointing to a missing folder, and the next call completes it.
        """
        if keep < 1:
            raise ValueError("at least the current state must be kept")
        version = self.latest()
        self._states[version] = set(get_folders(self.read(version)))
        self._states = dict(sorted(self._states.items())[-keep:])
        referenced_folders = set().union(*self._states.values())
        for owned_paths, retained in (
            (self._own_manifests, self._states),
            (self._own_folders, referenced_folders),
        ):
            for key in owned_paths.keys() - retained:
                owned_paths[key].remove()
                del owned_paths[key]
