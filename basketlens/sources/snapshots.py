"""Snapshot storage for incrementally loaded results that stay readable during updates.

An update writes its Parquet tables to a new directory, then commits by publishing a small manifest there.
Readers use the latest directory with a manifest, so an interrupted update leaves the last
committed snapshot intact. A store supports only one writer at a time.
"""

import json
import posixpath
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketlens.runtime.files import FileSystemClient, OwnedDirectory
from basketlens.runtime.parallel import run_concurrently

_MANIFEST_FILE = "_manifest.json"

# A writer deletes its own outdated snapshots but retains this many, as readers may still be using them.
_PREVIOUS_SNAPSHOTS_TO_KEEP = 2

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """A committed state of a store, with its table schemas and the last applied version of each load.

    ``extends`` lists the earlier snapshots that this one appends to, and ``notes`` holds writer-defined metadata.
    """

    spark: SparkSession
    path: str
    number: int
    loads: Mapping[str, int]
    schemas: Mapping[str, dict]
    extends: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """The directory names of this snapshot and all snapshots it extends."""
        return [*self.extends, posixpath.basename(self.path)]

    def holds(self, load_id: str, version: int = 0) -> bool:
        """Return whether the given version of the load, or a later one, has been applied."""
        return self.loads.get(load_id, -1) >= version

    def accumulated(self, name: str) -> DataFrame:
        """Read a table from this snapshot and all snapshots it extends."""
        paths = [
            f"{posixpath.dirname(self.path)}/{dir_name}/{name}"
            for dir_name in self.folders
        ]
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            *paths
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from this snapshot only."""
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )


class SnapshotStore:
    """A directory of snapshots on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystemClient(spark, path)
        self._written: list[OwnedDirectory] = []
        self._in_use: deque[set[str]] = deque(maxlen=1 + _PREVIOUS_SNAPSHOTS_TO_KEEP)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        manifest_path = max(
            self._files.matching(f"{self._path}/snapshot-*/{_MANIFEST_FILE}"),
            default=None,
        )
        if manifest_path is None:
            return None
        return Snapshot(
            self._spark,
            manifest_path.removesuffix(f"/{_MANIFEST_FILE}"),
            **json.loads(self._files.read(manifest_path)),
        )

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, raising ``FileNotFoundError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"{self._path} holds no complete snapshot yet.")
        return snapshot

    def apply_once(
        self,
        load_id: str,
        update_fn: Callable[[Snapshot | None], Tables],
        version: int = 0,
    ) -> bool:
        """Idempotently publish ``update_fn(latest snapshot)``; return False if the load was already applied.

        A recurring source, such as a stream, should reuse one ``load_id`` and increment its
        ``version`` so that the manifest does not grow.
        """
        previous = self.latest()
        if previous is not None and previous.holds(load_id, version):
            return False
        self.publish(load_id, update_fn(previous), version)
        return True

    def publish(
        self,
        load_id: str,
        tables: Tables,
        version: int = 0,
        *,
        extend: bool = False,
        notes: Mapping | None = None,
    ) -> None:
        """Commit the tables as a new snapshot that replaces the current one, or appends to it if ``extend`` is set."""
        previous = self.latest()
        snapshot_number, load_versions = (
            (1, {}) if previous is None else (previous.number + 1, previous.loads)
        )
        snapshot_dir = self._files.make_folder(
            f"{self._path}/snapshot-{snapshot_number:010d}"
        )
        write_tasks = [
            partial(table.write.parquet, f"{snapshot_dir.path}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(self._spark, *write_tasks)
        schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
        manifest = {
            "number": snapshot_number,
            "loads": {**load_versions, load_id: version},
            "schemas": schemas,
        }
        manifest |= {
            "extends": previous.folders if previous and extend else [],
            "notes": notes or {},
        }
        self._files.publish(
            f"{snapshot_dir.path}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
        )

        self._written.append(snapshot_dir)
        self._in_use.append(
            {*manifest["extends"], posixpath.basename(snapshot_dir.path)}
        )
        while not any(
            posixpath.basename(self._written[0].path) in dir_names
            for dir_names in self._in_use
        ):
            self._written.pop(0).remove()
