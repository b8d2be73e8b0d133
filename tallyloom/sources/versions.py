"""Atomic, versioned writes on plain Parquet.

Each write goes to a hidden staging directory that is then renamed to ``version=N``. A failed write
therefore changes nothing, and a DataFrame that was read before a write stays valid after it.

Just before the rename, the version number is added to an index: a tree of empty directories under
``_versions``. The latest version is found by traversing this tree, without listing all versions.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources import files

_NOTES_FILE = "_notes.json"
_VERSION_GLOB = "version=" + "[0-9]" * 10
_INDEX_DIR = "_versions"
_INDEX_LEVELS = (slice(0, 4), slice(4, 7), slice(7, 10))


@dataclass(frozen=True)
class Version:
    """A single write. ``notes`` is a small JSON metadata document committed with the rows."""

    number: int = 0
    path: str | None = None
    notes: dict = field(default_factory=dict)


class VersionedFolder:
    """A directory of numbered versions with snapshot isolation and optimistic concurrency.

    An instance sees the state at the time it was opened, plus its own writes. If another writer
    has committed since, the next write fails instead of building on stale state.
    """

    # Subclasses interpret versions differently, so writing to another kind's directory is rejected.
    KIND = "folder of loads"
    EXTENDS_OTHER_DATA = False

    def __init__(self, spark: SparkSession, path: str):
        files.require_locations(table=path)
        self.spark = spark
        self.path = path
        self.head = Version()
        latest_path = self._newest_by_index() or files.last_match(
            spark, self._any_version
        )
        if latest_path:
            metadata = json.loads(
                files.read_text(spark, files.join(latest_path, _NOTES_FILE))
            )
            self.head = Version(
                _parse_version_number(latest_path), latest_path, metadata
            )

    @property
    def notes(self) -> dict:
        """Metadata accumulated across commits, such as a job's progress."""
        return self.head.notes

    @property
    def kind(self) -> str | None:
        """The ``KIND`` of the class that wrote the versions; None before the first write."""
        return self.notes.get("kind")

    def version_path(self, number: int) -> str:
        """Return the directory of version ``number``."""
        return files.join(self.path, f"version={number:010d}")

    def versions_except(self, excluded: set[int]) -> list[str]:
        """Return the directories of versions older than the head that are not in ``excluded``."""
        paths = files.list_matching_paths(self.spark, self._any_version)
        return [
            path
            for path in paths
            if _parse_version_number(path) < self.head.number
            and _parse_version_number(path) not in excluded
        ]

    @contextmanager
    def next_version(self, metadata: dict | None = None) -> Iterator[Version]:
        """Yield a staged version to write rows and metadata to; commit it if the block succeeds."""
        if self.kind not in (None, self.KIND):
            raise FileExistsError(
                f"{self.path} is no {self.KIND}; its kind is: {self.kind}"
            )
        if not (self.kind or self.EXTENDS_OTHER_DATA) and files.has_data(
            self.spark, self.path
        ):
            raise FileExistsError(
                f"{self.path} is no {self.KIND}; it holds other files"
            )
        number = self.head.number + 1
        path = self.version_path(number)
        with files.draft_of(self.spark, path) as staging_path:
            staged = Version(
                number,
                staging_path,
                {**self.notes, **(metadata or {}), "kind": self.KIND},
            )
            yield staged
            metadata_path = files.join(staging_path, _NOTES_FILE)
            files.write_text(self.spark, metadata_path, json.dumps(staged.notes))
            index_parts = (f"{number:010d}"[digits] for digits in _INDEX_LEVELS)
            files.make_folder(
                self.spark, files.join(self.path, _INDEX_DIR, *index_parts)
            )
            files.publish(self.spark, staging_path, path)
        self.head = Version(number, path, staged.notes)

    @property
    def _any_version(self) -> str:
        return files.join(files.literal(self.path), _VERSION_GLOB)

    def _newest_by_index(self) -> str | None:
        """Look up the path of the latest version in the index.

        Returns None if there is no index, or the writer of its last entry failed before the rename.
        """
        index_path = files.join(self.path, _INDEX_DIR)
        for _ in _INDEX_LEVELS:
            index_path = files.last_match(
                self.spark, files.join(files.literal(index_path), "[0-9]*")
            )
            if index_path is None:
                return None
        path = self.version_path(
            int("".join(index_path.split("/")[-len(_INDEX_LEVELS) :]))
        )
        return path if files.exists(self.spark, path) else None


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    row = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(row).select("row.*").limit(0)


def _parse_version_number(version_path: str) -> int:
    return int(version_path.rpartition("=")[2])
