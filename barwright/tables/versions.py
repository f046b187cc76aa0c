"""Version manifests that list the Parquet folders making up a table."""

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from barwright.runtime.files import SharedPath


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after one commit.

    `base` is the plain Parquet data the table was created from, and `folders` hold later writes.
    `retired` lists the files in either that are logically deleted. A derived table records the last
    source version it processed in `source_version`.
    """

    number: int = 0
    base: str | None = None
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    source_version: int | None = None

    @property
    def is_empty(self) -> bool:
        return not (self.base or self.folders)

    def folders_of(self, periods: Collection[object]) -> list[str]:
        partition_values = set(map(str, periods))
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def appended_since(self, earlier: "Version") -> "Version | None":
        """Return a version with only the appends since `earlier`, or None if data was replaced."""
        same_base_and_retired = (earlier.base, earlier.retired) == (
            self.base,
            self.retired,
        )
        if not same_base_and_retired or not set(earlier.folders) <= set(self.folders):
            return None
        return Version(folders=sorted(set(self.folders) - set(earlier.folders)))


class VersionLog:
    """A table's commit log: one JSON manifest per version, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def get(self, number: int) -> Version:
        """Version 0 has no file: it is whatever plain Parquet lay at the location first."""
        if number:
            return Version(**json.loads(self._file(number).read_text()))
        root = SharedPath(self._spark, self._location)
        return Version(base=root.absolute() if any(root.visible_names()) else None)

    def latest(self) -> Version:
        """Find the latest version by binary search to avoid listing thousands of manifests."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        return self.get(
            bisect_left(
                range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_absent
            )
        )

    def publish_after(self, current: Version, **changes) -> None:
        """Commit `current` with `changes` as the next version, failing on a write conflict."""
        next_version = replace(current, number=current.number + 1, **changes)
        self._file(next_version.number).publish_text(json.dumps(asdict(next_version)))

    def _is_absent(self, number: int) -> bool:
        return not self._file(number).exists()

    def _file(self, number: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/_versions/{number:08d}")
