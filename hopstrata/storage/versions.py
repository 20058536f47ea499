"""Atomic table commits using numbered version folders."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from hopstrata.storage.folder import Folder
from hopstrata.storage.layout import TableLayout

VERSION = "version"
_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """A manifest of a table's data folders and the names of all inputs merged into it so far."""

    folders: Sequence[str] = ()
    applied: Sequence[str] = ()
    buckets: int | None = None


class VersionedTable:
    """A table where each write adds a ``version=<n>`` folder, visible once its commit file exists.

    Committed files are immutable, so an interrupted job leaves the previous version readable,
    and a job can read the table it is updating. Concurrent writers are not supported.
    """

    buckets: int | None = None

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.layout = layout

    def applied(self) -> list[str]:
        """Return the names of the inputs that previous commits recorded as merged."""
        return list(self._current().applied)

    def version(self) -> str | None:
        """Return the name of the latest committed version, or None if there are no commits."""
        commit_files = self.folder.glob(f"{VERSION}=*/{_COMMIT_FILE}")
        return commit_files[-1].partition("/")[0] if commit_files else None

    def superseded(self) -> list[str]:
        """Return old version paths unreferenced by the latest commit, for a retention job."""
        referenced_versions = {
            name.partition("/")[0] for name in self._current().folders
        }
        latest_version = self.version() or ""
        older_versions = (
            name for name in self.folder.glob(f"{VERSION}=*") if name < latest_version
        )
        return [
            self.folder / name
            for name in older_versions
            if name not in referenced_versions
        ]

    def _current(self) -> Commit:
        if (version := self.version()) is None:
            return Commit()
        return Commit(**json.loads(self.folder.read_text(f"{version}/{_COMMIT_FILE}")))

    def _scan(
        self, folders: Sequence[str], only: Mapping[str, Collection] | None = None
    ) -> DataFrame:
        paths = [self.folder / name for name in folders]
        return self.layout.read(self.spark, self.folder.path, paths, only)

    def _write_version(self, df: DataFrame, **options: object) -> str:
        """Write ``df`` as the next version, counting uncommitted ones, and return its name."""
        existing_versions = self.folder.glob(f"{VERSION}=*")
        next_number = (
            int(existing_versions[-1].partition("=")[2]) + 1 if existing_versions else 1
        )
        version = f"{VERSION}={next_number:09d}"
        self.layout.write(df, self.folder / version, **options)
        return version

    def _commit(
        self, version: str, folders: Sequence[str], applied_inputs: Sequence[str] = ()
    ) -> None:
        """Commit ``version`` with ``folders`` as the table's complete list of data folders."""
        commit = Commit(folders, [*self.applied(), *applied_inputs], self.buckets)
        temp_path = f"{version}/{_COMMIT_FILE}.draft"
        self.folder.write_text(temp_path, json.dumps(asdict(commit)))
        self.folder.move(temp_path, f"{version}/{_COMMIT_FILE}")
