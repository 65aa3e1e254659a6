"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet cannot replace a table atomically. Each write therefore goes to a new directory
under ``data/`` and becomes visible once a JSON manifest under ``versions/`` references it. A job
that fails midway leaves the previous version intact, and nothing is ever overwritten.
Concurrent writers are not supported.
"""

import functools
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gramfold.sources.filesystem import FileSystem, join

# Tiered compaction: this many pieces (appended Parquet directories) at one level are merged into
# one. A table then has O(log n) pieces, and each row is rewritten O(log n) times.
MERGE_FACTOR = 8


class Version:
    """A snapshot of a store's tables and commit metadata (``notes``)."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, manifest: dict[str, Any]
    ):
        self._spark, self._root = spark, root
        self.number = number
        self.notes: dict[str, Any] = manifest["notes"]
        self.tables: dict[str, Any] = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str) -> DataFrame:
        """Read all pieces of a table as a single DataFrame."""
        return self._read(table, self._pieces(table))

    def read_pieces(self, table: str) -> list[DataFrame]:
        """Return one DataFrame per piece, starting with the oldest (usually the largest)."""
        return [self._read(table, [piece]) for piece in self._pieces(table)]

    def _pieces(self, table: str) -> list[dict[str, Any]]:
        if table not in self:
            raise FileNotFoundError(
                f"no table {table!r} has been saved in {self._root}"
            )
        return self.tables[table]["pieces"]

    def _read(self, table: str, pieces: list[dict[str, Any]]) -> DataFrame:
        reader = self._spark.read.schema(
            StructType.fromJson(self.tables[table]["schema"])
        )
        paths = [join(self._root, "data", piece["folder"]) for piece in pieces]
        if self.tables[table].get("partition_by"):
            # Partition discovery supports only one root path per scan.
            return functools.reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)


class Draft(Version):
    """An uncommitted version. It reads its own writes, which others see only after the commit."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(table, df, kept=[], level=0)

    def append(
        self,
        table: str,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append ``df`` as a new piece. ``combine`` aggregates the rows during compaction.

        ``partition_by`` enables partition pruning and must be the same column for all pieces.
        """
        retained = self._pieces(table) if table in self else []
        to_compact, level = [], 0
        while (
            len(tier := [p for p in retained if p["level"] == level])
            >= MERGE_FACTOR - 1
        ):
            retained = [piece for piece in retained if piece not in tier]
            to_compact += tier
            level += 1
        if to_compact:
            df = self._read(table, to_compact).unionByName(df)
            df = combine(df) if combine else df
        self._write(table, df, retained, level, partition_by)

    def _write(
        self,
        table: str,
        df: DataFrame,
        kept: list[dict[str, Any]],
        level: int,
        partition_by: str | None = None,
    ) -> None:
        data_dir = join(self._root, "data")
        folder = FileSystem(self._spark, data_dir).new_name(
            data_dir, f"{table}-{self.number:08d}"
        )
        df.write.parquet(join(data_dir, folder), partitionBy=partition_by)
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "pieces": [*kept, {"folder": folder, "level": level}],
        }


class TableStore:
    """A versioned table store at ``root``. The directory does not need to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, str(root)
        self._files = FileSystem(spark, root)
        self._versions = join(root, "versions")

    def _latest(self) -> tuple[int, dict[str, Any]]:
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        latest, step = 0, 1
        while step:
            if self._files.exists(join(self._versions, _file_name(latest + step))):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        if latest == 0:
            return 0, {"notes": {}, "tables": {}}
        return latest, self._content(latest)

    def _content(self, version: int) -> dict[str, Any]:
        return json.loads(
            self._files.read_note(join(self._versions, _file_name(version)))
        )

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        return Version(self._spark, self._root, *self._latest())

    @contextmanager
    def change(self, **notes: Any) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it with ``notes`` if the block succeeds."""
        latest, manifest = self._latest()
        draft = Draft(self._spark, self._root, latest + 1, manifest)
        draft.notes.update(notes)
        yield draft
        manifest_json = json.dumps({"notes": draft.notes, "tables": draft.tables})
        self._files.write_note(self._versions, _file_name(draft.number), manifest_json)

    def _recent_folders(self, num_versions: int) -> set[str]:
        latest, _ = self._latest()
        manifests = map(self._content, range(latest, max(latest - num_versions, 0), -1))
        tables = (
            table for manifest in manifests for table in manifest["tables"].values()
        )
        return {piece["folder"] for table in tables for piece in table["pieces"]}

    def trim(self, keep_versions: int) -> None:
        """Delete data written by this run that the last ``keep_versions`` versions do not use."""
        if keep_versions < 1:
            raise ValueError(
                f"at least the current version must be kept, not {keep_versions}"
            )
        self._files.remove_own(
            join(self._root, "data"), keep=self._recent_folders(keep_versions)
        )

    def unused_folders(self) -> list[str]:
        """List data left by old or failed versions. Safe to delete while no job uses the store."""
        used = self._recent_folders(1)
        data_dir = join(self._root, "data")
        return [
            join(data_dir, name)
            for name in self._files.names(data_dir)
            if name not in used
        ]


def _file_name(version: int) -> str:
    return f"{version:08d}.json"
