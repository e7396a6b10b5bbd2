"""Tables that change by whole versions or by key, and plain exports.

Parquet folders cannot be updated in place, and a folder must not be overwritten while a
query still reads it. A :class:`VersionedTable` therefore writes each new state into its
own numbered folder; Spark's commit protocol writes ``_SUCCESS`` last, and readers only
take versions that have it, so the old version stays readable until the new one is whole.
A :class:`KeyedTable` stores what each batch changes instead, for tables of which a batch touches few rows.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.workspace import list_children, path_exists, remove_folder

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A table stored as complete versions ``<root>/v=<n>``.

    With ``keep_for`` set, each commit removes versions that this same object wrote and replaced
    longer ago than that, so a reader has so much time to finish; versions written by anyone
    else, or before this object existed, are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet", keep_for: dt.timedelta | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = format
        self._replaced = _Replaced(spark, keep_for)

    def _folder(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def _numbers(self) -> list[int]:
        """Numbers of every version folder, complete or left behind by a failed write."""
        return sorted(int(m.group(1)) for m in map(_VERSION.match, list_children(self.spark, self.root)) if m)

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        return [n for n in self._numbers() if path_exists(self.spark, f"{self._folder(n)}/_SUCCESS")]

    def latest_version(self) -> int | None:
        """The newest complete version: one listing, then checks from the newest folder down."""
        for number in reversed(self._numbers()):
            if path_exists(self.spark, f"{self._folder(number)}/_SUCCESS"):
                return number
        return None

    def read(self, version: int | None = None) -> DataFrame:
        """A complete version, the latest by default."""
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.format(self.format).load(self._folder(version))

    def commit(self, df: DataFrame) -> int:
        """Writes ``df`` as the next version and returns its number.

        The number follows every existing folder, so a version left incomplete by a failed
        write is skipped rather than reused; the write fails rather than replace a folder.
        """
        numbers = self._numbers()
        version = numbers[-1] + 1 if numbers else 0
        df.write.format(self.format).mode("errorifexists").save(self._folder(version))
        self._replaced.made(self._folder(version))
        self._replaced.replaced([self._folder(n) for n in numbers])
        return version


class KeyedTable:
    """A table with one row for each key, stored as the rows that each batch changed.

    Changes are numbered folders ``<root>/changes=<n>``; reading merges them by key. Columns named in ``sums`` add
    up over all changes of a key, the others have the value of the latest one. Every ``fold_after`` changes the
    merged table is stored whole as ``<root>/whole=<n>``, so a read opens few folders. Changes and
    tables that this object wrote and folded longer ago than ``keep_for`` are removed.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: Sequence[str] = (),
                 fold_after: int = 20, keep_for: dt.timedelta | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.sums = list(keys), list(sums)
        self.fold_after = fold_after
        self._replaced = _Replaced(spark, keep_for)

    def _complete(self, kind: str, after: int = -1) -> list[int]:
        """Numbers of the complete folders of a kind, in order."""
        named = (name.split("=") for name in list_children(self.spark, self.root))
        numbers = sorted(int(part[1]) for part in named if part[0] == kind and int(part[1]) > after)
        return [n for n in numbers if path_exists(self.spark, f"{self._folder(kind, n)}/_SUCCESS")]

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.root}/{kind}={number:08d}"

    def _parts(self) -> tuple[list[str], int, int]:
        """The folders to merge, how many of them are changes, and the last number."""
        whole = self._complete("whole")[-1:]
        changes = self._complete("changes", whole[0] if whole else -1)
        folders = [self._folder("whole", n) for n in whole] + [self._folder("changes", n) for n in changes]
        return folders, len(changes), max([*whole, *changes], default=-1)

    def is_empty(self) -> bool:
        """Whether nothing was stored yet."""
        return not self._parts()[0]

    def put(self, changes: DataFrame, number: int | None = None) -> None:
        """Stores the new rows of some keys, at most one for each key; without rows nothing is written.

        With ``sums``, ``number`` must be the number of the batch, so that a replayed batch replaces its
        own changes; otherwise rows are absolute, and the next free number does.
        """
        if self.sums and number is None:
            raise ValueError("changes that add up need the number of their batch")
        changes = changes.persist()
        try:
            if changes.isEmpty():
                return
            _, waiting, last = self._parts()
            number = last + 1 if number is None else number
            changes.write.mode("overwrite").parquet(self._folder("changes", number))
            self._replaced.made(self._folder("changes", number))
        finally:
            changes.unpersist()
        if waiting + 1 >= self.fold_after:
            self._fold()

    def _fold(self) -> None:
        folders, _, last = self._parts()
        self.read().write.mode("overwrite").parquet(self._folder("whole", last))
        self._replaced.made(self._folder("whole", last))
        self._replaced.replaced(folders)

    def read(self) -> DataFrame:
        """The current rows."""
        folders = self._parts()[0]
        if not folders:
            raise FileNotFoundError(f"nothing stored under {self.root}")
        parts = [self.spark.read.parquet(folder).withColumn("_step", F.lit(step)) for step, folder in enumerate(folders)]
        columns = [c for c in parts[0].columns if c != "_step"]
        if len(parts) == 1:
            return parts[0].select(columns)
        latest = [c for c in columns if c not in self.keys and c not in self.sums]
        merged = [F.sum(c).alias(c) for c in self.sums]
        if latest:
            merged.append(F.max_by(F.struct(*latest), "_step").alias("_latest"))
        rows = reduce(DataFrame.unionByName, parts).groupBy(*self.keys).agg(*merged)
        return rows.select(*(F.col(f"_latest.{c}") if c in latest else F.col(c) for c in columns))


class _Replaced:
    """Removes folders some time after others took their place, but only those noted as made here."""

    def __init__(self, spark: SparkSession, keep_for: dt.timedelta | None):
        self.spark = spark
        self.keep_for = keep_for
        self._made: set[str] = set()
        self._old: list[tuple[float, str]] = []

    def made(self, folder: str) -> None:
        self._made.add(folder)

    def replaced(self, folders: Sequence[str]) -> None:
        """Notes that readers no longer start on ``folders``, and removes what was noted long enough ago."""
        if self.keep_for is None:
            return
        now = time.monotonic()
        self._old += [(now, folder) for folder in folders if folder in self._made]
        self._made.difference_update(folders)
        while self._old and now - self._old[0][0] >= self.keep_for.total_seconds():
            remove_folder(self.spark, self._old.pop(0)[1])


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Writes one text line per row into a new folder; fails if it exists."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Writes one JSON object per row (JSON Lines) into a new folder, NULL members kept."""
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def copy_table(source: DataFrame, format: str, **options: str) -> None:
    """Copies rows into a new table; fails, leaving the target alone, if it already exists."""
    source.write.format(format).options(**options).mode("errorifexists").save()
