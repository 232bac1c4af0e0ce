"""Tables that change while others read them, kept as whole versions on shared storage.

Data files are never changed. Each change writes new files for the days it touches and then publishes a
small manifest, which names the files of every day. Until the manifest is there, readers see the
version before; so a stop at any point loses nothing, and the batch can simply be merged again.

    <path>/data/<version>-<random>/_day=<date>/...   rows of one day
    <path>/versions/<version>.json                   schema, and the folders of each day
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens.functions.exprs import utc_date

#: Versions of its own that a writer leaves in place, for readers that are still at work on them.
KEPT_VERSIONS = 3


class _Storage:
    """The few file operations that Spark's readers and writers don't offer, on any file system Spark can use."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self._conf), target

    def names(self, path: str) -> list[str]:
        fs, target = self._at(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []

    def read(self, path: str) -> str:
        fs, target = self._at(path)
        stream = fs.open(target)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Write a small file that appears whole or not at all."""
        fs, draft = self._at(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(draft, self._at(path)[1]):
            raise OSError(f"could not publish {path}")

    def remove(self, path: str) -> None:
        fs, target = self._at(path)
        fs.delete(target, True)


class VersionedTable:
    """A table with one writer at a time and any number of readers.

    ``schema`` is needed only to read a table without a version yet. With ``newest_days``, older days
    leave the table once newer ones come in. Such a table stays small, so a merge rewrites all of it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 newest_days: int | None = None) -> None:
        self.spark, self.path, self.schema, self.newest_days = spark, path.rstrip("/"), schema, newest_days
        self._storage = _Storage(spark)
        self._own: set[str] = set()
        self._published: list[tuple[str, set[str]]] = []

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest version and its folders by day; 0 and none before the first."""
        found = [name for name in self._storage.names(f"{self.path}/versions") if name.endswith(".json")]
        if not found:
            return 0, {}
        manifest = json.loads(self._storage.read(f"{self.path}/versions/{found[-1]}"))
        self.schema = T.StructType.fromJson(manifest["schema"])
        return int(found[-1].removesuffix(".json")), manifest["days"]

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The rows of the newest version, of all days or of those given as ``yyyy-mm-dd``."""
        stored = self._newest()[1]
        return self._load([f for day, folders in stored.items() if days is None or day in days for f in folders])

    @property
    def version(self) -> int:
        return self._newest()[0]

    def _write(self, rows: DataFrame, day: Column, version: int) -> dict[str, list[str]]:
        folder = f"data/{version:012d}-{uuid.uuid4().hex[:8]}"
        dated = rows.withColumn("_day", day.cast("string"))
        dated.hint("rebalance", "_day").write.partitionBy("_day").parquet(f"{self.path}/{folder}")
        self._own.add(folder)
        names = [name for name in self._storage.names(f"{self.path}/{folder}") if name.startswith("_day=")]
        return {name.removeprefix("_day="): [f"{folder}/{name}"] for name in names}

    def merge(self, rows: DataFrame, day: Column, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Fold new rows into the stored ones of the same days and publish the result.

        ``fold`` takes old and new rows together and returns what stays. ``day`` is computed from the
        columns and tells which days the rows touch; other days keep their files.
        """
        version, stored = self._newest()
        version += 1
        self.schema = rows.schema
        if self.newest_days:
            old = self._load([f for folders in stored.values() for f in folders])
            self._publish(version, self._write(fold(old.unionByName(rows)), day, version))
            return
        fresh = self._write(rows, day, version)
        if fresh:
            touched = [f for d in fresh for f in fresh[d] + stored.get(d, [])]
            self._publish(version, stored | self._write(fold(self._load(touched)), day, version))
        self._forget({f for folders in fresh.values() for f in folders})

    def append(self, rows: DataFrame, day: Column) -> None:
        """Add rows to their days and publish the result."""
        version, stored = self._newest()
        self.schema = rows.schema
        fresh = self._write(rows, day, version + 1)
        if fresh:
            self._publish(version + 1, stored | {d: stored.get(d, []) + folders for d, folders in fresh.items()})

    def _publish(self, version: int, days: dict[str, list[str]]) -> None:
        if self.newest_days:
            days = {day: days[day] for day in sorted(days)[-self.newest_days:]}
        manifest = f"versions/{version:012d}.json"
        self._storage.publish(f"{self.path}/{manifest}", json.dumps({"schema": self.schema.jsonValue(), "days": days}))
        self._published.append((manifest, {f for folders in days.values() for f in folders}))
        if len(self._published) > KEPT_VERSIONS:
            old, folders = self._published.pop(0)
            self._storage.remove(f"{self.path}/{old}")
            self._forget(folders)

    def _forget(self, folders: set[str]) -> None:
        """Remove folders of this writer that none of its kept versions names."""
        for folder in folders.difference(*(used for _, used in self._published)):
            whole = folder.rsplit("/", 1)[0]
            if whole in self._own:
                self._storage.remove(f"{self.path}/{folder}")
                if not any(name.startswith("_day=") for name in self._storage.names(f"{self.path}/{whole}")):
                    self._storage.remove(f"{self.path}/{whole}")


def merge_windows(revisions: DataFrame, table: VersionedTable, keys: list[str]) -> None:
    """Merge one micro-batch of window revisions: a revised window replaces the stored one.

    Merging a batch twice gives the same rows, so a replay after a failure changes nothing.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "revision").alias("_row")).select("_row.*")

    numbered = revisions.withColumn("revision", F.lit(table.version + 1).cast("long"))
    table.merge(numbered, utc_date("window_start"), latest)
