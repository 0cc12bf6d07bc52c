"""A folder of versioned Parquet tables standing in for the silver warehouse.

Parquet has no MERGE and Spark refuses to overwrite a table it is reading, so
every write of a table goes to a new version folder. Once Spark has committed
the folder, the version is entered in a commit log; readers take what the log
names, so they never see a half-written table, and a failed write leaves the
previous version current.

Tables that are upserted lie in buckets by a hash of their key. An upsert reads and writes
only the buckets that hold a key of its batch; the other buckets stay as the
versions before left them.

Appended logs (metrics,
quarantine) take one part per writer token. Each attempt at a part writes a
folder of its own and counts once a list of parts names it, so a retried step
writes again what a failed attempt left unfinished, and adds nothing to what was
finished. Nothing is deleted:
old versions stay until a retention job outside this package removes them.
One writer per table is assumed; concurrent writers need a table format with
transactions.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.upsert import upsert_by_key
from salesmart.sources.commits import CommitLog
from salesmart.sources.paths import no_rows, read_or_empty

# A row per bucket that a version wrote; ``buckets`` is zero and ``bucket`` -1 for a table written as a whole.
# ``layout`` is the version that wrote all of the table last, and ``path`` is null for an empty bucket.
_VERSIONS_DDL = "table_name string, version bigint, layout bigint, buckets int, bucket int, path string, written_at timestamp_ntz"
_PARTS_DDL = "log string, token string, attempt string"

ROWS_PER_BUCKET = 1 << 20
MOST_BUCKETS = 4096
_BUCKET = "key_bucket"


def _current_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each bucket, of those since the table was last written in full."""
    layout = F.max("layout").over(Window.partitionBy("table_name"))
    latest = versions.withColumn("_layout", layout).where("layout = _layout").groupBy("table_name", "bucket").agg(
        F.max_by(F.struct(*(c.split()[0] for c in _VERSIONS_DDL.split(", "))), "version").alias("v")
    )
    return latest.select("v.*")


def _first_attempts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("log", "token").agg(F.min("attempt").alias("attempt"))


@dataclass
class _Stored:
    """Where a table lies now: folder by bucket."""

    version: int = 0
    layout: int = 0
    buckets: int = 0
    paths: dict[int, str] = field(default_factory=dict)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self.versions = CommitLog(spark, f"{self.root}/_versions", _VERSIONS_DDL, _current_versions)
        self.parts = CommitLog(spark, f"{self.root}/_parts", _PARTS_DDL, _first_attempts)
        self._tables: dict[str, _Stored] | None = None
        self._waiting: list[tuple] | None = None

    # -- versioned tables -------------------------------------------------
    def _current(self) -> dict[str, _Stored]:
        """Where each table lies, read from the log once per instance.

        As the only writer this instance then keeps the map up to date itself.
        """
        if self._tables is None:
            self._tables = {}
            for row in self.versions.records().collect():  # at most MOST_BUCKETS per table
                stored = self._tables.setdefault(row["table_name"], _Stored())
                stored.version = max(stored.version, row["version"])
                stored.layout, stored.buckets = row["layout"], row["buckets"]
                if row["path"]:
                    stored.paths[row["bucket"]] = row["path"]
        return self._tables

    def paths(self, name: str) -> dict[int, str]:
        """Current folder of each bucket of a table that has rows; key -1 for a table written as a whole."""
        return dict(self._current().get(name, _Stored()).paths)

    def exists(self, name: str) -> bool:
        return name in self._current()

    def _read_paths(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else no_rows(self.spark, schema)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table; an empty frame of ``schema`` if never written."""
        stored = self._current().get(name)
        if schema is None:
            if stored is None or not stored.paths:
                raise ValueError(f"table {name} has no stored rows, so its schema must be given")
            return self.spark.read.parquet(*stored.paths.values())
        return self._read_paths(list(stored.paths.values()) if stored else [], schema)

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Tables written inside become current together when the block ends, and none of them if it fails."""
        self._waiting = []
        try:
            yield
            if self._waiting:
                self.versions.add(self._waiting)
        finally:
            self._waiting = None
            self._tables = None

    def _enter(self, name: str, stored: _Stored, changed: dict[int, str | None]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, stored.version, stored.layout, stored.buckets, bucket, path, now) for bucket, path in changed.items()]
        if self._waiting is None:
            self.versions.add(rows)
        else:
            self._waiting += rows
        stored.paths = {b: p for b, p in {**stored.paths, **changed}.items() if p}
        self._current()[name] = stored

    def _new_version(self, name: str) -> tuple[int, str]:
        version = self._current().get(name, _Stored()).version + 1
        return version, f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame) -> str:
        """Publish ``df`` as the whole of a table's new current version and return its folder."""
        version, path = self._new_version(name)
        df.write.mode("errorifexists").parquet(path)
        self._enter(name, _Stored(version, version), {-1: path})
        return path

    def bucket_of(self, name: str, key: str) -> Column:
        """The bucket in which a stored table keeps a key."""
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self._current()[name].buckets)).cast("int")

    def buckets_with(self, name: str, keys: DataFrame, key: str) -> list[int]:
        """The buckets of a stored table that may hold one of the keys; MOST_BUCKETS at most."""
        return sorted(row[0] for row in keys.select(self.bucket_of(name, key)).distinct().collect())

    def stored_rows(self, name: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
        """Stored rows with one of the keys, read from their buckets only."""
        stored = self._current().get(name, _Stored())
        paths = stored.paths
        if stored.buckets:
            paths = {b: paths[b] for b in self.buckets_with(name, keys, key) if b in paths}
        return self._read_paths(list(paths.values()), schema).join(keys.select(key), key, "left_semi")

    def upsert(self, name: str, schema: T.StructType, batch: DataFrame, key: str, touched: DataFrame | None = None) -> None:
        """Put ``batch`` into a table by key, as :func:`upsert_by_key` does, and write only the buckets concerned.

        A table that is new, or was last written as a whole, is dealt into buckets of about
        ``rows_per_bucket`` rows. ``batch`` is read several times, so persist it where it is costly.
        """
        version, path = self._new_version(name)
        stored = self._current().get(name, _Stored())
        if stored.buckets:
            keys = batch.select(key) if touched is None else batch.select(key).union(touched.select(key))
            changed = self.buckets_with(name, keys, key)
            if not changed:
                return
            after = _Stored(version, stored.layout, stored.buckets, stored.paths)
            before = self._read_paths([stored.paths[b] for b in changed if b in stored.paths], schema)
        else:
            before = self.read(name, schema)
            rows = before.count() + batch.count()
            after = _Stored(version, version, min(MOST_BUCKETS, rows // self.rows_per_bucket + 1))
            changed = list(range(after.buckets))
        merged = upsert_by_key(before, batch, key, touched)
        if after.buckets == 1:
            merged.write.parquet(f"{path}/{_BUCKET}=0")
        else:
            bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(after.buckets)).cast("int")
            merged.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        files = self.spark.read.schema(schema).parquet(path).inputFiles()
        filled = {int(b) for b in re.findall(rf"/{_BUCKET}=(\d+)/", "\n".join(files))}
        self._enter(name, after, {b: f"{path}/{_BUCKET}={b}" if b in filled else None for b in changed})

    # -- appended logs ----------------------------------------------------
    def has_part(self, name: str, token: str) -> bool:
        """Whether the part ``token`` of an appended log is finished."""
        return not self.parts.appended().where((F.col("log") == name) & (F.col("token") == token)).isEmpty()

    def append(self, name: str, df: DataFrame, token: str) -> None:
        """Write ``df`` as the part ``token`` of an appended log, once.

        A finished part is kept as it is, so a retried step (a replayed
        micro-batch) adds nothing. An attempt that failed is not read.
        """
        if self.has_part(name, token):
            return
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{name}/part={token}/attempt={attempt}")
        self.parts.add([(name, token, attempt)])

    def read_log(self, name: str, schema: str) -> DataFrame:
        """All finished parts of a log; ``schema`` names its columns, ``part`` for the tokens included.

        The few finished attempts are sent to every task. Shuffled by attempt, all rows of a part would go to one task.
        """
        stored = f"{schema}, attempt string"
        rows = read_or_empty(self.spark, stored, lambda: self.spark.read.schema(stored).parquet(f"{self.root}/{name}"))
        return rows.join(F.broadcast(self.parts.records().select("attempt")), "attempt", "left_semi").drop("attempt")
