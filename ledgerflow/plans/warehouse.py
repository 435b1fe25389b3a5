"""The stored warehouse: detail (``ds``), mart (``dm``) and log (``logs``) tables.

Every table consists of slices: a day of a mart or of the postings, a share of
the keys of a keyed table, or the whole of a small one. Rows are only ever
written beside the stored ones, as a new version of their slices. A small
commit file then lists the version in force of every slice of every table, so
all slices of a write change at once, and ``together`` makes several writes
one. A write that stops before its commit changes nothing, and running it again
is safe. A commit may also carry the number of the stream batch that it holds,
by which a repeated batch is recognised.

One process writes to a warehouse at a time. Readers keep the versions that
they began with. Replaced versions and staging tables stay until the storage's
retention rules remove them; these must be longer than the longest job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.runtime import settings, shared_dir
from ledgerflow.schemas import TableSpec

#: A commit's lines: one per slice and version in force, or the last batch of a stream.
COMMIT = "kind string, name string, slice string, version string, written long"
#: Partition columns of the stored files that tables don't show. Where days share a folder a month, rows are written as
#: they come, without being dealt out by day, and each file's statistics tell which days it holds.
VERSION, SHARE, MONTH = "_version", "_share", "_month"
#: How Parquet files are written: amounts of money take much less room with Zstandard than with the usual Snappy.
FILES = {"compression": "zstd"}


class Slice(NamedTuple):
    """One version of one slice; ``written`` is how many slices that version began with."""

    slice: str
    version: str
    written: int


class Warehouse:
    """A warehouse rooted at ``root`` (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = f"{self.root}/_commits"
        self._together = False
        self._listed: dict[str, tuple[set[Slice], DataFrame]] = {}  # the last read of each table: stored files never change
        shared_dir(spark)
        spark.createDataFrame([], COMMIT).write.mode("ignore").json(f"{self._commits}/{0:010d}")
        self._read_state()

    # -- commits -------------------------------------------------------------------------
    def _read_state(self) -> None:
        """The slices and stream batches of the latest commit."""
        log = self.spark.read.schema(COMMIT).option("recursiveFileLookup", True).json(self._commits)
        latest = max((f.rsplit("/", 2)[1] for f in log.inputFiles()), default=f"{0:010d}")
        self._number = int(latest.split("-")[0])
        self._slices: dict[str, set[Slice]] = defaultdict(set)
        self._batches: dict[str, int] = {}
        for kind, name, *rest in self.spark.read.schema(COMMIT).json(f"{self._commits}/{latest}").collect():
            if kind == "stream":
                self._batches[name] = int(rest[1])
            else:
                self._slices[name].add(Slice(*rest))

    def _commit(self) -> None:
        """Make the present slices and batches the ones in force."""
        if self._together:
            return
        rows = [("slice", name, *s) for name, slices in self._slices.items() for s in sorted(slices)]
        rows += [("stream", name, None, str(batch), None) for name, batch in self._batches.items()]
        self._number += 1
        self.spark.createDataFrame(rows, COMMIT).coalesce(1).write.json(f"{self._commits}/{self._number:010d}-{uuid.uuid4().hex[:8]}")

    @contextmanager
    def together(self, stream: str | None = None, batch: int | None = None) -> Iterator[None]:
        """Make all writes within one: readers see all of them or none.

        Reads through this object see them at once. ``stream`` and ``batch``
        are recorded with the writes (see ``has_batch``).
        """
        if self._together:
            raise RuntimeError("writes are already being gathered")
        before = {name: set(slices) for name, slices in self._slices.items()}, dict(self._batches)
        self._together = True
        try:
            yield
            if stream is not None:
                self._batches[stream] = batch
            self._together = False
            self._commit()
        except BaseException:
            self._slices, self._batches = defaultdict(set, before[0]), before[1]
            raise
        finally:
            self._together = False

    def has_batch(self, stream: str, batch: int) -> bool:
        """Whether a commit already holds this batch of the stream."""
        return batch <= self._batches.get(stream, -1)

    # -- tables --------------------------------------------------------------------------
    def folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def table(self, spec: TableSpec, shares: Iterable[int] | None = None, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """The table's rows; of a keyed table with ``shares`` only those shares of its keys.

        ``days`` are the first and last day wanted of a table stored by day; folders without them aren't opened.
        """
        slices = {s for s in self._slices[spec.name] if shares is None or int(s.slice) in set(shares)}
        return self._read(spec, slices, days)

    def _read(self, spec: TableSpec, slices: set[Slice], days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        if not slices:
            return self.spark.createDataFrame([], spec.schema)
        if self._listed.get(spec.name, (None,))[0] != slices:
            self._listed[spec.name] = set(slices), self._list(spec, slices)
        rows = self._listed[spec.name][1]
        if days:
            rows = rows.where(F.col(spec.partition_by).between(*days))
            if spec.by_month:
                rows = rows.where(F.col(MONTH).between(days[0].replace(day=1), days[1]))
        return rows.select(*spec.columns)

    def _list(self, spec: TableSpec, slices: set[Slice]) -> DataFrame:
        live = defaultdict(list)
        for s in slices:
            live[s.version].append(s)
        types = {f.name: f.dataType.simpleString() for f in spec.schema.fields} | self._folders(spec)
        schema = ", ".join([f"`{n}` {t}" for n, t in types.items()] + [f"{VERSION} string"])
        # Each task lists many small folders, not one each.
        with settings(self.spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * self.spark.sparkContext.defaultParallelism)}):
            rows = self.spark.read.schema(schema).option("basePath", self.folder(spec)).parquet(
                *[f"{self.folder(spec)}/{VERSION}={v}" for v in sorted(live)])
        whole = [v for v, parts in live.items() if len(parts) == parts[0].written]
        if len(whole) < len(live):  # slices replaced since are left out
            part = F.col(self._part(spec))
            some = [(F.col(VERSION) == v) & part.isin([self._value(spec, s.slice) for s in parts]) for v, parts in live.items() if v not in whole]
            rows = rows.where(reduce(Column.__or__, [F.col(VERSION).isin(whole), *some]) if whole else reduce(Column.__or__, some))
        return rows

    @staticmethod
    def _part(spec: TableSpec) -> str | None:
        return spec.partition_by or (SHARE if spec.shares > 1 else None)

    @staticmethod
    def _folders(spec: TableSpec) -> dict[str, str]:
        """The column by which a version's files lie in folders, and its type."""
        if spec.partition_by:
            return {MONTH if spec.by_month else spec.partition_by: "date"}
        return {SHARE: "int"} if spec.shares > 1 else {}

    @staticmethod
    def _value(spec: TableSpec, part: str) -> dt.date | int:
        return dt.date.fromisoformat(part) if spec.partition_by else int(part)

    # -- writes --------------------------------------------------------------------------
    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a Parquet staging table under the warehouse root.

        Computing the batch evaluates every validation in it, so a bad batch
        fails here, before anything else is done with it.
        """
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.options(**FILES).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write(self, spec: TableSpec, df: DataFrame) -> set[Slice]:
        """Write rows as a new version that no commit names yet; returns its slices."""
        version, part = uuid.uuid4().hex, self._part(spec)
        batch = spec.conform(df)
        if not part:
            batch.write.options(**FILES).parquet(f"{self.folder(spec)}/{VERSION}={version}")
            return {Slice("0", version, 1)}
        # A task keeps a file open for each folder instead of sorting its rows by folder.
        options = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
        if part == SHARE:
            batch = batch.withColumn(SHARE, spec.share())
        elif spec.by_month:
            # Each writing task makes a file a month, so a few of them take the rows of many others, one after another.
            batch = batch.withColumn(MONTH, F.trunc(part, "month")).coalesce(2 * self.spark.sparkContext.defaultParallelism)
        else:
            # Making a file costs more than its rows when slices are small, so small writes are spread over all cores too.
            batch = batch.hint("rebalance", part)
            options["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1b"
        with settings(batch.sparkSession, options):
            batch.write.options(**FILES).partitionBy(*self._folders(spec)).parquet(f"{self.folder(spec)}/{VERSION}={version}")
        stored = self.spark.read.schema(", ".join(f"`{n}` {t}" for n, t in {part: "date", **self._folders(spec)}.items())).parquet(
            f"{self.folder(spec)}/{VERSION}={version}")
        written = [str(r[0]) for r in stored.select(part).distinct().collect() if r[0] is not None]
        return {Slice(s, version, len(written)) for s in written}

    def _checked(self, spec: TableSpec, df: DataFrame) -> set[Slice]:
        """Write rows of a mart after checking required values, then its key, before any commit."""
        if spec.layer != "dm" or not spec.key:
            return self._write(spec, df)
        written = self._write(spec, spec.checked(spec.conform(df)))
        repeated = self._repeated(spec, self._read(spec, written))
        if repeated:
            raise ValueError(f"{spec.name}: key repeated: " + "|".join(str(repeated[k]) for k in spec.key))
        return written

    @staticmethod
    def _repeated(spec: TableSpec, rows: DataFrame) -> Row | None:
        """A key that occurs more than once."""
        day = spec.partition_by
        if day in spec.key:
            # Each day of a month is a bit. The sum of an entry's bits is their union unless a day occurs twice,
            # so a row for each month is compared instead of one for each day.
            others, bit = [c for c in spec.key if c != day], F.expr(f"shiftleft(1L, dayofmonth({day}))")
            month = F.trunc(day, "month")
            found = rows.groupBy(*others, month.alias(MONTH)).agg(F.sum(bit).alias("sum"), F.bit_or(bit).alias("union")).where("sum <> union").first()
            if not found:
                return None
            rows = rows.where(reduce(Column.__and__, [F.col(c) == F.lit(found[c]) for c in others], month == F.lit(found[MONTH])))
        return rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").first()

    def replace_all(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace every row of a table at once; ``df`` may read the table itself."""
        self._slices[spec.name] = self._checked(spec, df)
        self._commit()

    def append(self, spec: TableSpec, df: DataFrame, most_versions: int = 64) -> set[str]:
        """Add rows; returns the slices they fell into.

        Slices that were added to ``most_versions`` times are written anew, as one version.
        """
        added = self._write(spec, df)
        self._slices[spec.name] |= added
        counts = Counter(s.slice for s in self._slices[spec.name])
        crowded = {s for s in self._slices[spec.name] if counts[s.slice] > most_versions}
        if crowded:
            self._slices[spec.name] = self._slices[spec.name] - crowded | self._write(spec, self._read(spec, crowded))
        self._commit()
        return {s.slice for s in added}

    def replace_slices(self, spec: TableSpec, df: DataFrame, days: Iterable[dt.date] | None = None) -> None:
        """Replace the slices of the days present in ``df``, and clear ``days`` that are absent, all at once.

        ``days`` lists every recomputed day; a recomputed day without rows must
        be named there so that its old slice disappears. ``df`` may read the
        table itself.
        """
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned by day")
        self._switch(spec, self._checked(spec, df), {d.isoformat() for d in days or ()})

    def replace_shares(self, spec: TableSpec, df: DataFrame, shares: Iterable[int]) -> None:
        """Replace these ``shares`` of a keyed table by the rows of ``df``, which must belong to them."""
        self._switch(spec, self._checked(spec, df), {str(s) for s in shares})

    def _switch(self, spec: TableSpec, written: set[Slice], cleared: set[str]) -> None:
        gone = cleared | {s.slice for s in written}
        self._slices[spec.name] = {s for s in self._slices[spec.name] if s.slice not in gone} | written
        self._commit()
