"""Versioned warehouse tables on plain Parquet.

Parquet has no MERGE, so a table is a series of versions.  A write goes to a
new folder ``<root>/<table>/version=<n>`` and counts only once the commit log
``<root>/_commits`` names it, so a failed or half-written job is never seen.
A version replaces the whole table, or only the partitions that changed: the
log then names these alone, and readers take each partition from the last
version that wrote it.  One append to the log may commit several tables, which
then change together or not at all.

The log carries a fingerprint of the job's input; a rerun over the same input
finds it and changes nothing.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from pitchside.session import checkpoint_root

COMMIT_SCHEMA = ("table_name STRING, version INT, part STRING, gone BOOLEAN, content STRING, part_column STRING, "
                 "table_schema STRING, fingerprint STRING, committed_at TIMESTAMP")
WHOLE = ""                                     # the part of a table without partitions
NULL_PART = "__HIVE_DEFAULT_PARTITION__"       # the folder name Spark gives to a null partition value


def fingerprint(*frames: DataFrame) -> str:
    """What tells one input from another: number, names, sizes and times of the files behind each scan.

    Only file metadata is looked at, so finding out that nothing has landed
    costs the same for a feed of any width.
    """
    parts = None
    for i, df in enumerate(frames):
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        one = (df.select(file.alias("f")).distinct()
               .agg(F.lit(i).alias("i"), F.count("f").alias("n"), F.sum(F.col("f").cast("decimal(38,0)")).alias("h")))
        parts = one if parts is None else parts.unionByName(one)
    rows = sorted(parts.collect(), key=lambda r: r["i"])
    return "|".join(f"{r['n']}:{r['h']}" for r in rows)


def run_together(*jobs):
    """Run independent Spark jobs from Python threads so their stages share the cluster.

    Returns their results in order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


@dataclass
class Table:
    """What the log says of a table: its columns, its last version and where each part stands."""

    schema: str
    part_column: str | None = None
    version: int = 0
    fingerprint: str = ""
    parts: dict[str, int] = field(default_factory=dict)        # part: version that wrote it
    contents: dict[str, str] = field(default_factory=dict)     # part: row count and summed row hashes


@dataclass
class Staged:
    """A written version that no reader sees until it is committed."""

    table: str
    version: int
    schema: str
    part_column: str | None
    parts: dict[str, str]          # written: content
    gone: list[str]                # parts that this version ends
    whole: bool                    # replaces every part
    fingerprint: str | None        # of the input; without one, the table keeps what it had


class WarehouseStore:
    """Versioned tables under one root; the commit log is read once and kept current.

    Tables may be published from several threads at once; commit-log appends
    are serialised.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] | None = None
        self._lock = threading.RLock()

    def _log(self) -> dict[str, Table]:
        with self._lock:
            if self._tables is None:
                self._tables = {}
                try:
                    # a few small rows per publish of this warehouse
                    log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
                except AnalysisException:
                    log = []
                for row in sorted(log, key=lambda r: (r["version"], r["part"] is not None)):
                    self._apply(row.asDict())
            return self._tables

    def _apply(self, row: dict) -> None:
        """Take one log row into account; a row without a part heads its version."""
        table = self._tables.setdefault(row["table_name"], Table(row["table_schema"]))
        if row["part"] is None:
            table.schema, table.part_column = row["table_schema"], row["part_column"]
            table.version, table.fingerprint = row["version"], row["fingerprint"]
            if row["gone"]:
                table.parts.clear()
                table.contents.clear()
        elif row["gone"]:
            table.parts.pop(row["part"], None)
            table.contents.pop(row["part"], None)
        else:
            table.parts[row["part"]], table.contents[row["part"]] = row["version"], row["content"]

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/version={version}"

    def latest(self, table: str) -> DataFrame | None:
        """The committed rows of ``table``, none but its columns if it is empty, or None if it was never written."""
        known = self._log().get(table)
        return None if known is None else self._read(table, known.schema, known.part_column, known.parts)

    def staged(self, s: Staged) -> DataFrame:
        """The rows of a staged version, before anyone else can see them."""
        return self._read(s.table, s.schema, s.part_column, dict.fromkeys(s.parts, s.version))

    def _read(self, table: str, schema: str, part_column: str | None, parts: dict[str, int]) -> DataFrame:
        columns = StructType.fromJson(json.loads(schema))
        if not parts:
            return self.spark.createDataFrame([], columns)
        paths = [self.path(table, v) + (f"/{part_column}={p}" if part_column else "") for p, v in sorted(parts.items())]
        return (self.spark.read.schema(columns).option("basePath", f"{self.root}/{table}").parquet(*paths)
                .select(*columns.names))

    def is_current(self, table: str, print_: str) -> bool:
        known = self._log().get(table)
        return known is not None and known.fingerprint == print_

    def fingerprint(self, table: str) -> str:
        known = self._log().get(table)
        return "" if known is None else known.fingerprint

    def stage(self, table: str, df: DataFrame, print_: str | None = None, by: str | None = None,
              only: list[str] | None = None, contents: dict[str, str] | None = None) -> Staged:
        """Write ``df`` as the next version of ``table``, partitioned ``by`` a column, without committing it.

        With ``only``, the version replaces these partitions: one of them that
        ``df`` has no rows for ends, and all others stay as they are.
        """
        known = self._log().get(table)
        version = 1 if known is None else known.version + 1
        path, schema = self.path(table, version), df.schema.json()
        if by is not None:   # few files per partition, and several tasks for a large one
            df = df.hint("rebalance", by)
        # "static": a half-written version of an earlier job goes as a whole
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if by is None:
            writer.parquet(path)
            return Staged(table, version, schema, None, {WHOLE: ""}, [], True, print_)
        written = []
        if only is None or only:
            writer.partitionBy(by).parquet(path)
            part = F.coalesce(F.col(by).cast("string"), F.lit(NULL_PART))
            written = [r[0] for r in self.spark.read.schema(df.schema).parquet(path).select(part).distinct().collect()]
        parts = {p: (contents or {}).get(p, "") for p in written}
        return Staged(table, version, schema, by, parts, [p for p in only or [] if p not in parts], only is None,
                      print_)

    def commit(self, *staged: Staged) -> None:
        """Make the staged versions visible, all in one append to the log."""
        rows = []
        for s in staged:
            mark = self.fingerprint(s.table) if s.fingerprint is None else s.fingerprint
            base = {"table_name": s.table, "version": s.version, "part_column": s.part_column,
                    "table_schema": s.schema, "fingerprint": mark}
            rows += [base | {"part": part, "gone": gone, "content": content} for part, gone, content in
                     [(None, s.whole, None), *((p, True, None) for p in s.gone), *((p, False, c) for p, c in s.parts.items())]]
        names = [f.split()[0] for f in COMMIT_SCHEMA.split(", ")][:-1]
        frame = self.spark.createDataFrame([tuple(r[n] for n in names) for r in rows], COMMIT_SCHEMA.rpartition(", ")[0])
        with self._lock:
            frame.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
                f"{self.root}/_commits")
            for row in rows:
                self._apply(row)

    def publish(self, table: str, df: DataFrame, print_: str = "", by: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of the whole ``table`` and commit it."""
        self.commit(self.stage(table, df, print_, by))
        return self.latest(table)

    def stage_changed(self, table: str, df: DataFrame, by: str, print_: str | None = None) -> Staged:
        """Stage only the partitions whose rows differ from the stored ones.

        Each partition is known by its row count and summed row hashes, which
        the log keeps: new partitions are added, changed ones replaced, and
        those that ``df`` no longer has end.  The rest are not read or written.
        """
        checkpoint_root(self.spark)
        df = df.checkpoint()
        part = F.coalesce(F.col(by).cast("string"), F.lit(NULL_PART))
        content = F.concat_ws(":", F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")))
        now = dict(df.groupBy(part.alias("p")).agg(content).collect())       # one row per partition
        known = self._log().get(table)
        before = known.contents if known and known.part_column == by else {}
        changed = [p for p in now.keys() | before.keys() if now.get(p) != before.get(p)]
        only = changed if known and known.part_column == by else None
        return self.stage(table, df.filter(part.isin(changed)) if changed else df.limit(0), print_, by, only, now)

    def append_new(self, table: str, rows: DataFrame, key: list[str],
                   partition_by: list[str] | None = None) -> DataFrame:
        """Append the rows whose ``key`` is not in the table yet; returns what was appended."""
        path = f"{self.root}/{table}"
        try:
            existing = self.spark.read.parquet(path)
            new = rows.join(existing.select(*key), key, "left_anti")
        except AnalysisException:
            new = rows
        # materialise before writing into the folder the anti-join reads
        checkpoint_root(self.spark)
        new = new.checkpoint()
        writer = new.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return new

    def read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{table}")
        except AnalysisException:
            return None
