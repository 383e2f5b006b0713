"""Keyed tables kept as immutable Parquet versions, switched by a commit file.

Overwriting a Parquet folder that the same plan reads destroys the data, and an overwrite
that fails half-way leaves a partial table.  So a table here is a folder of versions::

    <root>/<table>/v00000003-<token>/part-*.parquet       one complete version
    <root>/<table>/v00000004-<token>/year=2024/...        a partial rewrite by year
    <root>/<table>/_commits/00000004.json                 which folders make up the table

A write goes to a fresh version folder; only when Spark has committed it is the next
commit file created (write to a hidden name, then rename).  Readers resolve the newest
commit, so at every moment a table reads as its previous state or its complete new state.
A commit lists its *parts*: one folder for a whole table, or one folder per value of a
partition column (a calendar year, a symbol bucket), so that a load touching two years
rewrites two folders and keeps the other folders' files.

Commits also carry the run and step that wrote them, which lets an interrupted refresh
resume without applying a step twice.  Old versions are kept; removing them is a separate
maintenance decision.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.sources import fs

COMMITS = "_commits"
WHOLE = ""  # part name of a table stored as one folder
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Commit:
    seq: int
    parts: dict[str, str]
    run_id: str | None = None
    step: str | None = None
    rows: int | None = None
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {
                "seq": self.seq,
                "parts": self.parts,
                "run_id": self.run_id,
                "step": self.step,
                "rows": self.rows,
                "extra": self.extra,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Commit":
        d = json.loads(text)
        return Commit(
            seq=int(d["seq"]),
            parts=dict(d["parts"]),
            run_id=d.get("run_id"),
            step=d.get("step"),
            rows=d.get("rows"),
            extra=d.get("extra") or {},
        )

    @property
    def partitioned(self) -> bool:
        return WHOLE not in self.parts


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


class TableStore:
    """A set of versioned tables under one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/{COMMITS}"

    # -- reading ----------------------------------------------------------------------
    def current(self, name: str) -> Commit | None:
        """The newest commit of ``name``, or None when the table does not exist."""
        names = [
            n
            for n in fs.list_names(self.spark, self._commit_dir(name))
            if n.endswith(".json") and not n.startswith((".", "_"))
        ]
        if not names:
            return None
        newest = max(names)
        return Commit.from_json(fs.read_text(self.spark, f"{self._commit_dir(name)}/{newest}"))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's current rows; an empty frame of ``schema`` when it does not exist."""
        commit = self.current(name)
        if commit is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        return read_parts(self.spark, commit.parts, schema)

    # -- writing ----------------------------------------------------------------------
    def _new_version_dir(self, name: str, seq: int) -> str:
        return f"{self.table_dir(name)}/v{seq:08d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, name: str, commit: Commit) -> Commit:
        cdir = self._commit_dir(name)
        fs.mkdirs(self.spark, cdir)
        tmp = f"{cdir}/.pending-{uuid.uuid4().hex}"
        fs.write_text(self.spark, tmp, commit.to_json())
        final = f"{cdir}/{commit.seq:08d}.json"
        if fs.exists(self.spark, final) or not fs.rename(self.spark, tmp, final):
            raise CommitConflict(f"version {commit.seq} of {name!r} was committed concurrently")
        return commit

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        run_id: str | None = None,
        step: str | None = None,
        cluster_by: list[str] | None = None,
        sort_by: list[str] | None = None,
        count_rows: bool = False,
    ) -> Commit:
        """Writes ``df`` as the table's new complete version and switches to it.

        ``cluster_by`` range-partitions the rows (e.g. by symbol, then by ``sort_by``) and
        ``sort_by`` sorts each file, so later scans by symbol and date read few, ordered
        files.  Range partitioning on the sort key also splits a heavy symbol across tasks.
        """
        prev = self.current(name)
        seq = (prev.seq + 1) if prev else 1
        vdir = self._new_version_dir(name, seq)
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by, *[c for c in (sort_by or []) if c not in cluster_by])
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").option("compression", COMPRESSION).parquet(vdir)
        rows = self.spark.read.parquet(vdir).count() if count_rows else None
        return self._commit(
            name, Commit(seq=seq, parts={WHOLE: vdir}, run_id=run_id, step=step, rows=rows)
        )

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: list[str],
        *,
        run_id: str | None = None,
        step: str | None = None,
        sort_by: list[str] | None = None,
        extra: dict | None = None,
        replace_all: bool = False,
        arranged: bool = False,
    ) -> Commit:
        """Replaces the listed parts of a table partitioned by ``column`` with ``df``.

        ``df`` carries ``column`` and must hold exactly the new rows of those parts.  Other
        parts keep their files.  All rewritten parts switch together in one commit, after
        all of them are written.  ``column`` itself is not stored in the data files.
        ``sort_by`` orders the rows of each file (e.g. by symbol), so the Parquet statistics
        of a part let a scan for a few symbols skip most row groups.  No part is written by
        a single task: the rows are range-partitioned on the part and the sort key.  With ``replace_all``
        the listed parts become the whole table (a new layout of all its rows). Rows that are
        ``arranged`` have that range partitioning already.
        """
        prev = self.current(name)
        seq = (prev.seq + 1) if prev else 1
        parts = {} if prev is None or replace_all or WHOLE in prev.parts else dict(prev.parts)
        if values:
            vdir = self._new_version_dir(name, seq)
            # Range partitioning on (part, sort key) spreads a large part over many tasks
            # and keeps each file a contiguous, sorted slice of it.
            out = df if arranged else df.repartitionByRange(column, *(sort_by or []))
            if sort_by:
                out = out.sortWithinPartitions(column, *sort_by)
            out.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(column).parquet(vdir)
            prefix = f"{column}="
            written = {n[len(prefix):] for n in fs.list_names(self.spark, vdir) if n.startswith(prefix)}
            for v in values:
                if str(v) in written:
                    parts[str(v)] = f"{vdir}/{prefix}{v}"
                else:
                    parts.pop(str(v), None)  # every row of that part was removed
        return self._commit(
            name,
            Commit(seq=seq, parts=parts, run_id=run_id, step=step, extra={"partition": column, **(extra or {})}),
        )

    def write_years(
        self,
        name: str,
        df: DataFrame,
        years: list[int],
        *,
        date_column: str = "date",
        run_id: str | None = None,
        step: str | None = None,
        sort_by: list[str] | None = None,
        replace_all: bool = False,
    ) -> Commit:
        """Replaces the listed calendar years of a year-partitioned table with ``df``, which
        must hold exactly the new rows of those years; other years keep their files.  With
        ``replace_all``, ``df`` holds every row and becomes the whole table, laid out by year."""
        prev = self.current(name)
        if prev is not None and WHOLE in prev.parts and not replace_all:
            raise ValueError(f"table {name!r} is not partitioned by year")
        return self.write_parts(
            name,
            df.withColumn("year", F.year(date_column)),
            "year",
            [str(int(y)) for y in years],
            run_id=run_id,
            step=step,
            sort_by=sort_by,
            replace_all=replace_all,
        )

    def read_parts_of(self, name: str, values: list[str], schema: T.StructType | None = None) -> DataFrame:
        """Rows of the listed parts only (an empty frame when none of them exists)."""
        commit = self.current(name)
        chosen = {} if commit is None else {v: commit.parts[v] for v in values if v in commit.parts}
        if not chosen:
            if schema is None:
                raise ValueError("reading no parts needs a schema")
            return self.spark.createDataFrame([], schema)
        return read_parts(self.spark, chosen, schema)

    def staged(self, name: str, df: DataFrame, *, run_id: str | None = None, step: str | None = None) -> DataFrame:
        """Writes ``df`` once as table ``name`` and returns it read back.

        A frame used twice in one plan (e.g. the update set of a merge, whose keys feed an
        anti-join and whose rows feed the union) is then computed once, and a lost executor
        re-reads the written rows instead of recomputing their lineage.
        """
        self.write(name, df, run_id=run_id, step=step)
        return self.read(name)

    def adopt_parts(
        self,
        name: str,
        parts: dict[str, str],
        *,
        run_id: str | None = None,
        step: str | None = None,
        extra: dict | None = None,
    ) -> Commit:
        """Registers existing folders (e.g. another table's version) as the table's version,
        without copying them."""
        prev = self.current(name)
        seq = (prev.seq + 1) if prev else 1
        return self._commit(name, Commit(seq=seq, parts=dict(parts), run_id=run_id, step=step, extra=extra or {}))

    def adopt(
        self,
        name: str,
        path: str,
        *,
        run_id: str | None = None,
        step: str | None = None,
        extra: dict | None = None,
    ) -> Commit:
        """Registers an existing Parquet folder or file as the table's current version."""
        prev = self.current(name)
        seq = (prev.seq + 1) if prev else 1
        return self._commit(
            name, Commit(seq=seq, parts={WHOLE: path}, run_id=run_id, step=step, extra=extra or {})
        )


def read_parts(
    spark: SparkSession, parts: dict[str, str], schema: T.StructType | None = None
) -> DataFrame:
    """Reads the folders that make up one table version as a single frame."""
    paths = [parts[k] for k in sorted(parts)]
    if not paths:
        if schema is None:
            raise ValueError("an empty year-partitioned table needs a schema to read")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*paths)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df
