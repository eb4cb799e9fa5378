"""A versioned, keyed table kept as an append-only change log on Parquet.

Layout under the table's root folder:

* ``changes/``     row images, partitioned by the table's partition column. Each
                   image carries the ``batch_id`` (version) that wrote it, its
                   ``change_type`` and the ``attempt`` id of the write. Batch
                   rows set aside (their key repeats inside the batch and
                   matches existing rows) are kept here as ``quarantine``.
* ``commits/``     one row per committed version: batch label, parent version,
                   commit time and row counts.

With a catalog name, ``<name>`` is a view of the current table for SQL users; the two
folders are registered beside it as ``<name>_changes`` and ``<name>_commits``.

A version becomes visible only once its commit row exists, and readers only
read images whose attempt is committed; a load stopped half-way therefore
leaves nothing visible, and a rerun writes under a new attempt id, so nothing
is ever removed.

The table at version v is, for each key with no NULL part, the images of the
latest version <= v that touched that key, plus every image of a row with a
NULL key part (such rows never match, so each batch inserts them anew).

Applying batches runs as one distributed pass however many batches are
pending: per key, the first batch that finds no existing rows inserts all of
its copies; every later batch with exactly one row for the key rewrites all of
the key's rows; a later batch with several rows for it is quarantined.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tessera.operators.upsert import keys_present


COMMIT_FIELDS = [
    ("batch_id", T.LongType()),
    ("parent_id", T.LongType()),
    ("committed_at", T.TimestampType()),
    ("attempt", T.StringType()),
    ("source_rows", T.LongType()),
    ("rows_inserted", T.LongType()),
    ("rows_updated", T.LongType()),
    ("rows_quarantined", T.LongType()),
    ("total_rows", T.LongType()),
]


@dataclass
class VersionedTable:
    """A keyed table with versions, stored under ``root``.

    ``schema`` lists the table's columns; ``keys`` identify a row for matching;
    ``set_cols`` are the columns a match rewrites; ``label_cols`` name a batch
    (for example its source file and season); ``partition_col`` lays out the
    change log so filters on it read only matching folders.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    keys: Sequence[str]
    set_cols: Sequence[str]
    label_cols: Sequence[str]
    label_types: Sequence[T.DataType]
    partition_col: str
    name: str | None = None

    # Storage ---------------------------------------------------------------

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def _changes(self) -> str:
        return f"{self.root.rstrip('/')}/changes"

    @property
    def _commits(self) -> str:
        return f"{self.root.rstrip('/')}/commits"

    def change_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [
            T.StructField("batch_id", T.LongType()),
            T.StructField("change_type", T.StringType()),
            T.StructField("attempt", T.StringType()),
        ]
        return T.StructType(fields)

    def commit_schema(self) -> T.StructType:
        fields = [T.StructField(n, t) for n, t in COMMIT_FIELDS[:2]]
        fields += [T.StructField(n, t) for n, t in zip(self.label_cols, self.label_types)]
        fields += [T.StructField(n, t) for n, t in COMMIT_FIELDS[2:]]
        return T.StructType(fields)

    def ensure_table(self) -> None:
        """Create the database and the named view of the current table, if missing.

        ``name`` is ``database.table``; without a name nothing is registered and the table is
        read by path only. The view shows the table's own columns as of the latest committed
        version, and keeps following it: it joins the stored images to the commit log.
        """
        if not self.name:
            return
        if "." in self.name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
        parts = (
            ("changes", self.change_schema(), f"PARTITIONED BY (`{self.partition_col}`)", self._changes),
            ("commits", self.commit_schema(), "", self._commits),
        )
        for part, schema, layout, path in parts:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name}_{part} ({cols}) USING parquet {layout} LOCATION '{path}'")
        self.refresh_names()
        keys, cols = (", ".join(f"`{c}`" for c in names) for names in (self.keys, self.columns))
        unmatched = " OR ".join(f"`{k}` IS NULL" for k in self.keys)
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.name} AS
            SELECT {cols} FROM (
              SELECT *, MAX(batch_id) OVER (PARTITION BY {keys}) AS latest
              FROM {self.name}_changes LEFT SEMI JOIN {self.name}_commits USING (batch_id, attempt)
              WHERE change_type <> 'quarantine')
            WHERE batch_id = latest OR {unmatched}"""
        )

    def refresh_names(self) -> None:
        """Let the catalog see what has been written to the named table's folders."""
        if self.name and self._log() is not None:
            self.spark.catalog.recoverPartitions(f"{self.name}_changes")
            for part in ("changes", "commits"):
                self.spark.catalog.refreshTable(f"{self.name}_{part}")

    # Versions --------------------------------------------------------------

    def _log(self) -> DataFrame | None:
        """The commit log as written, or None before the first commit."""
        try:
            return self.spark.read.schema(self.commit_schema()).parquet(self._commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _committed(self) -> DataFrame:
        """One row per committed version.

        A table has one writer at a time. Two loads that ran side by side both claim the next
        version number; reading that version is an error, since neither may silently undo the other.
        """
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], self.commit_schema())
        others = [c for c in log.columns if c != "batch_id"]
        versions = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_writers"), F.max(F.struct(*others)).alias("_row"))
        twice = F.raise_error(F.concat(F.lit("two loads wrote version "), "batch_id", F.lit(f" of {self.root}; a table takes one writer at a time")))
        checked = versions.withColumn("_row", F.when(F.col("_writers") == 1, F.col("_row")).otherwise(twice))
        return checked.select("batch_id", "_row.*").select(*log.columns)

    def commits(self) -> DataFrame:
        """The commit log: one row per committed version, in version order."""
        return self._committed().orderBy("batch_id")

    def history(self) -> DataFrame:
        """Versions with their parent, batch label and commit time."""
        return self.commits().select("batch_id", "parent_id", *self.label_cols, "committed_at")

    def snapshots(self) -> DataFrame:
        """Per-version row counts: source, inserted, updated, quarantined, and table size after it."""
        return self.commits().select(
            "batch_id",
            *self.label_cols,
            "source_rows",
            "rows_inserted",
            "rows_updated",
            "rows_quarantined",
            "total_rows",
        )

    def version_at(self, timestamp: dt.datetime) -> int:
        """The latest version committed at or before ``timestamp``; an error before the first."""
        version = self._committed().filter(F.col("committed_at") <= F.lit(timestamp)).agg(F.max("batch_id")).first()[0]
        if version is None:
            raise ValueError(f"no version of the table was committed at or before {timestamp}")
        return version

    # Reads -----------------------------------------------------------------

    def _images(self, version: int | None = None) -> DataFrame:
        """Every stored image of the versions up to ``version``, quarantined rows included."""
        committed = self._committed()
        if self._log() is None:
            return self.spark.createDataFrame([], self.change_schema())
        images = self.spark.read.schema(self.change_schema()).parquet(self._changes)
        if version is not None:
            committed = committed.filter(F.col("batch_id") <= F.lit(version))
            images = images.filter(F.col("batch_id") <= F.lit(version))
        return images.join(committed.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi")

    def read(self, version: int | None = None, where=None) -> DataFrame:
        """The table at ``version`` (latest when None); ``where`` filters before versions are resolved."""
        images = self._images(version).filter(F.col("change_type") != "quarantine")
        if where is not None:
            images = images.filter(where)
        present = keys_present(self.keys)
        keyed = images.filter(present)
        latest = keyed.groupBy(*self.keys).agg(F.max("batch_id").alias("_latest"))
        # Joined on the keys alone (one latest row per key), the aggregate keeps its
        # partitioning and only the images are shuffled. ``>=`` equals ``==`` here
        # (``_latest`` is the maximum) but is not folded into the join keys.
        current = keyed.join(latest, list(self.keys), "inner").filter(F.col("batch_id") >= F.col("_latest"))
        return current.unionByName(images.filter(~present), allowMissingColumns=True).select(*self.columns)

    def diff(self, old_version: int, new_version: int | None = None, where=None) -> DataFrame:
        """Rows added and removed between two versions, as a multiset difference.

        A rewritten row shows up once as ``removed`` (its old values) and once
        as ``added`` (its new values); a row inserted twice shows up twice.
        """
        old = self.read(old_version, where)
        new = self.read(new_version, where)
        added = new.exceptAll(old).withColumn("change", F.lit("added"))
        removed = old.exceptAll(new).withColumn("change", F.lit("removed"))
        return added.unionByName(removed).select("change", *self.columns)

    def as_of(self, timestamp: dt.datetime, where=None) -> DataFrame:
        """The table as it stood at ``timestamp`` (time travel)."""
        return self.read(self.version_at(timestamp), where)

    def quarantined(self) -> DataFrame:
        """Batch rows set aside as conflicting duplicates, with the version that set them aside."""
        return self._images().filter(F.col("change_type") == "quarantine").select(*self.columns, "batch_id")

    # Writes ----------------------------------------------------------------

    def _pending(self, rows: DataFrame, max_batches: int | None) -> list[tuple[tuple, int]]:
        """(label, source row count) of each uncommitted batch in ``rows``, in label order.

        One row per new batch reaches the driver; a batch is the unit of a commit, so their
        number stays small.
        """
        labels = list(self.label_cols)
        per_label = rows.groupBy(*labels).agg(F.count(F.lit(1)).alias("_n"))
        new = per_label.join(self._committed().select(*labels), labels, "left_anti").orderBy(*labels)
        if max_batches is not None:
            new = new.limit(max(max_batches, 0))
        return [(tuple(r[c] for c in labels), r["_n"]) for r in new.collect()]

    def pending_batches(self, rows: DataFrame, max_batches: int | None = None) -> list[tuple]:
        """Labels of the batches in ``rows`` not committed yet, in label order."""
        return [lab for lab, _ in self._pending(rows, max_batches)]

    def apply_batches(self, rows: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Apply every pending batch of ``rows`` in label order, one version per batch.

        ``rows`` holds the table's columns plus the label columns. Batches whose
        label is already committed are skipped, so a rerun after a stop resumes
        with the first uncommitted batch. ``max_batches`` caps how many batches
        this call commits. Returns the new versions' commit rows.

        All pending batches are resolved in one pass and written in one job;
        their versions then become visible together with one commit-log append.
        """
        state = self._committed().agg(
            F.max("batch_id").alias("id"), F.max("committed_at").alias("time"), F.max_by("total_rows", "batch_id").alias("total")
        ).first()
        last_id, last_time, total = state.id or 0, state.time, state.total or 0
        pending = self._pending(rows, max_batches)
        if not pending:
            return self.spark.createDataFrame([], self.commit_schema())

        label_schema = T.StructType(
            [T.StructField(n, t) for n, t in zip(self.label_cols, self.label_types)]
            + [T.StructField("batch_id", T.LongType())]
        )
        ids = self.spark.createDataFrame(
            [(*lab, last_id + i) for i, (lab, _) in enumerate(pending, start=1)], label_schema
        )
        # One small row per batch: without the hint Spark takes it for the larger side and moves ``rows``.
        batch_rows = rows.join(F.broadcast(ids), list(self.label_cols), "inner").select(
            *self.columns, "batch_id"
        )
        where = None
        if self.partition_col in self.keys and self.partition_col in self.label_cols:
            at = list(self.label_cols).index(self.partition_col)
            where = F.col(self.partition_col).isin(sorted({lab[at] for lab, _ in pending if lab[at] is not None}))
        base = self.read(where=where) if last_id else None

        attempt = uuid.uuid4().hex
        changes = self._fold(base, batch_rows).withColumn("attempt", F.lit(attempt))
        changes.write.mode("append").partitionBy(self.partition_col).parquet(self._changes)

        written = self.spark.read.schema(self.change_schema()).parquet(self._changes).filter(
            F.col("attempt") == attempt
        )
        counts = {
            r.batch_id: r
            for r in written.groupBy("batch_id")
            .agg(
                F.count_if(F.col("change_type") == "insert").alias("ins"),
                F.count_if(F.col("change_type") == "update").alias("upd"),
                F.count_if(F.col("change_type") == "quarantine").alias("held"),
            )
            .collect()
        }

        now = dt.datetime.now()
        entries = []
        for i, (lab, n_source) in enumerate(pending, start=1):
            batch_id = last_id + i
            stamp = now if last_time is None or now > last_time else last_time
            stamp = stamp + dt.timedelta(microseconds=i)
            c = counts.get(batch_id)
            ins, upd, held = (c.ins, c.upd, c.held) if c else (0, 0, 0)
            total += ins
            entries.append(
                (batch_id, batch_id - 1 if batch_id > 1 else None, *lab, stamp, attempt,
                 n_source, ins, upd, held, total)
            )
        log = self._commit(entries)
        self.refresh_names()
        return log

    def _commit(self, entries: list[tuple]) -> DataFrame:
        """Make the versions in ``entries`` visible by appending their rows to the commit log."""
        log = self.spark.createDataFrame(entries, self.commit_schema())
        log.coalesce(1).write.mode("append").parquet(self._commits)
        return log

    def _fold(self, base: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
        """Change images of all batches in ``batch_rows`` over ``base`` (None for an empty table).

        Quarantined batch rows come out too, tagged ``quarantine``; readers skip them.
        """
        keys = list(self.keys)
        present = keys_present(keys)
        keyed = batch_rows.filter(present)
        free = batch_rows.filter(~present)
        kept_cols = [c for c in self.columns if c not in self.set_cols]

        # A key's rows come from one version: 0 if it is in the table already, else its first batch.
        originals = keyed.select(*kept_cols, F.col("batch_id").alias("_origin"))
        if base is not None:
            stored = base.filter(present).select(*kept_cols, F.lit(0).cast("long").alias("_origin"))
            originals = stored.unionByName(originals)
        origins = originals.groupBy(*keys).agg(F.min("_origin").alias("_origin"))
        tagged = keyed.join(origins, keys, "inner")
        inserted = tagged.filter(F.col("batch_id") == F.col("_origin"))

        # A later batch rewrites the key's rows if it has one row for the key. Dealt anew, its rows
        # are sorted in tasks of their own, not in the memory of the join before.
        later = tagged.filter(F.col("batch_id") > F.col("_origin")).repartition(*keys, "batch_id")
        later = later.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys, "batch_id")))
        held = later.filter(F.col("_copies") > 1)
        updates = later.filter(F.col("_copies") == 1).select(*keys, "_origin", "batch_id", *self.set_cols)
        rewritten = originals.join(updates, [*keys, "_origin"], "inner")

        def shaped(df: DataFrame, kind: str) -> DataFrame:
            return df.withColumn("change_type", F.lit(kind)).select(*self.columns, "batch_id", "change_type")

        return (
            shaped(inserted, "insert")
            .unionByName(shaped(free, "insert"))
            .unionByName(shaped(rewritten, "update"))
            .unionByName(shaped(held, "quarantine"))
        )
