"""Keyed merge-on-read Parquet tables, with write cost proportional to the batch size.

Writes are append-only: a batch adds a new folder to each table it changes. Rows with the same key
are merged on read and periodically compacted. Folders are immutable, so a reader keeps a
consistent snapshot while batches arrive. Only one writer is supported at a time.
"""

import time
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.sizes import fits_broadcast, estimate_row_bytes
from shelfcast.functions.values import quoted, total
from shelfcast.operators.key_filter import split_by_bloom_filter, filter_keys_by_range
from shelfcast.operators.versions import get_latest_records
from shelfcast.sources import storage
from shelfcast.sources.scratch import materialize

# Optional internal columns, hidden from readers: a row's commit version and its tombstone flag.
VERSION, DELETED = "_version", "_deleted"
MAX_FOLDERS = 32
MAX_LISTED_KEYS = 100
RETENTION_SECONDS = 24 * 3600


class Layout(NamedTuple):
    """A table's schema and merge keys. Merging keeps the latest row by ``order``, or sums if unset."""

    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()

    @classmethod
    def versioned(cls, template_df: DataFrame, keys: Sequence[str]) -> "Layout":
        """Build a last-write-wins layout with delete support from the schema of ``template_df``."""
        schema = f"{template_df.schema.toNullable().toDDL()}, {VERSION} bigint, {DELETED} boolean"
        return cls(schema, keys, [VERSION])

    def fold(self, rows: DataFrame) -> DataFrame:
        """Reduce to one row per key: the latest by ``order``, or the sum if there is no order."""
        if self.order:
            return get_latest_records(rows, self.keys, self.order)
        sums = (
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*sums).select(*rows.columns)

    def merge(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into ``base``, regrouping only affected rows. Base keys must be unique."""
        keys = list(self.keys)
        update_keys = updates.select(*keys)
        if fits_broadcast(
            update_keys.agg(total(estimate_row_bytes(update_keys))).first()[0]
        ):
            unchanged, affected = (
                base.join(F.broadcast(update_keys), keys, how)
                for how in ("anti", "semi")
            )
        else:
            unchanged, affected = split_by_bloom_filter(
                base, filter_keys_by_range(update_keys, base)
            )
        return self.fold(updates.unionByName(affected)).unionByName(unchanged)


class StagedBatch:
    """A batch's materialized ``rows``, with the filters and join strategy to look up their keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        stats, self.keys = Observation(), list(keys)
        size_bytes = total(estimate_row_bytes(rows)).alias("_bytes")
        key_ranges = (F.array(F.min(name), F.max(name)).alias(name) for name in keys)
        self.rows = materialize(
            rows.observe(stats, F.count("*").alias("_rows"), size_bytes, *key_ranges)
        )
        self._strategy = "broadcast" if fits_broadcast(stats.get["_bytes"]) else "merge"
        if stats.get["_rows"] <= MAX_LISTED_KEYS:
            key_rows = self.rows.select(*keys).collect()
            self._filters = [
                F.col(name).isin(list({row[name] for row in key_rows})) for name in keys
            ]
        else:
            self._filters = [F.col(name).between(*stats.get[name]) for name in keys]

    def hinted(self) -> DataFrame:
        """Return the rows with a join hint: broadcast if small enough, otherwise sort-merge."""
        return self.rows.hint(self._strategy)

    def among(self, target_df: DataFrame) -> DataFrame:
        """Filter ``target_df`` to this batch's keys, using predicate pushdown to skip Parquet data."""
        for condition in self._filters:
            target_df = target_df.filter(condition)
        if self._strategy == "merge":
            _, target_df = split_by_bloom_filter(
                target_df, self.rows.select(*self.keys)
            )
        return target_df.join(self.hinted(), self.keys, "left_semi").select(
            *target_df.columns
        )


class MergedTables:
    """The tables of one job. Commits are atomic across all of them.

    A table consists of ``batch_id=`` folders: a base plus the batches committed since compaction.
    The base's Parquet schema stores the layout, and a commit marker records the latest batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._layouts: dict[str, Layout] = {}
        self._made: set[str] = set()
        self._retired: dict[str, float] = {}

    def names(self) -> list[str]:
        """Return the names of the declared tables."""
        return list(self._marker()["bases"])

    def notes(self) -> dict:
        """Return the progress metadata recorded by commits."""
        return self._marker()["notes"]

    def declare(
        self, name: str, layout: Layout, initial: DataFrame | None = None
    ) -> None:
        """Create a table if it does not exist. Any ``initial`` rows must have unique keys."""
        if name not in self.names():
            marker = self._begin(name)
            empty_df = self._scan(layout, [])
            self._layouts[name] = layout
            self._write_base(
                name,
                empty_df if initial is None else initial.to(empty_df.schema),
                marker,
            )
            self._finish(marker)

    def commit(self, notes: dict | None = None, **changes: DataFrame) -> None:
        """Append rows with unique keys to the named tables, recording ``notes`` in the same commit."""
        if 1 + len(_get_active_batch_ids(self._marker())) >= MAX_FOLDERS:
            self._fold_recent()
        marker = self._begin()
        for name, rows in changes.items():
            if VERSION in self._layout(name).order:
                rows = rows.withColumn(
                    VERSION, F.lit(marker["batch_id"]).cast("bigint")
                )
            self._write(name, rows, marker)
        self._finish(marker | {"notes": marker["notes"] | (notes or {})})

    def compact(self) -> None:
        """Compact each table into a single folder, so that reading it is a plain scan."""
        marker = self._begin()
        for name in self.names():
            if len(folders := self._folders(name)) > 1:
                self._write_base(
                    name, self._folded(self._layout(name), folders), marker
                )
        self._finish(marker | {"since": marker["batch_id"], "abandoned": []})

    def read(self, name: str, pending: DataFrame | None = None) -> DataFrame:
        """Read a table, merging in any ``pending`` rows as if they had been committed."""
        return _drop_tombstones(
            self._folded(self._layout(name), self._folders(name), pending)
        )

    def look_up(self, name: str, batch: StagedBatch) -> DataFrame:
        """Read the rows matching a batch's keys, which must be constant across a row's versions."""
        return self.read_part(name, batch.among)

    def read_part(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge only the rows selected by ``filter_fn``, which must keep all or no versions of a key."""
        layout = self._layout(name)
        return _drop_tombstones(
            layout.fold(filter_fn(self._scan(layout, self._folders(name))))
        )

    def folders_in_force(self) -> list[str]:
        """List the active folders. Others under ``_data`` are from earlier runs and can be deleted."""
        return [folder for name in self.names() for folder in self._folders(name)]

    def _folded(
        self, layout: Layout, folders: list, pending: DataFrame | None = None
    ) -> DataFrame:
        """Merge folders. The oldest usually holds most rows, so only its changed ones are regrouped."""
        base = self._scan(layout, folders[:1])
        updates = self._scan(layout, folders[1:])
        if pending is not None:
            updates = updates.unionByName(pending)
        elif len(folders) < 2:
            return base
        return layout.merge(base, updates)

    def _fold_recent(self) -> None:
        """Compact the batches written after each table's base into a single batch."""
        marker = self._begin()
        for name in self.names():
            if folders := self._folders(name)[1:]:
                self._write(name, self._folded(self._layout(name), folders), marker)
        self._finish(marker | {"since": marker["batch_id"], "abandoned": []})

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.path}/_data/{name}/batch_id={batch_id}"

    def _folders(self, name: str) -> list[str]:
        marker = self._marker()
        base_id = marker["bases"][name]
        deltas = (
            self._folder(name, batch_id)
            for batch_id in _get_active_batch_ids(marker)
            if batch_id > base_id
        )
        return [
            self._folder(name, base_id),
            *(f for f in deltas if storage.exists(self.spark, f)),
        ]

    def _layout(self, name: str) -> Layout:
        if name not in self._layouts:
            schema = self.spark.read.parquet(self._folders(name)[0]).schema
            self._layouts[name] = Layout(schema.toDDL(), **schema[0].metadata)
        return self._layouts[name]

    def _scan(self, layout: Layout, folders: list) -> DataFrame:
        return self.spark.read.schema(layout.schema).parquet(*folders)

    def _write_base(self, name: str, rows: DataFrame, marker: dict) -> None:
        layout = self._layout(name)
        columns = self._scan(layout, []).columns
        merge_metadata = {"keys": list(layout.keys), "order": list(layout.order)}
        annotated_df = rows.select(*map(quoted, columns)).withMetadata(
            columns[0], merge_metadata
        )
        self._write(name, annotated_df, marker)
        marker["bases"][name] = marker["batch_id"]

    def _write(self, name: str, rows: DataFrame, marker: dict) -> None:
        folder = self._folder(name, marker["batch_id"])
        rows.write.parquet(folder)
        self._made.add(folder)

    def _begin(self, *new_names: str) -> dict:
        """Build the next commit marker, skipping batch IDs with folders left by aborted writes."""
        marker = self._marker()
        names = [*marker["bases"], *new_names]
        next_id = marker["batch_id"] + 1
        # Step by two so that commits keep alternating between the two marker files.
        for batch_id in count(next_id, 2):
            if not any(
                storage.exists(self.spark, self._folder(name, batch_id))
                for name in names
            ):
                abandoned = [*marker["abandoned"], *range(next_id, batch_id)]
                return marker | {"batch_id": batch_id, "abandoned": abandoned}

    def _finish(self, marker: dict) -> None:
        """Write the commit marker, then delete this instance's inactive folders past retention."""
        storage.write_note(
            self.spark, f"{self.path}/_last_batch_{marker['batch_id'] % 2}", marker
        )
        now = time.monotonic()
        for folder in self._made - set(self.folders_in_force()):
            if now - self._retired.setdefault(folder, now) >= RETENTION_SECONDS:
                fs, hadoop_path = storage.resolve_path(self.spark, folder)
                fs.delete(hadoop_path, True)
                self._made.remove(folder)
                del self._retired[folder]

    def _marker(self) -> dict:
        """Read the latest commit marker. Two files alternate, so one survives a partial write."""
        candidates = (
            storage.read_metadata(self.spark, f"{self.path}/_last_batch_{n}")
            for n in (0, 1)
        )
        if valid_markers := list(filter(None, candidates)):
            return max(valid_markers, key=lambda marker: marker["batch_id"])
        if storage.exists(self.spark, f"{self.path}/_manifest_1"):
            raise ValueError(
                f"{self.path} holds tables of an older form; rebuild in a new folder"
            )
        return {"batch_id": -1, "since": 0, "bases": {}, "abandoned": [], "notes": {}}


def _get_active_batch_ids(marker: dict) -> list[int]:
    """Return the IDs of committed batches from the last compaction onward."""
    batch_ids = range(marker["since"], marker["batch_id"] + 1)
    return [batch_id for batch_id in batch_ids if batch_id not in marker["abandoned"]]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    active_df = (
        rows.filter(~F.col(DELETED).eqNullSafe(True))
        if DELETED in rows.columns
        else rows
    )
    return active_df.drop(VERSION, DELETED)
