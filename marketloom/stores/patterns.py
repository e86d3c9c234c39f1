"""A persisted index of all assets' historical patterns, updated for new and corrected days without refitting.

An update writes new tables alongside the existing ones and then commits a manifest of the current tables, so a
failed update leaves the library unchanged. Concurrent writers are not supported.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from marketloom.cluster import materialize
from marketloom.errors import MissingInputError
from marketloom.kernels.arrays import from_lists, to_lists
from marketloom.operators import pattern_index
from marketloom.operators.pattern_index import (
    CELL_SCHEMA,
    ENTRY_SCHEMA,
    POINT_ID,
    IndexSettings,
    PatternIndex,
)
from marketloom.sources.filesystem import list_child_names, read_record, write_record
from marketloom.sources.tables import empty_table, materialize_with_stats, write_table

# Refit the centroids once the library or any shard exceeds this multiple of the size they were fitted for.
MAX_GROWTH = 2

_REGION_SCHEMA = "lookback int, number bigint, centroid array<float>"
# Identifies a pattern version: a correction keeps the id but changes the digest.
_EDITION = ["id", "digest"]
_EDITION_SCHEMA = f"id {POINT_ID}, digest bigint"


class PatternLibrary:
    """A ``pattern_index`` persisted in a directory. ``settings`` take effect whenever the centroids are fitted."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        settings: IndexSettings = IndexSettings(),
    ):
        self._spark = spark
        self._folder = base_dir
        self._settings = settings

    def index(self) -> PatternIndex:
        """Load the latest index. Only the region centroids, which are bounded in number, are collected."""
        if not (manifest := self._latest_record()):
            raise MissingInputError(f"No pattern library in {self._folder}")
        table = (
            self._read(manifest["regions"], _REGION_SCHEMA).toArrow().sort_by("number")
        )
        regions = {
            length: from_lists(group["centroid"])
            for length, group in pattern_index.by_lookback(table).items()
        }
        tombstones = self._read(manifest["withdrawn"], _EDITION_SCHEMA)
        return PatternIndex(
            self._spark.sparkContext.broadcast(regions),
            self._read(manifest["cells"], CELL_SCHEMA),
            self._entries(manifest["entries"])
            .join(tombstones, _EDITION, "anti")
            .drop("digest"),
            IndexSettings(**manifest["settings"]),
        )

    def update(self, points: DataFrame) -> PatternIndex:
        """Sync the library to exactly these ``points`` (id, lookback, x, target), whose ids must be unique.

        Points are compared by id and digest, and only new or changed ones are indexed. Deleted points are
        tombstoned until the next fit. The update is idempotent.
        """
        points = materialize(_with_digest(points))
        manifest = self._latest_record()
        updated = (manifest and self._extended(manifest, points)) or self._fitted(
            points
        )
        if updated != manifest:
            version = manifest["version"] + 1 if manifest else 1
            write_record(
                self._spark,
                f"{self._folder}/versions/{version:08d}.json",
                updated | {"version": version},
            )
        return self.index()

    def _fitted(self, points: DataFrame) -> dict:
        entry_tables = []

        def write_entries(df: DataFrame) -> DataFrame:
            entry_tables.extend(self._write(_with_digest(df), "entries"))
            return self._entries(entry_tables)

        index = pattern_index.build_index(
            materialize(pattern_index.with_codes(points)), self._settings, write_entries
        )
        regions = empty_table(self._spark, _REGION_SCHEMA)
        for lookback, centroids in index.regions.value.items():
            centroid_table = pa.table(
                {"number": np.arange(len(centroids)), "centroid": to_lists(centroids)}
            )
            regions = regions.union(
                self._spark.createDataFrame(centroid_table).select(lit(lookback), "*")
            )
        return {
            "settings": self._settings._asdict(),
            "n_fitted": index.entries.count(),
            "regions": self._write(regions, "regions"),
            "cells": self._write(index.cells, "cells"),
            "entries": entry_tables,
            "withdrawn": [],
        }

    def _extended(self, manifest: dict, points: DataFrame) -> dict | None:
        """Extend the fitted cells and return the manifest, or None if they overflow or a point cannot be assigned."""
        stored = self._entries(manifest["entries"])
        new_keys = materialize_with_stats(
            _anti_join_by_digest(points, stored), "unseen-patterns"
        )
        added = materialize(points.join(new_keys, _EDITION, "semi"))
        n_stored = stored.count()
        n_added = added.count()
        entry_tables = manifest["entries"]
        if n_stored + n_added > MAX_GROWTH * manifest["n_fitted"]:
            return None
        if n_added:
            index = self.index()
            new_entries = materialize(
                _with_digest(
                    pattern_index.place(index, pattern_index.with_codes(added))
                )
            )
            shard_counts = stored.unionByName(new_entries).groupBy("shard").count()
            n_entries, max_shard_rows = shard_counts.agg(
                F.sum("count"), F.max("count")
            ).first()
            if (
                n_entries < n_stored + n_added
                or max_shard_rows > MAX_GROWTH * index.settings.shard_size
            ):
                return None
            entry_tables = entry_tables + self._write(new_entries, "entries")
        deleted = materialize(_anti_join_by_digest(stored, points))
        tombstones = self._read(manifest["withdrawn"], _EDITION_SCHEMA)
        in_sync = (
            deleted.count() == tombstones.count()
            and _anti_join_by_digest(deleted, tombstones).isEmpty()
        )
        return (
            manifest
            | {"entries": entry_tables}
            | ({} if in_sync else {"withdrawn": self._write(deleted, "withdrawn")})
        )

    def _latest_record(self) -> dict | None:
        names = [
            name
            for name in list_child_names(self._spark, f"{self._folder}/versions")
            if name.endswith(".json")
        ]
        return (
            read_record(self._spark, f"{self._folder}/versions/{max(names)}")
            if names
            else None
        )

    def _entries(self, tables: list[str]) -> DataFrame:
        return self._read(tables, f"{ENTRY_SCHEMA}, digest bigint")

    def _read(self, tables: list[str], schema: str) -> DataFrame:
        paths = [f"{self._folder}/{table}" for table in tables]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self._spark, schema)
        )

    def _write(self, df: DataFrame, subdir: str) -> list[str]:
        table = f"{subdir}/{uuid.uuid4().hex}"
        write_table(df, f"{self._folder}/{table}", mode="error")
        return [table]


def _with_digest(points: DataFrame) -> DataFrame:
    return points.withColumn("digest", xxhash64("x", "target"))


def _anti_join_by_digest(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the (id, digest) pairs in ``left`` that are not in ``right``."""
    return left.select(_EDITION).join(right.select(_EDITION), _EDITION, "anti")
