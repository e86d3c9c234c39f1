"""Updatable Parquet tables that need no table-format plugin.

An update writes the affected shards to a new directory, then commits a mapping from shards to directories.
Readers use the latest commit, so a failure before the commit leaves the previous version intact, and unaffected
shards are never rewritten. Concurrent writers are not supported.
"""

import dataclasses
import math
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod, unix_date
from pyspark.sql.types import StructType

from marketloom.cluster import task_count
from marketloom.errors import MissingInputError
from marketloom.sources.filesystem import (
    list_child_names,
    exists,
    read_record,
    remove_folder,
    size_in_bytes,
    write_record,
)
from marketloom.sources.tables import PARQUET_OPTIONS, empty_table

# Compact a shard once it exceeds this many appends, to limit its file count.
MAX_APPENDS = 32
# Reshard the table when a newly written shard exceeds this size.
MAX_SHARD_BYTES = 1 << 30
# Retain superseded files for this many further commits, for readers still using an older snapshot.
RETAINED_VERSIONS = 16

_LONGEST_PERIOD_DAYS = 512
_MAX_PERIOD_HALVINGS = 7

Reducer = Callable[[DataFrame], DataFrame]


@dataclasses.dataclass(frozen=True)
class _Commit:
    version: int
    schema: dict
    # Number of times the shards have been split in half.
    level: int
    folders: dict[str, list[str]] = dataclasses.field(default_factory=dict)


def hash_bucket(key: str, level: int) -> Column:
    """Hash a key into one of 2^level buckets. Buckets at a higher level nest within those at a lower level."""
    return pmod(F.hash(key), lit(1 << level))


def read_sharded(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a sharded table using its stored schema."""
    if not exists(spark, _record_path(path, 1)):
        raise MissingInputError(f"No sharded table at {path}")
    return ShardedTable(
        spark,
        path,
        StructType.fromJson(read_record(spark, _record_path(path, 1))["schema"]),
    ).read()


class ShardedTable:
    """A table hash-bucketed by the first ``order`` column and optionally partitioned into periods by ``day``.

    Bucketing allows replacing an asset without a directory for each of millions of assets. Periods allow adding a
    day without rewriting history. Both are split further as the table grows. Files are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str] = ("ticker",),
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._order, self._day = order, day
        self._known = _Commit(
            0,
            self.schema.jsonValue(),
            0 if day else math.ceil(math.log2(task_count(spark))),
        )
        # Maps each directory written by this instance to the last version that referenced it.
        self._own_folders: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table has not been written yet."""
        return self._latest().version

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given shards (default: all). It stays valid within the retention window."""
        paths = self._paths(shards)
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stored_bytes(self) -> int:
        """Return the total size of the files in the latest snapshot."""
        return sum(size_in_bytes(self.spark, path) for path in self._paths())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` on all its columns, which must include the sharding columns."""
        shards = self._shards_of(keys) if self._latest().folders else ()
        return self.read(shards).join(keys, keys.columns, "left_semi")

    def read_periods(self, dates: DataFrame) -> DataFrame:
        """Read all rows in the periods that contain the given dates."""
        periods = {
            period
            for (period,) in dates.select(self._place(self._day)[0])
            .distinct()
            .collect()
        }
        return self.read(
            {
                shard
                for shard in self._latest().folders
                if _parse_shard_key(shard)[0] in periods
            }
        )

    def read_since(self, start_dates: DataFrame) -> DataFrame:
        """Read the rows on or after ``since`` for each key in ``start_dates``, pruning all other shards."""
        return self._join_since(
            self.read(self._shards_since(start_dates)), start_dates, "left_semi"
        )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace the stored rows matching ``keys`` with ``df``; keys with no rows in ``df`` are deleted.

        Every row in ``df`` must match a key, and ``keys`` must include the sharding columns.
        """
        if not self._latest().folders:
            self._update(df, replaced=())
        elif shards := self._shards_of(keys):
            unmatched_df = self.read(shards).join(keys, keys.columns, "left_anti")
            self._update(unmatched_df.unionByName(df.select(self.schema.names)), shards)

    def replace_since(self, start_dates: DataFrame, df: DataFrame) -> None:
        """Replace the rows selected by ``read_since`` with ``df``, ignoring input rows before their start date."""
        self.replace_ends(
            start_dates,
            self._join_since(df.select(self.schema.names), start_dates, "left_semi"),
        )

    def replace_ends(self, start_dates: DataFrame, df: DataFrame) -> None:
        """Like ``replace_since``, but skip a join by assuming no input row precedes its start date."""
        shards = self._shards_since(start_dates)
        unmatched_df = self._join_since(self.read(shards), start_dates, "left_anti")
        self._update(unmatched_df.unionByName(df.select(self.schema.names)), shards)

    def load(self, df: DataFrame, row_bytes: int) -> None:
        """Overwrite the table with materialized rows, partitioned by the table's key, of about ``row_bytes`` each.

        Each task writes its own rows without a shuffle. The shard level is chosen up front to avoid writing twice.
        """
        current = self._latest()
        max_shard_rows = (
            df.groupBy(self._shard(current.level))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        level = _choose_bucket_level(max_shard_rows * row_bytes, current.level)
        self._commit(
            df, dataclasses.replace(current, level=level, folders={}), regroup=False
        )

    def merge(self, batch: DataFrame, reducer: Reducer) -> None:
        """Rewrite the affected shards by applying ``reducer`` to the union of their rows and the batch."""
        if shards := self._shards_of(batch):
            self._update(
                reducer(self.read(shards).unionByName(batch.select(self.schema.names))),
                shards,
            )

    def append(self, batch: DataFrame, reducer: Reducer = lambda df: df) -> None:
        """Like ``merge``, but merge-on-read: write only the batch, so readers must apply ``reducer`` themselves."""
        self._update(reducer(batch.select(self.schema.names)), replaced=())
        if to_compact := [
            shard
            for shard, folders in self._latest().folders.items()
            if len(folders) > MAX_APPENDS
        ]:
            self._update(reducer(self.read(to_compact)), to_compact)

    def refine(self, level: int) -> None:
        """Reshard the table to ``level``, unless it is already at that level or higher."""
        if level > self._latest().level:
            self._commit(
                self.read(),
                dataclasses.replace(self._latest(), level=level, folders={}),
            )

    def superseded_folders(self) -> list[str]:
        """List directories the latest commit does not reference. The owner must delete those from earlier runs."""
        referenced = {
            folder for folders in self._latest().folders.values() for folder in folders
        }
        names = list_child_names(self.spark, self.path)
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in referenced
        )

    def _paths(self, shards: Collection[str] | None = None) -> list[str]:
        return [
            f"{self.path}/{folder}/shard={shard}"
            for shard, folders in self._latest().folders.items()
            if shards is None or shard in shards
            for folder in folders
        ]

    def _place(
        self, day: str | None, level: int | None = None
    ) -> tuple[Column, Column]:
        """Return the period and bucket columns. Levels split them alternately until a period spans a few days."""
        level = self._latest().level if level is None else level
        halvings = min(level // 2, _MAX_PERIOD_HALVINGS) if day else 0
        period = (
            floor(unix_date(day) / (_LONGEST_PERIOD_DAYS >> halvings))
            if day
            else lit(0)
        )
        return period, hash_bucket(self._order[0], level - halvings)

    def _shard(self, level: int | None = None) -> Column:
        return concat_ws("_", *self._place(self._day, level)).alias("shard")

    def _shards_of(self, df: DataFrame) -> set[str]:
        return {shard for (shard,) in df.select(self._shard()).distinct().collect()}

    def _shards_since(self, start_dates: DataFrame) -> set[str]:
        if not self._latest().folders:
            return set()
        period, bucket = self._place("since")
        first_periods = dict(start_dates.groupBy(bucket).agg(F.min(period)).collect())
        parsed = {shard: _parse_shard_key(shard) for shard in self._latest().folders}
        return {
            shard
            for shard, (period, bucket) in parsed.items()
            if period >= first_periods.get(bucket, math.inf)
        }

    def _join_since(self, df: DataFrame, start_dates: DataFrame, how: str) -> DataFrame:
        start_dates = start_dates.select(
            col(self._order[0]).alias("_key"), col("since").alias("_since")
        )
        return df.join(
            start_dates,
            (col(self._order[0]) == col("_key")) & (col(self._day) >= col("_since")),
            how,
        )

    def _latest(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest in few probes, even for long-running streams.
        version, stride = self._known.version, 1
        while stride:
            if exists(self.spark, _record_path(self.path, version + stride)):
                version, stride = version + stride, 2 * stride
            else:
                stride //= 2
        if version > self._known.version:
            self._known = _Commit(
                **read_record(self.spark, _record_path(self.path, version))
            )
        return self._known

    def _update(self, df: DataFrame, replaced: Collection[str]) -> None:
        current = self._latest()
        retained_folders = {
            shard: folders
            for shard, folders in current.folders.items()
            if shard not in replaced
        }
        largest_bytes = self._commit(
            df, dataclasses.replace(current, folders=retained_folders)
        )
        self.refine(_choose_bucket_level(largest_bytes, current.level))

    def _commit(self, df: DataFrame, base_commit: _Commit, regroup: bool = True) -> int:
        """Commit ``df`` on top of ``base_commit`` and return the size in bytes of the largest shard written."""
        folder = f"rows-{uuid.uuid4().hex}"
        folders = dict(base_commit.folders)
        largest_bytes = 0
        df = df.select(*self.schema.names, self._shard(base_commit.level))
        # Unlike a repartition, a rebalance splits a large shard over as many tasks as it needs.
        df = df.hint("rebalance", "shard") if regroup else df
        writer = df.sortWithinPartitions("shard", *self._order).write.partitionBy(
            "shard"
        )
        writer.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{folder}")
        for name in list_child_names(self.spark, f"{self.path}/{folder}"):
            if name.startswith("shard="):
                shard = name.removeprefix("shard=")
                folders[shard] = [*folders.get(shard, ()), folder]
                largest_bytes = max(
                    largest_bytes,
                    size_in_bytes(self.spark, f"{self.path}/{folder}/{name}"),
                )
        new_commit = dataclasses.replace(
            base_commit, version=base_commit.version + 1, folders=folders
        )
        write_record(
            self.spark,
            _record_path(self.path, new_commit.version),
            dataclasses.asdict(new_commit),
        )
        self._known, self._own_folders[folder] = new_commit, new_commit.version
        self._reclaim()
        return largest_bytes

    def _reclaim(self) -> None:
        """Delete directories written by this instance that no retained version references."""
        referenced = {
            folder for folders in self._known.folders.values() for folder in folders
        }
        for folder, last_used_version in list(self._own_folders.items()):
            if folder in referenced:
                self._own_folders[folder] = self._known.version
            elif self._known.version - last_used_version > RETAINED_VERSIONS:
                remove_folder(self.spark, f"{self.path}/{folder}")
                del self._own_folders[folder]


def _choose_bucket_level(shard_bytes: int, level: int) -> int:
    """Return the target shard level, given the size of the largest shard at the current level."""
    return (
        level + 1 + math.ceil(math.log2(shard_bytes / MAX_SHARD_BYTES))
        if shard_bytes > MAX_SHARD_BYTES
        else level
    )


def _record_path(table_path: str, version: int) -> str:
    return f"{table_path}/commits/{version:08d}.json"


def _parse_shard_key(shard: str) -> tuple[int, int]:
    period, bucket = shard.split("_")
    return int(period), int(bucket)
