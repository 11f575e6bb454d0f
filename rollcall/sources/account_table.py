"""A versioned table with one row per account and atomic upserts."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, struct, when
from pyspark.sql.types import StructType

from rollcall.operators.latest import keep_latest
from rollcall.schemas import TEXT, build_struct
from rollcall.sources.folders import read_folders
from rollcall.sources.storage import StagingFolder, Storage, write_new

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"

# Ranges of 2**20 consecutive ids are assigned to buckets round-robin. A crawl fetches adjacent
# ids together, so a merge usually touches few buckets.
_RUN_BITS = 20
_NUM_BUCKETS = 4096

# Each bucket has 2**4 blocks, which caps the number of files per bucket in a version.
_BLOCK_BITS = 4

ReplaceCondition = Callable[[Column, Column], Column]


def differs(fresh: Column, held: Column) -> Column:
    """Default update condition: the source row differs from the target row (null-safe)."""
    return ~fresh.eqNullSafe(held)


def _bucket() -> Column:
    return pmod(shiftright("id", _RUN_BITS), lit(_NUM_BUCKETS)).alias("bucket")


def id_block() -> Column:
    """Return the id's block, the part of a bucket written by a single task.

    Rows already partitioned by this expression are not shuffled again on write.
    """
    return pmod(
        shiftright("id", _RUN_BITS - _BLOCK_BITS), lit(_NUM_BUCKETS << _BLOCK_BITS)
    )


def _get_start_version(version: str) -> str:
    """Return the first version a compaction replaces, or ``version`` if it is not compacted."""
    return version.rpartition("-")[2]


class AccountTable:
    """A merge-on-read Parquet table stored as ``v<version>/bucket=<bucket>``.

    Reads return the latest version of each id. A merge publishes its changed rows as a new version
    with a single rename, so readers see either the old table or the new one. Every ``retention``
    merges, one Spark job compacts the versions into ``v<version>-v<first replaced version>``. The
    oldest version is excluded from compaction while it is larger than the rest combined, so small
    merges do not rewrite a large table.

    Versions that this instance wrote and compacted are deleted at the next compaction, so readers
    must finish by then. Versions from earlier writers are never deleted. Assumes a single writer.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, retention: int = 100
    ):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = path
        self._schema = schema
        self._retention = retention
        self._written: dict[str, StagingFolder] = {}

    def versions(self) -> list[str]:
        """Return the published version names, oldest first."""
        return self._storage.names_in(self._path)

    def read(self) -> DataFrame:
        """Read the current state of the table without sorting the oldest version by id."""
        active_versions = self._current()
        base_df = self._scan(active_versions[:1]).drop("version")
        if len(active_versions) < 2:
            return base_df
        updates_df = self._newest(self._scan(active_versions[1:]))
        return base_df.join(updates_df, "id", "left_anti").unionByName(updates_df)

    def compare(
        self,
        source: DataFrame,
        should_update: ReplaceCondition = differs,
        with_kept: bool = False,
    ) -> DataFrame:
        """Label each source row with the ``change`` that a merge would make.

        ``source`` must have one row per id and is read more than once. ``with_kept`` also returns
        target rows missing from the source, reading both sides once in a single full outer join.
        """
        row = struct(*self._schema.names)
        source_row = col("fresh")
        target_row = col("held")
        target_df = self.read() if with_kept else self._held_for(source)
        change_type = (
            when(source_row.isNull(), KEPT)
            .when(target_row.isNull(), INSERTED)
            .when(should_update(source_row, target_row), UPDATED)
            .otherwise(UNCHANGED)
        )
        joined_df = source.select("id", row.alias("fresh")).join(
            target_df.select("id", row.alias("held")),
            "id",
            "full" if with_kept else "left",
        )
        output_row = coalesce(source_row, target_row).alias("shown")
        return joined_df.select(output_row, change_type.alias("change")).select(
            "shown.*", "change"
        )

    def apply(self, diff_df: DataFrame) -> None:
        """Apply a materialized ``compare`` result. Writes nothing if there are no changes."""
        changes_df = diff_df.where(col("change").isin(INSERTED, UPDATED)).drop("change")
        if changes_df.isEmpty():
            return
        active = self._current()
        if sum("-" not in version for version in active[1:]) + 1 < self._retention:
            self._add_version(changes_df)
            return
        base_is_larger = self._scan(active[:1]).count() > self._scan(active[1:]).count()
        self._add_version(changes_df, active[1:] if base_is_larger else active)
        for version in list(self._written)[:-1]:
            if version not in active:
                self._written.pop(version).discard()

    def merge(
        self, source: DataFrame, should_update: ReplaceCondition = differs
    ) -> None:
        """Upsert by id, updating matched rows where ``should_update(source_row, target_row)``.

        ``source`` must have one row per id and is evaluated once.
        """
        source = source.select(*self._schema.names)
        if not self.versions():
            self._add_version(source)
            return
        staging = StagingFolder(self._spark, self._path)
        diff_df = self.compare(
            write_new(source, f"{staging.path}/source"), should_update
        )
        changes_df = diff_df.where(col("change") != UNCHANGED)
        self.apply(write_new(changes_df, f"{staging.path}/changes"))
        staging.discard()

    def _held_for(self, source: DataFrame) -> DataFrame:
        """Return the target rows matching the source ids, scanning only their buckets."""
        buckets = {
            f"bucket={n}" for (n,) in source.select(_bucket()).distinct().collect()
        }
        # If the source ids can be broadcast, only the matching target rows are shuffled.
        target_df = self._scan(self._current(), buckets)
        return self._newest(target_df.join(source, "id", "left_semi"))

    def _current(self) -> list[str]:
        """Return the versions not superseded by a compaction, oldest first."""
        active = []
        for version in self.versions():
            active = [
                *(older for older in active if older < _get_start_version(version)),
                version,
            ]
        return active

    def _scan(
        self, versions: Sequence[str], buckets: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``versions`` with their ``version`` column, optionally pruned to ``buckets``."""
        folders = [f"{self._path}/{version}" for version in versions]
        if buckets is not None:
            names_in = self._storage.names_in
            folders = [
                f"{f}/{name}"
                for f in folders
                for name in names_in(f)
                if name in buckets
            ]
        schema = StructType([*self._schema, *build_struct(version=TEXT)])
        return read_folders(self._spark, folders, schema)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = (name for name in self._schema.names if name != "id")
        return keep_latest(df, ["id"], ["version"], *value_cols)

    def _add_version(self, df: DataFrame, to_compact: Sequence[str] = ()) -> None:
        """Publish ``df`` as a new version, merged over any versions in ``to_compact``."""
        version_numbers = (
            int(version[1:].partition("-")[0]) for version in self.versions()
        )
        name = f"v{max(version_numbers, default=0) + 1:010d}"
        if to_compact:
            name += f"-{_get_start_version(to_compact[0])}"
            df = (
                self._newest(self._scan(to_compact))
                .join(df, "id", "left_anti")
                .unionByName(df)
            )
        staging = StagingFolder(self._spark, self._path)
        # Repartitioning by block avoids one file per task per bucket and splits large buckets.
        # Sorting by id improves compression and enables data skipping on id ranges.
        (
            df.repartition(id_block())
            .select("*", lit(name).alias("version"), _bucket())
            .sortWithinPartitions("bucket", "id")
            .write.partitionBy("bucket")
            .parquet(staging.path, mode="append")
        )
        staging.publish(name)
        self._written[name] = staging
