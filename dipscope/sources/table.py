"""Versioned Parquet tables that stay readable while they are overwritten.

Spark's overwrite deletes before it commits, so a job interrupted in between loses the table. Here
each write goes to a new directory, and a small JSON manifest then lists the directories that make
up the table. Row-level changes are appended as patches and merged on read until the table is
compacted. A table supports one writer at a time; if another writer commits during a write, that
write fails instead of overwriting the concurrent commit.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipscope.scale.joins import lookup_join
from dipscope.scale.ordering import repartition_by_range
from dipscope.scale.packed_ranges import (
    repartition_by_range_packed,
    should_use_packed_shuffle,
)
from dipscope.scale.pinning import checkpoint_with_metrics
from dipscope.sources.files import Location

# Spark treats a write directory as an extra partition level; the "w" keeps its value a string.
_WRITE_FOLDER_PREFIX = "write=w"

# A patch contains full rows, each with its version number and a deletion flag.
_PATCH, _DELETED = "patch_no", "patch_deletes"

# Parquet keeps min/max statistics per page, so smaller pages improve data skipping for filters
# on a sorted table.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": 2000}


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version; version 0 means nothing has been committed yet."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1
    patches: list[str] = field(default_factory=list)

    @property
    def in_use(self) -> set[str]:
        return {*self.folders.values(), *self.patches}


class Table:
    """A versioned Parquet table.

    Args:
        path: the table's root directory.
        partition_by: a non-null date or integer partition key, as a column name or an expression.
            Partitions can be overwritten individually.
        sort_by: the sort columns within a partition, for data skipping with Parquet statistics.
            Columns missing from the data are ignored.
        keep_versions: if given, passed to ``retire`` after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Column | None = None,
        sort_by: Sequence[str] = (),
        keep_versions: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._sort_by = sort_by
        if isinstance(partition_by, str):
            self._key = partition_by
            self.partition = F.col(partition_by)
        else:
            self._key = "part"
            self.partition = F.lit(0) if partition_by is None else partition_by
        self._partitioned = partition_by is not None
        self._root = Location(spark, self.path)
        self._versions = self._root / "_versions"
        self._newest_seen = 0
        self._keep_versions = keep_versions
        self._own_writes: dict[str, set[str]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest().number > 0

    def was_started(self) -> bool:
        """Return whether the root directory contains a ``Table`` write, committed or not."""
        return any(name.startswith(_WRITE_FOLDER_PREFIX) for name in self._root.names())

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has already been committed."""
        return self._latest().batch_id >= batch_id

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions; later writes do not affect it.

        Raises:
            FileNotFoundError: if no write to the table has been committed.
        """
        version = self._latest()
        if version.number == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        selected_partitions = (
            version.folders if partitions is None else set(map(str, partitions))
        )
        partition_dirs = [
            name for key, name in version.folders.items() if key in selected_partitions
        ]
        base_df = self._scan(partition_dirs, StructType.fromJson(version.schema))
        if not version.patches:
            return base_df

        patch_schema = (
            StructType.fromJson(version.schema)
            .add(_DELETED, "boolean")
            .add(_PATCH, "long")
        )
        patches_df = self._scan(version.patches, patch_schema)
        latest_df = patches_df.groupBy("id").agg(
            F.max_by(F.struct("*"), _PATCH).alias("row")
        )
        changes_df = (
            latest_df.select("row.*") if len(version.patches) > 1 else patches_df
        )
        if partitions is not None:
            changes_df = changes_df.where(
                self.partition.cast("string").isin(list(selected_partitions))
            )
        unchanged_df = base_df.join(patches_df.select("id"), "id", "left_anti").select(
            base_df.columns
        )
        return unchanged_df.union(
            changes_df.where(~F.col(_DELETED)).select(base_df.columns)
        )

    def read_all_files(self) -> DataFrame:
        """Read every row under the table's root, including rows outside the current version."""
        schema = StructType.fromJson(self._latest().schema)
        data_dirs = self._folders_on_disk()
        patch_dirs = {name for name in data_dirs if f"/{_PATCH}=" in name}
        return self._scan(set(data_dirs) - patch_dirs, schema).union(
            self._scan(patch_dirs, schema)
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before any data arrives."""
        if not self.exists():
            self._publish(_Version(1, schema.jsonValue()))

    def replace(
        self, df: DataFrame, *, expected_rows: int | None = None, batch_id: int = -1
    ) -> None:
        """Overwrite the table with ``df``, verifying ``expected_rows`` (if given) before commit."""
        next_version = self._latest().number + 1
        partition_dirs = self._write(self._ranged(df, expected_rows), expected_rows)
        self._publish(
            _Version(next_version, df.schema.jsonValue(), partition_dirs, batch_id)
        )

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions with ``df`` without rewriting the others."""
        self._swap(self._ranged(df), partitions)

    def patch(self, df: DataFrame, deleted_ids: DataFrame | None = None) -> None:
        """Upsert ``df`` by ``id`` and delete ``deleted_ids``, writing only the changed rows.

        Each id must be unique across both inputs.
        """
        base_version = self._latest()
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if deleted_ids is not None:
            tombstones_df = deleted_ids.select("id", F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        write_dir = self._new_write()
        patch_dir = f"{write_dir}/{_PATCH}={base_version.number + 1}"
        changes_df.sortWithinPartitions("id").write.parquet(f"{self.path}/{patch_dir}")
        self._own_writes[write_dir] = {patch_dir}
        schema = base_version.schema or df.schema.jsonValue()
        patch_dirs = [*base_version.patches, patch_dir]
        self._publish(
            replace(
                base_version,
                number=base_version.number + 1,
                schema=schema,
                patches=patch_dirs,
            )
        )

    def compact(self) -> None:
        """Rewrite the table with its patches merged in. Readers see the same rows throughout."""
        base_version = self._latest()
        if base_version.patches:
            partition_dirs = self._write(self._ranged(self.read()))
            self._publish(
                replace(
                    base_version,
                    number=base_version.number + 1,
                    folders=partition_dirs,
                    patches=[],
                )
            )

    def delete_and_insert(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection
    ) -> None:
        """In the given partitions, delete the rows matching ``keys_df`` and insert ``df``.

        If the keys are small enough to broadcast, the retained rows are not shuffled.
        If the table has patches, another is appended instead, so ``df`` must then have new ids.
        """
        join_key = F.struct(*keys_df.columns).alias("_key")
        delete_keys = checkpoint_with_metrics(keys_df.select(join_key))
        existing_df = self.read(partitions).select("*", join_key)
        if self._latest().patches:
            self.patch(df, lookup_join(existing_df, delete_keys, ["_key"], "left_semi"))
            return
        retained_df = lookup_join(existing_df, delete_keys, ["_key"], "left_anti").drop(
            "_key"
        )
        if delete_keys.fits_broadcast:
            self._swap(retained_df.unionByName(self._ranged(df)), partitions)
        else:
            self.replace_partitions(retained_df.unionByName(df), partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing rows with matching keys. The keys must determine the partition.

        ``df`` is evaluated exactly once, as required for the output of a stateful stream.
        """
        changes = checkpoint_with_metrics(df, partitions=F.collect_set(self.partition))
        if self.exists():
            affected_partitions = changes.metrics["partitions"]
            self.delete_and_insert(
                changes.frame.select(*keys), changes.frame, affected_partitions
            )
        else:
            self.replace(changes.frame)

    def size_in_bytes(self) -> int:
        """Return the total size of the files in the current version."""
        return sum(
            (self._root / name).size_in_bytes() for name in self._latest().in_use
        )

    def superseded_folders(self) -> list[str]:
        """List directories unused by the current version; safe to delete once no job is running."""
        referenced_dirs = self._latest().in_use
        return [
            f"{self.path}/{name}"
            for name in self._folders_on_disk()
            if name not in referenced_dirs
        ]

    def retire(self, keep_versions: int = 1) -> None:
        """Delete directories written by this instance that no retained version references.

        Reads older than the latest ``keep_versions`` versions fail afterwards. Data written by
        other runs is never deleted, only listed by ``superseded_folders``.
        """
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        latest_version = self._latest().number
        retained_versions = map(
            self._version,
            range(max(1, latest_version - keep_versions + 1), latest_version + 1),
        )
        referenced_dirs = {
            name for version in retained_versions for name in version.in_use
        }
        for write_dir, data_dirs in list(self._own_writes.items()):
            for name in (
                data_dirs - referenced_dirs
                if data_dirs & referenced_dirs
                else [write_dir]
            ):
                (self._root / name).remove()
            data_dirs &= referenced_dirs
            if not data_dirs:
                del self._own_writes[write_dir]

    def _scan(self, data_dirs: Collection[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in data_dirs]).select(
            *schema.names
        )

    def _folders_on_disk(self) -> list[str]:
        write_dirs = [
            name for name in self._root.names() if name.startswith(_WRITE_FOLDER_PREFIX)
        ]
        return [
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in (self._root / write_dir).names()
        ]

    def _new_write(self) -> str:
        write_dir = f"{_WRITE_FOLDER_PREFIX}{uuid.uuid4().hex[:16]}"
        self._own_writes[write_dir] = set()
        return write_dir

    def _order(self, df: DataFrame) -> list[str]:
        return [name for name in self._sort_by if name in df.columns]

    def _ranged(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        sort_columns = self._order(df)
        if sort_columns and row_count and should_use_packed_shuffle(df, row_count):
            keyed_df = df.withColumn("_partition", self.partition)
            return repartition_by_range_packed(
                keyed_df, ["_partition", *sort_columns], row_count
            ).drop("_partition")
        return (
            repartition_by_range(df, [self.partition, *sort_columns])
            if sort_columns
            else df
        )

    def _swap(self, df: DataFrame, partitions: Collection) -> None:
        target_partitions = set(map(str, partitions))
        if not target_partitions:
            return
        self.compact()
        base_version = self._latest()
        if any(f"/{self._key}=" not in name for name in base_version.folders.values()):
            raise ValueError(f"{self.path} was written with another partitioning")
        written_dirs = self._write(df)
        if unexpected_partitions := written_dirs.keys() - target_partitions:
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        retained_dirs = {
            key: name
            for key, name in base_version.folders.items()
            if key not in target_partitions
        }
        self._publish(
            _Version(
                base_version.number + 1,
                df.schema.jsonValue(),
                retained_dirs | written_dirs,
            )
        )

    def _write(self, df: DataFrame, expected_rows: int | None = None) -> dict[str, str]:
        """Write ``df`` to a new directory and return the subdirectory for each partition value."""
        write_dir = self._new_write()
        output_path = f"{self.path}/{write_dir}"
        keyed_df = df.withColumn(self._key, self.partition)
        writer = keyed_df.write
        if sort_columns := self._order(df):
            writer = keyed_df.sortWithinPartitions(
                self._key, *sort_columns
            ).write.options(**_SORTED_WRITE_OPTIONS)
        if self._partitioned or sort_columns:
            writer.partitionBy(self._key).parquet(output_path)
        else:
            # Avoid partitionBy: Spark would sort and spill each task's rows by a constant key.
            keyed_df.drop(self._key).write.parquet(f"{output_path}/{self._key}=0")
        if expected_rows is not None:
            actual_rows = (
                self.spark.read.schema(keyed_df.schema).parquet(output_path).count()
            )
            if actual_rows != expected_rows:
                raise OSError(
                    f"{output_path} holds {actual_rows:,} rows instead of {expected_rows:,}"
                )
        self._own_writes[write_dir] = {
            f"{write_dir}/{name}" for name in (self._root / write_dir).names()
        }
        return {
            name.rpartition("=")[2]: name
            for name in sorted(self._own_writes[write_dir])
        }

    def _publish(self, version: _Version) -> None:
        self._file(version.number).publish([json.dumps(asdict(version))], replace=False)
        if self._keep_versions:
            self.retire(self._keep_versions)

    def _latest(self) -> _Version:
        """Return the latest version. Versions are listed only once, as streams accumulate many."""
        if not self._newest_seen and (manifest_names := self._versions.names()):
            self._newest_seen = int(manifest_names[-1].removesuffix(".json"))
        while self._file(self._newest_seen + 1).exists():
            self._newest_seen += 1
        return self._version(self._newest_seen) if self._newest_seen else _Version()

    def _version(self, number: int) -> _Version:
        return _Version(**json.loads(self._file(number).read_text()))

    def _file(self, number: int) -> Location:
        return self._versions / f"{number}.json"
