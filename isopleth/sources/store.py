"""Versioned Parquet tables with snapshot isolation for concurrent readers."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isopleth.sources import files
from isopleth.sources.frames import create_empty_df

# Upserts are stored as change sets, separate from the base data, and compacted once there are this many.
MAX_CHANGE_SETS = 8
# The base data is only rewritten once the change sets exceed this fraction of its size.
REWRITE_FRACTION = 0.25

# Partition expressions. Both yield few enough partitions to list in the manifest.
MONTH_PARTITION_EXPR = "coalesce(100 * year(datetime) + month(datetime), 0)"
STATION_PARTITION_EXPR = "pmod(xxhash64(station_id), 32)"
# Appends are committed to numbered subdirectories of this directory, so that streaming readers can pick them up.
APPEND_DIR = "appended"
_PARTITION_COLUMN = "_part"


class StoredTable:
    """A table made of immutable Parquet directories and a versioned manifest listing the active ones.

    Every write creates a new directory and then commits a new manifest. Writes are therefore atomic for readers,
    and a job can read a table while writing its next version. Only one writer at a time is supported.

    With ``partition_by``, the base data (``bulk`` in the manifest) has one directory per partition, so that jobs can
    read and rewrite individual partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._manifest = files.VersionedDocument(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._current() is not None

    def was_rewritten(self) -> bool:
        """Return whether the table contains anything other than its initial source data and later appends."""
        manifest = self._current() or {"bulk": [], "changes": []}
        return any(
            folder.startswith(f"{self.path}/data/")
            for folder in manifest["bulk"] + manifest["changes"]
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later writes don't affect the result.

        If ``near`` is given, partitions that none of its rows map to are pruned.
        """
        manifest = self._current()
        if manifest is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        base_df = self._scan(
            schema,
            (
                manifest["bulk"]
                if near is None
                else self._folders_near(manifest["bulk"], near)
            ),
        )
        if not manifest["changes"]:
            return base_df
        changes_df = self._newest_changes(manifest)
        unchanged_df = base_df.join(changes_df, manifest["keys"], "left_anti")
        return (
            changes_df.where("_present")
            .drop("_version", "_present")
            .unionByName(unchanged_df)
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def start_from(self, parquet_path: str) -> "StoredTable":
        """Register existing Parquet data as the first version, without copying or ever modifying it.

        This is a no-op if the table already exists or the data doesn't.
        """
        if not self.exists() and files.exists(self.spark, parquet_path):
            self._save(self.spark.read.parquet(parquet_path).schema, [parquet_path])
        return self

    def replace(self, rows: DataFrame) -> "StoredTable":
        self._save(rows.schema, self._write_bulk(rows))
        return self

    def revise(
        self, near: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> "StoredTable":
        """Rewrite the partitions that the rows of ``near`` map to by applying ``transform``, leaving the rest as is.

        Unpartitioned source and appended rows are merged into their partitions, so those are rewritten too.
        """
        schema, base_folders = self._bulk_only()
        unpartitioned_df = self._scan(
            schema,
            [
                folder
                for folder in base_folders
                if _parse_partition_value(folder) is None
            ],
        )
        affected_folders = self._folders_near(base_folders, near, unpartitioned_df)
        rows = transform(self._scan(schema, affected_folders))
        self._save(
            rows.schema,
            [
                *sorted(set(base_folders) - set(affected_folders)),
                *self._write_bulk(rows),
            ],
        )
        return self

    def compact(self) -> None:
        """Merge appended rows into their partitions once ``MAX_CHANGE_SETS`` unpartitioned directories accumulate."""
        schema, base_folders = self._bulk_only()
        if (
            sum(_parse_partition_value(folder) is None for folder in base_folders)
            >= MAX_CHANGE_SETS
        ):
            self.revise(create_empty_df(self.spark, schema), lambda rows: rows)

    def append(self, rows: DataFrame) -> "StoredTable":
        """Append rows. Columns are matched by name, and new columns are added to the end of the schema."""
        self._list_appended()
        if self.exists():
            rows = create_empty_df(self.spark, self._bulk_only()[0]).unionByName(
                rows, allowMissingColumns=True
            )
        files.commit_directory(self.spark, self._write(rows), self._next_appended())
        self._list_appended()
        return self

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> "StoredTable":
        """Replace all stored rows for each key in ``rows``, and delete keys that are in ``scope`` but not ``rows``.

        Only the changed rows are written. The operation is idempotent.
        """
        manifest = self._current()
        if manifest is None:
            return self.replace(rows)
        changes_df = rows.withColumn("_present", F.lit(True))
        if scope is not None:
            changes_df = changes_df.unionByName(
                scope.select(*keys, F.lit(False).alias("_present")),
                allowMissingColumns=True,
            )
        folder = self._write(
            changes_df.withColumn(
                "_version", F.lit(self._manifest.version()).cast("long")
            )
        )
        manifest |= {"keys": list(keys), "changes": [*manifest["changes"], folder]}
        self._manifest.save(manifest)
        if len(manifest["changes"]) >= MAX_CHANGE_SETS:
            self._combine_changes(manifest)
        return self

    def _next_appended(self) -> str:
        return f"{self.path}/{APPEND_DIR}/{self._manifest.version()}"

    def _current(self) -> dict | None:
        """Return the effective manifest.

        An append counts as committed once streams can see it, even if the job failed before saving the manifest.
        """
        manifest = self._manifest.load()
        folder = self._next_appended()
        if not files.exists(self.spark, folder):
            return manifest
        base_folders = [*(manifest["bulk"] if manifest else ()), folder]
        return {
            "schema": self.spark.read.parquet(folder).schema.jsonValue(),
            "bulk": base_folders,
            "changes": [],
        }

    def _list_appended(self) -> None:
        if files.exists(self.spark, self._next_appended()):
            self._manifest.save(self._current())

    def _bulk_only(self) -> tuple[StructType, list[str]]:
        manifest = self._current()
        if manifest["changes"]:
            raise ValueError(f"{self.path} is maintained by upserts")
        return StructType.fromJson(manifest["schema"]), manifest["bulk"]

    def _folders_near(self, folders: list[str], *dfs: DataFrame) -> list[str]:
        if self.partition_by is None or not any(map(_parse_partition_value, folders)):
            return folders
        partition_values = {
            str(row[0])
            for df in dfs
            for row in df.selectExpr(self.partition_by).distinct().collect()
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values | {None}
        ]

    def _combine_changes(self, manifest: dict) -> None:
        if self._size(manifest["changes"]) > REWRITE_FRACTION * self._size(
            manifest["bulk"]
        ):
            self.replace(self.read())
        else:
            self._manifest.save(
                manifest | {"changes": [self._write(self._newest_changes(manifest))]}
            )

    def _newest_changes(self, manifest: dict) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add("_present", "boolean")
            .add("_version", "long")
        )
        changes_df = self._scan(schema, manifest["changes"])
        if len(manifest["changes"]) == 1:
            return changes_df
        version_rank = F.rank().over(
            Window.partitionBy(*manifest["keys"]).orderBy(F.desc("_version"))
        )
        return (
            changes_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def _size(self, folders: Sequence[str]) -> int:
        return sum(files.get_size_in_bytes(self.spark, folder) for folder in folders)

    def _write_bulk(self, rows: DataFrame) -> list[str]:
        if self.partition_by is None:
            return [self._write(rows)]
        rebalanced_df = rows.withColumn(
            _PARTITION_COLUMN, F.expr(self.partition_by)
        ).hint("rebalance", _PARTITION_COLUMN)
        folder = self._write(rebalanced_df, _PARTITION_COLUMN)
        return [
            f"{folder}/{name}"
            for name in files.list_matches(
                self.spark, f"{folder}/{_PARTITION_COLUMN}=*"
            )
        ]

    def _write(self, rows: DataFrame, partition_column: str | None = None) -> str:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.write.parquet(folder, partitionBy=partition_column)
        return folder

    def _save(self, schema: StructType, base_folders: list[str]) -> None:
        self._manifest.save(
            {"schema": schema.jsonValue(), "bulk": base_folders, "changes": []}
        )


def _parse_partition_value(folder: str) -> str | None:
    _, separator, value = folder.rpartition(f"/{_PARTITION_COLUMN}=")
    return value if separator else None
