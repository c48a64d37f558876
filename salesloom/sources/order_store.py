"""The merge-on-read order table maintained by incremental loads and streaming jobs."""

import hashlib
import re
from dataclasses import dataclass
from itertools import takewhile
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesloom.operators import versions
from salesloom.operators.key_ranges import prune_by_key_ranges
from salesloom.sources.buckets import BucketSpec, estimate_bucket_count
from salesloom.sources.files import FilePath
from salesloom.sources.lake import checksum_aggregates
from salesloom.sources.versioned import TableVersion, VersionedTable

ORDER_STORE = "current_orders"

# Spark part file names are unique per write, so the name alone identifies the contents.
_PART_FILE_PATTERN = re.compile(r"/part-\d+-[0-9a-f-]{36}[^/]*$")


@dataclass(frozen=True)
class StagedMerge:
    """A merge or full load that is written but not yet committed, so readers cannot see it."""

    after: TableVersion | None
    folder: str
    schema: StructType
    notes: dict[str, Any]

    @property
    def changes_rows(self) -> bool:
        return self.notes["inserted"] + self.notes["updated"] > 0


class OrderStore(VersionedTable):
    """Stores the latest version of each order, with the `extracted_at` of its source extract.

    Orders of any age can be updated, so a nightly delta would touch nearly every file in any
    layout. A merge therefore writes only inserted and updated rows, as a patch that is merged with
    the base on read. Patches are compacted into a new base once they exceed `max_patch_share` of
    the table, and into a single patch once there are more than `max_patches`. The base is bucketed
    and sorted by order ID, so merges and reads shuffle only the changes.

    Each version's `notes` record the row count (`rows`), the `inserted` and `updated` counts, and
    the version number of the last `full_load`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_patch_share: float = 0.2,
        max_patches: int = 16,
    ):
        super().__init__(spark, path)
        self._max_patch_share = max_patch_share
        self._max_patches = max_patches

    def grew_from(self, snapshot_df: DataFrame, snapshot_id: str | None = None) -> bool:
        """Return whether the table was last initialized from this snapshot."""
        latest = self.latest()
        return bool(latest) and latest.notes.get("snapshot") == (
            snapshot_id or compute_snapshot_id(snapshot_df)
        )

    def load_in_full(self, orders: DataFrame, **progress: Any) -> TableVersion:
        """Overwrite the table with `orders`. Existing orders that are not in it are removed."""
        return self.commit_merge(self.stage_full_load(orders, **progress))

    def stage_full_load(self, orders: DataFrame, **progress: Any) -> StagedMerge:
        """Write the data files for `load_in_full` without committing them."""
        parent = self.latest()
        full_load_df = versions.as_full_load(orders)
        base_dir, layout = self._stage_base(full_load_df)
        row_count = self.scan(full_load_df.schema, base_dir).count()
        stats = {"rows": row_count, "inserted": row_count, "updated": 0}
        metadata = (
            parent.notes | {"full_load": parent.number + 1}
            if parent
            else {"full_load": 0}
        )
        return StagedMerge(
            parent, base_dir, full_load_df.schema, metadata | stats | layout | progress
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        version = version or self.require_latest()
        return self._assemble(_schema(version), version.folder, version.notes)

    def read_staged(self, staged: StagedMerge) -> DataFrame:
        """Read the table as it will be once `staged` is committed."""
        return self._assemble(staged.schema, staged.folder, staged.notes)

    def merge(self, changes_df: DataFrame) -> TableVersion:
        """Upsert materialized extract rows (read twice). Skips the commit if no row changes."""
        staged = self.stage_merge(changes_df)
        return self.commit_merge(staged) if staged.changes_rows else staged.after

    def stage_merge(self, changes_df: DataFrame, **progress: Any) -> StagedMerge:
        """Write a merge without committing. `progress` is recorded in this and later versions."""
        parent = self.require_latest()
        upserts_df = self._winners(parent, changes_df)
        patch_dir = self.stage(upserts_df)
        schema = upserts_df.drop("replaced").schema
        num_changed, num_updated = (
            self.scan(upserts_df.schema, patch_dir)
            .agg(F.count("*"), F.count("replaced"))
            .first()
        )
        row_count = parent.notes["rows"] + num_changed - num_updated
        stats = {
            "change": patch_dir,
            "rows": row_count,
            "inserted": num_changed - num_updated,
            "updated": num_updated,
        }

        base_dir = parent.folder
        metadata = parent.notes | stats | progress
        if num_changed:
            metadata["patches"] = [*metadata["patches"], patch_dir]
            metadata["patch_rows"] += num_changed
        if metadata["patch_rows"] > self._max_patch_share * row_count:
            base_dir, layout = self._stage_base(
                self._assemble(schema, base_dir, metadata)
            )
            metadata |= layout
        elif len(metadata["patches"]) > self._max_patches:
            metadata["patches"] = [
                self.stage(versions.latest(self.scan(schema, *metadata["patches"])))
            ]
        return StagedMerge(parent, base_dir, schema, metadata)

    def commit_merge(self, staged: StagedMerge) -> TableVersion:
        return self.commit(staged.folder, staged.schema, staged.after, **staged.notes)

    def changes_between(self, after: int, until: TableVersion) -> DataFrame:
        """Return the `versions.resolve_changes` output of the merges in (`after`, `until`]."""
        if after < until.notes["full_load"]:
            raise ValueError(f"{self.path} was loaded in full after version {after}")
        newer_versions = takewhile(
            lambda version: version.number > after, self.history()
        )
        patch_dirs = [
            version.notes["change"]
            for version in newer_versions
            if version.number <= until.number
        ]
        schema = _schema(until)
        replaced_schema = StructType(
            [schema[column] for column in versions.REPLACED_COLUMNS]
        )
        return self.scan(
            schema.add(StructField("replaced", replaced_schema)), *patch_dirs
        )

    def _winners(self, parent: TableVersion, changes_df: DataFrame) -> DataFrame:
        """Return the changes that insert or supersede a row, with the union of both schemas."""
        schema = _schema(parent)
        num_buckets = parent.notes["buckets"]
        base_df = self._scan_base(schema, parent.folder, num_buckets)
        latest_df = versions.latest(
            base_df.limit(0).unionByName(changes_df, allowMissingColumns=True)
        )
        layers = [prune_by_key_ranges(base_df, changes_df, versions.KEY)]
        if patch_dirs := parent.notes["patches"]:
            comparison_columns = (
                versions.KEY,
                *versions.VERSION_COLUMNS,
                *versions.REPLACED_COLUMNS,
            )
            patches_df = versions.latest(
                self.scan(schema, *patch_dirs).select(*comparison_columns)
            )
            layers.append(patches_df.repartition(num_buckets, versions.KEY))
        return versions.resolve_changes_over_layers(
            latest_df.repartition(num_buckets, versions.KEY), *layers
        )

    def _stage_base(self, orders: DataFrame) -> tuple[str, dict[str, Any]]:
        base_dir = self.new_folder()
        num_buckets = estimate_bucket_count(orders)
        _by_order(num_buckets).write(orders, f"{self.path}/{base_dir}")
        return base_dir, {"buckets": num_buckets, "patches": [], "patch_rows": 0}

    def _scan_base(
        self, schema: StructType, base_dir: str, num_buckets: int
    ) -> DataFrame:
        return _by_order(num_buckets).scan(
            self.spark, f"{self.path}/{base_dir}", schema
        )

    def _assemble(
        self, schema: StructType, base_dir: str, metadata: dict[str, Any]
    ) -> DataFrame:
        base_df = self._scan_base(schema, base_dir, metadata["buckets"])
        patch_dirs = metadata["patches"]
        return (
            versions.upsert(base_df, self.scan(schema, *patch_dirs))
            if patch_dirs
            else base_df
        )


def compute_snapshot_id(snapshot_df: DataFrame) -> str:
    """Return a fingerprint of the snapshot's input files, or of its rows if it has no files."""
    spark = snapshot_df.sparkSession
    hash_inputs = [
        (
            file
            if _PART_FILE_PATTERN.search(file)
            else (file, FilePath(spark, unquote(file)).stamp())
        )
        for file in sorted(snapshot_df.inputFiles())
    ] or snapshot_df.agg(*checksum_aggregates(snapshot_df)).collect()
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()


def _by_order(num_buckets: int) -> BucketSpec:
    return BucketSpec(key=versions.KEY, sort_by=versions.KEY, count=num_buckets)


def _schema(version: TableVersion) -> StructType:
    return StructType.fromJson(version.schema)
