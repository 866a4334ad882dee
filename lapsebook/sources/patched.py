"""A merge-on-read table that replaces rows by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import null_safe_join, union_all
from lapsebook.sources.scratch import materialize, scratch_scope
from lapsebook.sources.stored import StoredTable

# Compact the patch into the base table once it exceeds this fraction of the base row count.
MAX_PATCH_SHARE = 0.1

# Maximum keys per broadcast. The base table can have many rows per key, so avoid shuffling it.
MAX_BROADCAST_KEYS = 2_000_000


class PatchedTable:
    """A base table (``_bulk``) and a small patch that overrides it on read.

    The patch holds a delete marker and the new rows for each replaced key. It records the base
    version it applies to, so replacing the base table atomically invalidates the patch.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, schema: str | None = None
    ) -> None:
        self._key = key
        self._bulk = StoredTable(spark, path, schema)
        self._patch = StoredTable(spark, f"{path}_patch")

    @property
    def is_patched(self) -> bool:
        return self._patch.notes.get("bulk_version") == self._bulk.version

    @property
    def notes(self) -> dict[str, Any]:
        return (self._patch if self.is_patched else self._bulk).notes

    def read(self) -> DataFrame:
        if not self.is_patched:
            return self._bulk.read()
        patch = self._patch.read()
        n_keys = self._patch.notes.get("n_keys")
        unchanged_rows = self._without(
            self._bulk.read(), patch.filter("is_marker"), n_keys
        )
        return unchanged_rows.unionByName(
            patch.filter("NOT is_marker").drop("is_marker")
        )

    def as_sql(self) -> str:
        """Return a subquery that merges the current base table and patch, for a catalog view."""
        patch_sql = self._patch.as_sql()
        join_condition = f"bulk.{self._key} <=> patch.{self._key}"
        return (
            f"(SELECT * FROM {self._bulk.as_sql()} bulk"
            f" ANTI JOIN {patch_sql} patch ON is_marker AND {join_condition}"
            f" UNION ALL SELECT * EXCEPT (is_marker) FROM {patch_sql} WHERE NOT is_marker)"
        )

    def replace_keys(self, keys: DataFrame, rows: DataFrame, **notes: Any) -> None:
        """Replace all existing rows for ``keys`` with ``rows``. This operation is idempotent."""
        markers = keys.select(self._key).distinct().withColumn("is_marker", F.lit(True))
        parts = [
            rows.select(*self._bulk.read().columns, F.lit(False).alias("is_marker")),
            markers,
        ]
        if self.is_patched:
            parts.append(
                null_safe_join(self._patch.read(), markers, [self._key], "anti")
            )
        n_base_rows = (
            self._patch.notes["bulk_rows"]
            if self.is_patched
            else self._bulk.read().count()
        )
        base_metadata = {"bulk_version": self._bulk.version, "bulk_rows": n_base_rows}
        pending_patch = self._patch.write(union_all(parts))
        n_rows, n_keys, has_null_key = pending_patch.rows.selectExpr(
            "count(*)",
            "count_if(is_marker)",
            f"count_if(is_marker AND {self._key} IS NULL) > 0",
        ).first()
        self._patch.commit(
            pending_patch,
            n_keys=n_keys,
            has_null_key=has_null_key,
            **base_metadata,
            **notes,
        )
        if n_rows > MAX_PATCH_SHARE * n_base_rows:
            self._fold(pending_patch.rows, n_keys, **notes)

    def _without(
        self, rows: DataFrame, keys: DataFrame, n_keys: int | None
    ) -> DataFrame:
        """Anti-join base ``rows`` with ``keys``, which must cover every patched key in ``rows``."""
        if n_keys is None or n_keys > MAX_BROADCAST_KEYS:
            return null_safe_join(rows, keys, [self._key], "anti")
        # Handle nulls separately: integer keys use far less broadcast memory in a plain equi-join.
        if self._patch.notes["has_null_key"]:
            rows = rows.filter(f"{self._key} IS NOT NULL")
        broadcast_keys = F.broadcast(keys.select(self._key))
        return rows.join(broadcast_keys, self._key, "anti").select(*rows.columns)

    @scratch_scope()
    def _fold(self, patch: DataFrame, n_keys: int, **notes: Any) -> None:
        if n_keys <= MAX_BROADCAST_KEYS or self._bulk.is_cleared:
            parts = [self.read()]
        else:
            new_rows = patch.filter("NOT is_marker").drop("is_marker")
            parts = [new_rows, *self._kept_by_files(patch.filter("is_marker"))]
        self._bulk.commit(self._bulk.write(*parts), **notes)

    def _kept_by_files(self, markers: DataFrame) -> Iterator[DataFrame]:
        """Yield unchanged base rows in batches of files whose replaced keys fit in one broadcast."""
        base_rows = self._bulk.read()
        file_name_col = F.col("_metadata.file_name")
        file_keys = base_rows.select(self._key, file_name_col.alias("_file")).distinct()
        replaced_keys = materialize(
            null_safe_join(file_keys, markers, [self._key], "semi"), "replaced"
        )
        file_batches: list[list[str]] = []
        key_counts: list[int] = []
        for name, n_keys in replaced_keys.groupBy("_file").count().collect():
            if not file_batches or key_counts[-1] + n_keys > MAX_BROADCAST_KEYS:
                file_batches.append([])
                key_counts.append(0)
            file_batches[-1].append(name)
            key_counts[-1] += n_keys
        yield base_rows.filter(
            ~file_name_col.isin([name for batch in file_batches for name in batch])
        )
        for batch, n_keys in zip(file_batches, key_counts):
            keys = replaced_keys.filter(F.col("_file").isin(batch))
            yield self._without(
                base_rows.filter(file_name_col.isin(batch)), keys, n_keys
            )
