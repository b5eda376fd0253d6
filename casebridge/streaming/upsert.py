"""An upsert sink on plain Parquet whose cost scales with the change volume, not the table size."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casebridge.sources.filesystem import Journal, list_names
from casebridge.sources.tables import PARQUET_WRITE_OPTIONS
from casebridge.streaming.feeds import CheckpointMismatchError


class UpsertTable:
    """A keyed table stored as LSM-style layers of changes, which ``combine`` reduces to one row per key.

    ``combine`` must be associative and commutative, like sum or max. Each batch is compacted with the
    newest layers, stopping at the first that spans more batches than the merged result. After n batches
    there are at most log2(n) + 1 layers, and no row has been rewritten more times than that.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.path = path
        self.combine = combine
        self._versions = Journal(spark, f"{path}/versions")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, skipping it if it was already committed before a restart."""
        next_batch_id, manifest = self._versions.latest()
        if batch_id not in (next_batch_id - 1, next_batch_id):
            raise CheckpointMismatchError(
                f"{self.path} expects batch {next_batch_id}, not batch {batch_id}"
            )
        if batch_id < next_batch_id:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            changes.write.format("noop").mode("append").save()
            return

        layers = manifest.get("layers", [])
        batch_count = 1
        layers_to_compact = []
        while layers and layers[-1]["batches"] <= batch_count:
            layers_to_compact.append(layers.pop())
            batch_count += layers_to_compact[-1]["batches"]
        if layers_to_compact:
            changes = changes.unionByName(self._read(layers_to_compact))

        layer_dir = f"layers/{batch_id:06d}-{uuid.uuid4().hex}"
        self.combine(changes).write.options(**PARQUET_WRITE_OPTIONS).parquet(
            f"{self.path}/{layer_dir}"
        )
        new_layer = {"folder": layer_dir, "batches": batch_count}
        self._versions.write(batch_id + 1, {"layers": [*layers, new_layer]})

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        _, manifest = self._versions.latest()
        if not manifest:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        df = self._read(manifest["layers"])
        return self.combine(df) if len(manifest["layers"]) > 1 else df

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted layer directories, safe to delete while the stream is stopped."""
        _, manifest = self._versions.latest()
        active_dirs = {layer["folder"] for layer in manifest.get("layers", [])}
        all_dirs = [
            f"layers/{name}" for name in list_names(self.spark, f"{self.path}/layers")
        ]
        return [
            f"{self.path}/{layer_dir}"
            for layer_dir in all_dirs
            if layer_dir not in active_dirs
        ]

    def _read(self, layers: list[dict]) -> DataFrame:
        return self.spark.read.parquet(
            *[f"{self.path}/{layer['folder']}" for layer in layers]
        )
