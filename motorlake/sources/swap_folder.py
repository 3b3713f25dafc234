"""A file-based table that supports atomic overwrites, including with data derived from the table itself."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motorlake.sources import files
from motorlake.sources.staging import unique_name

BUFFER_NAMES = ("even", "odd")
MARKER, LAYOUT = "_generation-", "_layout.json"


class BucketSpec(NamedTuple):
    """A table's bucket count and columns. Grouping by these columns, or a superset of them, avoids a shuffle."""

    number: int
    columns: Sequence[str]


class TableVersion(NamedTuple):
    """Metadata for one table write. The layout is stored because an empty table has no data files to infer it from."""

    generation: int
    folder: str
    schema: StructType
    partition_by: list[str]
    note: str | None
    buckets: BucketSpec | None = None


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that alternates between two buffers: one serves reads while the other is written.

    A write is committed by creating an empty marker file, so an interrupted job leaves either the old data or the new.
    Assumes a single writer. A DataFrame read from the table remains valid until the second subsequent write.
    Spark only supports bucketed writes through the catalog, so they temporarily register a table in ``namespace``.
    """

    spark: SparkSession
    location: str
    table_format: str = "parquet"
    namespace: str = "default"

    def generation(self) -> int:
        """Return the number of committed writes."""
        markers = files.glob(
            self.spark, f"{self.location}/{{{','.join(BUFFER_NAMES)}}}/{MARKER}*"
        )
        return max((int(marker.rpartition(MARKER)[2]) for marker in markers), default=0)

    def live(self) -> TableVersion | None:
        """Return the metadata of the latest committed version, if any."""
        if not (generation := self.generation()):
            return None
        folder = self._side(generation)
        schema, partition_by, note, *bucket_args = json.loads(
            files.read_text(self.spark, f"{folder}/{LAYOUT}")
        )
        buckets = BucketSpec(*bucket_args) if bucket_args else None
        return TableVersion(
            generation, folder, StructType.fromJson(schema), partition_by, note, buckets
        )

    def read(self) -> DataFrame | None:
        """Read the latest committed version, if any."""
        version = self.live()
        return version and self.spark.read.load(
            version.folder, self.table_format, version.schema
        )

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: str | None = None,
        before_commit: Callable[[TableVersion], None] | None = None,
        buckets: BucketSpec | None = None,
    ) -> TableVersion:
        """Overwrite the table, committing only if ``before_commit`` succeeds. ``df`` may be derived from ``read()``."""
        generation = self.generation() + 1
        version = TableVersion(
            generation,
            self._side(generation),
            df.schema.toNullable(),
            list(partition_by),
            note,
            buckets,
        )
        self._save(df, version)
        layout_json = json.dumps(
            [version.schema.jsonValue(), version.partition_by, note, *(buckets or ())]
        )
        files.write_text(self.spark, f"{version.folder}/{LAYOUT}", layout_json)
        if before_commit is not None:
            before_commit(version)
        files.touch(self.spark, f"{version.folder}/{MARKER}{generation}")
        return version

    def _save(self, df: DataFrame, version: TableVersion) -> None:
        if version.buckets:
            # Avoid writing one file per task per bucket. Data already partitioned this way is not shuffled.
            df = df.repartition(version.buckets.number, *version.buckets.columns)
        writer = df.write.partitionBy(*version.partition_by).option(
            "partitionOverwriteMode", "static"
        )
        if version.buckets:
            temp_table_name = f"{self.namespace}.{unique_name('writing')}"
            # Sorting keeps similar rows adjacent, so compression does not degrade as the bucket count grows.
            writer = writer.bucketBy(*version.buckets).sortBy(*version.buckets.columns)
            writer.saveAsTable(
                temp_table_name,
                self.table_format,
                mode="overwrite",
                path=version.folder,
            )
            # Dropping an external table removes its catalog entry but keeps the data files.
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [temp_table_name])
        else:
            writer.save(version.folder, self.table_format, mode="overwrite")

    def _side(self, generation: int) -> str:
        return f"{self.location}/{BUFFER_NAMES[generation % 2]}"
