"""A directory of ordered Parquet segments, used to replay stored rows into streaming jobs."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel.session import run_concurrently
from cupel.sources.location import Location
from cupel.sources.scratch import TempFolder


class SegmentFolder:
    """A directory of ``segment-<number>.parquet`` files, each with at most ``segment_rows`` rows."""

    def __init__(self, folder: Location):
        self.folder = folder
        layout = (folder / "_layout.json").read_json()
        self.schema = StructType.fromJson(layout["schema"])
        self.segment_rows: int = layout["segment_rows"]

    @classmethod
    def create(
        cls, folder: Location, schema: StructType, segment_rows: int = 25_000
    ) -> "SegmentFolder":
        """Initialize an empty segment directory."""
        (folder / "_layout.json").create_json(
            {"schema": schema.jsonValue(), "segment_rows": segment_rows}
        )
        return cls(folder)

    def segments(self) -> list[str]:
        """List the segment file names, oldest first."""
        return self.folder.names("segment-*.parquet")

    def publish(
        self, df: DataFrame, order_by: Sequence[str], tasks: int | None = None
    ) -> None:
        """Append segments range-partitioned by ``order_by``. They are written in parallel and published in order.

        ``tasks`` defaults to the session's shuffle partitioning. Each task's last segment may not be full.
        """
        staging_dir = TempFolder(self.folder, "_writing")
        output_dir = staging_dir.location / "rows"
        partitioned_df = df.to(self.schema).repartitionByRange(
            *([tasks] if tasks else []), *order_by
        )
        sorted_df = partitioned_df.sortWithinPartitions(*order_by)
        sorted_df.write.option("maxRecordsPerFile", self.segment_rows).parquet(
            output_dir.path
        )

        # Spark's file source processes files in order of modification time.
        existing = self.segments()
        base_mtime = max(
            [
                int(time.time() * 1000),
                *[(self.folder / name).modified_at() for name in existing[-1:]],
            ]
        )
        files = list(
            enumerate((output_dir / name for name in output_dir.names("part-*")), 1)
        )
        run_concurrently(
            df.sparkSession,
            *[partial(file.set_modified_at, base_mtime + i) for i, file in files],
        )
        for i, file in files:
            file.move_to(self.folder / f"segment-{len(existing) + i:012d}.parquet")
        staging_dir.discard()

    def stream(self, max_rows_per_trigger: int, after: str | None = None) -> DataFrame:
        """Stream the segments, skipping those up to and including ``after``.

        Each micro-batch reads at least one whole segment.
        """
        max_files = max(1, max_rows_per_trigger // self.segment_rows)
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files
        )
        df = reader.parquet(self.folder.path)
        return df.filter(col("_metadata.file_name") > after) if after else df
