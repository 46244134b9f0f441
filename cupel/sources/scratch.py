"""Temporary directories on shared storage. These are the only paths that the library ever deletes."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.location import Location


class TempFolder:
    """A uniquely named temporary directory. The caller is responsible for cleanup."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def discard(self) -> None:
        self.location.file_system.delete(self.location.hadoop_path, True)

    def discard_on_exit(self) -> None:
        self.location.file_system.deleteOnExit(self.location.hadoop_path)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a directory on shared storage that is deleted when the application exits."""
    temp_dir = TempFolder(get_shared_folder(spark), f"cupel-{purpose}")
    temp_dir.discard_on_exit()
    return temp_dir.location


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and persist it to shared storage, so that it survives executor loss.

    Unlike ``checkpoint()``, this writes Parquet files of known size, so downstream steps can prune columns and
    choose join strategies from accurate statistics.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession, "step"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits so that long-running jobs don't leak storage."""
    temp_dir = TempFolder(get_shared_folder(rows.sparkSession), "cupel-step")
    try:
        yield _write_and_read_back(temp_dir.location, rows)
    finally:
        temp_dir.discard()


def _write_and_read_back(output_dir: Location, rows: DataFrame) -> DataFrame:
    path = (output_dir / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
