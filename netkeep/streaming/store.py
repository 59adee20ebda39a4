"""Tables that micro-batches write in parts and that a stop never leaves half-written.

A part is what one micro-batch contributes. Writing never touches earlier files: the new
parts go to a new folder, and once they are complete a new small file lists where each part of
the table is. Readers follow the newest list. A run that stops during a write has listed
nothing, so readers still see the earlier parts, and the batch that runs again replaces its
own part instead of adding to it. One run at a time writes a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netkeep.sources.storage import new_version

PART = "part_id"
# The part that holds what compaction has merged.
MERGED = -1


@dataclass(frozen=True)
class PartTable:
    path: str

    def _current(self, spark: SparkSession) -> tuple[int, dict[int, str], dict | None]:
        """The number of the newest list, the folder of each part that was written, and their schema."""
        newest = max((int(name) for name in file_names(spark, f"{self.path}/lists") if name.isdigit()), default=0)
        if not newest:
            return 0, {}, None
        files, path = _files(spark, f"{self.path}/lists/{newest}")
        opened = files.open(path)
        try:
            listed = json.loads(bytes(opened.readAllBytes()))
            return newest, {int(part): folder for part, folder in listed["parts"].items()}, listed["schema"]
        finally:
            opened.close()

    def replace(self, df: DataFrame, parts: list[int]) -> None:
        """Make df the rows of the given parts, all at once. df tells its rows' parts in part_id."""
        spark, version = df.sparkSession, new_version()
        folder = f"{self.path}/{version}"
        if len(parts) == 1:
            # Rows of one part need not be sorted by it, as a partitioned write would do.
            df.write.parquet(f"{folder}/_folder={parts[0]}")
        else:
            df.withColumn("_folder", F.col(PART)).write.partitionBy("_folder").parquet(folder)
        newest, listed, _ = self._current(spark)
        filled = {name.removeprefix("_folder=") for name in file_names(spark, folder)}
        listed = {p: f for p, f in listed.items() if p not in parts} | {p: f"{folder}/_folder={p}" for p in parts if str(p) in filled}
        # The list gets its number only when it is whole.
        files, unfinished = _files(spark, f"{self.path}/lists/unfinished-{version}")
        written = files.create(unfinished)
        written.write(bytearray(json.dumps({"schema": df.schema.jsonValue(), "parts": listed}).encode()))
        written.close()
        if not files.rename(unfinished, _files(spark, f"{self.path}/lists/{newest + 1}")[1]):
            raise OSError(f"could not list the new parts of {self.path}")

    def parts(self, spark: SparkSession) -> set[int]:
        """The numbers of the parts that the table has."""
        return set(self._current(spark)[1])

    def read(self, spark: SparkSession, parts: list[int] | None = None) -> DataFrame | None:
        """The rows of the given parts (default: all) with their part_id; None if there are none."""
        _, listed, schema = self._current(spark)
        folders = sorted(folder for part, folder in listed.items() if parts is None or part in parts)
        return spark.read.schema(T.StructType.fromJson(schema)).parquet(*folders) if folders else None

    def add(self, df: DataFrame) -> None:
        """Append df as a part of its own, numbered after all earlier ones."""
        part = max([MERGED, *self._current(df.sparkSession)[1]]) + 1
        self.replace(df.withColumn(PART, F.lit(part).cast("long")), [part])

    def compact(self, spark: SparkSession, merge: Callable[[DataFrame], DataFrame], before: int, most: int = 16) -> None:
        """Merge the parts below a number into one if there are more than most of them.

        A part must not be written again once it is merged, so before is at most the number of
        the batch that runs: earlier ones have been committed.
        """
        old = [p for p in self._current(spark)[1] if p < before]
        if len(old) > most:
            merged = merge(self.read(spark, old)).withColumn(PART, F.lit(MERGED).cast("long"))
            self.replace(merged, sorted({MERGED, *old}))


def _files(spark: SparkSession, path: str):
    """The file system that path is on, and path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in folder; none if it doesn't exist."""
    files, path = _files(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
