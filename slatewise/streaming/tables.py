"""Dated tables that streams keep current, rewriting only the dates that change.

Each update writes the changed dates whole, as one version in a folder of its own, and never touches
earlier data; the current rows of a date are those of its newest finished version.  A crash in the middle
of an update leaves an unfinished version that nobody reads, and the stream delivers the batch again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.session import ensure_rdd_checkpoint_dir


class DatedTable:
    """A table by ``game_date`` under ``folder``; ``schema`` is that of its rows."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _versions(self) -> list[str]:
        """Folders of the finished versions."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/version=*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().getParent().toString() for f in found or []]

    def rows(self) -> DataFrame:
        """The current rows."""
        folders = self._versions()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Dates are read as text and cast, so that a partition's name and its rows can't disagree on the type.
        kept = StructType([f for f in self.schema if f.name != "game_date"]).add("_gone", "boolean").add(
            "version", "long").add("game_date", "date")
        every = self.spark.read.schema(kept).option("basePath", self.folder).parquet(*folders)
        newest = every.groupBy(F.col("game_date").alias("_date")).agg(F.max("version").alias("_newest"))
        current = every["game_date"].eqNullSafe(F.col("_date")) & (every["version"] == F.col("_newest"))
        return every.join(F.broadcast(newest), current).where("not _gone").select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, dates: DataFrame) -> None:
        """Replace the rows of ``dates`` (game_date), which may have none any more, by ``rows``."""
        version = 1 + max((int(f.rsplit("=", 1)[1]) for f in self._versions()), default=0)
        gone = dates.select("game_date").distinct().withColumn("_gone", F.lit(True))
        whole = rows.withColumn("_gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)
        # Only a static overwrite marks a finished folder.
        whole.hint("rebalance", "game_date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "game_date").parquet(f"{self.folder}/version={version}")


def keep(feed: DataFrame, checkpoint: str, update: Callable[[DataFrame], None], processing_time: str | None = None) -> None:
    """Give every micro-batch of a feed to ``update``; by default until everything available is read.

    A batch may come twice after a failure, so an update must give the same table then.
    """
    ensure_rdd_checkpoint_dir(feed.sparkSession)

    def run(batch: DataFrame, _: int) -> None:
        if not batch.isEmpty():
            update(batch)

    writer = feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
