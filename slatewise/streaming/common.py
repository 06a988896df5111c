"""Change logs: what the streaming refreshes keep of a feed.

Each micro-batch is written once, without exact repeats, to a folder of its own named by the
batch.  A batch that is replayed after a failure replaces its folder, and no earlier data is ever
rewritten, so a crash can't lose rows or double them.  Winners are picked and lookups joined
when a table is read, by the same code as the batch jobs: a correction that moves a line to another
date, or a roster row or contest that arrives after the rows that need it, gives the batch result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.session import ensure_rdd_checkpoint_dir

#: Largest table, in rows of two numbers, that is copied to every executor to look rows up in.
COPIED_ROWS = 1_000_000


def feed_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder or glob of a feed."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_change_log(feed: DataFrame, folder: str, keys=None, available_now: bool = True,
                     processing_time: str = "12 hours", then=None, once: bool = False):
    """Start logging a feed's micro-batches under ``folder``.

    Rows equal in ``keys`` are copies and one of a batch is kept; without keys rows are compared whole.
    With ``once``, rows whose keys an earlier batch has logged are left out.  ``then`` is called with each
    batch after it is logged.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        if once:
            rows = unlogged(batch, read_change_log(batch.sparkSession, folder, batch.schema, before=batch_id), keys)
        else:
            rows = batch.dropDuplicates(keys)
        rows.write.mode("overwrite").parquet(f"{folder}/log/batch={batch_id}")
        if then and not batch.isEmpty():
            then(batch)

    writer = feed.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def lookup(df: DataFrame) -> DataFrame:
    """A narrow table to look up rows of a wide one in, which needn't be shuffled for it while the narrow one is small."""
    ensure_rdd_checkpoint_dir(df.sparkSession)
    kept = df.checkpoint()
    return kept.hint("broadcast" if kept.count() <= COPIED_ROWS else "shuffle_hash")


def unlogged(batch: DataFrame, logged: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each of the batch's keys that aren't logged.

    Copies are few, so they are found by their keys, and only they are shuffled whole.
    """
    found = batch.select(*keys, F.lit(False).alias("_logged")).unionByName(logged.select(*keys, F.lit(True).alias("_logged")))
    again = lookup(found.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count_if(~F.col("_logged")).alias("_times"), F.max("_logged").alias("_logged")).where(
        "_times > 1 or _times = 1 and _logged").drop("_times"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    copies = batch.join(again.where("not _logged"), same, "left_semi").dropDuplicates(keys)
    return batch.join(again, same, "left_anti").unionByName(copies)


def read_change_log(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All logged rows of a feed, or those of the batches before one; none before its first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/log/batch=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [f.getPath().toString() for f in found]
    if before is not None:
        folders = [f for f in folders if int(f.rsplit("=", 1)[1]) < before]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
