"""Usage tables kept current from the session stream.

Session files land in a folder as the usage log delivers them; Structured
Streaming picks each new file up once. Distinct teachers are counted without
keeping teacher sets per group: the stream of rows is unioned with a
de-duplicated stream of (group, teacher) first sightings, and a running
aggregation sums sessions from the first and new teachers from the second.
The de-duplication state is one key per (group, teacher), spread over the
state store's partitions, so no group is ever held in one place.

No watermark drops anything: a row counts whenever it arrives, including
rows from reset clocks dated decades back. Progress and state live in the
checkpoint folder, so a restart after a stop resumes exactly where the last
committed micro-batch ended. Each micro-batch adds only the changed result
rows to the output table, and ``read_usage`` takes the latest row of each key;
re-running a batch after a crash adds the same rows again, so the table never
double counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classlens.sources import schemas, table_store

SCHOOL_KEY = ["school_name", "school_code"]
DAY_KEY = ["school_code", "day"]
#: Batches after which a result table is written anew without its replaced rows.
MERGE_EVERY = 50


def read_session_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Session files under ``source_dir`` as a stream with the fixed sessions schema."""
    reader = spark.readStream.format(fmt).schema(schemas.SESSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source_dir)


def running_usage(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running total_usage and unique_users per ``keys`` over a (streaming or batch) session frame.

    total_usage counts rows with a session id; unique_users counts distinct
    non-null teachers, as the number of first sightings of (keys, teacher).
    """
    keys = list(keys)
    rows = sessions.select(
        *keys,
        F.col("session_id").isNotNull().cast("long").alias("_session"),
        F.lit(0).cast("long").alias("_new_teacher"),
    )
    first_seen = (
        sessions.where(F.col("teacher_id").isNotNull())
        .select(*keys, "teacher_id")
        .dropDuplicates([*keys, "teacher_id"])
        .select(*keys, F.lit(0).cast("long").alias("_session"), F.lit(1).cast("long").alias("_new_teacher"))
    )
    return rows.unionByName(first_seen).groupBy(*keys).agg(
        F.sum("_session").alias("total_usage"), F.sum("_new_teacher").alias("unique_users")
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a ``day`` column (calendar day of ts); rows without ts drop."""
    return sessions.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows with equal ``keys``, the one of the latest batch; null keys are keys like any other."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("row"))
    return newest.select(*keys, "row.*")


def publish_changes(updates: DataFrame, table: str, keys: Sequence[str], batch_id: int) -> None:
    """Add a batch's changed rows to the table at ``table``, where they replace earlier rows with equal ``keys``.

    The rows are appended to the newest version of the table. Every
    ``MERGE_EVERY`` batches all current rows are written as a new version, so
    readers never have many old rows to pass over.
    """
    spark = updates.sparkSession
    changes = updates.withColumn("batch", F.lit(batch_id).cast("long"))
    version = table_store.latest_version(spark, table)
    if version is None:
        table_store.write_table(changes, table)
    elif batch_id % MERGE_EVERY:
        changes.write.mode("append").parquet(table_store.data_path(table, version))
    else:
        table_store.write_table(newest_rows(table_store.read_table(spark, table).unionByName(changes), keys), table)


def read_usage(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The current rows of a table that a stream keeps."""
    return newest_rows(table_store.read_table(spark, table), keys).drop("batch")


def _publish(table: str, keys: Sequence[str]):
    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch frame is read twice below; keep it for the length of this call.
        batch.persist()
        try:
            if not batch.isEmpty():
                publish_changes(batch, table, keys, batch_id)
        finally:
            batch.unpersist()

    return publish


def start_school_usage(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps all-time usage and adoption per school in ``table``."""
    stream = read_session_stream(spark, source_dir, files_per_batch)
    result = running_usage(stream, SCHOOL_KEY).select(*SCHOOL_KEY, "total_usage", "unique_users")
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(table, SCHOOL_KEY))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_school_usage(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps daily sessions and active teachers per school in ``table``.

    A late row updates the row of its own day, however late it arrives.
    """
    stream = daily_sessions(read_session_stream(spark, source_dir, files_per_batch))
    result = running_usage(stream, DAY_KEY).select(
        "school_code", "day", F.col("total_usage").alias("sessions"), F.col("unique_users").alias("active_teachers")
    )
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish(table, DAY_KEY))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
