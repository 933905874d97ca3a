"""Topic interests of every user, kept up to date while page views arrive as a stream.

A view adds the page's topic confidences to its user's interests, which halve every day.
Interest is stored together with the time that it refers to, so that sums of any two
parts can be brought to a common time and added, whatever their order of arrival.

Under ``state_dir``, ``views/batch_id=<n>`` holds the views of batch ``n``, ``topics/since=<n>``
the pages' topics as given to the run that began with it, and ``profiles/upto=<n>`` all
profiles after it: one row per user, with arrays over the user's topics.  A view is a small
profile, too, that of its page's topics; so a user's rows are brought together whole and
parted by topic only there.  A retried batch overwrites its own folders and so never counts
twice.  Profiles are rewritten every few batches only; readers add the batches since.
Folders older than the newest profiles are no longer read, but for the newest topics, and may
be removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise.session import path_exists

HALF_LIFE_MS = 86_400_000
#: Interests below this are forgotten once the stream has moved on by a half-life since views
#: were last merged into them.  What one pair of user and topic loses this way, over all time, stays below twice this.
FORGOTTEN = 0.0001


def faded(interest: Column, since: Column, now: Column) -> Column:
    """``interest`` as of ``since``, brought to the time ``now``."""
    return interest * F.pow(F.lit(2.0), (since - now) / HALF_LIFE_MS)


def page_topics(topics: DataFrame) -> DataFrame:
    """``document_id`` with the arrays ``topic_id`` and ``interest`` that one view of the page adds."""
    entry = F.struct("topic_id", F.col("confidence_level").cast("float").alias("interest"))
    pages = topics.where("topic_id IS NOT NULL").groupBy("document_id").agg(F.collect_set(entry).alias("t"))
    return pages.select("document_id", "t.topic_id", "t.interest")


def newest(spark: SparkSession, folders: str, last_batch: int) -> int:
    """The latest batch up to ``last_batch`` for which ``folders<batch>`` was written completely, or -1."""
    for n in range(last_batch, -1, -1):
        if path_exists(spark, f"{folders}{n}/_SUCCESS"):
            return n
    return -1


def merged_profiles(spark: SparkSession, state_dir: str, last_batch: int, known: int) -> tuple[DataFrame, Column]:
    """All interests after ``last_batch``, ``uuid, topic_id, interest, touched``, and the time that they refer to.

    They are the profiles of batch ``known`` (-1: none) and what later batches added.
    ``touched`` is the stream's latest time when new views were last merged into the interest.
    Rows of one user are in one partition.
    """
    columns = ["uuid", "topic_id", "interest", "as_of"]
    views = spark.read.parquet(f"{state_dir}/views").where(F.col("batch_id").between(known + 1, last_batch))
    times = views.select(F.col("timestamp").alias("as_of"))
    pages = spark.read.parquet(f"{state_dir}/topics/since={newest(spark, f'{state_dir}/topics/since=', last_batch)}")
    parts = views.where("uuid IS NOT NULL").join(pages, "document_id").withColumnRenamed("timestamp", "as_of")
    parts = parts.select(*columns, F.lit(None).cast("array<bigint>").alias("touched"))
    if known >= 0:
        profiles = spark.read.parquet(f"{state_dir}/profiles/upto={known}")
        times = times.union(profiles.select("as_of"))
        parts = parts.union(profiles.where("uuid IS NOT NULL").select(*columns, "touched"))
    latest = F.lit(times.agg(F.max("as_of")).first()[0]).cast("bigint")
    entries = F.transform(
        "topic_id",
        lambda topic, i: F.struct(
            topic.alias("topic_id"),
            F.get("interest", i).cast("double").alias("interest"),
            F.coalesce(F.get("touched", i), latest).alias("touched"),
        ),
    )
    single = parts.repartition("uuid").select("uuid", "as_of", F.explode(entries).alias("t"))
    merged = single.groupBy("uuid", F.col("t.topic_id").alias("topic_id")).agg(
        F.sum(faded(F.col("t.interest"), F.col("as_of"), latest)).alias("interest"), F.max("t.touched").alias("touched")
    )
    return merged, latest


def run_interest_profiles(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    topics: DataFrame,
    checkpoint_dir: str,
    state_dir: str,
    files_per_batch: int = 1,
    batches_per_merge: int = 8,
) -> None:
    """Take in every file of views now in ``source_dir``.

    ``topics`` has ``document_id, topic_id, confidence_level``; repeated rows count once.
    Views without a user only move time on.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    begun = False

    def fold(batch: DataFrame, batch_id: int) -> None:
        nonlocal begun
        if not begun:
            page_topics(topics).write.mode("overwrite").parquet(f"{state_dir}/topics/since={batch_id}")
            begun = True
        views = batch.select("uuid", "document_id", "timestamp")
        views.write.mode("overwrite").parquet(f"{state_dir}/views/batch_id={batch_id}")
        if (batch_id + 1) % batches_per_merge == 0:
            write_profiles(spark, state_dir, batch_id)

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_profiles(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Write all profiles after ``batch_id``, without interests and users that have faded away."""
    # A retried batch may have written profiles before; it must not read what it overwrites.
    known = newest(spark, f"{state_dir}/profiles/upto=", batch_id - 1)
    merged, latest = merged_profiles(spark, state_dir, batch_id, known)
    alive = (F.col("interest") >= FORGOTTEN) | (latest - F.col("touched") < HALF_LIFE_MS)
    entry = F.struct("topic_id", F.col("interest").cast("float").alias("interest"), "touched")
    users = merged.where(alive).groupBy("uuid").agg(F.collect_list(entry).alias("t"))
    users = users.select("uuid", "t.topic_id", "t.interest", "t.touched", latest.alias("as_of"))
    # One row without a user keeps the time even where nobody's interests are left.
    clock = spark.range(1).select(*[F.lit(None).cast(users.schema[c].dataType).alias(c) for c in users.columns[:-1]], latest.alias("as_of"))
    users.union(clock).write.mode("overwrite").parquet(f"{state_dir}/profiles/upto={batch_id}")


def read_interest_profiles(spark: SparkSession, state_dir: str, least: float = 0.05) -> DataFrame:
    """``uuid, topic_id, interest`` of at least ``least`` as of the latest view taken in."""
    last = spark.read.parquet(f"{state_dir}/views").agg(F.max("batch_id")).first()[0]
    merged, _ = merged_profiles(spark, state_dir, last, newest(spark, f"{state_dir}/profiles/upto=", last))
    return merged.where(F.col("interest") >= least).select("uuid", "topic_id", "interest")


# Exact interests from all views at once.
USER_INTEREST_PROFILES_SQL = """
WITH t AS (SELECT DISTINCT document_id, topic_id, confidence_level FROM documents_topics),
now AS (SELECT MAX(timestamp) AS now FROM page_views)
SELECT uuid, topic_id, SUM(confidence_level * POW(0.5, (now - timestamp) / 86400000)) AS interest
FROM page_views JOIN t USING (document_id), now GROUP BY uuid, topic_id
"""
