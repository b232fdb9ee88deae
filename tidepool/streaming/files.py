"""File streams run to completion, with restarts from a checkpoint as files arrive.

A bounded run uses ``trigger(availableNow=True)``: the query processes every file present
at start (still one micro-batch per ``maxFilesPerTrigger`` files) and then stops, so
results are read only after all input is processed. Arrivals are modelled as waves:
after each wave of files lands in the watched folder the same query is started again
from its checkpoint, and picks up exactly the files it has not yet processed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType | str,
    files_per_trigger: int = 1,
    **options: str,
) -> DataFrame:
    """A streaming DataFrame over the files of ``path`` (nested folders included)."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .options(**options)
        .load(path)
    )


#: RocksDB keeps large state on disk, and is the only store for custom state with timers. A join has
#: one store for each partition, not four, and no key is looked up only to count the rows in a store.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": 3,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession | None, wanted: dict[str, int | str | None]):
    """Settings that hold while a query starts; None leaves one as it is."""
    wanted = {k: str(v) for k, v in wanted.items() if spark is not None and v is not None}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def drain(
    writer: DataStreamWriter, spark: SparkSession | None = None,
    state_partitions: int | None = None, state_settings: dict[str, int | str] | None = None,
) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait until it is processed.

    ``state_partitions`` sets how many partitions a stateful query keeps its state in.
    Spark fixes that number from the session's shuffle partitions when the query first
    starts (later restarts read it from the checkpoint), so the setting is applied only
    around ``start()`` - the query copies the session's settings then - and the
    session's own value is restored at once. So are ``state_settings``, which say how the
    state is stored.
    """
    with _settings(spark, {"spark.sql.shuffle.partitions": state_partitions, **(state_settings or {})}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_with_arrivals(
    waves: Sequence[Callable[[], None]], make_writer: Callable[[], DataStreamWriter],
    spark: SparkSession | None = None, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """For each wave: let its files arrive, then (re)start the query and drain it.

    ``make_writer`` must give a writer with the same checkpoint location every time,
    so each run resumes where the previous one stopped: no file is read twice and none
    is skipped.
    """
    runs = []
    for arrive in waves:
        arrive()
        runs.append(drain(make_writer(), spark, state_partitions))
    return runs


def run_portions(
    table: DataFrame, work: str, n: int, make_writer: Callable[..., DataStreamWriter],
    closing: DataFrame | None = None, streams: int = 1, files_per_trigger: int = 1000,
) -> None:
    """Run a stream over a table that arrives in ``n`` portions, restarted from its checkpoint for each.

    The portions are staged in one job that deals out the rows as they come, so each row is in
    exactly one, and equal rows are in different ones. A new one arrives by a wider path. The
    rows of ``closing`` arrive last; with a late enough time they end all waiting for others. ``make_writer`` gets the table as so many
    ``streams`` of their own.
    """
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(n))
    table.withColumn("portion", dealt).write.partitionBy("portion").parquet(f"{work}/watched")
    if closing is not None:
        closing.write.parquet(f"{work}/watched/portion={n}")
    for k in range(n + (closing is not None)):
        arrived = f"{work}/watched/portion={{{','.join(map(str, range(k + 1)))}}}"
        sources = [
            file_stream(table.sparkSession, arrived, "parquet", table.schema, files_per_trigger) for _ in range(streams)
        ]
        drain(make_writer(*sources).option("checkpointLocation", f"{work}/checkpoint"),
              table.sparkSession, state_settings=STATE_ON_DISK)


def store_batch(path: str, job: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: store what ``job`` makes of a batch in a folder of the batch's own.

    A batch that is run again overwrites its folder, so nothing is stored twice.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        job(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return store


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that ``store_batch`` has stored under ``path``; none if no batch ever came."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/batch=none")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
