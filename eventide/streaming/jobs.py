"""Structured Streaming jobs over files arriving in a landing folder.

Every job is checkpointed and can be stopped and started again with the same checkpoint;
it resumes after the last committed micro-batch. Sinks are idempotent per batch id:

* state jobs (event rollup, ad and session statistics) write each micro-batch's partial states
  under its batch id with ``foreachBatch``, replacing an earlier write of that id, so a replayed
  batch is never counted twice; readers merge;
* the tables of current orders and of sessions merge each batch by key; a replayed batch starts
  from the table as it was before that batch;
* the raw-event ingest writes valid rows and quarantined rows into partitions keyed by
  batch id the same way;
* the audit stream drops redelivered change ids with streaming state and appends to the
  file sink, whose commit log already makes each batch visible exactly once.

There is no watermark on the state jobs: a late row adds to its own day whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventide.operators.audit import TRACKED_FIELDS, audit_changes
from eventide.plans import ads, event_rollup, event_sessions, orders, sessions
from eventide.sources.keyed import KeyedTable
from eventide.sources.schemas import (
    AD_EVENTS, LAST_ACCOUNT_ROWS, ORDER_VERSIONS, POINT_EVENTS, USER_UPDATES, WEB_SESSIONS,
)
from eventide.sources.snapshots import StateTable

AUDIT_SINK_COLUMNS = ["user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value",
                      "change_id", "field_pos"]


def read_landing(spark: SparkSession, landing: str, schema: StructType,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def _start(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
           available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_state_stream(stream: DataFrame, table: StateTable, states_of: Callable[[DataFrame], DataFrame],
                       checkpoint: str, available_now: bool = True, name: str = "states") -> StreamingQuery:
    """Maintain ``table`` from a stream: each micro-batch's states are written under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(states_of(batch), batch_id)
    return _start(stream, checkpoint, write, available_now, name)


# -- event rollup ----------------------------------------------------------------------------

def start_event_rollup_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Daily per-type partial states of raw point events, one state partition per batch."""
    stream = read_landing(spark, landing, POINT_EVENTS, max_files_per_trigger)
    return start_state_stream(stream, event_rollup.event_state_table(spark, root), event_rollup.daily_event_states,
                              checkpoint, available_now, "event_rollup")


def event_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report from the streamed states (readable while the stream runs)."""
    return event_rollup.daily_report(event_rollup.event_state_table(spark, root).read_states())


# -- ad statistics ---------------------------------------------------------------------------

def start_ad_stats_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1,
                          available_now: bool = True) -> StreamingQuery:
    stream = read_landing(spark, landing, AD_EVENTS, max_files_per_trigger)
    return start_state_stream(stream, ads.ad_state_table(spark, root), ads.ad_daily_states,
                              checkpoint, available_now, "ad_stats")


def ad_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return ads.ad_report(ads.ad_state_table(spark, root).read_states())


# -- session statistics ----------------------------------------------------------------------

def start_session_stats_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                               max_files_per_trigger: int | None = 1,
                               available_now: bool = True) -> StreamingQuery:
    stream = read_landing(spark, landing, WEB_SESSIONS, max_files_per_trigger)
    return start_state_stream(stream, sessions.session_state_table(spark, root), sessions.session_states,
                              checkpoint, available_now, "session_stats")


def session_stats_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_report(sessions.session_state_table(spark, root).read_states())


# -- newest order versions -------------------------------------------------------------------

def current_order_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, ORDER_VERSIONS, "lower(order_id)")


def start_latest_orders_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                               max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of order versions into the table of current orders.

    A version replaces the stored one only if it ranks higher, so a late, older version never
    overwrites a newer one, and replaying a batch changes nothing.
    """
    table = current_order_table(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda stored, versions: orders.latest_order_versions(stored.union(versions)), batch_id)

    return _start(read_landing(spark, landing, ORDER_VERSIONS, max_files_per_trigger), checkpoint, merge,
                  available_now, "latest_orders")


def latest_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """The table of current orders: one row per order key after every micro-batch."""
    return current_order_table(spark, root).read()


# -- sessions built from events --------------------------------------------------------------

def start_event_sessions_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                                max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of point events into the stored sessions, however late it comes."""
    sessions_of_events = event_sessions.EventSessions(spark, root)
    return _start(read_landing(spark, landing, POINT_EVENTS, max_files_per_trigger), checkpoint,
                  sessions_of_events.merge, available_now, "event_sessions")


def event_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    return event_sessions.EventSessions(spark, root).report()


# -- raw event ingest ------------------------------------------------------------------------

def start_event_ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = 1,
                              available_now: bool = True) -> StreamingQuery:
    """Validate streamed raw events into the month-partitioned raw table and the quarantine.

    Each micro-batch replaces only its own ``batch_id`` partitions, so a replayed batch is
    written once; repeated input rows stay repeated.
    """
    store = event_rollup.EventStore(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.store_raw(batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))

    stream = read_landing(spark, landing, POINT_EVENTS, max_files_per_trigger)
    return _start(stream, checkpoint, write, available_now, "event_ingest")


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw table's contents (with ``event_month``) as written by the ingest stream."""
    store = event_rollup.EventStore(spark, root)
    return store.raw.read().select(*[c.name for c in POINT_EVENTS.fields], "event_month")


def quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    return event_rollup.EventStore(spark, root).quarantine.read()


# -- account audit ---------------------------------------------------------------------------

def start_audit_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Field-level audit rows of streamed account changes, appended to a Parquet sink.

    Redelivered change ids are dropped with streaming state, so each change is audited once
    across batches and restarts; the file sink's commit log gives exactly-once output.
    """
    changes = read_landing(spark, landing, USER_UPDATES, max_files_per_trigger)
    audited = audit_changes(changes.dropDuplicates(["change_id"])).select(*AUDIT_SINK_COLUMNS)
    writer = (audited.writeStream.queryName("user_audit").format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def audit_sink_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The audit sink's committed rows, without bookkeeping columns."""
    return spark.read.parquet(sink).select(*AUDIT_SINK_COLUMNS[:6])


# -- account audit from new rows alone -------------------------------------------------------

def audit_new_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Audit rows of changes known only by their new rows; each former row is the one seen before.

    ``stored`` holds the last row of each account (``LAST_ACCOUNT_ROWS``). Changes up to its change id
    were audited before. The first row of an unknown account gives nothing.
    """
    image = F.struct("id", *TRACKED_FIELDS)
    seen = stored.select("id", "change_id", image.alias("image"), F.lit(True).alias("old"),
                         F.lit(None).cast("timestamp_ntz").alias("committed_at"), F.lit(None).cast("string").alias("changed_by"))
    new = changes.dropDuplicates(["change_id"]).select(
        "after_image.id", "change_id", F.struct(*[f"after_image.{c}" for c in ("id", *TRACKED_FIELDS)]).alias("image"),
        F.lit(False).alias("old"), "committed_at", "changed_by")
    account = Window.partitionBy("id")
    along = account.orderBy(F.asc_nulls_first("change_id"), "old")
    rows = seen.union(new).withColumns({"former": F.lag("image").over(along), "done": F.max(F.when(F.col("old"), F.col("change_id"))).over(account)})
    fresh = rows.where("not old and former is not null and (done is null or change_id > done)")
    return audit_changes(fresh, before="former", after="image").drop("field_pos")


def start_row_audit_stream(spark: SparkSession, landing: str, accounts: DataFrame, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Audit account changes that come without their former rows, in the order of their change ids.

    The last row of each account is kept in ``<root>/accounts``, which starts from ``accounts``. Audit
    rows go to ``<root>/audit``, in a folder for each micro-batch that a replay replaces.
    """
    last = KeyedTable(spark, f"{root}/accounts", LAST_ACCOUNT_ROWS, "id")
    last.start(accounts.select("id", F.lit(None).cast("long").alias("change_id"), *TRACKED_FIELDS))

    def audit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("after_image.*", "change_id").select(*LAST_ACCOUNT_ROWS.names)
        audit_new_rows(last.stored(rows, batch_id), batch).write.mode("overwrite").parquet(f"{root}/audit/batch_id={batch_id}")
        newest = F.max(F.struct("change_id", *TRACKED_FIELDS)).alias("row")
        last.merge(rows, lambda stored, new: stored.union(new).groupBy("id").agg(newest).select("id", "row.*"), batch_id)

    return _start(read_landing(spark, landing, USER_UPDATES, max_files_per_trigger), checkpoint, audit, available_now, "row_audit")


def row_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/audit").select(
        "change_id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value")
