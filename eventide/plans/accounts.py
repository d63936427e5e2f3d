"""Account change auditing: field-level audit trail, replayed state and feed checks.

The change feed holds one row per committed account update with its before and after
images. Redelivered copies of a change (same ``change_id``) are audited once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.audit import (
    ROW_FIELDS, TRACKED_FIELDS, audit_changes, changed_rows, diff_snapshots, fields_changed,
    moved_keys, replay_changes,
)
from eventide.functions.time import naive_instant
from eventide.operators.ids import assign_ids
from eventide.session import new_work_dir
from eventide.sources.schemas import USER_ACCOUNTS, USERS_AUDIT
from eventide.sources.tables import append_rows, read_table, table_exists
from eventide.sources.versioned import VersionedTable

AUDIT_COLUMNS = ["id", "user_id", "changed_at", "changed_by", "field_changed", "old_value", "new_value"]

_AUDIT_UNION = " UNION ALL ".join(
    f"SELECT change_id, {i} AS pos, before_image.id AS user_id, committed_at AS changed_at, changed_by, "
    f"'{f}' AS field_changed, CAST(before_image.{f} AS VARCHAR) AS old_value, "
    f"CAST(after_image.{f} AS VARCHAR) AS new_value FROM feed "
    f"WHERE before_image.{f} IS DISTINCT FROM after_image.{f}"
    for i, f in enumerate(TRACKED_FIELDS))

# Reference SQL (DuckDB) for the audit trail of a fresh audit table.
AUDIT_USER_UPDATES_SQL = f"""
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM user_updates ORDER BY change_id)
SELECT row_number() OVER (ORDER BY change_id, pos)::BIGINT AS id, user_id, changed_at, changed_by,
       field_changed, old_value, new_value
FROM ({_AUDIT_UNION})
"""

# Reference SQL (DuckDB) for the audit rows without ids (the streaming sink's contents).
STREAM_USER_AUDIT_SQL = f"""
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM user_updates ORDER BY change_id)
SELECT user_id, changed_at, changed_by, field_changed, old_value, new_value FROM ({_AUDIT_UNION})
"""

# Reference SQL (DuckDB) for updates that change the row at all.
CHANGED_UPDATES_SQL = "SELECT change_id, before_image.id AS user_id, (" + " + ".join(
    f"CASE WHEN before_image.{f} IS DISTINCT FROM after_image.{f} THEN 1 ELSE 0 END" for f in ROW_FIELDS
) + ")::INTEGER AS fields_changed FROM user_updates WHERE before_image IS DISTINCT FROM after_image"

# Reference SQL (DuckDB) for change ids delivered more than once.
CHANGE_FEED_KEY_VIOLATIONS_SQL = """
SELECT change_id, count(*)::BIGINT AS occurrences,
       count(DISTINCT (change_id, committed_at, changed_by, before_image, after_image)) = 1 AS identical
FROM user_updates GROUP BY change_id HAVING count(*) > 1
"""


# Reference SQL (DuckDB) for audit rows per acting role and field.
AUDIT_ACTIVITY_BY_ACTOR_SQL = f"""
WITH feed AS (SELECT DISTINCT ON (change_id) * FROM user_updates ORDER BY change_id)
SELECT changed_by, field_changed, count(*)::BIGINT AS changes, count(DISTINCT user_id)::BIGINT AS accounts,
       min(changed_at) AS first_change, max(changed_at) AS last_change
FROM ({_AUDIT_UNION}) GROUP BY 1, 2
"""


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; redelivered copies are identical, so any copy serves."""
    return changes.dropDuplicates(["change_id"])


def changed_updates_of(changes: DataFrame) -> DataFrame:
    """Updates that change the row: change_id, the old id and the number of changed fields."""
    return (changed_rows(changes)
            .select("change_id", F.col("before_image.id").alias("user_id"),
                    fields_changed(ROW_FIELDS).alias("fields_changed")))


def append_audit(spark: SparkSession, changes: DataFrame, audit_path: str) -> DataFrame:
    """Audit a batch of changes into the audit table at ``audit_path``; return its contents.

    Changes already audited (by change id and field) are skipped, so a rerun adds nothing.
    New rows get ids after the table's highest id, in change-id then field order.
    """
    fresh = audit_changes(distinct_changes(changes))
    start = 1
    if table_exists(spark, audit_path):
        existing = spark.read.schema(USERS_AUDIT).parquet(audit_path)
        fresh = fresh.join(existing.select("change_id", "field_changed"),
                           ["change_id", "field_changed"], "left_anti")
        start = (existing.agg(F.max("id")).first()[0] or 0) + 1
    numbered = assign_ids(fresh, ["change_id", "field_pos"], "id", start)
    append_rows(numbered.select(*[f.name for f in USERS_AUDIT.fields]), audit_path)
    return spark.read.schema(USERS_AUDIT).parquet(audit_path)


def replayed_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The account table after applying every change in change-id order; copies change nothing."""
    return replay_changes(accounts, changes)


def accounts_as_held(accounts: DataFrame, changes: DataFrame, instant: str | datetime) -> DataFrame:
    """Each account's row after its last change committed at or before ``instant``, under the id it
    has after all changes."""
    early = F.col("committed_at") <= naive_instant(instant)
    held = replay_changes(accounts, changes.where(early))
    later = moved_keys(changes.where(~early))
    return held.join(later, F.col("id") == F.col("old_key"), "left").select(
        F.coalesce("new_key", "id").alias("id"), *held.columns[1:])


def restore_fields(spark: SparkSession, current: DataFrame, held: DataFrame, root: str,
                   run_time: str | datetime | None = None, actor: str | None = None) -> DataFrame:
    """Give accounts back the name, email and role they have in ``held``, and audit each change.

    Accounts that ``held`` lacks stay as they are.
    The restored table is the next version of ``<root>/user_accounts``; the audit rows are appended
    to ``<root>/users_audit``, numbered on from its highest id, and returned. They carry ``run_time``
    (UTC, default: now) and ``actor`` (default: the session's user).
    """
    old = held.select("id", F.struct(*TRACKED_FIELDS).alias("old"))
    images = current.select("id", F.struct(*ROW_FIELDS).alias("before_image")).join(old, "id", "left").select(
        F.lit(None).cast("long").alias("change_id"), "before_image",
        F.when(F.col("old").isNull(), F.col("before_image")).otherwise(F.struct(*[
            F.col(f"old.{c}" if c in TRACKED_FIELDS else f"before_image.{c}").alias(c) for c in ROW_FIELDS])).alias("after_image"))
    VersionedTable(spark, f"{root}/user_accounts", USER_ACCOUNTS).write(images.select("after_image.*"))
    path, start = f"{root}/users_audit", 1
    if table_exists(spark, path):
        start += spark.read.schema(USERS_AUDIT).parquet(path).agg(F.max("id")).first()[0] or 0
    rows = audit_changes(images, actor=F.lit(actor) if actor else F.current_user(),
                         changed_at=naive_instant(run_time or datetime.now(timezone.utc)))
    numbered = assign_ids(rows, ["user_id", "field_pos"], "id", start).select(*USERS_AUDIT.names)
    append_rows(numbered, path)
    return spark.read.schema(USERS_AUDIT).parquet(path).where(F.col("id") >= start)


# -- queries over the raw tables -------------------------------------------------------------

def restore_accounts(spark: SparkSession, tables_dir: str, instant: str | datetime = "2025-12-15 00:00:00",
                     run_time: str | datetime | None = "2026-01-01 00:00:00", actor: str | None = "ops_dba",
                     root: str | None = None) -> DataFrame:
    """Undo what changed in accounts after ``instant``; return one audit row per restored field."""
    accounts, changes = (read_table(spark, tables_dir, name) for name in ("user_accounts", "user_updates"))
    return restore_fields(spark, replayed_accounts(accounts, changes), accounts_as_held(accounts, changes, instant),
                          root or new_work_dir(spark, "restore"), run_time, actor).select(*AUDIT_COLUMNS)


def audit_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the whole change feed into a fresh audit table and return the table."""
    path = f"{new_work_dir(spark, 'audit')}/users_audit"
    return append_audit(spark, read_table(spark, tables_dir, "user_updates"), path).select(*AUDIT_COLUMNS)


def changed_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates that change the row at all, with the number of changed fields."""
    return changed_updates_of(read_table(spark, tables_dir, "user_updates"))


def audit_replay_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table rebuilt from the starting accounts and the change feed, written as
    a new snapshot and read back."""
    rebuilt = replayed_accounts(read_table(spark, tables_dir, "user_accounts"),
                                read_table(spark, tables_dir, "user_updates"))
    path = f"{new_work_dir(spark, 'accounts')}/user_accounts"
    rebuilt.write.mode("errorifexists").parquet(path)
    return spark.read.schema(USER_ACCOUNTS).parquet(path)


def snapshot_diff_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level audit from comparing the starting and the replayed account snapshots."""
    accounts = read_table(spark, tables_dir, "user_accounts")
    after = replayed_accounts(accounts, read_table(spark, tables_dir, "user_updates"))
    return diff_snapshots(accounts, after)


def change_feed_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change ids delivered more than once, and whether all their copies are identical."""
    feed = read_table(spark, tables_dir, "user_updates")
    row = F.struct(*feed.columns)
    return (feed.groupBy("change_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min(row).eqNullSafe(F.max(row)).alias("identical"))
            .where(F.col("occurrences") > 1))


def audit_activity_by_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who changes what: audit rows per acting database role and field, with the number of
    accounts touched and the first and last change time."""
    audited = audit_changes(distinct_changes(read_table(spark, tables_dir, "user_updates")))
    return (audited.groupBy("changed_by", "field_changed")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("accounts"),
                 F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change")))
