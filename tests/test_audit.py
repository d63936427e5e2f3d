from __future__ import annotations

from datetime import datetime, timezone
from eventide.plans import accounts
from eventide.sources.schemas import USER_ACCOUNTS, USER_UPDATES
from eventide.sources.versioned import VersionedTable

T = datetime(2025, 6, 1, 9, 30)


def account(i, name="Ann", email="ann@example.invalid", role="viewer", at=T):
    return (i, name, email, role, at)


def feed(spark, changes):
    """A change feed from (change_id, before, after) tuples; names and emails are made up."""
    return spark.createDataFrame([(c, T, "app_writer", b, a) for c, b, a in changes], USER_UPDATES)


def test_append_audit_continues_ids_and_skips_audited_changes(spark, scratch_dir):
    path = f"{scratch_dir}/audit"
    first = feed(spark, [(1, account(1), account(1, name="A")), (2, account(2), account(2, role="x"))])
    accounts.append_audit(spark, first, path)
    later = feed(spark, [(2, account(2), account(2, role="x")), (3, account(3), account(3, name="C", role="y"))])
    table = accounts.append_audit(spark, later, path)
    rows = sorted((r["id"], r["change_id"], r["field_changed"]) for r in table.collect())
    assert rows == [(1, 1, "name"), (2, 2, "role"), (3, 3, "name"), (4, 3, "role")]
    again = accounts.append_audit(spark, later, path)
    assert again.count() == 4


def sequential_replay(rows, changes):
    """Apply changes one by one, in change-id order, as a plain loop."""
    table = {r[0]: r for r in rows}
    for _, before, after in sorted(changes):
        if before[0] in table:
            del table[before[0]]
            table[after[0]] = after
    return sorted(table.values())


def held_at(rows, changes, instant):
    """The tracked fields each account had at ``instant``, by its last id, as a plain loop."""
    held = {r[0]: r[1:4] for r in rows}
    for _, at, before, after in sorted(changes):
        if before[0] in held:
            old = held.pop(before[0])
            held[after[0]] = after[1:4] if at <= instant else old
    return held


def test_restore_gives_back_what_a_loop_finds_and_audits_it(spark, small, scratch_dir):
    instant = datetime(2025, 12, 15)
    updates = spark.read.schema(USER_UPDATES).parquet(f"{small}/user_updates.parquet")
    accts = spark.read.schema(USER_ACCOUNTS).parquet(f"{small}/user_accounts.parquet")
    changes = {(r["change_id"], r["committed_at"], tuple(r["before_image"]), tuple(r["after_image"]))
               for r in updates.collect()}
    held = held_at([tuple(r) for r in accts.collect()], changes, instant)
    now = {r["id"]: tuple(r)[1:4] for r in accounts.audit_replay_state(spark, small).collect()}
    expected = [(i, f, now[i][k], held[i][k]) for i in sorted(now) for k, f in enumerate(("name", "email", "role"))
                if now[i][k] != held[i][k]]
    got = accounts.restore_accounts(spark, small, root=scratch_dir).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["user_id"], r["field_changed"], r["old_value"], r["new_value"]) for r in got] == expected
    assert {(r["changed_at"], r["changed_by"]) for r in got} == {(datetime(2026, 1, 1), "ops_dba")}
    # restoring the restored table changes nothing
    restored = VersionedTable(spark, f"{scratch_dir}/user_accounts", USER_ACCOUNTS).read()
    assert {r["id"]: tuple(r)[1:4] for r in restored.collect()} == held
    again = accounts.restore_fields(spark, restored, accounts.accounts_as_held(accts, updates, instant), scratch_dir)
    assert again.count() == 0


def test_restore_stamps_the_present_run(spark, scratch_dir):
    table = spark.createDataFrame([account(1)], USER_ACCOUNTS)
    held = spark.createDataFrame([account(1, role=None)], USER_ACCOUNTS)
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    row = accounts.restore_fields(spark, table, held, scratch_dir).first()
    assert start <= row["changed_at"] <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert row["changed_by"] == spark.sql("SELECT current_user()").first()[0]


def test_restore_keeps_accounts_without_an_earlier_state(spark, scratch_dir):
    table = spark.createDataFrame([account(1), account(2)], USER_ACCOUNTS)
    held = spark.createDataFrame([account(1, role="admin")], USER_ACCOUNTS)
    audit = accounts.restore_fields(spark, table, held, scratch_dir).collect()
    assert [(r["user_id"], r["new_value"]) for r in audit] == [(1, "admin")]
    restored = VersionedTable(spark, f"{scratch_dir}/user_accounts", USER_ACCOUNTS).read()
    assert sorted(map(tuple, restored.collect())) == [account(1, role="admin"), account(2)]


def test_snapshot_diff_matches_a_pairwise_comparison(spark, small):
    before = {r["id"]: r for r in spark.read.parquet(f"{small}/user_accounts.parquet").collect()}
    after = {r["id"]: r for r in accounts.audit_replay_state(spark, small).collect()}
    expected = sorted((i, f, before[i][f], after[i][f]) for i in before.keys() & after.keys()
                      for f in ("name", "email", "role") if before[i][f] != after[i][f])
    got = sorted(tuple(r) for r in accounts.snapshot_diff_audit(spark, small).collect())
    assert got == expected


def test_replay_keeps_the_account_count(spark, small):
    assert accounts.audit_replay_state(spark, small).count() == \
        spark.read.parquet(f"{small}/user_accounts.parquet").count()
