"""Joins that stay sound when one key holds a large share of the rows.

* ``attach_per_key`` joins a large keyed table with a one-row-per-key aggregate of it. The
  ``hot_keys`` keys with the most rows (a bounded, fixed-size list) are salted over several
  shuffle partitions, so a key that holds a third of the table never lands in one task.
* ``dictionary_lookup`` leaves the kind of join to adaptive execution, which knows the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.expressions import row_hash
from eventide.session import new_work_dir

DEFAULT_HOT_KEYS = 1000
DEFAULT_SALT_BUCKETS = 64


def top_keys(per_key: DataFrame, key: str, weight: str, limit: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """The ``limit`` keys with the largest ``weight``, ties broken by key (deterministic).

    At most ``limit`` rows, so it may be broadcast whatever the table size.
    """
    return per_key.orderBy(F.desc(weight), F.asc(key)).limit(limit)


def attach_per_key(big: DataFrame, per_key: DataFrame, key: str, weight: str,
                   hot_keys: int = DEFAULT_HOT_KEYS, salt_buckets: int = DEFAULT_SALT_BUCKETS,
                   spread_by: list[str] | None = None) -> DataFrame:
    """Inner-join ``big`` with ``per_key`` (one row per key, with a row-count ``weight``).

    One shuffle join on (key, salt). Rows of the ``hot_keys`` heaviest keys (found with a
    bounded top-k and flagged by a broadcast join, no shuffle) get a salt in
    ``[0, salt_buckets)`` from a hash of the row; their ``per_key`` row is replicated once
    per salt. Other keys use
    salt 0. A key holding a third of ``big`` is thus spread over ``salt_buckets`` tasks,
    and every row still meets exactly one ``per_key`` row, whatever salt it drew.
    ``spread_by`` names the columns hashed for the salt (default: all of ``big``'s columns).
    """
    hot = top_keys(per_key, key, weight, hot_keys).select(key, F.lit(True).alias("_hot"))
    # The salt is a hash of the row itself, so a task recomputed after a lost executor
    # sends every row to the same salt as before, whatever order its input arrives in.
    salt = F.when(F.col("_hot"), F.pmod(row_hash(big, spread_by), F.lit(salt_buckets)).cast("int")).otherwise(F.lit(0))
    salted_big = big.join(F.broadcast(hot), key, "left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_keys = (per_key.join(F.broadcast(hot), key, "left")
                   .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return salted_big.join(salted_keys, [key, "_salt"], "inner").drop("_salt")


def attach_first_event(events: DataFrame, key: str = "user_id", time_col: str = "event_time",
                       first_col: str = "first_event_time",
                       hot_keys: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """Each event with its key's earliest ``time_col`` (inner equi-join ``USING (key)``).

    The aggregate per key is written below the shared folder first. The list of hot keys and the join
    both read it from there, so the events are scanned twice in all.
    """
    path = new_work_dir(events.sparkSession, "first-events")
    firsts = events.groupBy(key).agg(F.min(time_col).alias(first_col),
                                     F.count(F.lit(1)).alias("_rows"))
    firsts.write.parquet(path)
    firsts = events.sparkSession.read.schema(firsts.schema).parquet(path)
    return attach_per_key(events, firsts, key, "_rows", hot_keys, spread_by=[time_col]).drop("_rows")


def exclude_known(df: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in ``ledger`` (anti-join; a null ledger key excludes nothing)."""
    return df.join(ledger.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def unambiguous(dictionary: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """The entries of a dictionary whose (non-null) key is listed exactly once."""
    return (dictionary.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"), *[F.first(a).alias(a) for a in attrs])
            .where(F.col("_n") == 1).drop("_n"))


def dictionary_lookup(df: DataFrame, dictionary: DataFrame, key: str, attrs: list[str],
                      defaults: dict[str, object], resolved_col: str | None = "resolved") -> DataFrame:
    """Attach dictionary attributes by key, with defaults for unknown keys.

    A key listed more than once is ambiguous and treated as missing. Adaptive
    execution broadcasts the deduplicated dictionary if its bytes allow it.
    """
    unique = unambiguous(dictionary, key, attrs).withColumn("_hit", F.lit(True))
    joined = df.join(unique, key, "left")
    out = joined.withColumns({a: F.coalesce(F.col(a), F.lit(defaults[a])) for a in attrs})
    if resolved_col:
        out = out.withColumn(resolved_col, F.coalesce(F.col("_hit"), F.lit(False)))
    return out.drop("_hit")
