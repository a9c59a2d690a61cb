"""Applying ordered full snapshots to a versioned history, declaratively.

A snapshot is complete, so the state right after it is simple: a key present
in it is live with the snapshot's row, any other key is not live. Only the
state before the first snapshot comes from the stored history. That turns the
sequential load (snapshot after snapshot) into one window pass over rows that
are already reduced to one per (key, snapshot):

* the previous snapshot's row of a key (``lag``) tells whether it was live and
  with which hash, so each row is classified new, changed or unchanged;
* the next snapshot the key occurs in (``lead``) tells whether it vanished,
  which yields a tombstone in the following snapshot;
* the payload a tombstone repeats is the key's latest version row (``last``
  ignoring NULLs), not merely the previous snapshot's row, since an unchanged
  row never replaces the stored payload.

Each key has at most one row per snapshot, so the window partitions are
bounded by the number of snapshots whatever the data volume or key skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal_snapshots(snapshots: DataFrame, id_col: str, ts_col: str) -> DataFrame:
    """Number snapshots 0.. by time (then id). One row per snapshot, a small table."""
    w = Window.orderBy(F.col(ts_col), F.col(id_col))
    return snapshots.select(
        F.col(id_col).alias("snap_id"), F.col(ts_col).alias("snap_ts"), (F.row_number().over(w) - 1).alias("idx")
    )


def replay_states(present: DataFrame, initial: DataFrame | None, key: str) -> DataFrame:
    """Present rows, plus one pseudo-row per initially live key, classified in one window pass.

    The initial state enters as a row at ordinal -1 (``is_init``), so the stored
    history and the snapshots are read by the same ``lag``/``lead``/``last``
    window over one shuffle by key. An ``idx`` of its own lets a key join later: it
    counts as live from right after that snapshot on. Adds ``change`` ('new', 'changed', or NULL
    for unchanged and for the pseudo-rows), ``next_idx``, and ``_before`` /
    ``_after``: the stored version, as struct(h, r), before and after the row.
    """
    rows = present.withColumn("is_init", F.lit(False))
    if initial is not None:
        extra = [c for c in present.columns if c not in (key, "idx", "hash", "row")]
        init = initial.select(
            F.col(key), F.col("idx") if "idx" in initial.columns else F.lit(-1).alias("idx"), F.col("hash"), F.col("row"),
            *[F.lit(None).cast(present.schema[c].dataType).alias(c) for c in extra],
        ).withColumn("is_init", F.lit(True))
        rows = rows.unionByName(init)
    w = Window.partitionBy(key).orderBy("idx")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    p = (
        rows.withColumn("prev_idx", F.lag("idx").over(w))
        .withColumn("prev_hash", F.lag("hash").over(w))
        .withColumn("next_idx", F.lead("idx").over(w))
    )
    # The key was live right before this snapshot iff it sat in the previous one
    # (or, for the first snapshot, in the initial state).
    prev_live = F.coalesce(F.col("prev_idx") == F.col("idx") - 1, F.lit(False))
    change = (
        F.when(F.col("is_init"), F.lit(None).cast("string"))
        .when(~prev_live, F.lit("new"))
        .when(~F.col("prev_hash").eqNullSafe(F.col("hash")), F.lit("changed"))
    )
    p = p.withColumn("change", change)
    stored = F.col("is_init") | F.col("change").isNotNull()
    p = p.withColumn("_v", F.when(stored, F.struct(F.col("hash").alias("h"), F.col("row").alias("r"))))
    p = p.withColumn("_before", F.last("_v", ignorenulls=True).over(before))
    p = p.withColumn("_after", F.last("_v", ignorenulls=True).over(upto))
    return p


def replay(present: DataFrame, snapshots: DataFrame, initial: DataFrame | None, key: str) -> DataFrame:
    """Rows a sequential load would append, snapshot by snapshot.

    present:   (key, idx, hash, row)  one row per key and snapshot ordinal
    snapshots: (idx, snap_id, snap_ts)
    initial:   (key, hash, row) of keys live before the first snapshot, or None
    Returns (key, idx, snap_id, snap_ts, change, hash, row, old_hash, old_row)
    where change is 'new', 'changed' or 'deleted'; deleted rows repeat the
    stored row. ``hash`` may be NULL; NULL hashes compare equal.

    Each input row yields at most two output rows (its version, and a
    tombstone in the next snapshot when the key vanishes there), emitted with
    one ``explode`` so the window result is consumed once.
    """
    p = replay_states(present, initial, key)
    version = F.when(
        F.col("change").isNotNull(),
        F.struct(
            F.col("idx").alias("idx"),
            F.col("change").alias("change"),
            F.col("hash").alias("hash"),
            F.col("row").alias("row"),
            F.when(F.col("change") == "changed", F.col("_before.h")).alias("old_hash"),
            F.when(F.col("change") == "changed", F.col("_before.r")).alias("old_row"),
        ),
    )
    vanish = F.col("next_idx").isNull() | (F.col("next_idx") > F.col("idx") + 1)
    tombstone = F.when(
        vanish,
        F.struct(
            (F.col("idx") + 1).alias("idx"),
            F.lit("deleted").alias("change"),
            F.col("_after.h").alias("hash"),
            F.col("_after.r").alias("row"),
            F.lit(None).cast(p.schema["hash"].dataType).alias("old_hash"),
            F.lit(None).cast(p.schema["row"].dataType).alias("old_row"),
        ),
    )
    out = p.select(F.col(key), F.explode(F.array(version, tombstone)).alias("o")).where(F.col("o").isNotNull())
    out = out.select(key, "o.*")
    # Tombstones past the last snapshot fall away in this inner join.
    return out.join(F.broadcast(snapshots), "idx", "inner")
