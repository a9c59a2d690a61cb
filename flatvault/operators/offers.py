"""Offer snapshots: keys, per-snapshot reduction and the satellite delta.

A snapshot is every landed row of one ``dataflow_id``. Export repeats,
re-landed copies and several payloads of one promoted offer are reduced to
one row per (snapshot, key) by an aggregate (smallest hashdiff wins), which is
combined map-side; a key holding a large share of all rows therefore never
reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatvault.functions.keys import offer_hub_key, offer_rk, payload_hashdiff
from flatvault.operators.history import RK, current_rows
from flatvault.operators.replay import ordinal_snapshots, replay
from flatvault.schema import OFFER_PAYLOAD, OFFER_SOURCE

# Row struct carried through the replay: the hashdiff and all payload columns.
ROW_FIELDS = ["hashdiff_key"] + OFFER_PAYLOAD


def with_keys(raw: DataFrame) -> DataFrame:
    """Add ``hub_key``, ``apartment_offer_rk`` and ``hashdiff_key`` to landed rows."""
    return raw.withColumns(
        {"hub_key": offer_hub_key(), RK: offer_rk(), "hashdiff_key": payload_hashdiff()}
    )


def snapshots_of(raw: DataFrame) -> DataFrame:
    """One row per snapshot: its id and the time it first landed.

    A snapshot landed again later repeats rows it already had; its first landing
    time keeps it in place among the others, where the later one could equal
    the next snapshot's and put two snapshots at one version time.
    """
    return raw.groupBy("dataflow_id").agg(F.min("dataflow_dttm").alias("dataflow_dttm"))


def snapshot_key_rows(raw: DataFrame, columns: list[str] | None = None, counts: bool = True) -> DataFrame:
    """One row per (dataflow_id, key): the smallest-hashdiff row, with copies and variants.

    NULL-key rows are excluded. ``columns`` narrows the carried payload (the
    pick sorts only what it carries, so long descriptions stay out unless
    asked for); ``counts`` adds ``copies`` and ``variants``.
    """
    carried = OFFER_PAYLOAD if columns is None else [c for c in OFFER_PAYLOAD if c in columns]
    keyed = with_keys(raw).where(F.col(RK).isNotNull())
    pick = F.min(F.struct(F.col("hashdiff_key"), *[F.col(c) for c in carried], F.col("dataflow_dttm")))
    aggs = [pick.alias("_p")]
    if counts:
        aggs += [F.count(F.lit(1)).alias("copies"), F.count_distinct("hashdiff_key").alias("variants")]
    out = keyed.groupBy("dataflow_id", RK).agg(*aggs)
    return out.select(
        "dataflow_id",
        RK,
        F.col("_p.dataflow_dttm").alias("dataflow_dttm"),
        *[F.col(f"_p.{c}").alias(c) for c in ["hashdiff_key"] + carried],
        *(["copies", "variants"] if counts else []),
    )


def _row_struct(df: DataFrame) -> DataFrame:
    return df.withColumn("row", F.struct(*[F.col(c) for c in ROW_FIELDS]))


def replay_inputs(raw: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reduced present rows, numbered snapshots and initial live state for ``replay``."""
    snaps = ordinal_snapshots(snapshots_of(raw), "dataflow_id", "dataflow_dttm")
    reduced = (
        with_keys(raw)
        .where(F.col(RK).isNotNull())
        .groupBy("dataflow_id", RK)
        .agg(
            # The row struct leads with hashdiff_key, so min(hashdiff_key) is the picked row's hash.
            F.min("hashdiff_key").alias("hash"),
            F.min(F.struct(*[F.col(c) for c in ROW_FIELDS])).alias("row"),
        )
    )
    present = reduced.join(F.broadcast(snaps.select(F.col("snap_id").alias("dataflow_id"), "idx")), "dataflow_id").select(
        RK, "idx", "hash", "row"
    )
    live = current_rows(versions).where(F.col("delete_flg") == 0)
    initial = _row_struct(live).select(RK, F.col("hashdiff_key").alias("hash"), "row")
    return present, snaps, initial


def satellite_delta(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Every row a snapshot-by-snapshot satellite load appends, with its kind.

    Columns: the satellite layout (lineage, technical and 22 payload columns)
    plus ``change`` and ``old_hashdiff``/``old_price`` of changed keys.
    """
    present, snaps, initial = replay_inputs(raw, versions)
    out = replay(present, snaps, initial, RK)
    return out.select(
        F.col("snap_id").alias("dataflow_id"),
        F.col("snap_ts").alias("dataflow_dttm"),
        F.lit(OFFER_SOURCE).alias("source_system_dk"),
        F.col(RK),
        F.col("snap_ts").alias("valid_from"),
        F.col("row.hashdiff_key").alias("hashdiff_key"),
        F.lit(1).cast("smallint").alias("actual_flg"),
        F.when(F.col("change") == "deleted", 1).otherwise(0).cast("smallint").alias("delete_flg"),
        *[F.col(f"row.{c}").alias(c) for c in OFFER_PAYLOAD],
        F.col("change"),
        F.col("old_hash").alias("old_hashdiff"),
        F.col("old_row.price").alias("old_price"),
    )


def row_hashes(raw: DataFrame) -> DataFrame:
    """``(dataflow_id, key, hash)``: the hash of the row that counts for each key in each snapshot, without its payload."""
    keyed = raw.select("dataflow_id", offer_rk().alias(RK), payload_hashdiff().alias("hash")).where(F.col(RK).isNotNull())
    return keyed.groupBy("dataflow_id", RK).agg(F.min("hash").alias("hash"))


def narrow_changes(hashes: DataFrame, snapshots: DataFrame, state: DataFrame, again: DataFrame | None = None) -> DataFrame:
    """What the snapshots change, without payload: ``(key, snap_id, snap_ts, change, hash, src)``.

    ``src`` is the snapshot whose row holds the payload, NULL if the stored row does. Only keys and
    hashes (of ``row_hashes``) are shuffled. ``snapshots(dataflow_id, dataflow_dttm, idx)`` lists those to apply, empty
    ones included, numbered from 0; ``state`` has one current row per key.

    ``again(dataflow_id, dataflow_dttm, idx)`` lists snapshots that were applied before and landed again,
    with the number of snapshots to apply before them. They only add keys that were never held until then.
    """
    src = lambda c: F.struct(c.cast("string").alias("src")).alias("row")
    present = hashes.join(F.broadcast(snapshots.select("dataflow_id", "idx")), "dataflow_id").select(RK, "idx", "hash", src(F.col("dataflow_id")))
    live = state.where(F.col("delete_flg") == 0)
    initial = live.select(RK, F.lit(-1).alias("idx"), F.col("hashdiff_key").alias("hash"), src(F.lit(None)))
    added = None
    if again is not None:
        first = F.min(F.struct("dataflow_dttm", "dataflow_id", "idx", "hash"))
        late = hashes.join(F.broadcast(again), "dataflow_id").groupBy(RK).agg(first.alias("_f")).select(RK, "_f.*")
        seen = present.groupBy(RK).agg(F.min("idx").alias("_seen"))
        late = late.join(state.select(RK), RK, "left_anti").join(seen, RK, "left")
        late = late.where(F.coalesce(F.col("_seen") >= F.col("idx"), F.lit(True)))
        initial = initial.unionByName(late.select(RK, (F.col("idx") - 1).alias("idx"), "hash", src(F.col("dataflow_id"))))
        added = late.select(
            RK, F.col("dataflow_id").alias("snap_id"), F.col("dataflow_dttm").alias("snap_ts"), F.lit("new").alias("change"),
            "hash", F.col("dataflow_id").alias("src"),
        )
    numbered = snapshots.select(F.col("dataflow_id").alias("snap_id"), F.col("dataflow_dttm").alias("snap_ts"), "idx")
    out = replay(present, numbered, initial, RK).select(RK, "snap_id", "snap_ts", "change", "hash", F.col("row.src").alias("src"))
    return out if added is None else out.unionByName(added)


def likely_matches(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without nearly all of those whose ``keys`` are not in ``wanted``, left out as they are read, not shuffled.

    The hash of each wanted key marks one of 2^26 bits. They are broadcast 64 to a row, so in a million rows
    at most, however many keys there are. No row with a wanted key is lost; a few others share a bit with one and stay.
    """
    place = F.xxhash64(*keys).bitwiseAND(F.lit((1 << 26) - 1))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks"))
    near = rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return near.where(F.getbit("_marks", bit) == 1).select(*rows.columns)


def with_payload(changes: DataFrame, raw: DataFrame, state: DataFrame) -> DataFrame:
    """Satellite rows, with ``change``, for the result of ``narrow_changes``: payloads are fetched for changed keys alone.

    Most other landed rows are left out before the shuffle. The rest are looked up in a hash table of those keys, so
    only the few that match are ever sorted.
    """
    wanted = changes.where(F.col("src").isNotNull()).select(F.col("src").alias("dataflow_id"), RK).distinct()
    likely = likely_matches(raw.withColumn(RK, offer_rk()), wanted, ["dataflow_id", RK])
    # Not a semi join: Spark would move that before the filter and shuffle every row.
    found = likely.join(wanted.hint("shuffle_hash"), ["dataflow_id", RK])
    payload = F.min(F.struct(payload_hashdiff().alias("hashdiff_key"), *[F.col(c) for c in OFFER_PAYLOAD]))
    landed = found.groupBy(F.col("dataflow_id").alias("src"), RK).agg(payload.alias("payload"))
    stored = state.select(RK, F.struct(*[F.col(c) for c in ROW_FIELDS]).alias("payload"))
    rows = changes.join(landed, ["src", RK]).select(*changes.columns, "payload").unionByName(
        changes.where(F.col("src").isNull()).join(stored, RK).select(*changes.columns, "payload")
    )
    return rows.select(
        F.col("snap_id").alias("dataflow_id"),
        F.col("snap_ts").alias("dataflow_dttm"),
        F.lit(OFFER_SOURCE).alias("source_system_dk"),
        F.col(RK),
        F.col("snap_ts").alias("valid_from"),
        F.col("hash").alias("hashdiff_key"),
        F.lit(1).cast("smallint").alias("actual_flg"),
        F.when(F.col("change") == "deleted", 1).otherwise(0).cast("smallint").alias("delete_flg"),
        *[F.col(f"payload.{c}").alias(c) for c in OFFER_PAYLOAD],
        F.col("change"),
    )


def first_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the earliest-landed snapshot only; the others are left out as they are read, not shuffled."""
    first = ordinal_snapshots(snapshots_of(raw), "dataflow_id", "dataflow_dttm").where(F.col("idx") == 0)
    return raw.join(F.broadcast(first.select(F.col("snap_id").alias("dataflow_id"))), "dataflow_id", "left_semi")


def new_hub_keys(raw: DataFrame, hub: DataFrame) -> DataFrame:
    """Distinct non-NULL keys of landed rows that the hub lacks, with first landing time."""
    keyed = with_keys(raw).where(F.col(RK).isNotNull())
    seen = keyed.groupBy(RK, "hub_key").agg(F.min("dataflow_dttm").alias("first_seen"))
    return seen.join(hub.select(RK).where(F.col(RK).isNotNull()), RK, "left_anti").select(
        RK, "hub_key", F.lit(OFFER_SOURCE).alias("source_system_dk"), "first_seen"
    )


def load_rejects(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot form a key, with the first missing part as reason."""
    return raw.where(F.col("id_offer").isNull() | F.col("address").isNull()).select(
        "dataflow_id",
        "dataflow_dttm",
        "id_offer",
        "address",
        F.when(F.col("id_offer").isNull(), "id_offer").otherwise("address").alias("reason"),
        "link_to_offer",
    )
