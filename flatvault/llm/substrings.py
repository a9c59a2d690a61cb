"""Removing repeated substrings, found with suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere
else in the corpus. Sorting every suffix of a corpus is out of reach, so the work is
first divided by content: of every ``length`` bytes in a row at least one short
string, the one with the smallest hash, serves as an anchor, and equal strings have
equal anchors. Only surroundings of anchors that occur more than once are kept, and
anchors decide the shard they go to, so repeats meet.

A shard sorts its suffixes by doubling refinement (only groups not told apart yet are
sorted again) and takes the common prefixes of neighbours in text order, each at most
one byte shorter than the one before. An anchor with more surroundings than a shard
may hold is spread over several; each pair of them is merged by binary search of one
suffix array in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.tables import broadcast_if_small, saved, utf8

GRAM = 64  # bytes of an anchor; a power of two
PIECE = 1 << 20  # bytes or codes worked on at once
SHARD = 2_500  # surroundings in a shard, about
CROWDED = 4_000  # surroundings of one anchor that stay together at most


def least_places(codes: np.ndarray, window: int, usable: np.ndarray) -> np.ndarray:
    """Places of the smallest code in each usable run of ``window`` codes; the last one of equals."""
    if len(usable) > PIECE:  # a place has 22 bits below
        starts = range(0, len(usable), PIECE)
        return np.unique(np.concatenate([i + least_places(codes[i : i + PIECE + window - 1], window, usable[i : i + PIECE]) for i in starts]))
    # The place in the low bits makes the last of several equal codes the smallest.
    low = np.uint64(0x3FFFFF)
    least, width = codes & ~low | low - np.arange(len(codes), dtype=np.uint64), 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    return np.unique((low - (least[usable] & low)).astype(np.int64))


def anchors(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of several documents laid end to end.

    Each run of ``length`` bytes inside a document holds an anchor whose hash is the
    smallest of that run's; where a string repeats itself, two in half a run are enough.
    """
    window = length - GRAM + 1
    places, codes = [], []
    for start in range(0, max(0, len(text) - length + 1), PIECE):
        part = np.frombuffer(text, np.uint8)[start : start + PIECE + length - 1].astype(np.uint64)
        base = np.array([0x9E3779B97F4A7C15], np.uint64)
        part += np.uint64(1)
        for size in (1 << i for i in range(GRAM.bit_length() - 1)):
            part = part[:-size] * base + part[size:]
            base *= base
        part ^= part >> np.uint64(29)
        part *= np.uint64(0xBF58476D1CE4E5B9)
        run = start + np.arange(len(part) - window + 1)
        found = least_places(part, window, run + length <= ends[np.searchsorted(ends, run, "right")])
        places.append(start + found)
        codes.append(part[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    code = np.concatenate(codes)[first].view(np.int64)
    half = place // (window // 2)
    same = (code[1:] == code[:-1]) & (half[1:] == half[:-1])
    inner = np.append(False, same) & np.append(same, False)
    return place[~inner], code[~inner]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions in order of the bytes from there to the end of ``text``."""
    # Seven bytes at once, each one up so that the end of the text sorts before a zero byte.
    words, padded = np.zeros(len(text), np.uint64), np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64))
    for i in range(7):
        words = words << np.uint64(9) | padded[i : i + len(text)]
    order = np.argsort(words)
    key = words[order]
    starts = np.append(True, key[1:] != key[:-1])
    rank = np.empty(len(text) + 1, np.int64)
    rank[-1] = -1
    group = np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0))
    rank[order] = group
    known = 7
    while known < len(text):
        # Positions in groups of more than one; all others are in place already.
        open_ = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(open_):
            break
        at = order[open_]
        behind = rank[np.minimum(at + known, len(text))]
        again = np.argsort(group[open_] * (len(text) + 1) + behind + 1)
        at, behind = at[again], behind[again]
        order[open_] = at
        starts[open_] |= np.append(True, behind[1:] != behind[:-1])
        group = np.maximum.accumulate(np.where(starts, np.arange(len(text)), 0))
        rank[order[open_]] = group[open_]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """For positions from ``starts`` to ``ends``, the bytes each shares with its predecessor in ``order``, up to ``most``.

    Walks all texts side by side: the prefix shared at one position is at most one
    byte longer than that at the next, so each step carries on from the last.
    """
    shared, now = np.zeros(len(text), np.int32), np.zeros(len(starts), np.int64)
    for step in range(int((ends - starts).max(initial=0))):
        live = np.flatnonzero(starts + step < ends)
        at = starts[live] + step
        before = order[rank[at] - 1]
        room = np.where(rank[at] > 0, np.minimum(most, len(text) - np.maximum(at, before)), 0)
        h = np.minimum(np.maximum(now[live] - 1, 0), room)
        grow = np.flatnonzero(h < room)
        while len(grow):
            grow = grow[text[at[grow] + h[grow]] == text[before[grow] + h[grow]]]
            h[grow] += 1
            grow = grow[h[grow] < room[grow]]
        shared[at], now[live] = h, h
    return shared


def _found(text: np.ndarray, order: np.ndarray, other: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes at each position ``at`` of ``other`` start a suffix of ``text``, by binary search."""
    if not len(order) or not len(at):
        return np.zeros(len(at), bool)
    span = np.arange(length)
    out = np.zeros(len(at), bool)
    for i in range(0, len(at), 4096):
        sought = other[at[i : i + 4096, None] + span].astype(np.int16)
        low, high = np.zeros(len(sought), np.int64), np.full(len(sought), len(order))
        for _ in range(len(order).bit_length() + 1):
            middle = np.minimum((low + high) // 2, len(order) - 1)
            differ = text[order[middle][:, None] + span] - sought
            first = (differ != 0).argmax(axis=1)
            sign = differ[np.arange(len(sought)), first]
            out[i : i + 4096] |= sign == 0
            low, high = np.where((sign < 0) & (low < high), middle + 1, low), np.where((sign >= 0) & (low < high), middle, high)
    return out


class Shard:
    """Texts laid end to end with their suffix array."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, sizes = length, np.fromiter(map(len, texts), np.int64, len(texts))
        # A byte that UTF-8 never uses ends each text: strings that run over it match no string inside a text.
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
        self.order = suffix_array(self.text)
        left = np.repeat(self.ends, sizes + 1) - np.arange(len(self.text))
        self.whole = left >= length

    def repeated(self, anchor: np.ndarray) -> np.ndarray:
        """Positions whose next ``length`` bytes also start in another text with the same ``anchor``.

        Texts with different anchors may be cut from one place, so they are no witness.
        """
        place = np.empty(len(self.text), np.int64)
        place[self.order] = np.arange(len(self.text))
        ends = np.maximum(self.starts, self.ends - self.length + 1)
        shared = common_prefixes(self.text, self.order, place, self.starts, ends, self.length)
        # Neighbours that share enough form a group.
        group = np.empty(len(self.text), np.int64)
        group[self.order] = np.cumsum(shared[self.order] < self.length)
        at = np.flatnonzero(self.whole)
        _, kind = np.unique(anchor, return_inverse=True)
        member = group[at] * len(anchor) + np.repeat(kind, self.ends - self.starts + 1)[at]
        _, member, count = np.unique(member, return_inverse=True, return_counts=True)
        out = np.zeros(len(self.text), bool)
        out[at] = count[member] > 1
        return out

    def repeated_in(self, other: Shard) -> np.ndarray:
        """Positions whose next ``length`` bytes start somewhere in ``other``."""
        at = np.flatnonzero(self.whole)
        out = np.zeros(len(self.text), bool)
        text = np.append(other.text, np.zeros(self.length, np.uint8)).astype(np.int16)
        out[at] = _found(text, other.order[other.whole[other.order]], self.text, at, self.length)
        return out


def _runs(covered: np.ndarray) -> list[int]:
    """Start and end of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))).tolist()


def _cover(starts: np.ndarray, length: int) -> np.ndarray:
    """Places that lie in one of the strings of ``length`` that begin at ``starts``."""
    edge = np.zeros(len(starts) + length + 1, np.int32)
    at = np.flatnonzero(starts)
    edge[at] += 1
    edge[at + length] -= 1
    return np.cumsum(edge)[: len(starts)] > 0


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int) -> DataFrame:
    """``(key, spans)`` for documents with repeats: starts and ends of byte runs to remove, not yet merged."""
    doc_key = F.xxhash64("doc_id", "text").alias("key")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = utf8(batch.column(1)), batch.column(0).to_numpy()
            ends, text = np.cumsum([len(t) for t in texts]), b"".join(texts)
            place, code = anchors(text, ends, length)
            doc = np.searchsorted(ends, place, "right")
            begin = ends[doc] - np.array([len(t) for t in texts], np.int64)[doc]
            # A string belongs to the first of equal anchors it holds, so that none meets itself.
            order = np.lexsort((place, code, doc))
            again = (code[order[1:]] == code[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
            begin_at = np.maximum(begin, place + GRAM - length)
            begin_at[order[1:][again]] = np.maximum(begin_at[order[1:][again]], place[order[:-1][again]] + 1)
            left, right = begin_at, np.minimum(ends[doc], place + length)
            around = np.fromiter(
                (xxhash.xxh64_intdigest(text[a:b], p - a) for a, b, p in zip(left.tolist(), right.tolist(), place.tolist())), np.uint64, len(place)
            )
            yield pa.record_batch(
                [pa.array(x) for x in (keys[doc], (left - begin).astype(np.int32), (right - left).astype(np.int16), code, around.view(np.int64))],
                ["key", "at", "size", "anchor", "around"],
            )

    found = docs.select(doc_key, "text").mapInArrow(find, "key long, at int, size short, anchor long, around long")
    found = saved(spark, found, "anchors")
    often = found.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    found = saved(spark, found.join(often, "anchor"), "repeated-anchors")

    # Equal surroundings tie in any suffix array: keep one, and know that it repeats.
    kinds = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "at", "size")).alias("one"))
    # An anchor that always has the same surroundings repeats with all of them, and there is nothing to sort.
    every = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    kinds = saved(spark, kinds.join(every, "anchor"), "surroundings")
    whole = kinds.where((F.col("kinds") == 1) & (F.col("one.size") >= length)).select(
        "anchor", "around", F.array(F.lit(0), F.col("one.size").cast("int")).alias("spans")
    )
    kinds = kinds.where(F.col("kinds") > 1)
    wanted = kinds.groupBy(F.col("one.key").alias("key")).agg(F.collect_list(F.struct("one.at", "one.size", "anchor", "around", "copies")).alias("cuts"))
    wanted = broadcast_if_small(saved(spark, wanted, "wanted-surroundings"))

    cuts = docs.select(doc_key, F.encode("text", "UTF-8").alias("text")).join(wanted, "key").select("text", F.explode("cuts").alias("cut"))
    cuts = cuts.select("cut.anchor", "cut.around", "cut.copies", F.expr("substring(text, cut.at + 1, cut.size)").alias("text")).distinct()
    count = kinds.count()
    shard = F.pmod(F.xxhash64("anchor"), F.lit(max(1, count // SHARD)))
    crowded = (
        kinds.where(F.col("kinds") > CROWDED)
        .select("anchor", F.ceil(F.col("kinds") / (CROWDED)).cast("int").alias("chunks")).distinct()
    )
    chunks = F.coalesce("chunks", F.lit(1))
    dealt = cuts.join(crowded, "anchor", "left").withColumn("own", F.pmod("around", chunks).cast("int"))
    dealt = dealt.select(
        F.when(chunks > 1, F.col("anchor")).otherwise(shard).alias("shard"), chunks.alias("chunks"), "own",
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"), "anchor", "around", "copies", "text",
    )

    def search(group: pa.Table) -> pa.Table:
        own, copies, texts = group.column("own").to_numpy(), group.column("copies").to_numpy(), group.column("text").to_pylist()
        anchor = group.column("anchor").to_numpy()
        sides = [np.flatnonzero(own == k) for k in np.unique(own)]
        shards = [Shard([texts[i] for i in rows], length) for rows in sides]
        spans: list[list[int]] = [[] for _ in texts]
        for k, (rows, part) in enumerate(zip(sides, shards)):
            starts = part.repeated(anchor[rows]) if len(shards) == 1 else part.repeated_in(shards[1 - k])
            for i, a, b in zip(rows, part.starts, part.ends):
                again = part.whole[a:b] if copies[i] > 1 else starts[a:b]
                if again.any():
                    spans[i] = _runs(_cover(again, length))
        keep = [i for i, s in enumerate(spans) if s]
        return pa.table({
            "anchor": group.column("anchor").take(keep), "around": group.column("around").take(keep),
            "spans": pa.array([spans[i] for i in keep], pa.list_(pa.int32())),
        })

    hits = dealt.groupBy("shard", "chunks", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")).applyInArrow(
        search, "anchor long, around long, spans array<int>"
    )
    hits = saved(spark, hits.unionByName(whole), "repeated-surroundings")
    placed = found.join(hits, ["anchor", "around"]).select("key", F.transform("spans", lambda s: s + F.col("at")).alias("spans"))
    return placed.distinct().groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Removes each byte covered by a string of ``length`` UTF-8 bytes that also starts
    elsewhere, in the same document or another; overlaps count, and strings are judged
    on the text as given. ``kept`` holds the remaining bytes. NULL and empty texts have
    no bytes. Repeated rows repeat each other, so all of their long strings go.
    """
    spans = broadcast_if_small(saved(spark, repeated_spans(spark, docs, length), "repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                pieces, removed, count, end = [], 0, 0, -1
                for a, b in sorted(zip(runs[::2], runs[1::2])) if runs else ():
                    if a > end:
                        count += 1
                        pieces.append(text[max(end, 0) : a])
                    removed += max(0, b - max(a, end))
                    end = max(end, b)
                pieces.append(text[max(end, 0) :])
                rows.append((len(text), removed, count, b"".join(pieces)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).join(spans, "key", "left")
    return keyed.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
