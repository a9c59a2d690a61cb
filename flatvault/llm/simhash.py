"""SimHash near-duplicates by bit-sliced comparison.

A document's fingerprint takes the majority of each bit over the XXH64 hashes of
its word shingles. Documents link when their fingerprints differ in at most
``max_bits`` bits, and the groups are the connected components of those links.

Search: split the 64 bits into more pieces than bits may differ. Two linked
fingerprints then agree on some set of pieces, so they share a bucket for that
set. Within a bucket the fingerprints are stored as bit planes, 64 candidates to
a machine word: a plane is XORed with the query's bit and added to vertical
carry-save counters, and words in which every candidate is past the radius are
abandoned. Nothing is dropped: an oversized bucket is cut into chunks, and each
pair of chunks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.components import connected_components, merge_labels
from flatvault.llm.tables import broadcast_if_small, saved, utf8

BUCKET = 1024  # fingerprints that share a bucket, about
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits over the shingle hashes; fewer words than a shingle count as one, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    line, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    first, last = (ends - lengths)[: max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def _bit_planes(fps: np.ndarray) -> np.ndarray:
    """Row j holds bit j of every fingerprint, 64 fingerprints to a word; the last word is padded."""
    padded = np.zeros(-(-len(fps) // 64) * 64, "<u8")
    padded[: len(fps)] = fps
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _beyond(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose vertical counter exceeds ``radius``; the last counter plane only remembers overflow."""
    more, equal = counters[-1].copy(), ~counters[-1]
    for i in reversed(range(len(counters) - 1)):
        if radius >> i & 1:
            equal &= counters[i]
        else:
            more |= equal & counters[i]
            equal &= ~counters[i]
    return more


def near_pairs(fps: np.ndarray, radius: int, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints at most ``radius`` bits apart, for one block of queries at a time."""
    planes = _bit_planes(fps)
    for start in range(0, len(fps), rows):
        query = fps[start : start + rows]
        q, w = (x.ravel() for x in np.indices((len(query), planes.shape[1]), np.int32))
        ahead = w >= (start + q) // 64  # only words that can hold a later fingerprint
        q, w = q[ahead], w[ahead]
        counters = [np.zeros(len(q), np.uint64) for _ in range(radius.bit_length() + 1)]
        for j in range(0, 64, 2):
            one, two = (planes[k][w] ^ (np.uint64(0) - (query >> np.uint64(k) & np.uint64(1)))[q] for k in (j, j + 1))
            # Carry-save: two new planes and the lowest counter make a sum and a carry.
            both = one ^ two
            carry = (one & two) | (both & counters[0])
            counters[0] ^= both
            for c in counters[1:-1]:
                carry, c[:] = carry & c, carry ^ c
            counters[-1] |= carry
            if j % 8 == 6 and j > 8:
                live = _beyond(counters, radius) != ~np.uint64(0)
                if not live.all():
                    q, w, counters = q[live], w[live], [c[live] for c in counters]
        hit = np.unpackbits((~_beyond(counters, radius)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(hit)
        a, b = start + q[at].astype(np.int64), w[at].astype(np.int64) * 64 + bit
        keep = (b > a) & (b < len(fps))
        yield a[keep], b[keep]


def _keys(n: int, radius: int) -> list[Column]:
    """Bucket keys such that fingerprints within ``radius`` share at least one, each bucket holding about BUCKET of n."""

    def plan(pieces: int) -> tuple[float, int, int]:
        agree = pieces - radius
        bits = min(64 // pieces * agree, max(0, round(log2(max(n, 1) / BUCKET))))
        return comb(pieces, agree) * (BUCKET + n / 2**bits), pieces, bits  # work for each fingerprint

    _, pieces, bits = min(plan(p) for p in range(radius + 1, min(64, radius + 6) + 1))
    width, agree = 64 // pieces, pieces - radius
    out = []
    for chosen in combinations(range(pieces), agree):
        key = F.lit(0).cast("long")
        for i, piece in enumerate(chosen):
            take = min(width, bits // agree + (i < bits % agree))
            part = F.shiftrightunsigned("fp", piece * width).bitwiseAND(F.lit((1 << take) - 1))
            key = F.shiftleft(key, take).bitwiseOR(part)
        out.append(key)
    return out


def _links(distinct: DataFrame, n: int, radius: int) -> DataFrame:
    """``(a, b)``: links that connect every two fingerprints connected by near pairs inside a bucket."""
    rows = distinct.select("fp", F.posexplode(F.array(*_keys(n, radius))).alias("part", "key"))
    large = (
        rows.groupBy("part", "key").count().where(F.col("count") > 2 * BUCKET)
        .select("part", "key", F.ceil(F.col("count") / (2 * BUCKET)).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), chunks).cast("int")
    dealt = rows.join(large, ["part", "key"], "left").select(
        "fp", "part", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")
    )

    def compare(group: pa.Table) -> pa.Table:
        fps = np.unique(group.column("fp").to_numpy()).view(np.uint64)
        label = np.arange(len(fps))
        for a, b in near_pairs(fps, radius):
            merge_labels(label, a, b)
        moved = np.flatnonzero(label != np.arange(len(fps)))
        signed = fps.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[label[moved]]})

    return dealt.groupBy(
        "part", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi")
    ).applyInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Text: A-Z lower-cased, words are runs without
    ASCII white space. NULL, empty and blank texts have fingerprint 0 and link
    like any other. Documents with a NULL doc_id are compared too, but never name
    a component unless it holds nothing else. Repeated rows are repeated in the
    result; no documents give no rows; other columns are ignored.
    """
    prints = saved(spark, fingerprints(docs, shingle), "fingerprints")
    distinct = saved(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(spark, _links(distinct, distinct.count(), max_bits)).select(F.col("node").alias("fp"), "root")
    named = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    All columns are kept. Of several rows with that doc_id one stays; a group whose
    doc_ids are all NULL keeps one row.
    """
    found = near_duplicates(spark, docs, shingle, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(F.col("doc_id").alias("_kept")).count()
    kept = saved(spark, kept, "kept-documents")
    match = F.col("doc_id").eqNullSafe(F.col("_kept"))
    out = docs.join(broadcast_if_small(kept.select("_kept")), match, "left_semi")
    if kept.where(F.col("count") > 1).isEmpty():
        return out
    return out.dropDuplicates(["doc_id"])
