"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other, and so do their projections on any directions. Vectors are sorted by the
cells of a grid of that width over their leading principal directions and cut into
blocks. Intervals of blocks are then joined recursively: two intervals whose
bounding boxes are further apart than the radius are skipped whole. Pairs of
blocks that remain are compared by exact products in double precision, each pair
in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatvault.llm.components import connected_components, merge_labels
from flatvault.llm.tables import numbered, saved

BLOCK = 4096
AXES = 4
FAN = 4  # intervals that one interval splits into
SAMPLE = 4096  # vectors that fix the principal directions; these only steer the search


def _matrix(data: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one; shorter vectors are filled with zeros."""
    rows = [np.frombuffer(v, kind) for v in data.to_pylist()]
    width = max(map(len, rows), default=0)
    if any(len(r) != width for r in rows):
        rows = [np.pad(r, (0, width - len(r))) for r in rows]
    full = np.array(rows, np.float64).reshape(len(rows), width)
    full /= np.maximum(np.abs(full).max(axis=1, keepdims=True), 1e-300) if width else 1
    return full / np.sqrt((full * full).sum(axis=1, keepdims=True))


def _packed(vectors: DataFrame, kind: str) -> DataFrame:
    """``(vec_id, data)``: values as bytes, NULL for vectors that cannot be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                value = batch.column(1)[i].values
                usable = value is not None and not value.null_count
                data = value.to_numpy(zero_copy_only=False) if usable else np.zeros(0)
                out.append(data.astype(kind).tobytes() if usable and np.isfinite(data).all() and data.any() else None)
            yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], ["vec_id", "data"])

    id_kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id {id_kind}, data binary")


def _near_blocks(spark: SparkSession, rows: DataFrame, radius: float) -> DataFrame:
    """``(a, b)``, a <= b: pairs of blocks whose bounding boxes come within ``radius``."""
    edges = [f(F.col("place")[i]).alias(f"{n}{i}") for i in range(AXES) for n, f in (("lo", F.min), ("hi", F.max))]
    levels = [saved(spark, rows.groupBy(F.col("block").alias("node")).agg(*edges), "boxes")]
    count = levels[0].count()
    while count > 1:
        above = [f(f"{n}{i}").alias(f"{n}{i}") for i in range(AXES) for n, f in (("lo", F.min), ("hi", F.max))]
        levels.append(saved(spark, levels[-1].groupBy(F.floor(F.col("node") / FAN).alias("node")).agg(*above), "boxes"))
        count = -(-count // FAN)
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    for boxes in reversed(levels[:-1]):
        part = lambda c: F.explode(F.sequence(F.col(c) * FAN, F.col(c) * FAN + FAN - 1)).alias(c)
        pairs = pairs.select(part("a"), "b").select("a", part("b")).where(F.col("a") <= F.col("b"))
        left, right = (boxes.select(F.col("node").alias(c), F.struct(*boxes.columns[1:]).alias(f"box_{c}")) for c in "ab")
        pairs = pairs.join(left, "a").join(right, "b")
        gaps = [
            F.greatest(F.lit(0.0), F.col(f"box_a.lo{i}") - F.col(f"box_b.hi{i}"), F.col(f"box_b.lo{i}") - F.col(f"box_a.hi{i}"))
            for i in range(AXES)
        ]
        near = sum(g * g for g in gaps) <= (radius + 1e-6) ** 2
        pairs = saved(spark, pairs.where(near).select("a", "b"), "block-pairs")
    return pairs


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id`` is the
    smallest vec_id reachable over such links. Vectors that are NULL, empty, zero or
    hold a NULL or non-finite value link with nothing, as do rows without vec_id.
    A shorter vector is compared as if filled up with zeros. Repeated rows are
    separate vectors. Equal vectors are compared once; no rows give no rows; other
    columns are ignored.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    packed = saved(spark, _packed(vectors, kind), "vectors")
    usable = packed.where(F.col("data").isNotNull() & F.col("vec_id").isNotNull())
    distinct = saved(spark, usable.groupBy("data").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    sample = distinct.orderBy(F.xxhash64("data")).select("data").limit(SAMPLE).toArrow()
    known = _matrix(sample.column("data"), kind)
    axes = np.linalg.svd(known - known.mean(axis=0), full_matrices=False)[2][:AXES].T if len(known) else np.zeros((0, 0))
    radius = sqrt(max(0.0, 2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                full, spots = _matrix(batch.column("data"), kind), np.zeros((batch.num_rows, AXES))
                width = min(full.shape[1], len(axes))
                spots[:, : axes.shape[1]] = full[:, :width] @ axes[:width]
                cells = np.floor(spots / max(radius, 1e-3)).astype(np.int32)
                lists = [pa.array(list(x)) for x in (spots, cells)]
                yield pa.record_batch([*batch.columns, *lists], [*batch.schema.names, "place", "cell"])

    placed = distinct.mapInArrow(place, "data binary, first long, copies long, place array<double>, cell array<int>")
    rows = numbered(spark, placed, ["cell", "first"], "grid-order")
    rows = rows.withColumn("block", F.floor(F.col("rank") / BLOCK)).drop("cell", "rank")
    pairs = _near_blocks(spark, rows, radius)

    def compare(group: pa.Table) -> pa.Table:
        block, first, copies = (group.column(c).to_numpy() for c in ("block", "first", "copies"))
        order = np.argsort(block, kind="stable")
        unit, first, copies = _matrix(group.column("data"), kind)[order], first[order], copies[order]
        split = int((block == block.min()).sum())
        right = split if split < len(block) else 0  # a pair of one block with itself
        links, label = np.zeros(len(block), np.int64), np.arange(len(block))
        for i in range(0, split, 512):
            near = unit[i : min(i + 512, split)] @ unit[right:].T >= cosine
            if not right:
                near[np.arange(len(near)), i + np.arange(len(near))] = False
            else:
                links[right:] += copies[i : i + len(near)] @ near
            links[i : i + len(near)] += near @ copies[right:]
            a, b = np.nonzero(near)
            merge_labels(label, a + i, b + right)
        met = np.flatnonzero(links)
        return pa.table({"id": first[met], "links": links[met], "root": first[label[met]]})

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    found = sides.join(rows.drop("place"), "block").groupBy("a", "b").applyInArrow(compare, "id long, links long, root long")
    found = saved(spark, found, "vector-links")
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    known = distinct.join(links, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "data", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id")
    )
    linked = usable.join(known, "data").select("vec_id", "n_links", "component_id")
    alone = packed.where(F.col("data").isNull() | F.col("vec_id").isNull())
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
