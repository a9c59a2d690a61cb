"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that moves linearly from the start of training to its
end. Its mean sets the source's share of all words; the integral of the weight
says how many of those words are due by each moment. A document's place in its
source's shuffled word count is therefore turned into a training position by
inverting that integral. Sources with too few words repeat, up to a limit.

Running word counts never gather a source in one task: documents are cut into
small hash ranges, ranges are summed first, and only then is each range ordered.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatvault.llm.tables import broadcast_if_small, saved

RANGE_ROWS = 512
SPACE = " \t\n\u000b\f\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, schedule: list[tuple[float, float]], most: int) -> DataFrame:
    """``(source, source_size, rank, target, tilt)``: words due from each source.

    Sources in code point order, NULL last, take the schedule's (first, last)
    weights in turn. A target is the source's share by mean weight, at most
    ``most`` times its size; what is above is shared again among the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(schedule) + 1).cast("int"))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", rank)
        .withColumn("weight", pick([(a + b) / 2 for a, b in schedule]))
        .withColumn("tilt", pick([(b - a) / (a + b) for a, b in schedule]))
    )
    # The sources capped are those with the least size for their weight: try each such prefix.
    full = F.col("source_size") * float(most)
    by_need = Window.orderBy(full / F.col("weight"), "rank")
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    above = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(above), F.lit(0.0))
    tried = sources.withColumn("rate", left / F.sum("weight").over(rest))
    fits = F.when(F.col("rate") * F.col("weight") <= full, F.col("rate"))
    rate = F.max(fits).over(everything)
    return tried.withColumn("target", F.least(full, F.coalesce(rate * F.col("weight"), full))).select(
        "source", "source_size", "rank", "target", "tilt"
    )


_PLACED = ["doc_id", "source", "size", "source_size", "target", "tilt", "rank", "order", "middle", "copies"]


def _filled(placed: DataFrame, most: int) -> DataFrame:
    """``placed`` with more copies of documents that fit into what a source still lacks, the longest first.

    For each source and each doubling of the size, a few documents are candidates: enough to fill
    any gap to within a short document, and few however large the source is.
    """
    lack = placed.groupBy("rank").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("lack"))
    spare = placed.join(lack, "rank").where((F.col("size") > 0) & (F.col("size") <= F.col("lack")) & (F.col("copies") < most))
    one = F.min(F.struct("order", "doc_id", "size", (most - F.col("copies")).alias("spare")))
    few = spare.groupBy("rank", "lack", F.floor(F.log2("size")).alias("class"), F.pmod("order", F.lit(4)).alias("slot")).agg(one.alias("d"))
    longest = F.reverse(F.array_sort(F.collect_list(F.struct("d.size", "d.order", "d.doc_id", "d.spare"))))
    few = few.groupBy("rank", "lack").agg(longest.alias("found"))

    def take(state: Column, d: Column) -> Column:
        more = F.least(d["spare"], F.floor(state["lack"] / d["size"]).cast("int"))
        taken = F.struct(d["order"].alias("order"), d["doc_id"].alias("doc_id"), more.alias("more"))
        return F.struct((state["lack"] - more * d["size"]).alias("lack"), F.concat(state["taken"], F.array(taken)).alias("taken"))

    kind = placed.schema["doc_id"].dataType.simpleString()
    start = F.struct(F.col("lack"), F.array().cast(f"array<struct<order:bigint,doc_id:{kind},more:int>>").alias("taken"))
    more = few.select("rank", F.explode(F.aggregate("found", start, take)["taken"]).alias("t")).where(F.col("t.more") > 0)
    more = more.select(F.col("rank").alias("_rank"), F.col("t.order").alias("_order"), F.col("t.doc_id").alias("_id"), F.col("t.more").alias("_more"))
    same = (F.col("rank") == F.col("_rank")) & (F.col("order") == F.col("_order")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    copies = F.least(F.lit(most), F.col("copies") + F.coalesce("_more", F.lit(0)))
    return placed.join(F.broadcast(more), same, "left").withColumn("copies", copies).drop("_rank", "_order", "_id", "_more")


def mix(spark: SparkSession, docs: DataFrame, schedule: list[tuple[float, float]], most: int = 3) -> DataFrame:
    """How often and when training sees each document.

    Returns ``(doc_id, source, size, source_size, target, copies, taken, positions)``:
    ``taken`` is ``copies`` times ``size``, and ``positions`` has one moment of
    training between 0 and 1 for each copy. A source takes whole documents in a
    fixed shuffled order as long as they fit its target, at most ``most`` times each. Where the
    next one is too long for what is left, shorter ones fill the gap. NULL and empty texts have size 0;
    a NULL source is a source. Repeated rows count as separate documents. No
    documents give no rows; other columns are ignored.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("order"))
    sizes = saved(spark, sizes, "document-sizes")
    targets = saved(spark, source_targets(sizes, schedule, most), "source-targets")
    bits = max(1, ceil(log2(max(2, sizes.count() / RANGE_ROWS))))
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    known = known.withColumn("range", F.shiftright("order", 64 - bits))
    ranges = known.groupBy("rank", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("rank").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("rank", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("rank", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = known.withColumn("upto", F.sum("size").over(inside)).join(ranges, ["rank", "range"])
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    end = F.col("before") + F.col("upto")
    copies = F.floor((F.col("target") - end) / F.nullif("source_size", F.lit(0))) + 1
    placed = placed.withColumn("middle", middle).withColumn(
        "copies", F.greatest(F.lit(0), F.least(F.lit(most), F.coalesce(copies, F.lit(0)))).cast("int")
    )

    def moment(copy: Column) -> Column:
        # Share y of the target is due at t where t + tilt * (t * t - t) = y.
        # Copies beyond the target's own order fill gaps: they start again from the beginning.
        y = F.pmod((copy * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0))
        fall = 1 - F.col("tilt")
        return 2 * y / (fall + F.sqrt(fall * fall + 4 * F.col("tilt") * y))

    placed = _filled(saved(spark, placed.select(*_PLACED), "document-copies"), most)
    times = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.coalesce(times, F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as training sees them: each row once per copy, range-sorted by position.

    Rows that share a doc_id, NULL included, follow the same decision.
    """
    steps = plan.groupBy(F.col("doc_id").alias("_id")).agg(F.max("positions").alias("_positions"))
    steps = broadcast_if_small(saved(docs.sparkSession, steps, "training-steps"))
    seen = docs.join(steps, docs["doc_id"].eqNullSafe(F.col("_id")))
    seen = seen.select(*[docs[c] for c in docs.columns], F.explode("_positions").alias("_position"))
    return seen.repartitionByRange("_position").sortWithinPartitions("_position").drop("_position")
