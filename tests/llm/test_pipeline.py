"""The corpus pipeline on small made-up tables: what each stage removes, keeps and writes."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from flatvault.llm import queries
from flatvault.llm.tables import saved


def _tables(spark, folder, docs, labels, items):
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, source string"),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", items, "item_id string, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_each_stage_removes_what_it_should(spark, scratch):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(3, 8)))
    # Made-up insults mark the toxic texts.
    text = lambda bad: " ".join("GRUMPFLE!!" if bad and i % 9 == 4 else word() for i in range(60))
    docs = [(i, text(i % 4 == 0), f"s{i % 3}") for i in range(400)]
    item = " ".join(word() for _ in range(20))
    docs += [(1000 + i, docs[1][1], "s0") for i in range(5)]  # copies
    docs += [(2000, f"{word()} {item} {word()}", "s1"), (2001, text(False) + " " + item[:20], "s1"), (2002, None, None)]
    _tables(spark, scratch, docs, [(i, int(i % 4 == 0)) for i in range(300)], [("a", item), ("b", None)])

    df, left = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        before, df = df, saved(spark, stage(spark, df, scratch), name.replace(" ", "-"))
        left.append([r["doc_id"] for r in df.select("doc_id").collect()])
    clean = {i for i in range(400) if i % 4}
    first, second, third = (set(ids) for ids in left[:3])
    assert len(clean - first) <= 4 and len([i for i in first if i < 400 and i % 4 == 0]) <= 4
    assert len(second & {1, *range(1000, 1005)}) == 1 and first - second <= {1, *range(1000, 1005)}
    assert second - third == {2000} and len(third) == len(left[2])
    assert set(left[3]) <= third and max(map(left[3].count, third)) <= 3

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    known, at = {i: t for i, t, _ in docs}, 0
    assert sorted(left[4], key=str) == sorted(left[3], key=str)
    for r in df.orderBy("start").collect():
        n = len(tokenizer.encode(known[r["doc_id"]] or "", add_special_tokens=False).ids) + 1
        assert (r["start"], r["n_tokens"]) == (at, n)
        at += n


def test_token_files_follow_the_stored_order(spark, scratch):
    for part, ids in ((99999, [5, 3]), (100000, [9, 1]), (100001, [4])):
        pq.write_table(pa.table({"doc_id": ids, "text": ["a"] * len(ids)}), os.path.join(scratch, f"part-{part}-x.parquet"))
    found = corpus_pipeline.write_tokens(spark, spark.read.parquet(scratch), scratch)
    assert [r["doc_id"] for r in found.orderBy("start").collect()] == [5, 3, 9, 1, 4]


def test_empty_documents(spark, scratch):
    _tables(spark, scratch, [], [(1, 1)], [("a", "b c")])
    assert corpus_pipeline.run(spark, scratch).agg(F.count("*")).first()[0] == 0
