"""Token files, pseudonyms, scores, mixing and decontamination on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatvault.llm import curriculum, phrase_index, pseudonyms, quality, token_files, toxicity
from flatvault.llm.tables import broadcast_if_small

ODD = [(900, None), (901, ""), (902, " \n"), (None, "no id"), (904, "same same"), (904, "same same")]
SCHEMA = "doc_id long, text string, source string, term int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 902 else None, 0) for i, t in rows], SCHEMA)


def test_elias_fano():
    rng = np.random.default_rng(1)
    for values in ([0], [5], [0, 0, 0], np.cumsum(rng.integers(0, 5000, 700)), np.cumsum(rng.integers(0, 2, 700))):
        code = token_files.EliasFano.encode(np.asarray(values))
        assert code.values().tolist() == list(values) == [code.select(i) for i in range(len(values))]


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, wörld!!  it's  'S 12,5 don't…", "É. áb K  x\x1cy <|endoftext|>. <|ENDOFTEXT|>", "#$%&* .'s a.'s ~", "z" * 500]
    rows = ODD + list(enumerate(texts * 3))
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(_docs(spark, rows), path, file, 1)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    tokenizer, at = Tokenizer.from_file(file), 0
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    known = dict(rows)
    for r in found:
        ids = tokenizer.encode(known[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # Made-up personal data.
    text = "jo.98@example.com, +1 (017) 555-7713, 10.0.0.7, 4111 1111 1111 1111, 1984-02-29, 31.12.1999, 1984-02-31, 300.1.1.1"
    rows = [(1, text), (2, "again " + text), *ODD]
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymise_texts(_docs(spark, rows), "key").collect()}
    new = found[1]["text"]
    assert found[2]["text"] == "again " + new and found[1]["n_replaced"] == 6 and found[900]["text"] is None
    assert new.endswith("1984-02-31, 300.1.1.1") and "@example.com" in new and "jo.98" not in new
    assert pseudonyms._luhn("".join(c for c in new.split(", ")[3] if c.isdigit())) == 0
    assert pseudonyms.pseudonymise(new, b"key", back=True)[0] == text
    for size in (1, 2, 7, 1000):
        assert sorted(pseudonyms.permute(i, size, b"k") for i in range(size)) == list(range(size))


@pytest.mark.parametrize("fit", [toxicity.fit, quality.fit])
def test_scores_tell_held_out_texts_apart(spark, fit):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8)))
    # Made-up insults for toxicity; shouting gives them away to the quality model as well.
    text = lambda bad: " ".join("GRUMPFLE!!" if bad and i % 9 == 4 else word() for i in range(60))
    rows = [(i, text(i % 3 == 0)) for i in range(300)] + ODD
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(200, None), (5000, 1)], "doc_id long, label int")
    docs = _docs(spark, rows)
    scored = docs.select("doc_id", fit(docs, labels)(F.col("text")).alias("s")).collect()
    held = [(r["doc_id"] % 3 == 0, r["s"] >= 0.5) for r in scored if r["doc_id"] is not None and 200 <= r["doc_id"] < 300]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert len(scored) == len(rows) and all(0 <= r["s"] <= 1 for r in scored)
    if fit is quality.fit:
        assert {round(r["s"], 6) for r in scored if r["doc_id"] in (900, 901)} == {round(67 / 200, 6)}
    assert {r["s"] for r in docs.select(fit(docs, labels.limit(0))(F.col("text")).alias("s")).collect()} == {0.5}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 50)) for i in range(600)] + ODD
    plan = curriculum.mix(spark, _docs(spark, rows), [(6.0, 4.0), (2.0, 2.0), (0.5, 1.5)]).collect()
    assert len(plan) == len(rows)
    total = sum(r["size"] for r in plan)
    by = {r["source"]: r for r in plan}
    assert sum(r["target"] for r in by.values()) == pytest.approx(total)
    for source, one in by.items():
        own = [r for r in plan if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - one["target"]) <= 50
        assert one["target"] <= 3 * one["source_size"] + 1e-6
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in plan)
    assert all(0 <= t <= 1 for r in plan for t in r["positions"])
    assert curriculum.mix(spark, _docs(spark, rows).limit(0), [(1.0, 1.0)]).collect() == []


def test_small_source_with_a_long_document_comes_near_its_target(spark):
    rows = [(i, "a", n) for i, n in enumerate([479, 2065, 31, 8])] + [(i + 10, "b", 40) for i in range(100)]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, s, n in rows], "doc_id long, text string, source string")
    plan = curriculum.mix(spark, docs, [(1.0, 1.0), (3.0, 3.0)]).collect()
    taken = {s: sum(r["taken"] for r in plan if r["source"] == s) for s in "ab"}
    target = {r["source"]: r["target"] for r in plan}
    assert target["a"] > 1600 and taken["a"] == 3 * (479 + 31 + 8)  # all that fits without the long document
    assert 0 <= target["b"] - taken["b"] < 40
    assert all(len(r["positions"]) == r["copies"] <= 3 and all(0 <= t <= 1 for t in r["positions"]) for r in plan)


def test_phrases_exact_and_near(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, "zero " + item.upper() + " end"), (2, item.replace("seven", "7")), (3, "x. one-two, " + item[8:]), (4, "b a b tiny b"), *ODD]
    items = spark.createDataFrame([(10, item), (11, "tiny"), (12, None), (13, "..."), (10, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in phrase_index.contamination(spark, _docs(spark, rows), items).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in (1, 2, 3, 4)] == [(16, 14, ["10"]), (14, 0, []), (15, 14, ["10"]), (5, 1, ["11"])]
    assert (found[900]["n_words"], found[900]["contaminated"], found[1]["contaminated"]) == (0, False, True)
    phrase = phrase_index.phrase_windows(spark, spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"), 13)
    docs = _docs(spark, [(1, "alpha beta x gamma"), (2, "alpha x x x beta gamma"), (3, "alpha beta gamma")])
    index = phrase_index.build_index(spark, docs, phrase)
    assert {r["doc_id"] for r in phrase_index.find_phrases(spark, index, phrase).collect()} == {3}
    assert {r["doc_id"] for r in phrase_index.find_phrases(spark, index, phrase, slack=1).collect()} == {1, 3}


def test_month_first_dates_and_national_phone_numbers():
    # Made up for the test.
    for text in ("12/31/1999", "02.29.2000", "(555) 555-0100", "555-555-0100", "1-555-555-0100", "555.555.0100"):
        hidden, counts = pseudonyms.pseudonymise(f"on {text}, or", b"k")
        assert text not in hidden and sum(counts.values()) == 1 and len(hidden) == len(text) + 7
        assert pseudonyms.pseudonymise(hidden, b"k", back=True)[0] == f"on {text}, or"
    for text in ("13/32/1999", "02/30/1999", "12/31/1899"):
        assert pseudonyms.pseudonymise(text, b"k") == (text, {})


def test_pseudonyms_link_equal_values_and_hide_every_letter():
    hide = lambda text: pseudonyms.pseudonymise(text, b"k")
    # Made-up names, numbers and dates.
    for name in ("иван.петров", "élodie", "e\u0301lodie", "ΝΙΚΟΣ", "Straße.Ÿµ", "山田", "İı"):
        new, counts = hide(f"{name}@example.ru")
        assert counts == {"email": 1} and new.endswith("@example.ru") and len(new) == len(name) + 11
        assert sum(a == b for a, b in zip(new, name) if a.isalpha()) <= len(name) // 3
        assert pseudonyms.pseudonymise(new, b"k", back=True)[0] == f"{name}@example.ru"
    assert hide("Jo.Doe@example.com")[0].lower() == hide("jo.doe@example.com")[0]
    assert hide("иван@пример.рф")[1] == {"email": 1}
    phones = ["+15555550100", "+1 555 555 0100", "+1 (555) 555-0100", "(555) 555-0100", "1-555-555-0100", "555.555.0100"]
    assert len({"".join(c for c in hide(p)[0] if c.isdigit())[-10:] for p in phones}) == 1
    assert hide("+44 (0)20 7946 0958")[0].startswith("+44 (0)")
    iso, first, last = (hide(d)[0] for d in ("1999-12-31", "12/31/1999", "31.12.1999"))
    year, month, day = iso.split("-")
    assert (first, last) == (f"{month}/{day}/{year}", f"{day}.{month}.{year}") and iso != "1999-12-31"
    assert hide("4111 1111 1111 1111")[0].replace(" ", "") == hide("4111111111111111")[0] != "4111111111111111"
    for text in ("1700000000000", "4111 1111 1111 1112", "v1.2.3.4", "1999-02-30", "+", "@", "a@b"):
        assert hide(text) == (text, {})
    for text in (*phones, "+44 (0)20 7946 0958", "+7 999 123-45-67", "1999-12-31", "12/31/1999", "05/04/2000", "4111 1111 1111 1111", "123-45-6789", "10.0.0.7"):
        assert pseudonyms.pseudonymise(hide(text)[0], b"k", back=True)[0] == text != hide(text)[0]


def test_broadcasts_are_limited_by_bytes(spark):
    hint = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    rows = spark.range(100).select("id", F.lit("x" * 1000).alias("text"), F.array(F.struct("id", F.array(F.lit("yy")))).alias("list"))
    assert hint(broadcast_if_small(rows)) and hint(broadcast_if_small(rows.select("id"), 4000)) and hint(broadcast_if_small(rows.limit(0), 0))
    assert not hint(broadcast_if_small(rows, 100_000))
    longer = rows.select("id", F.array_repeat("id", 1000).alias("ids"))
    assert not hint(broadcast_if_small(longer, 800_000)) and hint(broadcast_if_small(longer, 810_000))
