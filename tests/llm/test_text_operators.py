"""Every operator against a brute-force version, a round trip or held-out rows, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewise.llm import (fingerprints, language, licenses, mixing, packing, quality, shingle_join, subword_lm, toxicity,
                           warc)
from pricewise.session import fresh_dir
from tests.llm.conftest import ODD

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
R = random.Random(5)


def sentence(words, n):
    return " ".join(R.choice(words) for _ in range(n))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# -- language ----------------------------------------------------------------

EN, DE = "the cat sat with this other thing there".split(), "der hund und die katze sich nicht schön".split()


def test_language_of_new_texts(documents, odd):
    texts = [sentence(EN if i % 2 else DE, 12) for i in range(60)]
    model = language.train(documents(texts, langs=["en" if i % 2 else "de" for i in range(60)]))
    found = by_id(language.identify(documents(["this is the thing", "nicht die katze", "12 !?", None]), model))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in by_id(language.identify(odd, model)).values())


def test_language_without_labels(odd):
    model = language.train(odd.filter("false"))
    assert {r["lang_pred"] for r in language.identify(odd, model).collect()} == {"und"}
    assert language.identify(odd.filter("false"), model).count() == 0


# -- toxicity ------------------------------------------------------------------

CLEAN = [a + b for a in ("ba", "lo", "mi", "ne", "tu") for b in ("ra", "ki", "so", "del", "mun")]


def test_toxic_words_are_found_in_new_texts(documents, spark):
    texts = [sentence(CLEAN, 80) + (" vexil zorgat " if i % 4 == 0 else " ") + sentence(CLEAN, 40) for i in range(240)]
    labelled = documents(texts).withColumn("toxic", ((F.col("doc_id") - 1) % 4 == 0).cast("int"))
    model = toxicity.train(labelled)
    new = documents([sentence(CLEAN, 300) + (" zorgat vexil " if i % 2 else " ") + sentence(CLEAN, 300) for i in range(20)])
    found = by_id(toxicity.score(new, model))
    assert sum((found[i + 1]["toxicity"] >= 0.3) == bool(i % 2) for i in range(20)) >= 18


def test_toxicity_gradients_match_differences():
    r = np.random.default_rng(0)
    x, length = r.normal(size=(5, toxicity.WINDOW, toxicity.INPUTS)).astype(np.float32), np.array([1, 7, 32, 20, 32])
    x *= (np.arange(toxicity.WINDOW) < length[:, None])[:, :, None]
    y, net = np.array([0, 1, 1, 0, 1]), toxicity.Network()
    net.p["attend"] += 0.3
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}

    def loss():
        p = toxicity._sigmoid(net.forward(x, length))
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for name, g in net.gradients(x, length, y).items():
        at = tuple(0 for _ in g.shape)
        net.p[name][at] += 1e-2
        up = loss()
        net.p[name][at] -= 2e-2
        assert g[at] == pytest.approx((up - loss()) / 2e-2, abs=2e-4), name
        net.p[name][at] += 1e-2


def test_toxicity_of_odd_rows(odd):
    model = toxicity.train(odd.withColumn("toxic", F.lit(0)))
    assert {r["toxicity"] for r in toxicity.score(odd, model).collect()} == {0.0}


# -- similar documents ---------------------------------------------------------


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_groups_equal_all_pairs(documents):
    texts = list(ODD)
    for size in (4, 5, 8, 9, 12, 20, 45, 90, 200):
        words = [f"w{R.randrange(10**6)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = words[:R.randint(size - max(1, size // 12), size)]
            for _ in range(edits):
                copy[R.randrange(len(copy))] = f"e{R.randrange(10**6)}"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, 1))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_groups(documents(texts)).collect()}
    assert found == brute_groups(rows)


def test_signatures_always_meet():
    """Two sets at the similarity limit share a signature, for every size."""
    r = np.random.default_rng(1)
    for size in [*range(4, 60), 200, 1000]:
        for _ in range(20):
            a = r.integers(1, 2**62, size).astype(np.uint64)
            gone = r.integers(0, size // 9 + 1)
            new = int((size - gone) / 0.8 - size) if r.random() < 0.5 else min(gone, int((size - gone) / 0.8) - size)
            b = np.concatenate([a[gone:], r.integers(1, 2**62, max(new, 0)).astype(np.uint64)])
            if 5 * (size - gone) < 4 * (size + max(new, 0)):
                continue
            rows = np.repeat([0, 1], [len(a), len(b)])
            sets, signs = shingle_join.signatures(rows, np.concatenate([a, b]), a[:size // 2], 2)
            assert set(signs[sets == 0]) & set(signs[sets == 1]) or set(a) == set(b), size


def test_no_documents(odd):
    assert shingle_join.similar_groups(odd.filter("false")).count() == 0


# -- packing -------------------------------------------------------------------


def test_pieces_hold_the_tokens(odd, spark):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack_documents(odd, TOKENIZER).collect()
    for i, text in enumerate(ODD, 1):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 2048 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)
    for s in {r["sequence_id"] for r in found}:
        at = 0
        for r in sorted((r for r in found if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert packing.pack_documents(odd.filter("false"), TOKENIZER).count() == 0


def fewest_bins(lengths, capacity):
    """Least number of bins, from the best end of every subset: (bins, filling of the last one)."""
    ends = [(0, capacity)] + [(len(lengths), capacity)] * (2 ** len(lengths) - 1)
    for chosen in range(1, len(ends)):
        for i, n in enumerate(lengths):
            if chosen >> i & 1:
                bins, filled = ends[chosen ^ 1 << i]
                ends[chosen] = min(ends[chosen], (bins, filled + n) if filled + n <= capacity else (bins + 1, n))
    return ends[-1][0]


def test_bins_are_as_few_as_can_be():
    cases = [([9, 8, 8, 3, 3, 3, 2], 18), ([10, 1], 10), ([5], 10)]
    cases += [([R.randint(1, top) for _ in range(R.randint(6, 11))], 20) for top in (9, 12, 20) for _ in range(25)]
    for lengths, capacity in cases:
        found = packing.complete_bins(lengths, capacity)
        assert len(found) == fewest_bins(lengths, capacity), lengths
        assert sorted(sum(found, [])) == sorted(lengths) and max(map(sum, found)) <= capacity


# -- fingerprints --------------------------------------------------------------


def test_fingerprints_add_up(documents, odd):
    a, b = "\n".join(sentence(EN, 9) + str(i) for i in range(9)), "\n".join(sentence(DE, 9) + str(i) for i in range(9))
    swapped = "\n".join(reversed(a.split("\n")))
    v = fingerprints.fingerprints(documents([a, b, a + "\n" + b, swapped]), ["doc_id"]).select("doc_id", "vector")
    one, two, both, back = (v.filter(F.col("doc_id") == i).select(F.col("vector").alias(f"v{i}")) for i in (1, 2, 3, 4))
    r = (one.crossJoin(two).crossJoin(both).crossJoin(back).select(
        (fingerprints.combined(F.col("v1"), F.col("v2")) == F.col("v3")).alias("insert"),
        (fingerprints.without(F.col("v3"), F.col("v2")) == F.col("v1")).alias("delete"),
        (F.col("v1") == F.col("v4")).alias("order"),
        fingerprints.likeness(F.col("v1"), F.col("v3")).alias("half"), fingerprints.likeness(F.col("v1"), F.col("v1")).alias("same"))).first()
    assert r["insert"] and r["delete"] and r["order"] and r["same"] == 1 and 0.3 < r["half"] < 1
    found = by_id(fingerprints.fingerprints(odd.unionAll(odd), ["doc_id"]))
    assert len(found) == len(ODD) and found[8]["fingerprint"] == found[9]["fingerprint"] != found[7]["fingerprint"]


# -- archives ------------------------------------------------------------------


def test_archives_round_trip(spark):
    big, other = "é" * 600, "b" * 2000
    pages = {1: big, 2: other, 3: big, 4: "", 5: None, 6: "short", 7: "short", 8: big, 9: "x" * 700_000}
    table = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}", t) for i, t in pages.items()], "page_id long, url string, html string")
    folder = fresh_dir(spark, "archive-test")
    index = warc.write_archives(warc.with_revisits(table), folder, "2025-01-01T00:00:00Z")
    found = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {i: 8 if i in (1, 3) else None for i in pages}
    for i, text in pages.items():
        body = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert found[i]["payload"] == (None if i in (1, 3) else body)
    assert warc.read_archives(index.filter("record = 9"), folder).first()["payload_bytes"] == 700_000
    empty = fresh_dir(spark, "archive-test")
    assert warc.read_archives(index.filter("false"), folder).count() == 0
    assert warc.write_archives(warc.with_revisits(table.filter("false")), empty, "2025-01-01T00:00:00Z").count() == 0


def test_large_archives_are_read_by_several_tasks(spark):
    pages = spark.range(60).selectExpr("id AS page_id", "'' AS url", "repeat(char(65 + id % 50), 200000) || id AS html").coalesce(1)
    folder = fresh_dir(spark, "archive-test")
    records = warc.read_archives(warc.write_archives(warc.with_revisits(pages), folder, "2025-01-01T00:00:00Z"), folder)
    assert records.rdd.getNumPartitions() > 1
    assert sorted((r.page_id, r.payload_bytes) for r in records.collect()) == [(i, 200_000 + len(str(i))) for i in range(60)]


# -- quality -------------------------------------------------------------------


def test_statistics_and_rules(documents, odd):
    texts = [sentence(EN, 40) if i % 3 else " ".join(w + "###" for w in sentence(EN, 40).split()) for i in range(150)]
    stats = quality.text_statistics(documents(texts)).withColumn("label", ((F.col("doc_id") - 1) % 3 != 0).cast("int"))
    rules = quality.learn_rules(stats, "label")
    wrong = stats.filter(quality.verdict(rules) != (F.col("label") == 1)).count()
    assert rules and wrong <= 3
    found = by_id(quality.text_statistics(odd))
    assert [found[7][c] for c in ("n_words", "n_repeat_words", "n_distinct_words")] == [60_000, 60_000, 3]
    assert all(found[i]["n_words"] == 0 for i in (1, 2, 3))
    assert quality.learn_rules(stats.filter("label = 1"), "label") == []


# -- likelihood ----------------------------------------------------------------


def test_word_probability_sums_all_segmentations():
    model = subword_lm.PieceModel({b" a": -1.0, b" ab": -2.0, b" ": -3.0}, {b"a": -1.5, b"b": -0.5, b"ab": -2.5}, -0.1, 3)
    ways = [-1.0 - 0.5, -2.0, -3.0 - 2.5, -3.0 - 1.5 - 0.5]
    assert model.word(b"ab") == pytest.approx(np.log(np.exp(ways).sum()) - 0.1)


def test_base_score_equals_counting(odd, spark):
    learned = F.col("doc_id") % 2 == 0
    found = by_id(subword_lm.score_documents(odd, learned, TOKENIZER))
    words = {i: (t or "").lower().encode().split() + [None] for i, t in enumerate(ODD, 1)}
    counts = Counter(w for i, ws in words.items() if i % 2 == 0 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in words.items():
        want = sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws)
        assert found[i]["base_score"] == pytest.approx(want) and found[i]["score"] < 0
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(ws), sum(w in counts for w in ws), n)


# -- licenses ------------------------------------------------------------------


def test_licenses_are_found_where_they_stand(documents, odd):
    apache, mit = licenses.NOTICES["Apache-2.0"], licenses.NOTICES["MIT"]
    texts = [f"Intro.\n{apache} {apache}\nEnd", apache.replace("the ", ""), mit.upper(), "the license of the under version"]
    found = by_id(licenses.scan_licenses(documents(texts)))
    assert [[x["license"] for x in found[i]["licenses"]] for i in (1, 2, 3, 4)] == [["Apache-2.0"] * 2, ["Apache-2.0"], ["MIT"], []]
    first = found[1]["licenses"][0]
    assert texts[0][first["start"]:first["end"]] == apache[:-1]
    assert {len(r["licenses"]) for r in licenses.scan_licenses(odd).collect()} == {0}


def found_licenses(documents, texts):
    found = by_id(licenses.scan_licenses(documents(texts)))
    return [[x["license"] for x in found[i + 1]["licenses"]] for i in range(len(texts))]


def test_standard_headers_and_full_texts_are_known(documents):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} License as "
              "published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        header.format("General Public", 3): "GPL-3.0",
        header.format("Lesser General Public", "2.1"): "LGPL-2.1",
        header.format("Affero General Public", 3): "AGPL-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies. " + dict(licenses.known_notices())["ISC"][200:]: "ISC",
        "To the extent possible under law, Ann has waived all copyright and related or neighboring rights to this work under CC0 1.0": "CC0-1.0",
        dict(licenses.known_notices())["Unlicense"].replace("For more information", "More"): "Unlicense",
        "Preface\n" + dict(licenses.known_notices())["GPL-2.0"].replace("Boston", "Cambridge"): "GPL-2.0",
    }
    assert found_licenses(documents, list(texts)) == [[name] for name in texts.values()]


def test_words_that_tell_licenses_apart_must_match(documents):
    texts = {
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 9.": [],
        "Licensed under the Apache License, v2.0": ["Apache-2.0"],
    }
    assert found_licenses(documents, list(texts)) == list(texts.values())
    only = {"CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    assert licenses.scan_licenses(documents(["Licensed under CC BY 4.0."]), notices=only).first()["licenses"] == []


# -- mixing --------------------------------------------------------------------


def test_raked_shares_match_targets(documents, odd):
    import pandas as pd

    cells = pd.DataFrame({"source": ["a", "a", "b", None], "lang": ["x", "y", "x", "y"], "tokens": [70, 10, 15, 5]})
    targets = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"x": 0.6, "y": 0.4}}
    weight = cells["tokens"] * mixing.rake(cells, targets)
    share = weight / weight.sum()
    assert share[:2].sum() == pytest.approx(0.5) and share[[0, 2]].sum() == pytest.approx(0.6)
    found = mixing.mix_to_targets(odd, {"source": 0.5, "lang": 0.5, "topic": 0.5}).collect()
    assert len(found) == len(ODD) and all(0 <= r["probability"] <= 1 for r in found)
    assert mixing.mix_to_targets(odd.filter("false"), {"source": 0.5}).count() == 0


def test_every_source_has_its_own_target(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "concat('s', id % 1500) AS source", "if(id % 2 = 0, 'x', 'y') AS lang", "10L AS tokens")
    found = mixing.fit_mixture(docs, mixing.tempered_targets(docs, {"source": 0.5})).toArrow()["weight"].to_pylist()
    assert len(found) == 1500 and found == pytest.approx([1.0] * 1500)


def test_tables_are_raked_like_cells_in_memory(spark):
    rows = [(i, None if i % 5 == 0 else f"s{i % 5}", "xyz"[i % 7 % 3], 1 + i * i % 50) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    targets = mixing.tempered_targets(docs, {"source": 0.5, "lang": 0.7})
    weights = [{(r["source"], r["lang"]): r["weight"] for r in mixing.fit_mixture(docs, targets, local=n).collect()} for n in (0, 1_000)]
    assert weights[0] == pytest.approx(weights[1], rel=1e-4)
    sampled = mixing.sample_documents(docs, mixing.fit_mixture(docs, targets), 0.5).collect()
    assert sum(r["tokens"] * r["probability"] for r in sampled) == pytest.approx(sum(r["tokens"] for r in sampled) / 2)


def test_topic_centres_are_means_of_all_documents(spark):
    docs = spark.range(9_000).selectExpr("id AS doc_id", "concat_ws(' ', if(id % 2 = 0, 'cat dog', 'tax law'), id % 977) AS text")
    counted = mixing.with_word_counts(docs).cache()
    centres = mixing.topic_centres(counted, topics=2)
    found = mixing.with_topics(counted, centres).toArrow()
    x = mixing._vectors(found["words"].combine_chunks())
    for k in (0, 1):
        total = x[found["topic"].to_numpy() == k].sum(0)
        assert centres[k] == pytest.approx(total / np.linalg.norm(total), abs=1e-6)


# -- pipeline ------------------------------------------------------------------


def test_pipeline_stages_keep_columns(spark, odd, sf0001):
    import corpus_pipeline

    docs = odd.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"), F.lit("x").alias("url"),
                      *[F.lit(7).alias(c) for c in ("toxic", "toxicity", "score", "lang_pred", "topic", "kept", "weight")])
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf0001)
        assert out.count() <= docs.count() or name == "packing"
        if k < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        assert stage(spark, docs.filter("false"), sf0001).count() == 0


def test_pipeline_keeps_documents_without_language_or_id(spark):
    import corpus_pipeline

    rows = [(1, "some plain words", None, "web", 16), (None, "other words here", None, "web", 16), (3, "12 !?", None, "web", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identified(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, None}
    for stage in (corpus_pipeline.unlike, corpus_pipeline.mixed):
        assert None in {r["doc_id"] for r in stage(spark, kept, "").collect()}


def test_rules_need_support_among_held_back_rows(spark):
    docs = spark.createDataFrame([(i, "plain words of a clean text " * 5) for i in range(300)], "doc_id long, text string")
    found = quality.text_statistics(docs).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    # Three bad rows, none of them held back, that one statistic sets apart.
    bad = [r["doc_id"] for r in found.filter("part != 0").orderBy("doc_id").limit(3).collect()]
    is_bad = F.col("doc_id").isin(bad)
    rows = found.withColumns({"n_symbols": F.when(is_bad, 90).otherwise(F.col("n_symbols")).cast("long"), "label": (~is_bad).cast("int")})
    assert quality.learn_rules(rows, "label") == []
