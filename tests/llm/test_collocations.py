"""Collocations against counts of all phrases by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from pricewise.llm import collocations as module
from pricewise.llm.collocations import collocations


def expected(rows, least, top):
    counts, total, found = Counter(), Counter(), {}
    lower = {i: i + 32 for i in range(65, 91)}
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        held = [b for (other, *longer), b in frequent.items() if other == lang and len(longer) > len(words)
                and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if all(100 * b < 80 * a for b in held):
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, total[lang], -s) for lang, rows in found.items()
            for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)}


def test_equal_to_brute_force(documents, monkeypatch):
    monkeypatch.setattr(module, "TRIE_PHRASES", 20)  # runs are written more than once
    monkeypatch.setattr(module, "RUN_HASHES", 500)
    r = random.Random(4)
    words, gaps = ["the", "New", "york", "TIMES", "é", "of", " ", "a-b", "#"], [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "? ", "\r"]
    texts = [" ".join("new york times" if r.random() < 0.2 else r.choice(words) + r.choice(gaps) for _ in range(40)) for _ in range(90)]
    texts += [None, "", " . ", "the " * 5000]
    langs = [r.choice(["en", "de", None]) for _ in texts]
    docs = documents(texts, langs=langs).repartition(3)
    for top in (2000, 5):
        found = {tuple(row) for row in collocations(docs, least=20, top=top).collect()}
        assert found == expected(list(zip(texts, langs)), 20, top) and found


def test_tables_without_phrases(odd):
    assert collocations(odd.filter("false")).count() == 0
    assert collocations(odd.filter("doc_id < 6")).count() == 0


def test_containers_burst_and_keep_their_counts(monkeypatch):
    monkeypatch.setattr(module, "BURST", 3)
    r, trie, counts, spilled = random.Random(5), module.PhraseTrie(), Counter(), Counter()
    for _ in range(3000):
        phrase = tuple(r.randint(1, 6) for _ in range(r.randint(1, 4)))
        trie.add(phrase, 2)
        counts[phrase] += 2
        if r.random() < 0.01:
            for run in trie.spill(20):
                assert len({p[0] for p, _ in run}) == 1
                spilled.update(dict(run))
            assert trie.size <= 20
    for run in trie.spill():
        spilled.update(dict(run))
    assert spilled == counts and trie.size == 0
