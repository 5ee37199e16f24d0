"""Ranked search, prefix trie and line labels on small rows, against plain Python; the rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from boostwise.llm import line_labels, prefix_trie, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_hand(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    size, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    found = []
    for item_id in sorted({i for i, _ in items if i is not None}):
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, bag in bags:
            norm = 10 + 90 * sum(bag.values()) * size // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * sum(t in b for _, b in bags) + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * norm))
                        for t in wanted if t in bag)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return found


DOCS = [(n, text) for n, text in enumerate([
    None, "", " . ", "Ärger ärger ÄRGER x", "one two three", "One, TWO; three!", "one one two", "three two one", "é🙂 one\x00two\x7fthree", "w " * 5000 + "one",
    *["a copy of one text"] * 7, *(" ".join(f"w{(n * k) % 13}" for k in range(n)) for n in range(2, 30))])]
ITEMS = [(1, "one TWO"), (2, None), (3, "..."), (4, "ärger é🙂"), (5, "w1 w2 w3 one copy"), (5, "text"), (None, "one"), (6, "unheard")]


@pytest.mark.parametrize("block_terms", [500_000, 3])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    docs = [*DOCS, (None, "one two"), DOCS[4], DOCS[4]]
    # Columns with the names of intermediate results must not disturb them.
    rows = spark.createDataFrame([(*doc, 1, "x", "y") for doc in docs], "doc_id long, text string, n int, terms string, print string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for most in (3, 10):
        got = [tuple(row) for row in ranked_search.search(rows, items, most).orderBy("item_id", "rank").collect()]
        assert got == ranked_by_hand(docs, ITEMS, most)


def test_search_of_empty_tables_finds_nothing(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def test_long_texts_are_split_into_the_same_terms(monkeypatch):
    monkeypatch.setattr(ranked_search, "SPAN", 7)
    for _, text in DOCS:
        assert [t.decode() for part in ranked_search.split_terms(text) for t in part] == terms(text)


def trie_by_hand(convs: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for prefix in filter(None, members):
        children[prefix[:-1]].append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        saved[prefix] = sum(saved[c] for c in children[prefix]) + ((len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members[prefix]) if convs[c] == prefix)
        rows.append((min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children[prefix]),
                     leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("stretch", [500_000, 9, 1])
def test_trie_has_every_prefix_once(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    random = np.random.default_rng(3)
    own = {c: [(("user", "assistant")[n % 2], "x" * int(random.integers(0, 3))) for n in range(int(random.integers(1, 9)))] for c in range(60)}
    own.update({c: [("user", "same"), ("assistant", "same")] for c in range(60, 80)})
    own[80] = [("user", f"t{n}") for n in range(300)]
    rows = [(c, n if n else None, role or None, text or None, "x") for c, turns in own.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string").repartition(4)
    conv = F.col("conv_id")
    got = prefix_trie.prefix_nodes(prefix_trie.turn_paths(turns, conv - conv % 7, (conv % 4).cast("int")))
    rebuilt = {c: tuple(own[c - c % 7][: c % 4] + own[c][c % 4 :]) for c in own}
    order = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(trie_by_hand(rebuilt), key=order)


def test_trie_of_no_conversations_is_empty(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.turn_paths(turns, F.col("conv_id"), F.lit(0))).count() == 0


def test_line_marginals_equal_those_over_all_labelings():
    random = np.random.default_rng(5)
    sizes, changes = np.array([3, 1, 5, 2]), random.normal(size=(2, 2))
    odds = random.normal(size=sizes.sum())
    got = line_labels.share(np.sum(line_labels.chain_passes(odds, sizes, changes), axis=0))
    start = 0
    for size in sizes:
        part, total, good = odds[start : start + size], 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=int(size)):
            worth = np.exp(part @ labels + sum(changes[a, b] for a, b in zip(labels, labels[1:])))
            total += worth
            good += worth * np.array(labels)
        assert np.allclose(got[start : start + size], good / total)
        start += size


def quality_rows(n: int) -> list[tuple]:
    """Made-up texts: even ids are prose, odd ids are symbols and capitals."""
    random = np.random.default_rng(7)
    words = [f"{a}{b}" for a in ("ta", "ro", "mi", "len", "sto") for b in ("ne", "ra", "li", "den")]
    prose = lambda k: "\n".join(" ".join(random.choice(words, 12)).capitalize() + "." for _ in range(k))
    return [(i, prose(1 + i % 5) if i % 2 == 0 else prose(1 + i % 5).upper().replace(" ", "!! #$ ")) for i in range(n)]


def test_line_labels_tell_held_out_texts_apart(spark):
    rows = quality_rows(400)
    docs = spark.createDataFrame([(*row, "x") for row in [*rows, (1000, None), (1001, ""), (None, "one\n\n two")]], "doc_id long, text string, line_quality string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows] + [(5, None), (None, 1), (7, 3)], "doc_id long, quality int")
    model = line_labels.fit_line_labels(docs, labels)
    scored = line_labels.score_line_labels(docs, model).withColumn("held", line_labels.held_out(F.col("doc_id"))).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r["line_quality"] <= 1 for r in scored)
    held = [r for r in scored if r["held"] and r["doc_id"] < 400]
    assert len(held) > 100 and np.mean([(r["line_quality"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in held]) > 0.97
    # One bad line lowers a good text by about its share; a very long text is read to its end.
    good, bad = rows[0][1], rows[1][1].split("\n")[0]
    long = "\n".join([good] * 3000)
    score = lambda text: float(line_labels.text_scores([text], model)[0])
    assert score(long) > 0.9 and score(long + ("\n" + bad) * 6000) < 0.6


def test_without_labels_every_text_is_as_likely_good_as_bad(spark):
    docs = spark.createDataFrame(quality_rows(4), "doc_id long, text string")
    model = line_labels.fit_line_labels(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["line_quality"] for r in line_labels.score_line_labels(docs, model).collect()} == {0.5}
    assert line_labels.score_line_labels(docs.limit(0), model).count() == 0
