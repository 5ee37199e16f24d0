"""The pipeline's stages on small rows made up for the tests: nulls, empty and repeated rows, near copies and clashing column names."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from boostwise.llm.jaccard_join import similar_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, clean int, toxicity double"


def prose(seed: int, n: int = 80) -> str:
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("aeioulnrst"), 6)) for _ in range(n)]
    return ". ".join(" ".join(words[at : at + 10]).capitalize() for at in range(0, n, 10)) + "."


def row(doc_id: int | None, text: str | None) -> tuple:
    return doc_id, text, "en", "here", len(text or ""), "own", 7, 0.25


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    near = prose(2).split(" ")
    near[5] = "changed"
    rows = [row(n, prose(n)) for n in range(12)] + [row(2, prose(2)), row(20, " ".join(near)), row(21, prose(3)), row(22, None), row(23, ""), row(None, prose(30))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_the_table_and_one_document_of_each_group(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert {tuple(r) for r in after.select("quality", "clean", "toxicity").distinct().collect()} == {("own", 7, 0.25)}, name
        docs = after
    assert sorted(r["doc_id"] for r in docs.where("doc_id is not null").collect()) == list(range(12))
    assert docs.where("doc_id is null").count() == 1
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == 13


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_groups_equal_those_of_comparing_all_pairs(spark):
    random = np.random.default_rng(9)
    texts = []
    for base in range(25):
        words = prose(base, int(random.integers(3, 90))).lower().split(" ")
        for _ in range(int(random.integers(1, 9))):
            changed = list(words)
            for at in random.integers(0, len(words), int(random.integers(0, 4))):
                changed[at] = f"new{random.integers(0, 3)}"
            texts.append(" ".join(changed))
    shared = prose(99, 60)
    texts += [f"{prose(100 + n, 12)} {shared}" for n in range(12)]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in (text.lower().split() for text in texts)]
    root = list(range(len(texts)))
    for a, b in ((a, b) for a in range(len(texts)) for b in range(a)):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, 4, 85).collect()}
    assert got == {n: (len(s), r) for n, (s, r) in enumerate(zip(sets, root))}
