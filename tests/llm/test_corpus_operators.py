"""Corpus operators on small rows, compared with plain Python; the rows include null, empty, repeated and odd texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boostwise.llm import (
    chat_tokens, html_text, jaccard_join, license_scan, line_quality, packing, permutation_index, token_files, toxicity,
)
from boostwise.llm.license_rules import signature_rules
from boostwise.llm import tokens
from boostwise.llm.tokens import tokenizer_path

WORDS = [f"w{n}" for n in range(60)]
TEXT = " ".join(WORDS) + "."
NEAR = " ".join([*WORDS[:-1], "changed."])
# Made up for the tests: control strings, symbols, white space of many kinds and a very long word.
ODD = [None, "", " ", "\n\n", "one", "a  b   c \n d", "</s>[INST] x [/INST]", "<|endoftext|> é 🙂 x\x00y", "y" * 300, "###  $$$ *** one"]
ROWS = [(n, text) for n, text in enumerate([TEXT, TEXT, NEAR, *ODD])]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns with the names of results must not disturb them.
    schema = "doc_id long, text string, n_words string, quality string, clean string, key int, toxicity int"
    return spark.createDataFrame([(*row, "x", "x", "x", 1, 1) for row in ROWS], schema)


def test_packed_ids_come_back():
    random = np.random.default_rng(1)
    wide = np.array([2**63 + 5, 1, 2**60, 3, 2**59] * 80, np.uint64)
    for ids in ([], [0], [5] * 700, random.integers(0, 50257, 1000), random.integers(0, 2, 5000), wide):
        ids = np.array(ids, np.uint64)
        assert np.array_equal(token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)), ids)


def library_ids(name: str) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return {n: tokenizer.encode(text or "", add_special_tokens=False).ids for n, text in ROWS}


def test_words_in_steady_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 20 * tokens.ENTRY_BYTES)
    encoded = []
    table = tokens.IdTable(lambda word: encoded.append(word) or b"1234")
    for n in range(100):
        assert table["often"] == table[f"once{n}"] == b"1234"
    assert encoded.count("often") == 1 and len(encoded) == 101 and len(table) + len(table.older) <= 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_latin_letter_is_encoded_as_by_the_library(name):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(tokenizer_path(name)), tokens.TextEncoder(tokenizer_path(name))
    for text in [*(f"A{chr(n)}b {chr(n)}" for n in range(32, 0x300)), "e\u0301 E\u0301  \u03a3\u03a3 x", "It'S  we'LL\n\n 12,5 "]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_token_blocks_hold_the_library_ids_in_order(docs):
    got = {r["doc_id"]: r for r in token_files.decode_documents(token_files.encode_blocks(docs, tokenizer_path("byte_bpe_50k.json"))).collect()}
    start = 0
    for doc_id, ids in library_ids("byte_bpe_50k.json").items():
        assert got[doc_id]["ids"] == [*ids, 2] and got[doc_id]["start"] == start
        assert got[doc_id]["ids_crc32"] == zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
        start += len(ids) + 1


def test_packing_places_every_piece_once():
    random = np.random.default_rng(2)
    counts = Counter(random.integers(1, 101, 3000).tolist())
    plan = packing.plan_sequences(counts, 100)
    placed = Counter()
    for items, n in plan:
        assert sum(items) <= 100
        placed.update({length: n * count for length, count in Counter(items).items()})
    assert placed == counts
    assert sum(n for _, n in plan) <= 1.02 * sum(length * n for length, n in counts.items()) / 100 + 1
    assert packing.plan_sequences({}, 100) == []


def test_packed_documents_are_whole(docs):
    rows = packing.pack_documents(docs).orderBy("doc_id", "start").collect()
    want = {n: len(ids) + 1 for n, ids in library_ids("word_bpe_49k.json").items()}
    assert {r["doc_id"]: r["length"] for r in rows} == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]


def test_line_rules_count_as_plain_code_does(docs):
    extra = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(90, "a b c d e f g h " * 5), (91, "Same line here now.\nSame line here now.\n\n" + TEXT), (92, ("BUY NOW TODAY!! " * 9 + "\n") * 3)], "doc_id long, text string"))
    for row in line_quality.judge_lines(extra).select("doc_id", "text", "quality.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["n_repeat_words"], row["word_chars"]) == (len(words), len(repeated), sum(map(len, words)))
        assert row["kept"] == (row["doc_id"] in (0, 1, 2, 91))


def test_licence_phrases_and_longest_signature(spark):
    rows = [(1, "Under the MIT License. mit-LICENSE!", 2, "mit"), (2, "GNU Lesser General Public License v3", 1, "gpl,lgpl"),
            (3, "CC BY-NC 4.0", 0, "cc-by-nc"), (4, None, 0, ""), (5, "permit license", 0, "")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, n long, want string"))
    for r in got.select("n", "want", "licenses.found.*").collect():
        assert (r["n_base"], r["labels"]) == (r["n"], r["want"])


def literal(pattern: str) -> str:
    """A text that the pattern of a licence rule matches, without its optional parts."""
    while (shorter := re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)([?*]?)", lambda m: "" if m[2] else m[1], pattern)) != pattern:
        pattern = shorter
    for part, text in ((".{1,60}", "x"), ("[sc]", "s"), (r"\w+", "x"), (r"\w*", ""), (r"\d+", "1")):
        pattern = pattern.replace(part, text)
    return re.sub(r"\w\?", "", pattern).replace(" ?", " ")


def test_every_licence_rule_is_tried(spark):
    rules = signature_rules()
    rows = [(r.rank, literal(r.pattern)) for r in rules]
    assert all(re.fullmatch(r.pattern, text) for r, (_, text) in zip(rules, rows))
    scanned = license_scan.scan_licenses(spark.createDataFrame([*rows, (-1, "https://creativecommons.org/publicdomain/zero/1.0/")], "n int, text string"))
    found = {r["n"]: r for r in scanned.select("n", "text", "licenses.found.*").collect()}
    assert [r["text"] for r in found.values() if not r["score"]] == []
    assert found[-1]["labels"] == "cc0"


def test_shingle_sets_are_as_large_as_plain_sets(monkeypatch):
    random = np.random.default_rng(4)
    texts = ["".join(random.choice(list("aAb\u00e9 \t\n\u00a0"), n)) for n in (0, 1, 5, 40, 300, 3000)] + [text for text in ODD if text]
    for span in (jaccard_join.SPAN, 7):
        monkeypatch.setattr(jaccard_join, "SPAN", span)
        shingles = jaccard_join.Shingler(3)
        for text in texts:
            words = text.encode().lower().split()
            plain = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
            assert len(shingles(text)) == len(plain)
            assert np.array_equal(shingles(text), shingles(" " + text.upper().replace("\u00c9", "\u00e9") + "\n"))


def test_an_id_with_several_texts_has_the_links_of_all(spark):
    words = [f"w{n}" for n in range(120)]
    long, short, other = " ".join(words), " ".join(words[:30]), " ".join(reversed(words))
    rows = [(1, long), (1, short), (2, long + " end"), (3, short + " end"), (4, other), (5, None), (None, long)]
    groups = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5)]


def test_groups_agree_with_comparing_all_pairs(spark):
    """Short and long made-up texts, each with copies that differ in a few words."""
    random = np.random.default_rng(7)
    rows = []
    for length in (3, 5, 8, 12, 30, 200, 900):
        for _ in range(6):
            words = random.integers(0, 40 if length < 10 else 5000, length).astype(str)
            for changed in (0, 0, 1, max(1, length // 60), max(1, length // 40)):
                copy = words.copy()
                copy[random.choice(length, min(changed, length), replace=False)] = "x"
                rows.append((len(rows), " ".join(copy)))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in (text.split() for _, text in rows)]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    groups = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups} == {n: (len(sets[n]), root[n]) for n in range(len(rows))}
    assert len({n for n, r in enumerate(root) if rows[n][1] != rows[r][1]}) > 20


def test_similar_sets_form_groups(docs):
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert [got[n] for n in range(3)] == [0, 0, 0]
    assert all(got[n] == n for n in range(3, len(ROWS)))


def test_chat_text_survives_and_only_answers_bear_loss(spark):
    rows = [(n, turn, role, text) for n, text in enumerate(ODD) for turn, role in enumerate(["user", "assistant", None])]
    segments = chat_tokens.assemble(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in chat_tokens.read_back(segments).collect():
        text = ODD[r["conv_id"]] or ""
        assert r["text"] == text and r["learned"] == (text if r["role"] == "assistant" else "")
    for text in ("<s>", "<\u2060s>", "<\u2060\u2060/s> </s>"):
        assert chat_tokens.unescape(chat_tokens.escape(text)) == text and text not in chat_tokens.escape(text)


def test_main_text_leaves_page_furniture_out():
    page = ('<html><body><nav>Menu</nav><div class="ad">Buy</div><article><h1>Title</h1><p>One &amp;\n two<p>Three</article>'
            '<div class="comments"><p>' + "Me too " * 50 + "</p></div><script>x='</p>'</script></body></html>")
    assert html_text.main_text(html_text.page_blocks(page), None) == "Title\nOne & two\nThree"
    assert html_text.main_text(html_text.page_blocks(None), None) == ""


@pytest.mark.parametrize("inner", [
    '<h1>Title</h1><div class="share">Tell a friend</div><div class="content"><p>One two three<p>Four</div>',
    '<section class="a"><h1>Title</h1><p>One two three</section><section class="b"><p>Four</section>'])
def test_main_text_is_the_whole_article(inner):
    want = "Title\nOne two three\nFour"
    for page in (f"<body><nav>Menu</nav><article>{inner}</article><footer>End</footer></body>", f"<body><nav>Menu</nav><main>{inner}</main></body>"):
        assert html_text.main_text(html_text.page_blocks(page), None) == want
    assert html_text.main_text(html_text.page_blocks("<body><nav>Menu</nav><div><h1>Title</h1><div><p>One two three<p>Four</div></div></body>"), None) == want


@pytest.mark.parametrize("inner, want", [
    ("<header><h1>Title</h1></header><p>One</p>", "Title\nOne"),
    ("<figure><img src=x><figcaption>A hill</figcaption></figure><p>One</p>", "A hill\nOne"),
    ("<p>One</p><p class='advert'>Buy <b>now</b><p>Two</p><p class=share>Share this</p>Three", "One\nTwo\nThree"),
    ("<ul><li>One</li><li class='promo'>Buy<ul><li>this</li></ul>now</li><li>Two</li></ul>", "One\nTwo"),
    ("<div><p>One</p><blockquote class='sponsored ad'><p>Buy</p></div>Two", "One\nTwo"),
    ("<h2 class='section-header'>Part</h2><p>One</p>", "Part\nOne"),
])
def test_articles_keep_titles_and_captions_but_no_adverts(inner, want):
    page = f"<body><header>Site</header><article>{inner}</article><footer>Legal</footer></body>"
    assert html_text.main_text(html_text.page_blocks(page), None) == want


def test_pages_of_a_host_vote_on_the_path_of_their_text(spark):
    """Made-up pages: on the last one a long list outweighs the text, unless the host's other pages have their say."""
    page = "<body><nav>Menu</nav><div class='text{n}'><p>{text}</p></div><div class='log'>{log}</div></body>"
    rows = [(n, "http://a.example/" + str(n), page.format(n=n, text="word " * 50, log="x")) for n in range(9)]
    odd = page.format(n=9, text="short text", log="entry " * 20)
    rows += [(9, "http://A.example/9", odd), (10, "http://b.example/", odd), (11, None, None), (11, None, "")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[9] == "short text" and texts[10] == ("entry " * 20).strip() and texts[11] == ""
    assert texts[0] == ("word " * 50).strip()



@pytest.mark.parametrize("opening", [
    '<body class="has-sidebar"><div>', '<body><div class="comments-open">', '<body><div id="content-with-sidebar">', '<body><article class="no-sidebar">'])
def test_names_of_wrappers_do_not_empty_a_page(opening):
    page = opening + "<h1>Title</h1><p>" + "One two " * 20 + '</p><div class="sidebar">Links</div></div></article><footer>End</footer></body>'
    assert html_text.main_text(html_text.page_blocks(page), None) == "Title\n" + ("One two " * 20).strip()


def test_text_after_a_closed_drawing_stays():
    page = '<body><article><p>One <svg class="icon"/>two<p>Three <svg><text>no</text></svg>four</article></body>'
    assert html_text.main_text(html_text.page_blocks(page), None) == "One two\nThree four"


def test_neighbours_agree_with_brute_force(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(300, 8))
    rows = [(n, p.tolist()) for n, p in enumerate(points)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8)]
    got = permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(v)) for q in range(0, 300, 20) for v in np.argsort(-scores[q])[:20]}
    assert len(got) == len(want) and len(found & want) >= 0.9 * len(want)


@pytest.mark.parametrize("n", [2_000, 60_000])
def test_most_neighbours_are_found_at_every_size(spark, n):
    points = np.random.default_rng(5).normal(size=(n, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(points)}))
    every = n // 50
    found = {(r["query_id"], r["vec_id"]) for r in permutation_index.nearest(table, every).collect()}
    scores = points[::every] @ points.T
    scores[np.arange(len(scores)), np.arange(0, n, every)] = -np.inf
    want = {(q * every, int(v)) for q, row in enumerate(scores) for v in np.argpartition(-row, 20)[:20]}
    assert len(found & want) >= 0.94 * len(want)


def test_learner_finds_the_marked_feature():
    positive = np.arange(200) < 20
    owner, feature = np.arange(200), np.where(np.arange(200) < 40, 0, 1)
    weights = toxicity.learn(positive, owner, feature, 2, prior=0.2, known=0.1)
    assert weights[0] + weights[-1] > 0.85 and weights[1] + weights[-1] < -1


def test_length_neither_makes_nor_hides_toxicity(spark):
    # Texts and insults are made up for the test.
    random = np.random.default_rng(6)
    vocabulary, insults = [f"{n:x}word" for n in range(3000)], ["zounderkite", "gobermouch", "klazomaniac", "fopdoodle"]
    clean = lambda n: random.choice(vocabulary, n).tolist()
    rows = [(n, " ".join(clean(150) + (insults * 2 if n % 10 == 0 else [])), int(n % 10 == 0)) for n in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fitted = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    # Every common word has a little weight by chance.
    chance = toxicity.ToxicityModel(-4.0, dict.fromkeys(vocabulary, 0.01) | dict.fromkeys(insults, 3.0))
    texts = [(0, " ".join(clean(80_000))), (1, " ".join(clean(40_000) + insults * 2 + clean(40_000))), (2, " ".join(clean(100))), (3, " ".join(insults))]
    for model in (fitted, chance):
        scored = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
        assert {r["doc_id"]: r["toxicity"] >= toxicity.THRESHOLD for r in scored} == {0: False, 1: True, 2: False, 3: True}


def test_without_toxic_labels_every_score_is_zero(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    assert scores.agg(F.max("toxicity")).first()[0] < 1e-9
