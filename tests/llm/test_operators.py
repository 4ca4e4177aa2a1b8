"""Operators that prepare training text, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import (bpe, chat, exact_dedup, html_text, language_id, licenses, nearest, packing,
                            simhash)
from ledgerloom.llm.components import connected_components

# Made up for the tests: plain sentences, control strings, odd white space and characters.
LONG = " ".join(f"word{i}" for i in range(70))
TEXTS = [(1, "The cat sat on the mat."), (2, "The  cat sat\ton the\nmat."), (3, None), (4, ""), (None, "A null id"),
         (5, "<|endoftext|> it's 12 ½ 日本 \x1c x  \n y"), (5, "The cat sat on the mat."), (6, f"Start. {LONG} end"),
         (7, f"Quite another line {LONG}\nKeep this."), (8, "x" * 5_000), (9, "MIT? Released under the MIT License. Yes")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i != 5 else None, n, "kept") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, kept string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_packing(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, max_tokens=64, keep_ids=True).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        texts.setdefault(r["doc_id"], []).extend(r["ids"])
    for doc_id, text in TEXTS:
        if doc_id != 5:
            assert texts[doc_id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for number in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == number), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert packing.pack_documents(none).count() == 0


def test_best_fit_fills_bins():
    bins = packing.best_fit(np.array([5, 5, 4, 6, 3, 7]), 10)
    assert len(set(bins.tolist())) == 3


def test_exact_copies(docs, none):
    found = exact_dedup.find_exact_copies(docs).collect()
    assert len(found) == len(TEXTS)
    group = [r for r in found if r["group_size"] == 3]
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in group} == {(1, 1, True), (2, 1, False), (5, 1, False)}
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["row"] for r in kept.collect()) == [0, 2, 4, 5, 7, 8, 9, 10]
    assert exact_dedup.find_exact_copies(none).count() == exact_dedup.drop_exact_copies(none).count() == 0


def test_chat_reads_back(spark):
    said = [(1, 0, "user", "<|turn|>x<\\|more|><"), (1, 1, "user", None), (1, 2, "assistant", "|> <|end|> é"),
            (1, 2, None, ""), (None, None, "assistant", "a")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(turns)
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in made.select(
        "conv_id", chat.read_turns(made["formatted"]).alias("turns")).collect()}
    assert read == {1: [("user", "<|turn|>x<\\|more|><"), ("user", ""), ("", ""), ("assistant", "|> <|end|> é")],
                    None: [("assistant", "a")]}
    digest = chat.conversation_digests(turns).where("conv_id = 1").first()
    assert digest["loss_sha256"] == hashlib.sha256("|> <|end|> é".encode()).hexdigest()


def test_byte_pairs_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, own = Tokenizer.from_file(path), bpe.BytePairCodec(path)
    for _, text in [*TEXTS, (0, "a   b \n \n c  "), (0, "\n \n b"), (0, " 'S don't"), (0, "\0 a")]:
        ids = own.encode(text or "")
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == (text or "")
    back = bpe.decode_ids(bpe.encode_texts(docs)).select("text", "decoded").collect()
    assert all((r["text"] or "") == r["decoded"] for r in back)
    assert bpe.round_trip_digests(none).count() == 0


def test_simhash_links_equal_brute_force(docs, none):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1_500, dtype=np.uint64)
    near = base[:600] ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
    points = np.unique(np.concatenate([base, near, near[:200] ^ np.uint64(3)]))
    pairs = {(int(a), int(b)) for part in simhash.close_links(points, 2, leaf=100) for a, b in zip(*part)}
    root = {int(p): int(p) for p in points}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        assert (a ^ b).bit_count() <= 64
        root[max(top(a), top(b))] = min(top(a), top(b))
    for a, b in np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 2):
        assert top(int(points[a])) == top(int(points[b]))
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS)
    assert {r["component_id"] for r in found if r["fingerprint"] == "0" * 16} == {3}
    assert simhash.near_duplicates(none).count() == 0


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (None, 3), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_language_of_held_out_texts(spark, data_root, none):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language_id.predict_corpus(rows).join(rows, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "the")], "doc_id long, text string")
    learnt = language_id.learn_languages(rows)
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, learnt).orderBy("doc_id").collect()][:2] == ["und"] * 2
    assert language_id.predict_corpus(none).count() == 0


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    rows = [(1, "The cat", None), (2, "12 !", None), (3, None, None), (4, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()} == {1, 4}


def test_nearest_equal_brute_force(spark):
    points = np.random.default_rng(1).standard_normal((400, 16))
    points[50:60] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell_rows=100)
    same = points.astype(np.float32).astype(float)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    for query in range(0, 400, 100):
        far = np.sqrt(((same - same[query]) ** 2).sum(1))
        far[query] = np.inf
        assert [got[query, k] for k in range(1, 11)] == np.lexsort((np.arange(400), far))[:10].tolist()
    assert len(got) == 40


def test_page_text(spark):
    page = ("<html><body class=ad><nav><a>Home</a></nav><div class='cookie notice'>We use cookies</div><article><h1>A &amp; B</h1>"
            "<p>Number {0} is  <b>bo</b>ld<br>here<p>Second {0}</article><div id=comments><p>First!</div><script>x</script>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(6)] + [(7, None, None), (8, "http://b.example", "")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].endswith("Number 2 is bold here\nSecond 2") and "cookies" not in found[2] and "First" not in found[2]
    assert found[7] == found[8] == ""


def _page_texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def _sentence(page, part):
    return " ".join(f"p{page}x{part}x{i}" for i in range(12))


def test_page_text_in_elements_with_misleading_names(spark):
    for opening, closing in (("<article class='no-sidebar comments-open'>", "</article>"), ("<form><div>", "</div></form>"),
                             ("<div class=sidebar>", "</div>")):
        pages = [f"<body><nav>Home</nav>{opening}<p>{_sentence(i, 0)}</p><p>{_sentence(i, 1)}</p>{closing}" for i in range(6)]
        assert _page_texts(spark, pages) == [f"{_sentence(i, 0)}\n{_sentence(i, 1)}" for i in range(6)]


def test_page_text_beside_the_largest_element(spark):
    pages = [f"<body><article><h1>Title {i}</h1><p>Intro {i}</p><div><ul><li>{_sentence(i, 0)}<li>{_sentence(i, 1)}</ul></div></article>"
             for i in range(6)]
    assert _page_texts(spark, pages) == [f"Title {i}\nIntro {i}\n{_sentence(i, 0)}\n{_sentence(i, 1)}" for i in range(6)]


def test_page_text_of_a_host_with_many_copies(spark):
    pages = [f"<body><div>Read our other pages too</div><p>{_sentence(i, 0)}</p>" for i in range(30)]
    assert set(_page_texts(spark, pages * 100)) == {_sentence(i, 0) for i in range(30)}


def test_licences(docs, none):
    assert [(r["doc_id"], r["license_id"]) for r in licenses.find_licenses(docs).collect()] == [(9, "MIT")]
    assert licenses.find_licenses(none).count() == 0


def test_rare_letters_and_long_texts_have_a_language(spark):
    profiler = language_id.Profiler()
    assert profiler.vector("\U00030001") is not None and profiler.vector("12 \U0001F600") is None
    mixed = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9FFF, 300_000)))
    assert profiler.vector(mixed).shape == (language_id.DIMENSIONS,)


def test_stages_carry_columns_of_any_name(spark):
    names = ["doc_id", "text", "lang", "source", "n_chars", "_found", "a.b", "score", "sha", "row", "spans"]
    rows = [(i, f"{w} lies in the house by the river and reads number {i}", "en", "web", 9, 1, 2, 3, 4, 5, 6)
            for i, w in enumerate("Ann Bob Cid Dora Emil Finn".split())]
    docs = spark.createDataFrame(rows + rows[:1], names)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == names
    assert {r["spans"] for r in docs.collect()} == {6}


def test_page_text_of_broken_and_deep_pages():
    # Made up to be as awkward as a page can be.
    started = time.monotonic()
    deep = "<div class=ad-free>" * 10_000 + "inside" + "</span></b></section>" * 10_000
    assert html_text.main_text(deep, set()) == "inside"
    fixed, kept = html_text.induce([deep.replace("inside", _sentence(i, 0)) for i in range(6)])
    assert not fixed and not kept
    assert html_text.main_text("<p>before" + "<a " * 350_000, set()) == "before"
    assert html_text.main_text("<p>before" + "<a title=\"" * 100_000, set()) == "before"
    assert html_text.main_text("<p>before" + "<!x" * 350_000 + ">after", set()) == "beforeafter"
    tables = ["<table>" + "".join(f"<tr><td>{k}-{i}" + "<td>x" * ((i * k) % 3) for i in range(1_000)) + "</table>" for k in range(6)]
    html_text.induce(tables)
    assert time.monotonic() - started < 20


def test_page_text_without_controls_and_inline_adverts():
    page = ("<article><p>One <button>Share</button> two <span class=ad>Buy <b>now</b></span>three</p><select><option>A</select>"
            "<p>four <a class='sponsored'>left open</p><p>a title=5\" <i title=\"x > y\">five</i></p></article>")
    assert html_text.main_text(page, set()) == "One two three\nfour\na title=5\" five"


def test_page_text_found_by_the_template_alone(spark):
    menu, end = "<div><div>Start</div><div>Shop</div></div>", "<div><div>All rights reserved</div></div>"
    pages = [f"<body><h1>Our kitchen</h1>{menu}<div><h1>Dish {i}</h1><p>{_sentence(i, 0)}</p><h2>Ingredients</h2><p>{_sentence(i, 1)}</p></div>{end}"
             for i in range(12)]
    expected = [f"Dish {i}\n{_sentence(i, 0)}\nIngredients\n{_sentence(i, 1)}" for i in range(12)]
    assert _page_texts(spark, [*pages, f"<body><h1>Our kitchen</h1>{menu}<div></div>{end}"]) == [*expected, ""]


def test_aligned_trees_keep_the_most_nodes():
    def best(a, b):
        """Simple tree matching by its definition."""
        if a.tag != b.tag:
            return 0
        left, right = a.blocks(), b.blocks()
        table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + best(x, y))
        return 1 + table[-1][-1]

    chance = random.Random(5)
    for _ in range(200):
        trees = [html_text.parse("".join(chance.choice(["<div>", "<div>", "<section>", "</div>", "</section>", "<ul>", "</ul>"])
                                         for _ in range(chance.randrange(40)))) for _ in range(2)]
        pairs = list(html_text.Alignment(trees).pairs(trees[0][0], trees[1][0]))
        assert all(a.tag == b.tag for a, b in pairs)
        assert len({id(a) for a, _ in pairs}) == len({id(b) for _, b in pairs}) == len(pairs) == best(trees[0][0], trees[1][0])
