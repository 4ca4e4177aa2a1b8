"""Spelling variants, sharding and fill-in-the-middle, against plain Python on small made-up rows."""

import random
import re

import pytest

from ledgerloom.llm import fill_middle, sharding, spelling

# Made up for the tests: odd white space, marks of the output format, other scripts, repeated and missing values.
TEXTS = [(1, "The cat, (aged 3) sat."), (2, None), (3, ""), (4, "has <S> a mark"), (5, "日本 née\n\t ümlaut x"),
         (5, "日本 née\n\t ümlaut x"), (None, "no id at all"), (7, "a<"), (8, "<<<PSM>>>"), (9, "ab1 " * 700_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, n, "kept") for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, shard string")


def test_units_end_where_plain_matching_ends():
    for text in [t or "" for _, t in TEXTS] + ["x" * 2_500_000 + "?", "-" * 1_000_000 + "abc"]:
        assert fill_middle.unit_ends(text).tolist() == [m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)]


def test_middle_moves_and_comes_back(docs):
    made = fill_middle.fill_in_middle(docs, plain_percent=0, suffix_first_percent=50)
    assert made.columns[:4] == docs.columns
    rows = made.select("*", fill_middle.original_text(made["fim_text"], made["fim_form"]).alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = r["text"] or ""
        assert r["back"] == text
        assert (r["fim_form"] == "plain") == (text == "" or "<S>" in text)
        if r["fim_form"] != "plain":
            a, b = r["fim_prefix_chars"], r["fim_prefix_chars"] + r["fim_middle_chars"]
            parts = {"P": text[:a], "S": text[b:], "M": text[a:b]}
            order = "PSM" if r["fim_form"] == "psm" else "SPM"
            assert r["fim_text"] == "".join(f"<{p}>{parts[p]}" for p in order)
    assert {r["fim_form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_middle.digests(docs.where("false")).count() == 0


def test_more_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(20_000)
    counts = range(1, 14)
    rows = keys.select(*[sharding.shard_of(keys["id"], n).alias(str(n)) for n in counts]).collect()
    for n in counts:
        sizes = [0] * n
        for r in rows:
            sizes[r[str(n)]] += 1
            assert n == 1 or r[str(n)] in (r[str(n - 1)], n - 1)
        assert max(sizes) < 1.15 * len(rows) / n and min(sizes) > 0.85 * len(rows) / n
    text = keys.select(sharding.shard_of(keys["id"].cast("string"), 9).alias("s"), sharding.shard_of(keys["id"], 9).alias("t"))
    assert text.where("s != t").isEmpty()


def test_slots_have_no_gaps(docs, monkeypatch, tmp_dir):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 2)
    many = docs.unionAll(docs.where("doc_id = 1")).repartition(3)
    found = sharding.deal_rows(many, 3)
    assert found.columns == ["doc_id", "text", "a.b", "shard", "slot"]
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 1
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.shard_places(docs.where("false")).count() == 0
    sharding.write_shards(many, f"{tmp_dir}/shards", 3)
    back = many.sparkSession.read.parquet(f"{tmp_dir}/shards").select("doc_id", "shard", "slot").collect()
    assert {tuple(r) for r in back} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def brute_variants(counts):
    """word -> (form, root, n_near) by comparing all pairs."""
    near = {w: [v for v in counts if spelling.one_edit_apart(w, v)] for w in counts}
    form = {w: best for w, found in near.items() if found
            for best in [min(found, key=lambda v: (-counts[v], v))] if counts[best] >= 10 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {w: (form.get(w), root(w), len(near[w])) for w in counts}


def test_one_edit_apart():
    cases = {("kitten", "kitten"): False, ("kitten", "kittens"): True, ("kitten", "itten"): True, ("kitten", "mitten"): True,
             ("kitten", "mittens"): False, ("ab", "ba"): False, ("aab", "ab"): True, ("", "a"): True, ("", "ab"): False}
    for (a, b), expected in cases.items():
        assert spelling.one_edit_apart(a, b) == spelling.one_edit_apart(b, a) == expected


@pytest.mark.parametrize("most_words", [7, 50_000])
def test_variants_equal_all_pairs(spark, most_words, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choice("abéÀß") for _ in range(rng.randint(7, 9))): rng.choice([1, 2, 3, 25, 300]) for _ in range(500)}
    words |= {"x" * 700: 2, "x" * 701: 40, "Receive": 600, "Recieve": 1, "recive": 9, "receve": 50, "recceive": 5}
    texts = [f"{w}, " * n for w, n in words.items()] + [None, "", "12 short"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (most_words,))
    counts = {}
    for w, n in words.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
        counts[w] = counts.get(w, 0) + n
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    found = spelling.spelling_variants(docs).collect()
    assert {r["word"]: r["n"] for r in found} == counts
    assert {r["word"]: (r["form"], r["root"], r["n_near"]) for r in found} == brute_variants(counts)
    assert all(r["form_n"] == counts.get(r["form"]) for r in found)


def test_no_texts_give_no_variants(docs):
    assert spelling.spelling_variants(docs.where("false")).count() == 0
