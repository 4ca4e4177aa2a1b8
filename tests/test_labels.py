"""Derived labels: payer aliases, descriptions, merchants, source types, loops, risk flags."""

import os
from collections import Counter
import reference as R
from compare import norm_value
from ledgerloom.functions.matching import longest_contained
from ledgerloom.functions.text import no_space_upper
from ledgerloom.operators import labels
from ledgerloom.plans import jobs


def test_alias_chains_and_cycles(spark):
    pairs = [("A", "B"), ("B", "C"), ("C", "Root"), ("X", "Y"), ("Y", "X"), ("P", "X"), ("Q", "Solo")]
    got = {r["alias"]: (r["root"], r["hops"], r["cyclic"]) for r in
           labels.resolve_payer_aliases(spark.createDataFrame(pairs, "alias string, canonical string")).collect()}
    assert got == R.resolve_aliases(pairs)
    assert got["A"] == ("Root", 3, False) and got["P"] == (None, None, True) and got["Q"] == ("Solo", 1, False)


def test_long_chain_resolves(spark):
    pairs = [(f"a{i}", f"a{i + 1}") for i in range(40)] + [("a40", "End")]
    got = {r["alias"]: (r["root"], r["hops"]) for r in
           labels.resolve_payer_aliases(spark.createDataFrame(pairs, "alias string, canonical string")).collect()}
    assert got["a0"] == ("End", 41) and got["a39"] == ("End", 2)


def test_longest_match_both_strategies(spark):
    dim = spark.createDataFrame([("FOOD HOP", "p1"), ("FOODHOP", "p2"), ("HOP", "p3"), ("foodhop", "p4"), ("", "p5")],
                                "alias string, canonical string")
    texts = spark.createDataFrame([("x FOODHOP PAYOUT",), ("HOPS",), ("nothing",), (None,)], "t string") \
        .withColumn("n", no_space_upper("t"))
    small = {r["t"]: (r["m"]["orig"] if r["m"] else None) for r in
             longest_contained(texts, "n", dim, "alias", ["canonical"], "m").collect()}
    large = {r["t"]: (r["m"]["orig"] if r["m"] else None) for r in
             longest_contained(texts, "n", dim, "alias", ["canonical"], "m", max_inline=1).collect()}
    assert small == large == {"x FOODHOP PAYOUT": "FOOD HOP", "HOPS": "HOP", "nothing": None, None: None}


def test_clean_descriptions_matches_reference(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    al = R.table(d, "payer_aliases")
    res = R.resolve_aliases([(a["alias"], a["canonical"]) for a in al])
    want = []
    for r in R.table(d, "ledger"):
        n = R.whitespace_free_upper(r["description_raw"])
        c = sorted(((-len(R.whitespace_free_upper(a["alias"])), a["alias"]) for a in al
                    if n is not None and R.whitespace_free_upper(a["alias"]) in n)) if n else []
        alias = c[0][1] if c else None
        want.append((r["user_id"], r["txn_seq"], alias, res[alias][0] if alias else None))
    got = [(r["user_id"], r["txn_seq"], r["alias"], r["counterparty"]) for r in jobs.clean_descriptions(spark, d).collect()]
    assert Counter(map(lambda t: tuple(norm_value(x) for x in t), got)) == \
        Counter(map(lambda t: tuple(norm_value(x) for x in t), want))
