"""Joined documents against a comparison of all pairs.  All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import families, ngram_join
from gaugeworks.llm.graph import components
from gaugeworks.llm.ngram_join import _candidates, _postings, joined_documents


def ngrams(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def groups(sets, percent=85):
    """The smallest index that each set reaches over links."""
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and group[a] != group[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    out = []
    for size in (4, 9, 40, 150, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 4, 6, 8):
            base = edited(rng, base, changes) if changes < 3 else base  # chains, whose ends are unlike
            out.append(" ".join(edited(rng, base, changes // 2)))
    return out + ["a b", "A  B", "b a", "", None, " \n", "a " * 50, "a " * 60, "É é", "é é"]


@pytest.mark.parametrize("block, pivots", [(1024, 8), (3, 1), (2, 2)])
def test_all_links_are_found(spark, monkeypatch, texts, block, pivots):
    monkeypatch.setattr(families, "BLOCK", block)
    monkeypatch.setattr(families, "PIVOTS", pivots)
    sets = [ngrams(t) for t in texts]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(3)
    got = sorted(map(tuple, joined_documents(docs).collect()))
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, groups(sets)))]


def test_postings_are_shuffled_once(spark, monkeypatch, texts):
    class Reached(Exception):
        pass

    def reached(edges):
        raise Reached(edges._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(ngram_join, "components", reached)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        with pytest.raises(Reached) as plan:
            joined_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert str(plan.value).count("Exchange hashpartitioning(posting") == 1


def test_entries_carry_a_posting_and_a_short_name_only(spark):
    posted = spark.createDataFrame([(1, [2, 3])], "node long, postings array<long>")
    plan = _candidates(posted)._jdf.queryExecution().executedPlan().toString()
    sent = re.search(r"Exchange hashpartitioning\(posting.*\n.*Project \[(.*)\]", plan)[1].split(", ")
    assert [c.split("#")[0] for c in sent] == ["posting", "a"]
    assert _candidates(posted).schema["a"].dataType.simpleString() == "int"


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_links_between_nodes_of_one_short_name(spark, monkeypatch, texts, bits):
    monkeypatch.setattr(ngram_join, "_short", lambda node: F.pmod(node, F.lit(2**bits)).cast("int"))
    sets = [ngrams(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in joined_documents(docs).sort("doc_id").collect()] == groups(sets)


def test_components_of_long_chains(spark):
    rng = random.Random(4)
    names = rng.sample(range(-10**6, 10**6), 300)
    chains = [names[:200], names[200:298], names[298:]]
    edges = [(a, b) for c in chains for a, b in zip(c, c[1:])] + [(names[5], names[5])]
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(n, min(c)) for c in chains for n in c}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_sets_share_a_posting():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 100, 333, 1000] * 5:
        a = np.unique(rng.integers(0, 2**64 - 1, size, np.uint64, endpoint=True))
        lost = rng.integers(0, len(a) - -(-85 * len(a) // 100) + 1)
        b = np.sort(rng.permutation(a)[lost:])
        assert 100 * len(b) >= 85 * len(a)
        hashes, owners = _postings([a, b])
        assert set(hashes[owners == 0]) & set(hashes[owners == 1])


def test_odd_tables(spark):
    assert joined_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "one two three four five"), (3, "one two three four five"), (3, "other"), (3, None)]
    got = joined_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0), (3, 0, 3), (3, 1, 3), (3, 2, 0)]
