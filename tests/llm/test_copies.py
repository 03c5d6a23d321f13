"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cxtriage.llm import simhash
from cxtriage.llm.components import connected_components
from cxtriage.llm.exact_dedup import drop_copies, frequent_copies, mark_copies, text_digest
from tests.llm.corpora import ODD_TEXTS, prose, table


def _expected_copies(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_exact_copies_equal_brute_force(spark, support):
    # A third of the rows are one text, so that it takes the broadcast path.
    texts = ODD_TEXTS + [prose(i % 40, 20) for i in range(80)] + ["same   text", "same text"] * 25
    found = {r[0]: tuple(r)[1:] for r in mark_copies(table(spark, texts), support=support).collect()}
    assert found == _expected_copies(texts)
    kept = drop_copies(table(spark, texts), support=support)
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, x in found.items() if x[2])


def test_frequent_copies_are_found_wherever_they_stand(spark):
    # The first tenth of the rows share a text; every later row has its own.
    text = F.when(F.col("id") < 1000, "often").otherwise(F.col("id").cast("string"))
    digests = spark.range(0, 10_000, 1, 1).select("id", text_digest(text).alias("digest"))
    found = frequent_copies(digests, support=0.05).collect()
    assert [(bytes(r.digest), r.keep_id, r.group_size) for r in found] == [(hashlib.sha256(b"often").digest(), 0, 1000)]


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a  b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    for support in (0.001, 0.9):
        marks = mark_copies(rows, support=support).collect()
        assert sum(r.kept for r in marks) == 2 and len(marks) == 4
        assert {(r.doc_id, r.text) for r in drop_copies(rows, support=support).collect()} <= {(1, "a b"), (1, "a  b"), (None, "c")}
    assert mark_copies(rows.limit(0)).count() == 0 and drop_copies(rows.limit(0)).count() == 0


def _components(values, linked):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("crowd", [simhash.CROWD, 20])
def test_near_copies_equal_brute_force(spark, crowd):
    pick = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed, 150).split()
        for _ in range(12):  # near copies: one word changed
            changed = list(words)
            changed[pick.randrange(150)] = "changed"
            texts.append(" ".join(changed))
    found = simhash.near_duplicate_groups(table(spark, texts), crowd=crowd).orderBy("id").collect()
    prints = [r.fingerprint & (2**64 - 1) for r in found]
    assert prints == [simhash.fingerprint((t or "").encode()) & (2**64 - 1) for t in texts]
    assert [r.component_id for r in found] == _components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    kept = simhash.drop_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})


def test_crowded_meetings_lose_no_link(spark):
    pick = random.Random(5)
    # One dense cloud of fingerprints around a value: far more than a meeting may hold here.
    cloud = sorted({0x0F0F << 20 ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for _ in range(300)})
    signed = [x - ((x >> 63) << 64) for x in cloud]
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = simhash._links(prints, simhash.block_keys("fingerprint", 4, 7), 4, 10)
    crowds = links.filter("b is null").selectExpr("a as fingerprint").distinct()
    assert crowds.count() > 10
    rest = simhash._links(crowds, simhash.midpoint_keys("fingerprint", 4), 4, 2_500)
    found = {r.node: r.component for r in connected_components(links.filter("b is not null").unionByName(rest)).collect()}
    expected = _components(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    groups = {}
    for x, root in zip(signed, expected, strict=True):
        groups.setdefault(root, []).append(x)
    assert all(found.get(x, x) == min(g) for g in groups.values() for x in g)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}


def test_spanning_links_reach_all_close_values():
    values = np.array([0, 1, 3, 7, 3 << 40], np.int64)
    assert len(list(simhash.spanning_links(values, 1))) == 3


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(table(spark, [])).count() == 0
