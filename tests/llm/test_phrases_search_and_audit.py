"""Collocations, exact search and the filter audit against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cxtriage.llm.collocations import collocations
from cxtriage.llm.exact_search import top_matches
from cxtriage.llm.filter_audit import FILTERS, audit_filters
from tests.llm.corpora import ODD_TEXTS, prose


def _expected_collocations(rows, least, top, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        kept = []
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        for p in candidates:
            inside = any(
                len(q) > len(p) and f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q in candidates
            )
            if not inside:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("least, top", [(5, 2000), (3, 7)])
def test_collocations_equal_brute_force(spark, least, top):
    texts = [prose(i, 60) for i in range(60)] + ["Ja, the Old bridge.\nthe old\tbridge over à é Äb Äb\x0bx! " * 6, "a a a a a a a a\xa0b \x1c c"] * 3 + ODD_TEXTS[:8]
    rows = [(t, ["en", "fr", None, "und"][i % 4]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(t, l, "x", 1) for t, l in rows], "text string, lang string, phrase string, n int")
    assert {tuple(r) for r in collocations(docs, least, top=top).collect()} == _expected_collocations(rows, least, top)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs).collect() == []
    assert collocations(spark.createDataFrame([(None, None), (" ,;", "en")], docs.schema), 1).collect() == []


def _expected_matches(queries, rows, k, scale=256):
    def integers(v):
        return None if v is None or any(x is None or not np.isfinite(x) for x in v) else [int(np.floor(scale * x)) for x in v]

    def fits(w):  # scores of longer vectors might pass 64 bits
        return w is not None and sum(x * x for x in w) <= 2**61

    usable = [(i, w) for i, v in rows if i is not None and fits(w := integers(v))]
    found = Counter()
    for i, v in queries:
        if i is None or not fits(q := integers(v)):
            continue
        best = sorted((-sum(a * b for a, b in zip(q, w)), j) for j, w in usable if j != i)[:k]
        found.update((i, rank, j, -s) for rank, (s, j) in enumerate(best, 1))
    return found


@pytest.mark.parametrize("spread", [1.0, 3000.0, 2e6])
def test_search_equals_brute_force(spark, spread):
    pick = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(pick.normal(size=8) * spread)]) for i in range(300)]
    same = rows[7][1]
    rows += [(i, same) for i in range(300, 420)]  # many ties
    rows += [(420, None), (421, [None] * 8), (422, [float("nan")] * 8), (423, []), (424, [1.0, -1.0]), (None, same), (425, same), (425, same), (0, [0.0] * 8)]
    vectors = spark.createDataFrame(rows, "id int, vector array<double>").repartition(5)
    queries = [r for r in rows if r[0] is not None and r[0] % 20 == 0 or r[0] in (423, 424, 425)]
    found = top_matches(spark.createDataFrame(queries, vectors.schema), vectors)
    assert Counter(tuple(r) for r in found.collect()) == _expected_matches(queries, rows, 5)


def test_search_with_few_or_no_candidates(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-0.001])], "id long, vector array<float>")
    assert sorted(map(tuple, top_matches(vectors.filter("id = 0"), vectors).collect())) == [(0, 1, 1, 131072), (0, 2, 2, -256)]
    assert top_matches(vectors.filter("id > 5"), vectors).collect() == []
    assert top_matches(vectors, vectors.filter("id > 5")).collect() == []


def _expected_audit(rows, labels):
    smallest = {}
    for i, text, _ in rows:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    failing = {}
    for i, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failing[i] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest[text] < i,
        }
    found = set()
    for part in {lang or "" for *_, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        removed_by, steps = Counter(), []
        for order in itertools.permutations(FILTERS):
            left = ids
            for step, f in enumerate(order, 1):
                removed = [i for i in left if failing[i][f]]
                left = [i for i in left if not failing[i][f]]
                removed_by[f] += len(removed)
                total = sum(failing[i][f] for i in ids)
                only = sum(failing[i][f] and sum(failing[i].values()) == 1 for i in ids)
                lost = [sum(labels.get(i, (0, 0))[c] == 1 for i in removed) for c in (0, 1)]
                steps.append((f, (part, "".join(order), step, len(left), len(removed), total - len(removed), only, *lost)))
        found |= {row + (removed_by[f],) for f, row in steps}
    return found


def test_filter_audit_equals_brute_force(spark):
    pick = random.Random(5)
    various = " ".join(f"w{i}" for i in range(240))
    made = [prose(i, pick.choice([30, 250])) for i in range(40)] + [various, various + " 5%", various.upper(), various + " x"] * 6 + ODD_TEXTS
    rows = [(i, t, pick.choice(["en", "fr", None, ""])) for i, t in enumerate(made)]
    pick.shuffle(rows)
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([r + ("x", 0) for r in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in audit_filters(docs, marks).collect()]
    assert len(found) == len(set(found)) == 600 * 3
    assert set(found) == _expected_audit(rows, labels)
    assert audit_filters(docs.limit(0), marks).collect() == []
    unnumbered = spark.createDataFrame([(None, "a", "en")] * 3 + [(4, "a", "en")], "doc_id long, text string, lang string")
    assert {(r.removed, r.redundant) for r in audit_filters(unnumbered, marks).filter("filter_order like 'E%' and step = 1").collect()} == {(3, 0)}
