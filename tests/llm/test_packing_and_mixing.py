"""Packing is an exact round trip; mixtures keep every document and meet their limits."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cxtriage.llm.mixing import mix_sources, source_weights
from cxtriage.llm.packing import REMEMBERED_BYTES, nonnegative_least_squares, pack_documents, plan_sequences, word_ids_of
from tests.llm.corpora import ODD_TEXTS, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_are_the_library_ids_without_gaps(spark):
    texts = [*ODD_TEXTS, "a<|endoftext|>b <|startoftext|> don't WE'LL x'S 12345", "\x1c!\x85?　é"] + [prose(i, 40 * i) for i in range(30)]
    found = pack_documents(table(spark, texts), PATH).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert list(pieces["start"]) == list(range(0, len(ids), 4096)) and pieces["length"].sum() == len(ids)
        assert list(pieces["ids_crc32"]) == [zlib.crc32(ids[s : s + 4096].tobytes()) for s in pieces["start"]]
    assert found["doc_id"].nunique() == len(texts)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 4096
    assert pack_documents(table(spark, []), PATH).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 4096), st.integers(1, 5000), max_size=60))
def test_a_plan_holds_every_piece_once(counts):
    plan = plan_sequences(counts)
    placed = Counter()
    for runs, times in plan:
        assert times > 0 and sum(length * n for length, n in runs) <= 4096
        placed.update({length: 0 for length, _ in runs})
        for length, n in runs:
            placed[length] += n * times
    assert placed == Counter(counts)


def test_a_plan_is_close_to_the_bound():
    rng = np.random.default_rng(1)
    counts = Counter(np.clip(rng.lognormal(6.3, 1, 50_000).astype(int), 1, 4096).tolist())
    bound = math.ceil(sum(length * n for length, n in counts.items()) / 4096)
    assert sum(times for _, times in plan_sequences(counts)) <= 1.002 * bound


def test_least_squares_is_nonnegative_and_best():
    a = np.array([[1.0, 1], [0, 1], [1, 0]])
    assert np.allclose(nonnegative_least_squares(a, np.array([3.0, 1, 2])), [2, 1])
    assert np.allclose(nonnegative_least_squares(a, np.array([0.0, -5, 4])), [2, 0])


def test_mixing_repeats_small_sources_up_to_the_limit(spark):
    texts = [*ODD_TEXTS] + ["a b c d"] * 300 + ["e f g h"] * 30 + ["i j k l"] * 90
    sources = [None] * len(ODD_TEXTS) + ["big"] * 300 + ["small"] * 30 + ["mid"] * 90
    docs = table(spark, texts, sources=sources).filter("length(text) < 1000 or text is null")
    mixed = mix_sources(docs, max_repeats=2.0).toPandas()
    times = mixed.groupby("doc_id").size()
    assert len(times) == docs.count() and times.max() == 2 and not mixed.duplicated(["doc_id", "pass_no"]).any()
    by_source = mixed.groupby("source", dropna=False)["tokens"].sum()
    assert by_source["big"] == 1200 and 120 < by_source["small"] <= 240
    # The first half of the mixture holds about half of each source.
    half = mixed[mixed["mix_position"] < 0.5].groupby("source")["tokens"].sum()
    assert abs(half["big"] / by_source["big"] - 0.5) < 0.02
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_budget_cuts_and_an_entropy_is_met(spark):
    sources = spark.createDataFrame([("=a", 900), ("=b", 90), ("=c", 10), ("=d", 0)], "source_key string, tokens long")
    weights = {r.source_key: r.weight for r in source_weights(sources, min_entropy=0.9).collect()}
    assert abs(-sum(w * math.log(w) for w in weights.values() if w) - 0.9) < 1e-3 and abs(sum(weights.values()) - 1) < 1e-9
    docs = table(spark, ["a b c d e"] * 400)
    cut = mix_sources(docs, budget=500)
    assert cut.agg(F.sum("tokens")).first()[0] == 500 and cut.select("doc_id").distinct().count() == 100


def test_words_encode_as_in_the_library_and_long_ones_are_not_kept():
    words, library = word_ids_of(Path(PATH).read_text(encoding="utf-8")), Tokenizer.from_file(PATH)
    pick = random.Random(4)
    ends = [".", ", ", ". ", ".\n", "'s", "'S.", "<|endoftext|>", "<|EndOfText|>.", "&&&", "”. ", "x. y, ”. z"]
    texts = ["".join(pick.choices("aZé ÉßİıΣς.,!'’”<|>_0²½漢字🙂ﬁ\u0338 \n\t", k=pick.randint(0, 12))) + pick.choice(ends) for _ in range(5000)]
    texts += ["漢字" * 5000, "letters" * 5000]
    for text in texts:
        assert np.frombuffer(words.of_text(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, words)) <= REMEMBERED_BYTES
