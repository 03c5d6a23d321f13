"""Packing tokenized documents into fixed-length sequences.

Documents become token ids plus an end token; only documents longer than a
sequence are cut.  The number of pieces of every length is counted over the
whole corpus, and the packing is planned on those counts alone: patterns of a
few long pieces that fill a sequence are enumerated, non-negative least squares
fits how often to use each, the counts are rounded down, and the pieces left
over go best-fit into the gaps or into new sequences.  The plan's size depends
on the sequence length, not on the corpus.  Each piece then finds its place
from its length and its rank among the pieces of that length.

Defined cases: a null or empty text is the end token alone.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cxtriage.llm.common import byte_characters, persisted, read_table, ship_package, text_slices

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
PATTERN_DOCUMENTS = 3
# Patterns are made of lengths rounded up to this fraction of a sequence.
LENGTH_STEPS = 64
# Distinct words in each half of a worker's memory, and the bytes up to which a word is kept there: 200 MB at most.
REMEMBERED_WORDS = 300_000
REMEMBERED_BYTES = 40

_SIGNS = bytes(set(range(33, 127)) - set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))
# A stop or comma that may belong to the signs before it, as it follows no letter a-z, digit or Latin-1 letter.
_JOINED_STOP = re.compile(rb"[.,](?<![a-z0-9][.,])(?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][.,])\s")


class _WordIds(dict):
    """The ids of a stretch of text without white space, as little-endian 32-bit bytes.

    When the memory is full its words become the older half, from which words in use come back.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.older: dict[bytes, bytes] = {}
        self.merged = self.tokenizer.model.tokenize
        self.characters = byte_characters()

    def _encoded(self, word: bytes) -> bytes:
        if word.isalpha():
            # One word of Latin letters needs no splitting, only the merges.
            ids = [t.id for t in self.merged(str(word.lower(), "ascii"))]
            return array("I", ids).tobytes()
        text = word.decode()
        stem = word.rstrip(_SIGNS)
        if len(stem) < len(word) and stem and b"<|" not in word and (last := stem.decode()[-1]) < "\u0100" and last.isalnum():
            # Signs after a Latin letter or a digit are always tokens of their own.
            return self[stem] + self[word[len(stem) :]]
        if text.isalpha() and max(text) < "\u0100":
            return array("I", [t.id for t in self.merged(text.lower().encode().decode("latin-1").translate(self.characters))]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        packed = self.older.get(word) or self._encoded(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = packed
        return packed

    def of_text(self, text: bytes) -> bytes:
        # Case makes no difference to the tokenizer except in special tokens.
        if b"<|" not in text:
            text = text.lower()
            if not _JOINED_STOP.search(text):
                # Detached stops leave fewer different words to encode and remember.
                text = text.replace(b". ", b" . ").replace(b", ", b" , ").replace(b".\n", b" .\n")
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids_of(definition: str) -> _WordIds:
    """One memory of word ids for each tokenizer and worker process."""
    return _WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece.

    The tokenizer must fold case, drop white space and split letters from other signs, as
    word_bpe_49k.json does: what stands between white space is then encoded on its own.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = word_ids_of(definition.value)
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                rows, pieces = [], []
                for row, text in enumerate(texts):
                    ids = word_ids.of_text(text) + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        rows.append(row)
                        pieces.append((start // (4 * capacity), start // 4, len(piece) // 4, zlib.crc32(piece)))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*pieces, strict=True), (pa.int32(), *[pa.int64()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *columns], names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def length_patterns(steps: int = LENGTH_STEPS, documents: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """Every way to fill ``steps`` with at most ``documents`` whole numbers, largest first."""

    def fill(left: int, largest: int, places: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif places:
            for first in range(min(left, largest), 0, -1):
                for rest in fill(left - first, first, places - 1):
                    yield (first, *rest)

    return list(fill(steps, steps, documents))


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises ``|a x - b|``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(a.T @ b).max()):
            break
        free[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            falling = free & (best <= 0)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - best[falling], 1e-300))
            x += step * (best - x)
            free &= x > 1e-12
        x = best
    return x


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Sequences holding all pieces: (((length, how many), ...), how many such sequences).

    ``counts`` has the number of pieces of each length up to ``capacity``.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    gaps: dict[int, list] = defaultdict(list)
    step = -(-capacity // LENGTH_STEPS)

    wanted = np.zeros(LENGTH_STEPS)
    for length, n in left.items():
        wanted[-(-length // step) - 1] += n
    patterns = length_patterns()
    uses = np.array([[p.count(s) for p in patterns] for s in range(1, LENGTH_STEPS + 1)], float)
    # A misfit weighs as much as the tokens it leaves over: short pieces find a gap later.
    weight = np.arange(1, LENGTH_STEPS + 1)
    repeats = np.floor(nonnegative_least_squares(uses * weight[:, None], wanted * weight) + 1e-6).astype(int)
    for pattern, times in zip(patterns, repeats.tolist(), strict=True):
        while times:
            chosen, room = Counter(), capacity
            for place, s in enumerate(pattern, 1):
                # The last piece takes what room the others' rounding left.
                most = room if place == len(pattern) else min(room, s * step)
                fitting = next((x for x in range(most, (s - 1) * step, -1) if left[x] > chosen[x]), None)
                if fitting is None:
                    break
                chosen[fitting] += 1
                room -= fitting
            if chosen.total() < len(pattern):
                break
            same = min(times, *(left[x] // n for x, n in chosen.items()))
            left.subtract({x: n * same for x, n in chosen.items()})
            times -= same
            gaps[room].append((tuple(chosen.items()), same))

    for length in sorted(left, reverse=True):
        while (n := left[length]) > 0:
            gap = min((g for g, held in gaps.items() if g >= length and held), default=None)
            runs, sequences = gaps[gap].pop() if gap is not None else ((), n)
            room = (gap if gap is not None else capacity) // length
            full = min(sequences, n // room)
            if full:
                gaps[(gap or capacity) - room * length].append(((*runs, (length, room)), full))
            rest = n - full * room if full < sequences else 0
            if rest:
                gaps[(gap or capacity) - rest * length].append(((*runs, (length, rest)), 1))
            if gap is not None and sequences > full + (rest > 0):
                gaps[gap].append((runs, sequences - full - (rest > 0)))
            left[length] -= full * room + rest
    return [sequence for held in gaps.values() for sequence in held]


def placement(sequences: list[tuple[tuple[tuple[int, int], ...], int]]) -> Callable[[Column, Column], Column]:
    """The column function (length, rank among that length) -> struct(sequence_id, offset)."""
    used, first_id, rows = Counter(), 0, []
    for runs, times in sequences:
        offset = 0
        for length, n in runs:
            rows.append((length, used[length], n, first_id, offset))
            used[length] += n * times
            offset += length * n
        first_id += times
    length_of, first_rank, each, sequence, offset_of = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    starts = (length_of << 48) + first_rank

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - first_rank[run]
        return pd.DataFrame({"sequence_id": sequence[run] + nth // each[run], "offset": offset_of[run] + nth % each[run] * length})

    return F.pandas_udf(place, "sequence_id long, offset long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (id, piece, start, length, ids_crc32) with the sequence and offset of each.

    A length may hold any share of the pieces: ranks are counted in as many
    parts as the session has shuffle partitions.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = persisted(pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts))))
    counts = persisted(dealt.groupBy("length", "part").agg(F.count("*").alias("n")))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    place = placement(plan_sequences(by_length, capacity))
    return (
        dealt.withColumn("within", within)
        .join(before, ["length", "part"])
        .withColumn("place", place(F.col("length"), F.col("before") + F.col("within") - 1))
        .select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place; the default tokenizer is word_bpe_49k.json in $TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, id_col, text_col)).withColumnRenamed("id", id_col)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
