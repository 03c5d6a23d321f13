"""Token counts by finite-state machines compiled from a byte-level BPE tokenizer.

Two deterministic transducers replace the tokenizer.  The split machine reads
character classes and marks where words start.  It has few states, so a chunk
of text is a small map from entry state to exit state; the maps of all chunks
are composed by a parallel prefix scan, and then every chunk knows its entry
state.  The merge machine reads the bytes of one word, and each of its
transitions is annotated with the change in emitted tokens.  Its transitions
are compiled from the vocabulary when first taken and words are remembered, so
a word costs its length once.

Defined cases: a null or empty text has no tokens.  Special tokens inside a
text count one each, as the tokenizer does by default.  Repeated rows are
counted each.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cxtriage.llm.common import byte_characters, read_table, ship_package, text_slices

TOKEN_LIMIT = 512
# Characters a chunk holds, words a worker remembers and states it keeps before it starts afresh.
CHUNK = 256
REMEMBERED_WORDS = 400_000
# Longer stretches, as in languages without spaces, are counted anew each time.
REMEMBERED_LETTERS = 40
COMPILED_STATES = 400_000

# What the split machine reads.  A contraction is an apostrophe that 1 or 2 fitting letters follow;
# a gap is white space before more of it or before the end, and the last white space before a word stands apart.
LETTER, NUMBER, OTHER, CONTRACTION_1, CONTRACTION_2, GAP, SPACE, BREAK = range(8)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# States: nothing open; in letters, numbers, other signs; after a space that joins the next word; in a gap; letters of a contraction due.
READY, IN_LETTERS, IN_NUMBERS, IN_OTHER, JOINING, IN_GAP, DUE_1, DUE_2 = range(8)


def _split_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by state * 16 + symbol; symbols from 8 up begin a new text."""
    opened = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, CONTRACTION_1: DUE_1, CONTRACTION_2: DUE_2, GAP: IN_GAP, SPACE: JOINING, BREAK: READY}
    signs = dict.fromkeys((OTHER, CONTRACTION_1, CONTRACTION_2), IN_OTHER)
    goes_on = {
        IN_LETTERS: {LETTER: IN_LETTERS},
        IN_NUMBERS: {NUMBER: IN_NUMBERS},
        IN_OTHER: signs,
        JOINING: {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, **signs},
        IN_GAP: {GAP: IN_GAP},
        DUE_1: {LETTER: READY},
        DUE_2: {LETTER: DUE_1},
    }
    following, starts = np.zeros(128, np.uint8), np.zeros(128, bool)
    for state in range(8):
        for symbol in range(16):
            on = goes_on.get(state, {}).get(symbol)
            starts[state * 16 + symbol] = on is None
            following[state * 16 + symbol] = opened[symbol % 8] if on is None else on
    return following, starts


NEXT, STARTS = _split_machine()


def word_starts(symbols: np.ndarray, width: int = CHUNK) -> np.ndarray:
    """Positions at which the split machine starts a word."""
    chunks = -(-len(symbols) // width)
    columns = np.full(chunks * width, LETTER, np.uint8)
    columns[: len(symbols)] = symbols
    columns = np.ascontiguousarray(columns.reshape(chunks, width).T)
    exits = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for column in columns:
        exits = NEXT[exits * 16 + column]
    # Prefix scan: after each step a chunk's map covers twice as many chunks up to it.
    reach = 1
    while reach < chunks:
        exits[:, reach:] = np.take_along_axis(exits[:, reach:], exits[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate([[READY], exits[READY, :-1]]).astype(np.uint8)
    marks = np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        step = state * 16 + column
        marks[i], state = STARTS[step], NEXT[step]
    return np.flatnonzero(marks.T.ravel()[: len(symbols)])


class MergeMachine(dict):
    """Token counts of words; a new word runs through the lazily compiled transducer.

    After a prefix of a word, what later bytes can change depends only on the
    longest end of the prefix that begins some token, and on the last token
    and the count of the prefixes that stop inside that end.  That is a state.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        # Mapped to themselves, so that all states share one copy of each string.
        self.tokens = {t: t for t in tokenizer.get_vocab(with_added_tokens=False)}
        self.beginnings = {t[:n]: t[:n] for t in self.tokens for n in range(len(t) + 1)}
        self.characters = {b: chr(c) for b, c in byte_characters().items()}
        self.kept: dict[tuple[str, str], bool] = {}
        self._start_afresh()

    def _start_afresh(self) -> None:
        first = ("", (("", 0),))
        self.states, self.numbers, self.ends = [first], {first: 0}, {}
        # By state * 256 + byte: the next state * 64 + the change in tokens + 32.
        self.moves: dict[int, int] = {}

    def keeps(self, left: str, right: str) -> bool:
        """Whether merging leaves these two tokens side by side."""
        pair = (left, right)
        if pair not in self.kept:
            self.kept[pair] = [t.value for t in self.model.tokenize(left + right)] == [t for t in pair if t]
        return self.kept[pair]

    def _compile(self, state: int, byte: int) -> int:
        end, prefixes = self.states[state]
        end += self.characters[byte]
        for i, (last, before) in enumerate(prefixes):
            token = self.tokens.get(end[i:])
            if token and self.keeps(last, token):
                emitted = before + 1
                break
        cut = 0
        while end[cut:] not in self.beginnings:
            cut += 1
        ended = [(t, n - emitted) for t, n in prefixes[cut:]] + [(token, 0)]
        after = (self.beginnings[end[cut:]], tuple([self.ends.setdefault(e, e) for e in ended]))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state * 256 + byte] = move = number * 64 + emitted + 32
        return move

    def __missing__(self, word: str) -> int:
        if len(self.states) > COMPILED_STATES:
            self._start_afresh()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.kept.clear()
        state = count = 0
        moves = self.moves
        for byte in word.encode():
            move = moves.get(state * 256 + byte) or self._compile(state, byte)
            state = move >> 6
            count += (move & 63) - 32
        if len(word) <= REMEMBERED_LETTERS:
            self[word] = count
        return count


class TokenCounter:
    """Counts tokens as the tokenizer defined by a tokenizers JSON text does."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.splitter = tokenizer.pre_tokenizer
        self.counts = MergeMachine(tokenizer)
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.classes = np.full(0x110000, 255, np.uint8)

    def _class_of(self, character: str) -> int:
        """The class the tokenizer's own splitter gives a character."""
        for kind, neighbour in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(self.splitter.pre_tokenize_str(neighbour + character + neighbour)) == 1:
                return kind
        return GAP

    def symbols(self, text: str, text_starts: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        found = self.classes[codes]
        if (found == 255).any():
            for code in np.unique(codes[found == 255]).tolist():
                self.classes[code] = self._class_of(chr(code))
            found = self.classes[codes]
        first = np.zeros(len(codes) + 3, bool)
        first[text_starts] = True
        first[len(codes) :] = True
        gap = found == GAP
        before_word = gap & ~np.append(gap[1:], True) & ~first[1 : len(codes) + 1]
        found[before_word] = np.where(codes[before_word] == ord(" "), SPACE, BREAK)
        for at in np.flatnonzero(codes == ord("'")).tolist():
            for letters in CONTRACTIONS:
                if text.startswith(letters, at + 1) and not first[at + 1 : at + 1 + len(letters)].any():
                    found[at] = CONTRACTION_1 if len(letters) == 1 else CONTRACTION_2
                    break
        return found + 8 * first[: len(codes)].astype(np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        """The tokens of every text."""
        parts, owner, totals = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = self.special.split(text)
            totals[i] = len(pieces) - 1
            parts += [p for p in pieces if p]
            owner += [i for p in pieces if p]
        if parts:
            joined = "".join(parts)
            begins = np.cumsum([0, *map(len, parts[:-1])])
            starts = word_starts(self.symbols(joined, begins))
            counts, places = self.counts, starts.tolist()
            tokens = np.array([counts[joined[a:b]] for a, b in zip(places, [*places[1:], len(joined)], strict=True)])
            np.add.at(totals, owner, np.add.reduceat(tokens, np.searchsorted(starts, begins)))
        return totals


@lru_cache(maxsize=2)
def counter_of(definition: str) -> TokenCounter:
    """One compiled counter for each tokenizer and worker process."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every document; the default tokenizer is byte_bpe_50k.json in $TOKENIZER_DIR."""
    ship_package(docs.sparkSession)
    path = Path(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    definition = docs.sparkSession.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(definition.value)
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(counter.count(texts))], names=["id", "n_bytes", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    return (
        docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
        .mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document and whether it passes 512."""
    return count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
