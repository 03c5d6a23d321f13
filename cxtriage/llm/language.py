"""Language identification by a byte convolutional network.

Bytes are embedded, filters of several widths run over them, each filter's
strongest response is kept, and a softmax layer names the language.  The
network is trained here, in numpy, on a bounded sample of labelled texts.  A
text is read whole, in windows of fixed length; its probabilities are the mean
of its windows' by their bytes.

Defined cases: a text that is null or has no letter is ``und`` with score 0,
and so is every text when nothing is labelled.  Repeated rows are predicted
each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cxtriage.llm.common import bounded_sample, read_table, ship_package, text_slices

WINDOW = 256
# At most so many labelled texts are learnt from, one window of each.
TRAINING_ROWS = 12_000
EMBEDDING, WIDTHS, FILTERS = 8, (3, 5), 24
STEPS, BATCH, RATE = 900, 64, 0.004


class ByteNetwork:
    """Embedding, filters of several widths, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed).standard_normal
        self.languages = languages
        self.weights = {"embedding": draw((256, EMBEDDING)), "out": draw((len(WIDTHS) * FILTERS, len(languages))) * 0.1, "bias": np.zeros(len(languages))}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = draw((w * EMBEDDING, FILTERS)) / np.sqrt(w * EMBEDDING)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["embedding"][0] = 0  # padding

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, dict]:
        """The strongest response of every filter, and where it was."""
        vectors = self.weights["embedding"][windows].reshape(len(windows), -1)
        best, where = [], {}
        for w in WIDTHS:
            # Each row of ``patches`` is the stretch of w embedded bytes at one position.
            patches = np.lib.stride_tricks.sliding_window_view(vectors, w * EMBEDDING, axis=1)[:, ::EMBEDDING]
            response = (np.ascontiguousarray(patches).reshape(-1, w * EMBEDDING) @ self.weights[f"filter{w}"]).reshape(len(windows), -1, FILTERS)
            best.append(response.max(axis=1))
            where[w] = response
        return np.maximum(np.concatenate(best, axis=1), 0), where

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self._pooled(windows)[0] @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the pooled positions carry any."""
        pooled, responses = self._pooled(windows)
        logits = pooled @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        out = {"out": pooled.T @ error, "bias": error.sum(axis=0), "embedding": np.zeros_like(self.weights["embedding"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for i, w in enumerate(WIDTHS):
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            at = responses[w].argmax(axis=1)[:, :, None] + np.arange(w)
            read = windows[np.arange(len(windows))[:, None, None], at]
            vectors = self.weights["embedding"][read].reshape(*part.shape, -1)
            out[f"filter{w}"] = np.einsum("nf,nfk->kf", part, vectors)
            np.add.at(out["embedding"], read, (part[:, :, None] * self.weights[f"filter{w}"].T).reshape(*read.shape, EMBEDDING))
        out["embedding"][0] = 0
        return out

    def train(self, windows: np.ndarray, target: np.ndarray, seed: int = 7) -> None:
        """Adam over random batches; the number of steps doesn't depend on the sample's size."""
        draw = np.random.default_rng(seed)
        mean, square = {k: 0 for k in self.weights}, {k: 0 for k in self.weights}
        for step in range(1, STEPS + 1):
            rows = draw.integers(0, len(windows), BATCH)
            for k, g in self.gradients(windows[rows], target[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                rate = RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                self.weights[k] = (self.weights[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in rows of WINDOW bytes, the last one padded with zeros."""
    return np.frombuffer(text + bytes(-len(text) % WINDOW), np.uint8).reshape(-1, WINDOW)


def train_network(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, rows: int = TRAINING_ROWS, seed: int = 7) -> ByteNetwork:
    """A network trained on one window, at a place drawn by hash, of at most ``rows`` texts drawn by hash."""
    text = F.col(text_col).cast("string")
    place = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1).cast("int") + 1
    drawn = bounded_sample(labelled.filter(F.col(lang_col).isNotNull() & text.rlike("\\p{L}")), id_col, rows, seed)
    sample = drawn.select(F.substring(text, place, F.lit(WINDOW)).cast("binary").alias("text"), F.col(lang_col).alias("lang")).toPandas()
    network = ByteNetwork(sorted(sample["lang"].unique()))
    if len(sample):
        windows = np.concatenate([windows_of(t[:WINDOW]) for t in sample["text"]])
        network.train(windows, np.searchsorted(network.languages, sample["lang"].to_numpy(str)))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every document."""
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, 1, max_bytes=500_000):
                windows = [windows_of(t) for t in texts]
                joined = np.concatenate(windows)
                found = np.concatenate([network.probabilities(joined[i : i + BATCH]) for i in range(0, len(joined), BATCH)] or [np.zeros((0, len(network.languages)))])
                found *= np.count_nonzero(joined, axis=1)[:, None]
                ends = np.cumsum([0, *map(len, windows)])
                running = np.vstack([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=float)])
                sums = running[ends[1:]] - running[ends[:-1]]
                shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
                names = pa.array(np.array(network.languages, object)[shares.argmax(axis=1)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), names, pa.array(shares.max(axis=1).astype(float))], names=["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    # Texts without a letter are not read; their rows get the answer below.
    has_letter = F.coalesce(text.rlike("\\p{L}"), F.lit(False)) & F.lit(bool(network.languages))
    rows = docs.select(F.col(id_col).alias("id"), F.when(has_letter, text.cast("binary")).alias("text"))
    if not network.languages:
        return rows.select(F.col("id").alias(id_col), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
    unread = F.col("score") == 0
    return found.select(F.col("id").alias(id_col), F.when(unread, "und").otherwise(F.col("lang_pred")).alias("lang_pred"), F.least("score", F.lit(1.0)).alias("score"))


def held_out(id_col: str) -> Column:
    """The quarter of the documents, by a checksum of their ids, that is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    network = train_network(docs.filter(~held_out("doc_id")), "doc_id", "text", "lang")
    return predict_languages(docs, network).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
