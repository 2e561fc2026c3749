"""Text quality by the votes of the most similar labelled texts.

A text is described by three kinds of terms: its words, runs of three character
classes (letter, capital, digit, space, line end or one punctuation mark each),
and how far back each three-word window occurred before.  The last two depend
little on the language.  A singular value decomposition of the labelled texts gives a latent
space.  Every text is compared with all labelled ones there by exact cosine
products, a block of texts at a time, and the nearest ones vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import grams, utf8, word_hashes

#: Labelled texts that training uses at most, and that are sent to every executor.
TRAINING_TEXTS = 2000
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 256
_CLASS_TERMS, _GAP_TERMS, _WORD_TERMS = 2048, 16, 4096
_SHARPNESS = 16
#: Length of the words' part of a description.  The topic of a text says less about its quality than its form.
_WORD_SHARE = 0.5


def _character_classes() -> bytes:
    classes = bytearray(256)
    marks = 5
    for c in range(128):
        char = chr(c)
        if char.isupper():
            classes[c] = 1
        elif char.isdigit():
            classes[c] = 2
        elif char == "\n":
            classes[c] = 4
        elif char.isspace() or c < 32 or c == 127:
            classes[c] = 3
        elif not char.isalpha():
            classes[c] = marks
            marks += 1
    return bytes(classes)


_CLASSES = _character_classes()


def describe(text: bytes) -> np.ndarray:
    """Term weights; each kind has a fixed length, or zero if it has no terms."""
    out = np.zeros(_CLASS_TERMS + _GAP_TERMS + _WORD_TERMS, np.float32)
    by_class, by_gap, by_word = np.split(out, [_CLASS_TERMS, _CLASS_TERMS + _GAP_TERMS])
    kinds = np.frombuffer(text.translate(_CLASSES), np.uint8)
    if len(kinds) > 2:
        runs = (kinds[:-2].astype(np.uint32) << np.uint32(12)) + (kinds[1:-1].astype(np.uint32) << np.uint32(6)) + kinds[2:]
        bins = (runs * np.uint32(2654435761)) >> np.uint32(21)
        by_class[:] = np.bincount(bins, minlength=_CLASS_TERMS)
    words = word_hashes(text.lower().split())
    by_word[:] = np.bincount((words % np.uint64(_WORD_TERMS)).astype(np.int64), minlength=_WORD_TERMS)
    windows = grams(words, 3)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        gaps = np.minimum(np.log2(np.diff(order)[same]).astype(np.int64) + 1, _GAP_TERMS - 1)
        counts = np.bincount(gaps, minlength=_GAP_TERMS)
        counts[0] = len(windows) - len(gaps)
        by_gap[:] = counts
    np.sqrt(out, out=out)
    for part in (by_class, by_gap, by_word):
        part /= max(np.sqrt((part * part).sum()), 1e-9)
    by_word *= _WORD_SHARE
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Share of votes for label 1; texts without terms get the mean label."""
        terms = np.array([describe(text) for text in texts], np.float32).reshape(len(texts), -1)
        latent = _unit((terms * self.weights) @ self.projection)
        similar = latent @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similar, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(similar, nearest, 1), 0).astype(np.float64) ** _SHARPNESS
        mean = float(self.labels.mean())
        return ((votes * self.labels[nearest]).sum(1) + 1e-9 * mean) / (votes.sum(1) + 1e-9)


def train(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled(text, label)``, whose rows the caller has bounded by ``TRAINING_TEXTS``.

    Null texts count as empty and rows without label are ignored.  At least one
    labelled row is needed.
    """
    rows = labelled.where("label IS NOT NULL").select("text", "label").limit(TRAINING_TEXTS).collect()
    if not rows:
        raise ValueError("no labelled texts to learn from")
    rows = sorted((row.text or "", int(row.label)) for row in rows)
    terms = np.array([describe(text.encode()) for text, _ in rows], np.float32)
    weights = np.log((1 + len(rows)) / (1 + (terms > 0).sum(axis=0))) + 0.5
    weighted = terms * weights.astype(np.float32)
    values, left = np.linalg.eigh(weighted @ weighted.T)
    top = np.argsort(-values)[: min(DIMENSIONS, len(rows))]
    top = top[values[top] > 1e-6 * max(values.max(), 1e-9)]
    projection = weighted.T @ (left[:, top] / np.sqrt(values[top]))
    return QualityModel(
        weights.astype(np.float32), projection, _unit(weighted @ projection), np.array([label for _, label in rows], float)
    )


def _blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    block: list[bytes] = []
    for text in texts:
        block.append(text)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text, ...)``; null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(block) for block in _blocks(utf8(batch.column("text")))]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
