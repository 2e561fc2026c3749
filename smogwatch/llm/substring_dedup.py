"""Remove passages that repeat across documents, word by word.

A passage is any run of ``MIN_WORDS`` words or more, wherever in a sentence it
starts or ends.

1. From every sentence on, the fewest consecutive sentences with ``SPAN_WORDS``
   words are hashed as one span.  A join over all documents finds the spans that
   occur more than once.  Sentences without end are cut at places that their own
   words decide, so every repeated passage holds a whole span.
2. Each hit is extended word by word into the sentences around it: all windows of
   ``MIN_WORDS`` words that hold the span are hashed, and a second join finds
   those that an earlier document holds.  Repeats within one document need no
   join: they are found when its text is cleaned.

The first occurrence, by doc_id and position, stays.  In all others the words
that a repeated window covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.even_join import join_common_apart
from smogwatch.llm.stored import stored
from smogwatch.llm.words import grams, lists, pieces, scramble, utf8, word_hashes

MIN_WORDS = 30
#: Most words of one sentence, and least words of a span.  With one word more, a span has two sentences at least.
#: Any ``3 * SENTENCE_WORDS`` words hold a whole span.
SENTENCE_WORDS = MIN_WORDS // 3
SPAN_WORDS = SENTENCE_WORDS + 1
_FACTOR = 0x9E3779B97F4A7C15

#: A sentence with its closing marks and the white space after them.
_SENTENCE = re.compile(rb"[^.!?\n]*+(?:[.!?\n]\s*+)*+")
_WORD = re.compile(rb"\S+")


def sentences(text: bytes) -> list[bytes]:
    """Pieces that, joined, give the text again."""
    return [piece for piece in _SENTENCE.findall(text) if piece]


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Windows:
    """All windows of ``MIN_WORDS`` words in some texts; words are compared in lower case."""

    def __init__(self, texts: list[bytes]) -> None:
        words = [text.lower().split() for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        self.words = list(chain.from_iterable(words))
        self.hashes = word_hashes(self.words)
        #: Text of each word, and where each text begins among all words.
        self.text_of = np.repeat(np.arange(len(texts)), sizes)
        self.begins = np.cumsum(sizes) - sizes
        #: Where each window starts among the words of all texts, its text, and where it starts there.
        self.at = np.flatnonzero(self.text_of[MIN_WORDS - 1 :] == self.text_of[: max(len(self.words) - MIN_WORDS + 1, 0)])
        self.owner = self.text_of[self.at]
        self.start = self.at - self.begins[self.owner]

    def sentence_ends(self) -> np.ndarray:
        """The last word of every sentence.

        Where ``SENTENCE_WORDS`` words in a row have no full stop, question or exclamation
        mark at their end, the one with the smallest hash ends a sentence.
        """
        marked = np.fromiter((word.endswith((b".", b"!", b"?")) for word in self.words), bool, len(self.words))
        rank = np.where(marked, np.uint64(0), self.hashes)
        low, beside = _slide(np.minimum, rank, SENTENCE_WORDS), np.zeros(SENTENCE_WORDS - 1, np.uint64)
        low[self.text_of[SENTENCE_WORDS - 1 :] != self.text_of[: len(low)]] = 0
        highest = _slide(np.maximum, np.concatenate([beside, low, beside]), SENTENCE_WORDS)[: len(rank)]
        return np.flatnonzero(marked | (rank == highest)) if len(low) else np.flatnonzero(marked)

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, last word and hash of every span."""
        ends = self.sentence_ends()
        last = np.searchsorted(ends, ends + SPAN_WORDS)
        whole = last < len(ends)
        first, last = ends[whole] + 1, ends[last[whole]]
        inside = self.text_of[first - 1] == self.text_of[last]
        first, last = first[inside], last[inside]
        sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_FACTOR, len(self.words)), out=sums[1:])
        back = _powers(pow(_FACTOR, -1, 1 << 64), len(self.words))
        return first, last, scramble((sums[last + 1] - sums[first]) * back[first])

    def around(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which windows hold any of these spans."""
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, np.maximum(last - MIN_WORDS + 1, self.begins[self.text_of[first]]), 1)
        np.subtract.at(change, first + 1, 1)
        return np.cumsum(change)[self.at] > 0

    def full(self) -> np.ndarray:
        return grams(self.hashes, MIN_WORDS)[self.at]

    def by_text(self, values: np.ndarray, picked: np.ndarray, n_texts: int) -> list[np.ndarray]:
        """The picked values, apart for each text."""
        return np.split(values[picked], np.searchsorted(self.owner[picked], np.arange(1, n_texts)))


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        windows = Windows(list(utf8(batch.column("text"))))
        first, _, spans = windows.spans()
        found = np.split(spans, np.searchsorted(windows.text_of[first], np.arange(1, batch.num_rows)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(found, pa.int64())], names=["doc_id", "span"])


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        windows = Windows(list(utf8(batch.column("text"))))
        first, last, spans = windows.spans()
        again = np.isin(spans, np.unique(batch.column("spans").flatten().to_numpy()).view(np.uint64))
        picked = windows.around(first[again], last[again])
        runs, repeats = [], []
        for hashes, start in zip(*(windows.by_text(v, picked, batch.num_rows) for v in (windows.full(), windows.start))):
            run, first = _firsts(hashes)
            runs.append(run)
            repeats.append(bool((start - start[first] >= MIN_WORDS).any()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), lists(runs, pa.int64()), pa.array(repeats, pa.bool_())], names=["doc_id", "run", "repeats_itself"]
        )


def _firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, and for each hash the place where it occurs first."""
    distinct, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, first[kind]


def without(text: bytes, repeats: np.ndarray) -> tuple[bytes, int]:
    """The text without repeated windows, and how many sentences lose words.

    ``repeats`` are the hashes of windows that an earlier document holds.  Within the
    text, a window that overlaps its own first occurrence is no second passage.
    """
    windows = Windows([text])
    hashes = windows.full()
    marked = np.isin(hashes, repeats.view(np.uint64)) | (windows.start - _firsts(hashes)[1] >= MIN_WORDS)
    change = np.zeros(len(windows.hashes) + 1, np.int64)
    change[: len(marked)] += marked
    change[MIN_WORDS : MIN_WORDS + len(marked)] -= marked
    gone = np.cumsum(change)[:-1] > 0
    if not gone.any():
        return text, 0
    begins = np.array([word.start() for word in _WORD.finditer(text)], np.int64)
    ends = np.append(begins[1:], len(text))
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    kept, upto = [], 0
    for low, high in edges:
        kept.append(text[upto : begins[low]])
        upto = ends[high - 1]
    kept.append(text[upto:])
    closes = np.cumsum([len(piece) for piece in sentences(text)])
    return b"".join(kept), len(np.unique(np.searchsorted(closes, begins[gone], side="right")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, counts = [], []
        for text, repeats in zip(utf8(batch.column("text")), batch.column("repeats")):
            count = 0
            if repeats.is_valid:
                text, count = without(text, repeats.values.to_numpy())
            texts.append(text)
            counts.append(count)
        text = pa.array(texts, pa.large_binary()).cast(batch.column("text").type)
        yield pa.RecordBatch.from_arrays(
            [batch.column("others"), text, pa.array(counts, pa.int64())], names=["others", "text", "n_removed"]
        )


def _with_key(rows: DataFrame) -> DataFrame:
    """Adds ``id_key, no_id``, which stand for a doc_id that may be null.

    Rows grouped by them are joined where they are.  A null-safe comparison would
    shuffle them once more.
    """
    doc_id = F.col("doc_id").cast("long")
    return rows.withColumn("id_key", F.coalesce(doc_id, F.lit(0))).withColumn("no_id", doc_id.isNull())


def _repeated_windows(keyed: DataFrame) -> DataFrame:
    """For every text, the distinct windows around spans that occur more than once.

    ``repeats_itself`` says whether the text holds one of them twice, apart from each other.
    """
    hashed = stored(keyed.mapInArrow(_hash_spans, "doc_id long, span array<long>"), "spans")
    n_spans = hashed.agg(F.sum(F.size("span"))).first()[0] or 0
    found = hashed.select("doc_id", F.explode("span").alias("span"))
    again = stored(found.groupBy("span").agg(F.count("*").alias("times")).where("times > 1"), "repeated_spans")
    spans = (
        join_common_apart(found, again, "span", n_spans)
        .transform(_with_key)
        .groupBy("id_key", "no_id")
        .agg(F.collect_set("span").alias("spans"))
    )
    return stored(
        _with_key(keyed).join(spans, ["id_key", "no_id"])
        .select("doc_id", "text", "spans")
        .mapInArrow(_hash_windows, "doc_id long, run array<long>, repeats_itself boolean"),
        "windows",
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeated passages, plus ``n_removed``.

    ``n_removed`` is the number of sentences that lost all or some of their words.
    Texts without repeats stay exactly as they are, but null becomes empty.  All
    rows come back, also those that lose their whole text.  Rows that share a
    doc_id count as versions of one document, so they keep what only they share.
    Rows without doc_id are versions of one document that comes last.  An input
    column named ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = _repeated_windows(keyed)
    n_runs = hashed.agg(F.sum(F.size("run"))).first()[0] or 0
    found = hashed.select("doc_id", F.explode("run").alias("run"))
    firsts = stored(
        found.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times")).where("times > 1"),
        "repeated_runs",
    )
    repeats = (
        join_common_apart(found, firsts, "run", n_runs)
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("doc_id", "run")
        .union(hashed.where("repeats_itself").select("doc_id", F.lit(None).cast("long")))
        .transform(_with_key)
        .groupBy("id_key", "no_id")
        .agg(F.collect_list("run").alias("repeats"))
    )
    # All columns but the text travel as one, so that their names can't clash with those used here.
    packed = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.struct("*").dropFields("text").alias("others"))
    cleaned = _with_key(packed).join(repeats, ["id_key", "no_id"], "left").select("others", "text", "repeats").mapInArrow(
        _remove, packed.select("others", "text", F.lit(0).cast("long").alias("n_removed")).schema
    )
    return cleaned.select(*("text" if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns), "n_removed")
