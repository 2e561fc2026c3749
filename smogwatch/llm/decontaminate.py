"""Find benchmark items inside training documents by winnowing.

A *window* is ``SPAN`` consecutive words of an item.  Of every ``SPAN`` words, on
either side, winnowing keeps the smallest hash among the ``GRAM``-word runs in
them.  A document and an item that share a window therefore share a fingerprint,
whatever surrounds it.  A join of fingerprints finds the pairs.  Each hit is then
extended to all windows that both texts hold.

Items with fewer than ``SPAN`` words are one window of their own length.
Documents are probed for them with runs of exactly the lengths that occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.stored import stored
from smogwatch.llm.words import grams, lists, utf8, word_hashes

SPAN, GRAM = 10, 5

#: Lower-cases A-Z; all other ASCII characters but a-z and 0-9 become spaces.
_WORDS_ONLY = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20
    for c in range(256)
)


def hashed_words(text: bytes) -> np.ndarray:
    return word_hashes(text.translate(_WORDS_ONLY).split())


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """The distinct minima of the run hashes in every ``SPAN`` words."""
    runs = grams(hashes, GRAM)
    count = len(runs) - (SPAN - GRAM)
    if count <= 0:
        return np.zeros(0, np.uint64)
    smallest = runs[:count].copy()
    for i in range(1, SPAN - GRAM + 1):
        np.minimum(smallest, runs[i : i + count], out=smallest)
    return np.unique(smallest)


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [hashed_words(text) for text in utf8(batch.column("text"))]
        spans = [min(len(h), SPAN) for h in hashes]
        windows = [np.unique(grams(h, n)) if n else h for h, n in zip(hashes, spans)]
        marks = [fingerprints(h) if n == SPAN else w for h, n, w in zip(hashes, spans, windows)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array(spans, pa.int32()), lists(windows, pa.int64()), lists(marks, pa.int64())],
            names=["item_id", "span", "windows", "marks"],
        )


def _documents(short: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for text in utf8(batch.column("text")):
                hashes = hashed_words(text)
                marks.append(np.concatenate([fingerprints(hashes), *(np.unique(grams(hashes, n)) for n in short)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists(marks, pa.int64())], names=["doc_id", "marks"])

    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, items in zip(utf8(batch.column("text")), batch.column("items")):
            hashes = hashed_words(text)
            hit, found = np.zeros(len(hashes), bool), set()
            for item in items.as_py() or []:
                windows = np.array(item["windows"], np.int64).view(np.uint64)
                shared = np.flatnonzero(np.isin(grams(hashes, item["span"]), windows))
                for i in range(item["span"]):
                    hit[shared + i] = True
                if len(shared):
                    found.add(item["item_id"] or "")
            names = ",".join(sorted(found))
            rows.append((len(hashes), int(hit.sum()), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit.any())))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
        )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlap of every row of ``docs(doc_id, text, ...)`` with ``benchmark(item_id, text, ...)``.

    ``n_hit`` counts the document's words inside windows of any item, ``n_items``
    the items with such windows, and ``items_sha256`` is the digest of their ids,
    sorted as strings and joined by commas.  A null text has no words, and an item
    without words occurs nowhere.  A null item_id counts as an empty string, and
    rows that share an item_id are one item.  Repeated documents get one row each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_items, "item_id string, span int, windows array<long>, marks array<long>")
        .where("span > 0")
        .withColumn("item", F.xxhash64("item_id", "windows")),
        "benchmark",
    )
    short = [row.span for row in items.where(F.col("span") < SPAN).select("span").distinct().collect()]
    marks = items.select("item", F.explode("marks").alias("mark")).distinct()
    pairs = (
        docs.mapInArrow(_documents(short), "doc_id long, marks array<long>")
        .select("doc_id", F.explode("marks").alias("mark"))
        .join(marks, "mark")
        .select("doc_id", "item")
        .distinct()
    )
    hits = (
        pairs.join(items.dropDuplicates(["item"]), "item")
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_list(F.struct("item_id", "span", "windows")).alias("items"))
    )
    return (
        docs.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
        .select("doc_id", "text", "items")
        .mapInArrow(
            _extend,
            "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, unchanged.

    If a doc_id is repeated, one contaminated row removes all rows with that id.
    """
    hit = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")
