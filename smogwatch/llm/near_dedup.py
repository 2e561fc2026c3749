"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct word shingles.  Documents whose sets have
a Jaccard similarity of at least ``similarity`` are linked, and all documents
that links connect form one component.

1. Every text gives a hash of its whole set and a MinHash signature.  One random
   permutation places the shingles on a ring.  The second one, shifted by one
   place for each coordinate, ranks them.  A shingle's ranks under all shifts are
   one contiguous slice, so the signature is a running minimum over slices.
2. Documents with equal sets are one class, and only its smallest document goes on.
3. Classes that agree on a whole band of the signature are joined through the
   smallest of them.  This gives loose groups, without listing pairs.
4. Each loose group's texts meet once, and all their intersections are counted
   exactly as matrix products.  Groups beyond a fixed size are dealt out as
   pairs of parts, so that no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.components import connected_components
from smogwatch.llm.stored import stored
from smogwatch.llm.words import grams, lists, scramble, utf8, word_hashes

#: 56 bands of 8 coordinates: documents at similarity 0.8 share no band with a probability of 3 in 100,000.
BANDS, ROWS = 56, 8
_RING_BITS = 20
#: Documents and shingles in one part of a loose group.
PART_DOCS, PART_SHINGLES = 512, 1 << 19
#: Tasks that share the copies of one text.
COPY_CELLS = 256


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(grams(word_hashes(words), min(size, len(words))))


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    order = np.random.default_rng(20).permutation(1 << _RING_BITS).astype(np.uint32)
    width = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: width - 1]]), width)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the circulant MinHash signature; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    ranks = _ranks()
    places = np.unique((scramble(shingles) >> np.uint64(64 - _RING_BITS)).astype(np.int64))
    signature = ranks[places[0]].copy()
    for start in range(0, len(places), 256):
        np.minimum(signature, ranks[places[start : start + 256]].min(axis=0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = scramble(keys + row)
    return keys


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in utf8(batch.column("text")):
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), lists(bands, pa.int64())],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component under exact Jaccard links."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    shared = times > 1
    owner, column = owner[shared[shingle]], (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((n, n)), 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, (start, start + width))
        block = np.zeros((n, min(width, int(shared.sum()) - start)), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    labels = np.arange(n)
    while True:
        smaller = np.where(linked, labels[None, :], n).min(axis=1)
        if (smaller == labels).all():
            return labels
        labels = smaller


def _links(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        labels = linked_labels([shingle_set(t, size) for t in utf8(table.column("text"))], percent)
        moved = ids != ids[labels]
        return pa.table({"a": ids[moved], "b": ids[labels][moved]})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    that document.  A null or blank text has no shingles and no links.  Rows that
    repeat a doc_id count as one document, so they share its component.  A row
    without doc_id has no component and is kept, unless its text equals that of a
    document with an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(
        docs.mapInArrow(
            _signatures(shingle_words), "doc_id long, n_shingles long, set_key binary, bands array<long>"
        ),
        "signatures",
    )
    found = found.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_CELLS)))
    cells = found.where("set_key IS NOT NULL").groupBy("set_key", "cell").agg(F.min("doc_id").alias("first_id"))
    classes = cells.groupBy("set_key").agg(F.min("first_id").alias("first_id"))
    links = docs.join(_loose_groups(found, classes), "doc_id").groupBy("loose", "part_a", "part_b").applyInArrow(
        _links(shingle_words, percent), "a long, b long"
    )
    components = connected_components(links)
    classes = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component")
    )
    return (
        found.select("doc_id", "n_shingles", "set_key", "cell")
        .join(cells.select("set_key", "cell").join(classes, "set_key"), ["set_key", "cell"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )


def _loose_groups(found: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, loose, part_a, part_b``: which texts have to meet, and where."""
    firsts = found.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = connected_components(banded.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    members = members.select(F.col("node").alias("doc_id"), F.col("component").alias("loose"))
    members = members.union(members.select("loose", "loose").distinct())
    members = members.join(firsts.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    parts = members.groupBy("loose").agg(
        F.ceil(F.greatest(F.count("*") / PART_DOCS, F.sum("n") / PART_SHINGLES)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return (
        members.join(parts, "loose")
        .withColumn("part", part)
        .select("doc_id", "loose", "part", F.explode(others).alias("other"))
        .select("doc_id", "loose", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of ``docs`` that stay, one for each component, unchanged.

    Rows that share both doc_id and text are one document, and one of them stays.
    Rows that share only the doc_id stay or go together.  Rows without doc_id are
    documents too; they come after all others.
    """
    # An id made from the text stands for a missing one.  It lies above all ids below 2 ** 62.
    made = F.lit((1 << 63) - 1) - F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))), 2)
    packed = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("id"), F.struct("*").alias("row"))
    found = near_duplicates(packed.select(F.col("id").alias("doc_id"), "row.text"), shingle_words, percent)
    marks = stored(
        found.groupBy("doc_id")
        .agg(F.bool_and("kept").alias("stays"), F.count("*").alias("times"))
        .where("NOT stays OR times > 1")
        .select(F.col("doc_id").alias("id"), "stays"),
        "marked_documents",
    )
    rest = packed.join(marks, "id", "left_anti").select("row")
    repeated = marks.where("stays").select("id")
    if not repeated.isEmpty():
        once = packed.join(repeated, "id").groupBy("id", F.col("row.text").alias("text")).agg(F.first("row").alias("row"))
        rest = rest.union(once.select("row"))
    return rest.select("row.*")
