"""Phrases whose words belong together, from a weighted de Bruijn graph of each language.

Every word starts one run of up to ``LONGEST`` words, shorter only where its piece of
text ends.  Runs are counted once and are the edges of the graph: each leads from the
node of its first words to that of its last ones.  A shorter phrase is never counted in
the texts.  Its count is the flow of its node: all edges that start with it, those cut
short by the end of a piece included.

A node that passes its whole flow on through one edge is merged into it, because the
phrase then only occurs as part of a longer one.

Only common phrases are wanted, and every two or three neighbours in one are common too.
So these are counted first, and a run ends where it would take in a rare pair or triple.
Tasks look both up in a bitmap of fixed size.  Where it is too small for a corpus, it
lets rare ones through: that costs time but changes no count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.stored import stored
from smogwatch.llm.words import grams, scramble, word_hashes

LONGEST = 5
NO_LANG = "und"
#: Bits of the bitmap of common pairs and triples, 8 MB in all.
BITS = 1 << 26
#: Bytes of text that a task handles at once, and how many grams or different runs it holds before it passes them on.
CHUNK, HELD_GRAMS, HELD_RUNS = 1 << 20, 1 << 21, 1 << 18

#: Parts of a language that are scored and ranked apart.
SHARES = 64

_END = b"."
#: Everything that ends a piece becomes a full stop.
_PIECES = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _END * 9)


def split(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with ``_END`` between pieces."""
    return text.lower().translate(_PIECES).replace(_END, b" . ").split()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts of one language at a time."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for lang, text in zip(batch.column("lang"), batch.column("text").cast(pa.large_binary())):
            lang = lang.as_py()
            held.setdefault(lang, []).append(text.as_py())
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] >= CHUNK:
                yield lang, split(_END.join(held.pop(lang)))
                sizes[lang] = 0
        for lang, texts in held.items():
            yield lang, split(_END.join(texts))


def _short_grams(lang: str, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """A hash for every two and for every three neighbouring words, and whether they lie in one piece."""
    hashes = word_hashes(words)
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(_END))
    pairs = inside[1:] & inside[:-1]
    apart = np.uint64(xxhash.xxh3_64_intdigest(lang))
    return [(scramble(grams(hashes, 2) ^ apart), pairs), (scramble(grams(hashes, 3) + apart), pairs[1:] & pairs[:-1])]


def _count_short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts pairs and triples by their hashes."""
    held: list[np.ndarray] = []
    size = 0
    for lang, words in _chunks(batches):
        held += [hashes[inside] for hashes, inside in _short_grams(lang, words)]
        size += 2 * len(words)
        if size > HELD_GRAMS:
            yield _gram_rows(held)
            held, size = [], 0
    if held:
        yield _gram_rows(held)


def _gram_rows(held: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _bitmap(common: DataFrame) -> np.ndarray:
    """Marks the place of every gram; tasks set the bits, and the driver only joins up to ``BITS / 64`` numbers."""
    cell = F.shiftright(F.col("gram").bitwiseAND(F.lit(BITS - 1)), 6)
    bit = F.expr("shiftleft(1L, CAST(gram & 63 AS INT))")
    cells = common.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return out.view(np.uint64)


def run_lengths(lang: str, words: list[bytes], bitmap: np.ndarray) -> np.ndarray:
    """How many words the run has that each word starts; 0 where not even a common pair starts."""
    pairs, triples = np.zeros(len(words), np.int64), np.zeros(len(words) + LONGEST, np.int64)
    for out, (hashes, inside) in zip((pairs, triples), _short_grams(lang, words)):
        place = hashes & np.uint64(BITS - 1)
        bits = bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))
        out[: len(hashes)] = inside & (bits & np.uint64(1) == 1)
    on = triples
    for _ in range(LONGEST - 3):
        on = triples * (1 + np.append(on[1:], 0))
    return pairs * (2 + on[: len(words)].clip(0, LONGEST - 2))


def _count_runs(common) -> Callable:
    """Counts all words, and the runs of two words or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, Counter] = {}
        for lang, words in _chunks(batches):
            lengths = run_lengths(lang, words, common.value)
            starts = np.flatnonzero(lengths)
            counts = runs.setdefault(lang, Counter())
            counts.update(words)
            counts.update(b" ".join(words[i:j]) for i, j in zip(starts.tolist(), (starts + lengths[starts]).tolist()))
            if len(counts) > HELD_RUNS:
                yield _run_rows(lang, runs.pop(lang))
        yield from (_run_rows(lang, counts) for lang, counts in runs.items())

    return run


def _run_rows(lang: str, counts: Counter) -> pa.RecordBatch:
    counts.pop(_END, None)
    words = pa.array(list(counts), pa.binary()).cast(pa.string())
    langs, n = pa.array([lang] * len(counts), pa.string()), pa.array(list(counts.values()), pa.int64())
    return pa.RecordBatch.from_arrays([langs, words, n], names=["lang", "run", "n"])


def _first(words: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, 1, size), " ")


def _phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, a`` of every phrase of two words or more that occurs ``least`` times."""
    words = F.split("run", " ")
    nodes = edges.where(F.size(words) > 1).select(
        "lang", words.alias("words"), "n", F.explode(F.sequence(F.lit(2), F.size(words))).alias("size")
    )
    return (
        nodes.groupBy("lang", _first(F.col("words"), F.col("size")).alias("phrase"), "size")
        .agg(F.sum("n").alias("a"))
        .where(F.col("a") >= least)
    )


def _without_merged(phrases: DataFrame) -> DataFrame:
    """Drop phrases whose whole flow goes on through one edge, to the right or from the left."""
    words = F.split("phrase", " ")
    ends = F.array(_first(words, F.col("size") - 1), F.array_join(F.slice(words, 2, F.col("size") - 1), " "))
    through = (
        phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), F.col("a").alias("on"))
        .groupBy("lang", "phrase").agg(F.max("on").alias("on"))
    )
    return phrases.join(through, ["lang", "phrase"], "left").where("on IS NULL OR on < a").drop("on")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds ``l, r, n, score`` of each phrase's weakest cut; ``counts(lang, part, times)`` has words and phrases.

    Each language is dealt into ``SHARES`` shares, so that no task gets all phrases of one.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    sides = cuts.select(
        "lang", "phrase", "a", "cut",
        F.explode(F.array(
            F.struct(F.lit(True).alias("left"), _first(words, F.col("cut")).alias("part")),
            F.struct(F.lit(False).alias("left"), F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("part")),
        )).alias("side"),
    ).select("lang", "phrase", "a", "cut", "side.left", "side.part")
    known = sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("left"), F.col("times"))).alias("l"), F.max(F.when(~F.col("left"), F.col("times"))).alias("r")
    )
    whole = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"CAST(1000 * {whole('a')} AS DECIMAL(23, 0)) * CAST(n AS DECIMAL(15, 0)) DIV ({whole('l')} * {whole('r')})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    shares = totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    dealt = known.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES))).join(shares, ["lang", "share"])
    return dealt.groupBy("lang", "share", "phrase", "a", "n").agg(weakest).select(
        "lang", "share", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(text, lang, ...)`` that occur ``least`` times or more.

    A phrase has 2 to ``LONGEST`` words of one piece of text.  Pieces end at ``.,;:!?`` and
    line breaks, and A to Z count as lower case.  ``score`` is 1000 times how much more often
    (``a``) a phrase occurs than its two parts would meet by chance, given their counts
    ``l`` and ``r`` among ``n`` words.  The cut with the lowest score counts.  Equal scores go
    by ``a``, then by phrase.  Null texts count as empty and a null language as ``NO_LANG``;
    an empty table gives an empty result.  Repeated rows each count.
    """
    rows = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    common = rows.mapInArrow(_count_short_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bitmap = rows.sparkSession.sparkContext.broadcast(_bitmap(common))
    edges = stored(
        rows.mapInArrow(_count_runs(bitmap), "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")), "runs"
    )
    words = edges.where("run NOT LIKE '% %'")
    phrases = stored(_phrase_counts(edges, least), "phrases")
    counts = words.where(F.col("n") >= least).select("lang", F.col("run").alias("part"), F.col("n").alias("times")).unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    )
    scored = _scored(_without_merged(phrases), counts, words.groupBy("lang").agg(F.sum("n").alias("n")))
    # First the best of each share of a language, so that no task ranks all phrases of one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    ranked = best.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
