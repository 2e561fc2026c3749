"""Toxicity scores from a learned lexicon, tolerant matching and context windows.

Training finds the words and word stems that mark toxic texts.  They form a
trie.  A Levenshtein automaton runs over the trie together with each word of a
text, so that a misspelled term is found as well.  The product of both automata
is made deterministic step by step, and only for characters that occur.

A hit between two quotation marks of one line counts as quotation, any other as
abuse.  The score rests on how many hits of each kind a text has, and on how
densely they stand within a window of words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm import logistic
from smogwatch.llm.words import grams, utf8, word_hashes

#: Labelled texts that training uses at most.
TRAINING_TEXTS = 8000
STEM_LENGTHS = range(4, 8)
#: Terms from this length on also match with one edit.
TOLERANT_LENGTH = 5
WINDOW = 12
#: Least association with toxic texts (likelihood ratio statistic) and odds ratio of a term.
MIN_STATISTIC, MIN_ODDS = 30.0, 12.0

_WORD = re.compile(r"[^\W_]+")
#: Marks pair from left to right.  A straight one opens before and closes after a word or its marks, unlike an inch sign.
_QUOTATION = re.compile(
    r'(?<!\w)"(?=\S)[^"\n]*(?<=\S)"(?!\w)|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«'
)
EXACT, EDITED = 1, 2


class Matcher(dict):
    """Maps a word to 0, ``EXACT`` or ``EDITED``; words of usual length are remembered."""

    LIMIT, LENGTH = 200_000, 40

    def __init__(self, terms: Iterable[str]) -> None:
        """A term that ends in ``*`` is a stem and matches any ending."""
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        self.stems: list[bool] = [False]
        for term in terms:
            node = 0
            for char in term.rstrip("*"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                    self.stems.append(False)
                node = self.children[node][char]
            if term.endswith("*"):
                self.stems[node] = True
            else:
                self.ends[node] = len(term)
        start = frozenset([(0, 0)])
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[str, int]] = [{}]
        self.results = [self._result(start)]

    def _result(self, state: frozenset) -> int:
        if any(not edits and self.ends[node] for node, edits in state):
            return EXACT
        for node, edits in state:
            last = [node] if edits else [node, *self.children[node].values()]
            if any(self.ends[n] >= TOLERANT_LENGTH for n in last):
                return EDITED
        return 0

    def _step(self, number: int, char: str) -> int:
        """Follow ``char``: a match, or one edit that adds, changes or skips a character.

        The result is -1 once a stem has been read in full.
        """
        after = set()
        for node, edits in self.states[number]:
            children = self.children[node]
            if char in children:
                after.add((children[char], edits))
            if not edits:
                after.add((node, 1))
                for child in children.values():
                    after.add((child, 1))
                    if char in self.children[child]:
                        after.add((self.children[child][char], 1))
        if any(not edits and self.stems[node] for node, edits in after):
            target = -1
        else:
            state = frozenset(after)
            target = self.numbers.get(state)
            if target is None:
                target = self.numbers[state] = len(self.states)
                self.states.append(state)
                self.steps.append({})
                self.results.append(self._result(state))
        self.steps[number][char] = target
        return target

    def __missing__(self, word: str) -> int:
        number = 0
        for char in word:
            target = self.steps[number].get(char)
            number = self._step(number, char) if target is None else target
            if number < 0 or not self.states[number]:
                break
        found = EXACT if number < 0 else self.results[number]
        if len(word) <= self.LENGTH:
            if len(self) >= self.LIMIT:
                self.clear()
            self[word] = found
        return found


def features(text: str, matcher: Matcher) -> list[float]:
    """Abusive, edited and quoted hits, and the most hits in one window, each as log(1 + n)."""
    text = text.lower()
    hits = [(i, kind) for i, kind in enumerate(map(matcher.__getitem__, _WORD.findall(text))) if kind]
    if not hits:
        return [0.0] * 4
    starts = [word.start() for word in _WORD.finditer(text)]
    edges = [edge for quotation in _QUOTATION.finditer(text) for edge in quotation.span()]
    counts = {"abuse": 0, "edited": 0, "quoted": 0}
    places = []
    for i, kind in hits:
        if bisect(edges, starts[i]) % 2:
            counts["quoted"] += 1
            continue
        counts["abuse" if kind == EXACT else "edited"] += 1
        if kind == EXACT:
            places.append(i)
    densest = 0
    if places:
        at = np.array(places)
        densest = int((np.searchsorted(at, at + 2 * WINDOW, side="right") - np.arange(len(at))).max())
    return [math.log1p(n) for n in (*counts.values(), densest)]


def count_terms(texts: list[str]) -> Counter:
    """Texts that hold each word or stem."""
    counts = Counter()
    for text in texts:
        words = {w for w in _WORD.findall(text.lower()) if len(w) > 2}
        counts.update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n})
    return counts


def choose_terms(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> list[str]:
    """Words and stems that mark toxic texts, strongest first.

    A stem is dropped where one longer term explains it, and a longer term where
    a chosen stem covers it.  The words that chosen stems cover follow at the end,
    as only whole words are also found when misspelled.
    """
    share, ranked, marking = n_toxic / max(n_toxic + n_clean, 1), [], []
    for term, n in toxic.items():
        m = clean[term]
        odds = (n + 0.5) / (n_toxic + 1) / ((m + 0.5) / (n_clean + 1))
        if n < 3 or odds < MIN_ODDS:
            continue
        marking.append(term)
        statistic = 2 * (n * math.log(n / ((n + m) * share)) + (m * math.log(m / ((n + m) * (1 - share))) if m else 0))
        if statistic >= MIN_STATISTIC:
            ranked.append((-statistic, term))
    explained = {term.rstrip("*")[:n] + "*": 0 for _, term in ranked for n in STEM_LENGTHS}
    for _, term in ranked:
        for n in STEM_LENGTHS:
            if n < len(term.rstrip("*")):
                stem = term[:n] + "*"
                explained[stem] = max(explained[stem], toxic[term])
    stems = {term for _, term in ranked if term.endswith("*") and explained.get(term, 0) < 0.9 * toxic[term]}
    chosen = []
    for rank, term in ranked:
        covered = any(term[:n] + "*" in stems for n in STEM_LENGTHS if n < len(term.rstrip("*")))
        if not covered and (term in stems or not term.endswith("*")):
            chosen.append((rank, term))
    terms = [term for _, term in sorted(chosen)]
    stems = {term for term in terms if term.endswith("*")}
    forms = [w for w in marking if not w.endswith("*") and any(w[:n] + "*" in stems for n in STEM_LENGTHS if n < len(w))]
    return terms + sorted(forms)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def score(self, texts: Iterable[str]) -> np.ndarray:
        matcher = Matcher(self.terms)
        rows = [features(text, matcher) for text in texts]
        return logistic.score(np.array(rows, float).reshape(-1, 4), self.weights)


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled(text, label)``, whose rows the caller has bounded by ``TRAINING_TEXTS``.

    The weights come from texts that a lexicon of the other half is tried on, so
    that they reflect hits on unseen texts.  The final lexicon uses all texts.
    Null texts count as empty and rows without label are ignored.
    """
    rows = labelled.where("label IS NOT NULL").select("text", "label").limit(TRAINING_TEXTS).collect()
    rows = sorted((row.text or "", int(row.label)) for row in rows)
    rows = without_copies(rows)
    halves = [rows[::2], rows[1::2]]
    counts = [[count_terms([text for text, label in half if label == kind]) for kind in (1, 0)] for half in halves]
    sizes = [[sum(label == kind for _, label in half) for kind in (1, 0)] for half in halves]
    tried = []
    for half, other in ((0, 1), (1, 0)):
        matcher = Matcher(choose_terms(*counts[half], *sizes[half]))
        tried += [features(text, matcher) for text, _ in halves[other]]
    labels = np.array([label for half in reversed(halves) for _, label in half], float)
    terms = choose_terms(*(a + b for a, b in zip(*counts)), *(a + b for a, b in zip(*sizes)))
    return ToxicityModel(terms, logistic.fit(np.array(tried, float).reshape(-1, 4), labels))


def without_copies(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Drop texts that mostly repeat earlier ones.

    Many copies of one toxic text would make all of its words look toxic.  An
    eighth of the three-word windows, picked by hash, stands for each text.
    """
    seen: set[int] = set()
    kept = []
    for text, label in rows:
        windows = grams(word_hashes(text.lower().encode().split()), 3)
        picked = set(windows[windows % np.uint64(8) == 0].tolist())
        if not picked or 2 * len(picked & seen) < len(picked):
            seen |= picked
            kept.append((text, label))
    return kept


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        for batch in batches:
            rows = [features(text.decode(), matcher) for text in utf8(batch.column("text"))]
            scores = logistic.score(np.array(rows, float).reshape(-1, 4), model.weights)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text, ...)``; null texts score as empty ones."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(model), "doc_id long, score double")
