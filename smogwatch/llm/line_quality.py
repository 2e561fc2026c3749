"""Line-first cleaning of documents, with counts that describe each text.

Every line is judged by itself:

* punctuation: more than one punctuation mark for each word, as in shouted or
  garbled lines;
* navigation: words strung together by separators such as ``|``;
* boilerplate: stock phrases of web pages make up much of the line, or it has
  several words and copies an earlier one.

Failing lines are removed.  A document that loses more than ``MAX_LOSS`` of its
word characters is rejected, as is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import grams, pieces, utf8, word_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.4
#: Lines with fewer words are never judged by their punctuation, and may repeat.
MIN_LINE_WORDS = 4

_SPACES = b" \t\n\v\f\r"
_NOT_COUNTED = _SPACES + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_SEPARATOR = re.compile(rb"(?:^|\s)(?:\||>|/|\xc2\xb7|\xc2\xbb|\xe2\x80\xa2)(?=\s|$)")
#: Stock phrases of web pages, lower-case.  A licence notice counts with the name of its licence.
_STOCK = re.compile(
    r"\b(?:all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|"
    r"uses cookies|click here|read more|sign up|log in|subscribe to|share this|lorem ipsum|"
    r"(?:this work is )?licensed under(?: cc [a-z-]+(?: [\d.]+\d)?|(?: [\w.-]+){1,6}? licen[sc]e(?:,? version [\d.]*\d)?)?|"
    r"enable javascript|back to top|skip to content)\b"
)
#: A line fails from this share of words in stock phrases on.
STOCK_SHARE = 0.25


@dataclass
class Verdict:
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    text: bytes


def count_chars(text: bytes) -> int:
    """Code points outside white space."""
    return len(text.translate(None, _NOT_COUNTED))


def line_fails(line: bytes) -> bool:
    words = len(line.split())
    if words >= MIN_LINE_WORDS:
        if len(line) - len(line.translate(None, _MARKS)) > words:
            return True
        if 3 * len(_SEPARATOR.findall(line)) >= words:
            return True
    stock = sum(len(phrase.split()) for phrase in _STOCK.findall(line.decode(errors="replace").lower()))
    return stock > 0 and stock >= STOCK_SHARE * words


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text holds at least twice."""
    windows = grams(word_hashes(words), 3)
    if not len(windows):
        return 0
    _, kind, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def judge(text: bytes) -> Verdict:
    words = text.split()
    chars, repeated = count_chars(text), repeated_words(words)
    seen: set[bytes] = set()
    lines, copies = [], 0
    for line in text.split(b"\n"):
        if not line.strip():
            lines.append(line)
            continue
        again = line in seen
        seen.add(line)
        copies += again
        if not (again and len(line.split()) >= MIN_LINE_WORDS) and not line_fails(line):
            lines.append(line)
    clean = b"\n".join(lines)
    base_failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return Verdict(
        n_words=len(words),
        word_chars=chars,
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=copies,
        n_repeat_words=repeated,
        base_failed=base_failed,
        kept=not base_failed and count_chars(clean) >= (1 - MAX_LOSS) * chars,
        text=clean,
    )


_REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in utf8(batch.column("text")):
            verdict = judge(text)
            rows.append([getattr(verdict, name) for name in _REPORT])
        columns = list(zip(*rows)) or [[]] * len(_REPORT)
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, kinds)], names=["doc_id", *_REPORT]
        )


def line_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text, ...)``.

    A null text counts as empty: it has no words and is not kept.  Repeated rows
    are judged one by one.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"{name} long" for name in _REPORT[:5])
    return rows.mapInArrow(_report, f"doc_id long, {counts}, base_failed boolean, kept boolean")


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        verdicts = [judge(text) for text in utf8(batch.column("text"))]
        where = batch.schema.get_field_index("text")
        texts = pa.array([v.text for v in verdicts], pa.large_binary()).cast(batch.schema.field(where).type)
        yield batch.set_column(where, batch.schema.field(where), texts).filter(pa.array([v.kept for v in verdicts], pa.bool_()))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents with failing lines removed; all other columns stay as they are."""
    return docs.mapInArrow(_clean, docs.schema)
