"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual forms.  A character-level tagger adds those that patterns miss,
such as ``jane (at) mail (dot) org`` or a phone number without a plus sign.

The tagger reads each text in overlapping windows, so that memory does not depend on the
length of a text.  Windows are decoded one by one.  Where they overlap, each character
takes its tag from the window in which it stands farther from an edge.  The tags of the
whole text then form spans.

All of these data have digits or an at sign, perhaps a spelled one.  Windows without any
of them can't hold personal data and are passed over.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm import tagger
from smogwatch.llm.tagger import Tagger

KINDS = ["email", "ip", "card", "phone"]
#: Texts that give the surroundings for training.
TRAINING_TEXTS = 3000
#: Characters of a window, and how many it shares with the next one.
WINDOW, SHARED = 192, 32
#: Windows, and characters of texts, that are worked on at once.
BLOCK, CHUNK = 1024, 1 << 19
#: Digits that a span of the tagger must have, and its length in characters.
DIGITS = {"email": (0, 20), "ip": (4, 12), "card": (12, 19), "phone": (7, 15)}
LENGTHS = (7, 80)
PIECE, HIDDEN, EPOCHS = 96, 16, 18

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_LETTER = re.compile(r"[^\W\d_]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; the time is linear even in long runs without an ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


# Symbols: 0 stands for the space beside a text, 1 for any other character than printable ASCII.
_SYMBOLS = np.ones(128, np.uint8)
_SYMBOLS[list(b" \t\n\r\x0b\x0c")] = 2
for _i, _char in enumerate("0abcdefghijklmnopqrstuvwxyz!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", 3):
    _SYMBOLS[[ord(_char), ord(_char.upper())]] = _i
_SYMBOLS[list(b"0123456789")] = 3
N_SYMBOLS = int(_SYMBOLS.max()) + 1


def symbols(text: str) -> np.ndarray:
    """One small number for each code point; all digits are alike, and so are both cases."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.where(points < 128, points, 0)]


def _marks(line: np.ndarray) -> np.ndarray:
    """Where a digit, an ``@`` or the word ``at`` stands in a row of symbols."""
    letter = (line >= _SYMBOLS[ord("a")]) & (line <= _SYMBOLS[ord("z")])
    marks = (line == _SYMBOLS[ord("0")]) | (line == _SYMBOLS[ord("@")])
    word = (line[1:-2] == _SYMBOLS[ord("a")]) & (line[2:-1] == _SYMBOLS[ord("t")]) & ~letter[:-3] & ~letter[3:]
    marks[1:-2] |= word
    return marks


def _whole(kind: str, text: str, low: int, high: int) -> Span | None:
    """The span from word edge to word edge; None if it can't be of its kind."""
    while low < high and text[low].isspace():
        low += 1
    while high > low and text[high - 1].isspace():
        high -= 1
    least = max(high - LENGTHS[1], 0)
    while low > least and text[low - 1].isalnum():
        low -= 1
    most = min(low + LENGTHS[1] + 1, len(text))
    while high < most and text[high].isalnum():
        high += 1
    found = text[low:high]
    digits = len(_NO_DIGIT.sub("", found))
    fits = LENGTHS[0] <= len(found) <= LENGTHS[1] and DIGITS[kind][0] <= digits <= DIGITS[kind][1]
    return (kind, low, high) if fits and (kind == "email" or not _LETTER.search(found)) else None


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    line = np.concatenate([[np.uint8(0)], *map(symbols, texts), np.zeros(WINDOW, np.uint8)])
    marked = np.cumsum(_marks(line))
    line = line[1:]
    counts = np.maximum(-(-(sizes - SHARED) // (WINDOW - SHARED)), np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ends = begins[owner] + number * (WINDOW - SHARED), (begins + sizes)[owner]
    some = marked[np.minimum(starts + WINDOW, ends)] > marked[starts]
    number, starts, ends = number[some], starts[some], ends[some]
    tags = np.zeros(len(line), np.uint8)
    for low in range(0, len(starts), BLOCK):
        at, end = starts[low : low + BLOCK], ends[low : low + BLOCK]
        places = at + np.arange(WINDOW)[:, None]
        scores = model.emissions(np.where(places < end, line[np.minimum(places, len(line) - 1)], 0))
        doubtful = np.flatnonzero(~model.surely_plain(scores))
        if not len(doubtful):
            continue
        found = model.decode(scores[:, doubtful])
        for column, i in enumerate(doubtful.tolist()):
            first = SHARED // 2 if number[low + i] else 0
            last = min(WINDOW if at[i] + WINDOW >= end[i] else WINDOW - SHARED // 2, end[i] - at[i])
            tags[at[i] + first : at[i] + last] = found[first:last, column]
    edges = np.flatnonzero(np.diff(tags, prepend=0))
    cuts = np.union1d(edges, begins)
    spans: list[list[Span]] = [[] for _ in texts]
    for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), int(sizes.sum())]):
        if low < high and tags[low]:
            text = int(np.searchsorted(begins, low, side="right")) - 1
            low, high = low - int(begins[text]), high - int(begins[text])
            span = _whole(KINDS[tags[low + int(begins[text])] - 1], texts[text], low, high)
            if span and (not spans[text] or spans[text][-1][2] <= span[1]):
                spans[text].append(span)
    return spans


def all_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of patterns (marked true), and those of the tagger that touch none of them."""
    out = []
    for text, added in zip(texts, tagged_spans(texts, model)):
        usual = pattern_spans(text)
        covered = np.zeros(len(text) + 1, bool)
        for _, low, high in usual:
            covered[low:high] = True
        spans = [(*span, True) for span in usual] + [(*span, False) for span in added if not covered[span[1] : span[2]].any()]
        out.append(sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:])))
    return out


#: Made-up forms for training: ``#`` is a digit, ``~`` a word, ``^`` one to three digits.
FORMS = {
    "email": ["~.~@~.~", "~##@~.~.~", "~ at ~ dot ~", "~.~ at ~ dot ~", "~(at)~(dot)~", "~ (at) ~ (dot) ~", "~ [at] ~ [dot] ~", "~ (at) ~.~", "~[at]~.~"],
    "ip": ["^.^.^.^", "^[.]^[.]^[.]^", "^(.)^(.)^(.)^", "^ . ^ . ^ . ^"],
    "card": ["################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "####/####/####/####", "#### ###### #####"],
    "phone": ["+1 (###) ###-####", "+## ## #######", "(###) ###-####", "###-###-####", "00## ## #######", "(0##) ### ## ##", "0### / ######"],
}
#: Made-up forms that look alike but are no personal data.
OTHERS = ["####-##-##", "##.##.####", "##:##", "#,###.##", "v#.#.#", "####", "###,###,###", "#.##", "#########", "~ at ~ ~", "@~", "www.~.~/####",
          "~ dot ~", "978-#-##-######-#", "##########", "(####)", "~@~", "####-####", "#.#.#", "~.~", "(~)", "[~]", "~####~##~###~#~###", "##~#~####~###~##~~#"]


def _fill(form: str, rng: np.random.Generator) -> str:
    parts = []
    for char in form:
        if char == "~":
            char = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9)))
        elif char in "#^":
            char = "".join(str(d) for d in rng.integers(0, 10, 1 if char == "#" else rng.integers(1, 4)))
        parts.append(char)
    return "".join(parts)


def labelled_pieces(texts: list[str], seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Pieces of texts with labelled spans: what patterns find there, and made-up data put in between words."""
    rng = np.random.default_rng(seed)
    pieces = []
    for text in texts:
        start = int(rng.integers(0, max(len(text) - PIECE, 0) + 1))
        words = text[start : start + PIECE].split()
        kind = str(rng.choice([*KINDS, "email", "", "", ""]))
        new = _fill(str(rng.choice(FORMS.get(kind, OTHERS))), rng)
        place = int(rng.integers(0, len(words) // 2 + 1))
        before = "".join(word + " " for word in words[:place])
        piece = before + new + str(rng.choice([" ", ", ", ". "])) + " ".join(words[place:])
        spans = [(kind, len(before), len(before) + len(new))] if kind else []
        pieces.append((piece, spans + [span for span in pattern_spans(piece) if not kind or span[1] >= len(before) + len(new) or span[2] <= len(before)]))
    return pieces


def train(texts: DataFrame) -> Tagger:
    """Fit the tagger with surroundings from ``texts(text)``, whose rows the caller has bounded by ``TRAINING_TEXTS``."""
    rows = sorted(row.text or "" for row in texts.select("text").limit(TRAINING_TEXTS).collect())
    return fit(labelled_pieces(rows + [""] * (TRAINING_TEXTS - len(rows))))


def fit(labelled: list[tuple[str, list[Span]]]) -> Tagger:
    """Fit the tagger on texts with labelled spans, each text cut to one window."""
    places, tags = np.zeros((PIECE, len(labelled)), np.uint8), np.zeros((PIECE, len(labelled)), np.uint8)
    for i, (text, spans) in enumerate(labelled):
        found = symbols(text)[:PIECE]
        places[: len(found), i] = found
        for kind, low, high in spans:
            tags[low:high, i] = KINDS.index(kind) + 1
    return tagger.train(places, tags, N_SYMBOLS, len(KINDS) + 1, HIDDEN, EPOCHS)


def _find(model: Tagger) -> Callable:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held, size = [], [], 0
            for text in batch.column("text").to_pylist():
                held.append(text or "")
                size += len(held[-1])
                if size >= CHUNK:
                    found += all_spans(held, model)
                    held, size = [], 0
            found += all_spans(held, model) if held else []
            rows = [[dict(zip(("kind", "start", "end", "usual"), span)) for span in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "spans"])

    return run


def personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs(doc_id, text, ...)``.

    A span has ``kind, start, end`` in code points, the end exclusive, and ``usual``: whether
    a pattern found it.  Spans go by kind in the order of ``KINDS``, then by start.  A null or
    empty text has none.  Repeated rows each give a row; an empty table gives an empty one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_find(model), "doc_id long, spans array<struct<kind: string, start: bigint, end: bigint, usual: boolean>>")
