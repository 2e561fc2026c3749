"""Whitening, phrases and personal data against direct computations on small made-up tables."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from smogwatch.llm import personal_data as personal
from smogwatch.llm.collocations import collocations
from smogwatch.llm.whitening import whiten


def integers(vector):
    return [int(np.floor(1024 * float(c))) + 100_000 for c in vector]


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(c) for c in rng.standard_normal(6) @ np.diag([3, 2, 1, 1, 0.5, 0.2]) + 50] for _ in range(300)]
    vectors += vectors[:20]  # repeated vectors count each time
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string, component int")
    got = defaultdict(dict)
    for row in whiten(table.repartition(5), components=4).collect():
        got[row.vec_id][row.component] = row
    x = [integers(v) for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    assert sorted(got) == list(range(n)) and {row.n for row in got[0].values()} == {n}
    assert all(got[i][1].deviation == sum((n * c - s) ** 2 for c, s in zip(row, sums)) for i, row in enumerate(x))
    centred = np.array(x, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for k in range(1, 5):
        direct = centred @ axes[:, -k] / np.sqrt(values[-k])
        found = np.array([got[i][k].whitened for i in range(n)])
        assert min(abs(found - direct).max(), abs(found + direct).max()) < 1e-8
        assert got[0][k].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
    assert got[0][1].identity_error < 1e-9


def test_whitening_without_usable_rows_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def direct_phrases(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(times for phrase, times in f.items() if len(phrase) == 1)
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        merged = {
            p[i : i + size] for p, a in common.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if a >= f[p[i : i + size]]
        }
        scored = []
        for p, a in common.items():
            if p not in merged:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_phrases_equal_direct_counts(spark):
    rng = np.random.default_rng(4)
    vocabulary = ["red", "Red", "tide", "é", "日本", "\U0001f600", "a", "b", "of", "the", "x|y", "100%"]
    rows = [(None, "en"), ("", None), (" \n,", "en"), ("tide " * 500, "xx")]
    for i in range(250):
        words = [str(w) for w in rng.choice(vocabulary, 30)]
        words[5:5] = ["the", "state", "of", "the", "art"]
        words[20:20] = ["New", "york\tcity"]
        marks = rng.choice(["", "", "", ",", ".", "\n", "!"], len(words))
        rows.append((" ".join(w + m for w, m in zip(words, marks)), ["en", None, "de"][i % 3]))
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, run string, n int")
    for least, top in ((3, 40), (20, 2000)):
        got = sorted(tuple(row) for row in collocations(table.repartition(6), least, top).collect())
        assert got == direct_phrases(rows, least, top)
    assert collocations(table.limit(0)).count() == 0


# Made-up addresses and numbers; the card numbers only pass the check digit.
USUAL = [
    "write to a.b@mail.example.org. or x@y@z.org, not to @a.b or a@b",
    "hosts 10.0.0.1, 1.2.3.4.5.6.7.8, 256.1.1.1 and 001.002.003.004",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 9",
    "call +1 (555) 010-9999 or +12345 or +123456789012345678, ++49 30 1234567",
    "é日\U0001f600 a@b.co",
    "",
]


def direct_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    def luhn(number):
        total = 0
        for i, d in enumerate(reversed(number)):
            d = int(d) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fits) in rules.items() for m in re.finditer(pattern, text) if fits(m[0])]


def test_usual_forms_equal_direct_search():
    rng = np.random.default_rng(6)
    noise = ["".join(rng.choice(list("01459.@+- ()ab"), 60)) for _ in range(3000)]
    for text in USUAL + noise:
        assert personal.pattern_spans(text) == direct_spans(text), text


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    return personal.train(docs.where("doc_id % 2 = 0"))


def test_tagger_finds_unusual_forms_in_unseen_texts(spark, data_dir, tagger):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("doc_id % 2 = 1 AND text IS NOT NULL")
    plain = [row.text for row in docs.select("text").collect() if not re.search("[0-9@]", row.text) and len(row.text) > 300][:150]
    # Made up for the test: addresses and numbers in forms that no pattern covers.
    forms = ["jane.doe (at) mailbox (dot) org", "0301 / 555012", "4111.1111.1111.1111", "10[.]20[.]30[.]40"]
    texts = [f"{text[:200]} {forms[i % 4]} {text[200:]}" for i, text in enumerate(plain)]
    found = personal.all_spans(texts, tagger)
    caught = sum(any(s[1] < 201 + len(forms[i % 4]) and s[2] > 201 for s in spans) for i, spans in enumerate(found))
    assert caught >= 0.9 * len(texts)
    assert sum(bool(spans) for spans in personal.all_spans(plain, tagger)) <= 0.05 * len(plain)


def test_personal_data_of_odd_rows(spark, tagger):
    texts = [None, "", "a@b.co", "a@b.co", "word " * 60_000 + "a@b.co", "1" * 100_000, "@" * 50_000]
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = personal.personal_data(docs.coalesce(1), tagger).collect()
    ends = [[(s.kind, s.start, s.end) for s in row.spans if s.usual] for row in got]
    assert ends == [[], [], [("email", 0, 6)], [("email", 0, 6)], [("email", 300_000, 300_006)], [], []]
    assert personal.personal_data(docs.limit(0), tagger).count() == 0
