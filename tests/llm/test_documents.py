"""Document operators on small tables made up for the tests, odd rows included."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.llm import near_dedup
from smogwatch.llm.decontaminate import benchmark_overlap, drop_contaminated
from smogwatch.llm.line_quality import clean_documents, judge, line_fails, line_quality
from smogwatch.llm.mixing import entropy, mix_sources, solve_weights
from smogwatch.llm.near_dedup import drop_near_duplicates, near_duplicates
from smogwatch.llm.substring_dedup import MIN_WORDS, Windows, remove_repeats, sentences

SCHEMA = "doc_id long, text string, source string, kept string, component string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    """Invented sentences of about ten words."""
    w = words(seed, n)
    return " ".join(" ".join(w[i : i + 10]).capitalize() + "." for i in range(0, n, 10))


def table(spark, texts, first=0):
    rows = [(i, t, f"s{i % 2}", "x", None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    return [None, "", " \n ", "one", prose(1, 60), prose(1, 60), "é " * 3000, "x" * 50_000]


def brute_components(texts, percent):
    sets = []
    for text in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    labels = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                labels[a] = labels[b] = min(labels[a], labels[b])
    return labels, [len(s) for s in sets]


def test_near_duplicates_equal_all_pairs_comparison(spark):
    texts = odd_texts()
    rng = np.random.default_rng(3)
    for family in range(4):
        base = words(50 + family, 120)
        for copy in range(12):
            changed = list(base)
            for place in rng.choice(120, copy % 5, replace=False):
                changed[place] = f"new{copy}"
            texts.append(" ".join(changed))
    labels, sizes = brute_components(texts, 85)
    found = {r.doc_id: r for r in near_duplicates(table(spark, texts), percent=85).collect()}
    assert [found[i].component_id for i in range(len(texts))] == labels
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    base = words(9, 100)
    texts = [" ".join(base[:i] + [f"w{i}"] + base[i + 1 :]) for i in range(100)]
    monkeypatch.setattr(near_dedup, "PART_DOCS", 10)
    labels, _ = brute_components(texts, 80)
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[i] for i in range(100)] == labels


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    text = prose(4, 80)
    docs = spark.createDataFrame([(5, text), (5, text), (7, text), (None, prose(8, 80)), (9, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [
        (0, True), (5, True), (5, True), (7, False), (9, True),
    ]
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 5, 9]


def test_copies_with_repeated_or_missing_ids_leave_one_document(spark):
    one, other, third = prose(4, 80), prose(8, 80), prose(9, 80)
    rows = [(5, one), (5, one), (5, other), (None, one), (None, third), (None, third), (None, None), (6, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == sorted([(5, one), (5, other), (0, third), (0, "")])


def test_benchmark_overlap_equals_direct_search(spark):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [("a", prose(20, 30)), ("b", "Short item, four words"), ("c", None), ("d", ""), ("e", prose(21, 10))]
    texts = odd_texts() + [
        prose(22, 40) + " " + " ".join(prose(20, 30).split()[5:17]).upper() + " " + prose(23, 20),
        prose(24, 30) + " " + " ".join(prose(20, 30).split()[5:14]) + " end",
        "so: SHORT item four - words!",
        prose(21, 10),
    ]
    got = {r.doc_id: r for r in benchmark_overlap(table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for name, item in items:
            iw = split(item)
            n = min(10, len(iw))
            windows = {tuple(iw[k : k + n]) for k in range(len(iw) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(w), len(hit), len(names), digest)
        assert row.contaminated == bool(hit)


def test_contaminated_documents_go(spark):
    docs = table(spark, [prose(30, 40), prose(31, 40) + " " + prose(32, 20)])
    benchmark = spark.createDataFrame([("q", prose(32, 20))], "item_id string, text string")
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [0]


def test_repeated_passages_stay_only_in_the_first_document(spark):
    passage = prose(40, 60)
    texts = [prose(41, 50) + " " + passage + "\n" + prose(42, 30), passage + " " + prose(43, 40), *odd_texts()]
    got = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_removed == 0
    assert got[1].text == prose(43, 40) and got[1].n_removed == 6
    assert got[6].text == prose(1, 60) and got[7].text == ""
    assert all(got[i].text == (texts[i] or "") for i in (2, 3, 4, 5, 9))
    assert got[1].kept == "x"


def without_repeats(texts: list[str]) -> list[str]:
    """Compares every window of 30 words with all earlier ones."""
    first, out = {}, []
    for i, text in enumerate(texts):
        w = text.split()
        gone = set()
        for k in range(len(w) - 29):
            doc, place = first.setdefault(tuple(x.lower() for x in w[k : k + 30]), (i, k))
            if doc != i or k - place >= 30:
                gone.update(range(k, k + 30))
        out.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeated_passages_may_start_and_end_inside_sentences(spark):
    shared, rng = words(44, 300), np.random.default_rng(5)
    texts = [" ".join(shared[:120]) + ".", "a b c " * 40, "a b c " * 15]
    for i in range(40):
        low, size = int(rng.integers(0, 240)), int(rng.integers(28, 60))
        pasted = " ".join(shared[low : low + size])
        texts.append(prose(100 + i, 25)[:-1] + f" {pasted} " + prose(200 + i, 25) + f" Then {pasted.upper()} came.")
    got = {r.doc_id: r for r in remove_repeats(table(spark, texts)).collect()}
    assert [" ".join(got[i].text.split()) for i in range(len(texts))] == without_repeats(texts)
    assert sum(r.n_removed > 0 for r in got.values()) > 30


def test_repeated_passages_of_repeated_and_missing_ids(spark):
    passage = prose(45, 60)
    texts = [(3, f"{prose(46, 20)} {passage}"), (3, f"{passage} {prose(47, 20)}"), (8, passage), (None, passage), (None, prose(48, 60))]
    texts += [(9, f"{prose(49, 60)} middle {prose(49, 60)}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text.strip()) for r in remove_repeats(docs).collect())
    assert got == sorted([(3, texts[0][1]), (3, texts[1][1]), (8, ""), (0, ""), (0, prose(48, 60)), (9, f"{prose(49, 60)} middle")])


@pytest.mark.parametrize("text", ["", "a", "A. B! c?\n\n d", "...", "no end  ", "é. è"])
def test_sentences_join_to_the_text(text):
    assert b"".join(sentences(text.encode())) == text.encode()


def test_line_quality_counts_equal_direct_counts(spark):
    texts = odd_texts() + ["a b c d a b c\n\nx | y\nx | y\n#1"]
    got = {r.doc_id: r for r in line_quality(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        repeated = {k + j for k, t in enumerate(threes) if threes.count(t) > 1 for j in range(3)} if len(w) < 200 else set(range(len(w)))
        if len(set(w)) == len(w):
            repeated = set()
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        row = got[i]
        assert row.n_words == len(w) and row.word_chars == sum(map(len, w))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_failing_lines_are_removed_and_bad_documents_rejected(spark):
    good, menu = prose(60, 90), "home | news | about | contact | help"
    shouted = " ".join(w.upper() + "!!" for w in words(61, 80))
    docs = table(spark, [good + "\n" + menu, shouted, None])
    assert [(r.doc_id, r.text) for r in clean_documents(docs).collect()] == [(0, good)]
    assert judge(good.encode()).text == good.encode()


@pytest.mark.parametrize("phrase", ["the catalog in print", "a design update", "spread more", "you can read more there"])
def test_stock_phrases_within_running_text_do_not_fail_the_line(phrase):
    text = f"{prose(62, 60)} {phrase} {prose(63, 30)}".encode()
    assert judge(text).kept and judge(text).text == text


@pytest.mark.parametrize("line, fails", [
    ("\u00a9 2020 Us. All rights reserved.", True), ("Read more\u00bb", True), ("Sign up or log in", True),
    ("This work is licensed under the GNU General Public License, version 3.", True), ("Licensed under CC BY-NC 4.0.", True),
    ("The catalog in print", False), ("A design update", False),
])
def test_stock_lines_fail_by_whole_words(line, fails):
    assert line_fails(line.encode()) == fails


def test_mix_meets_its_targets():
    tokens = {"big": 900, "mid": 90, "small": 10}
    natural = solve_weights(tokens, 1000, target_entropy=0.0)
    assert natural["big"] == pytest.approx(0.9)
    assert entropy(solve_weights(tokens, 1000, target_entropy=0.8)) == pytest.approx(0.8)
    limited = solve_weights(tokens, 1000, max_repeats=3.0)
    assert max(limited[s] * 1000 / n for s, n in tokens.items()) == pytest.approx(3.0)
    assert solve_weights({}, 10, max_repeats=1.0) == {}


def test_mix_realises_weights_within_the_budget(spark):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(300)] + [(900, None, None), (901, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repeats=2.5)
    by = {r.source: r for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("w")).collect()}
    assert set(by) == {"big", "small"}
    assert all(abs(r.n - r.w * 6000) <= 20 for r in by.values())
    passes = mixed.groupBy("doc_id", "pass").count()
    assert passes.where("count > 1").count() == 0
    assert mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.min("count"), F.max("count")).first() == (2, 3)


def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [
        near_duplicates(docs), drop_near_duplicates(docs), benchmark_overlap(docs, benchmark), remove_repeats(docs),
        line_quality(docs), clean_documents(docs), mix_sources(docs, max_repeats=2.0),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_any_thirty_words_hold_a_span_that_their_surroundings_do_not_change():
    rng = np.random.default_rng(8)
    for i in range(300):
        passage = [w + str(rng.choice(["", "", "", "", ".", "!"])) for w in words(300 + i, MIN_WORDS)]
        if i % 3 == 0:
            passage = [w.strip(".!") for w in passage]
        spans = []
        for seed in (1, 2):
            before, after = int(rng.integers(0, 15)), int(rng.integers(0, 15))
            text = words(seed, before) + passage + words(seed + 2, after)
            spans.append(set(Windows([" ".join(text).encode()]).spans()[2].tolist()))
        assert spans[0] & spans[1]


def test_stages_keep_columns_with_any_name(spark):
    names = ["blocks", "rest", "cut", "passes", "whole", "place", "order", "last", "row", "deal", "repeats", "id_key", "no_id", "others",
             "hit_id", "run", "span", "start", "first_id", "node", "component", "kept", "set_key", "band", "items", "mark", "times"]
    docs = table(spark, [prose(70 + i, 80) for i in range(6)]).drop("kept", "component")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names])
    benchmark = spark.createDataFrame([("q", prose(90, 20))], "item_id string, text string")
    given = sorted(map(tuple, docs.collect()))
    for stage in (clean_documents, drop_near_duplicates, remove_repeats, lambda d: drop_contaminated(d, benchmark),
                  lambda d: mix_sources(d, max_repeats=1.0)):
        assert sorted(map(tuple, stage(docs).select(*docs.columns).collect())) == given


def test_short_lines_may_repeat():
    text = "\n".join([prose(64, 70), "}", "}", "Yes.", "Yes.", "one two three four five", "one two three four five"])
    assert judge(text.encode()).text == text.rsplit("\n", 1)[0].encode()
    assert judge(text.encode()).n_dup_lines == 3
