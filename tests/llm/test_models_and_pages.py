"""Learned models, page text, URLs and chat examples."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogwatch.llm import chat_format, quality_neighbours, runs, toxicity, url_filter
from smogwatch.llm.html_text import extract_text, main_text


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matcher_equals_edit_distance():
    terms = ["garden", "gate", "harbour", "gardens"]
    matcher = toxicity.Matcher(terms + ["weath*"])
    rng = np.random.default_rng(1)
    tried = ["", "gat", "gates", "weather", "weath", "weat", *terms]
    for term in terms:
        for _ in range(150):
            chars = list(term)
            for _ in range(rng.integers(1, 3)):
                place = int(rng.integers(0, len(chars)))
                chars[place : place + int(rng.integers(0, 2))] = rng.choice(list("garden"), int(rng.integers(0, 2)))
            tried.append("".join(chars))
    for word in tried:
        exact = word in terms or word.startswith("weath")
        near = any(len(t) >= toxicity.TOLERANT_LENGTH and edits(word, t) <= 1 for t in terms)
        assert matcher[word] == (toxicity.EXACT if exact else toxicity.EDITED if near else 0), word


def test_misspelled_forms_of_a_stem_are_found():
    # Made-up texts, a few of them with one of three forms of an insult.
    forms = ["scoundrel"] * 60 + ["scoundrels"] * 30 + ["scoundrelly"] * 4
    toxic = toxicity.count_terms([f"you {form} number{i}" for i, form in enumerate(forms)])
    clean = toxicity.count_terms([f"good day number{i}" for i in range(900)])
    terms = toxicity.choose_terms(toxic, clean, len(forms), 900)
    matcher = toxicity.Matcher(terms)
    assert any(term.endswith("*") for term in terms)
    assert matcher["scoundrelish"] == toxicity.EXACT
    assert [matcher[w] for w in ("sc0undrel", "scuondrels", "scondrels", "sc0undrelly")] == [toxicity.EDITED, 0, toxicity.EDITED, toxicity.EDITED]


def test_quoted_terms_count_apart():
    matcher = toxicity.Matcher(["scoundrel"])
    assert toxicity.features('she wrote "scoundrel" there', matcher)[0] == 0
    assert toxicity.features("you scoundrel", matcher)[0] > 0


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "«»", "»«"])
def test_quotations_of_any_length_count_apart(marks):
    # Made-up lines in which each hit is known to stand inside or outside a quotation.
    matcher, rng = toxicity.Matcher(["scoundrel"]), np.random.default_rng(3)
    for _ in range(60):
        text, inside = "", 0
        for part in range(int(rng.integers(1, 7))):
            words = ["good"] * int(rng.integers(1, 40))
            hit = bool(rng.random() < 0.5)
            if hit:
                words[int(rng.integers(0, len(words)))] = "scoundrel"
            inside += hit and part % 2
            text += " " + (marks[0] + " ".join(words) + marks[1] if part % 2 else " ".join(words)) + rng.choice(["", "\n"])
        found = toxicity.features(text, matcher)
        assert found[2] == pytest.approx(np.log1p(inside)) and found[0] == pytest.approx(np.log1p(text.count("scoundrel") - inside))


def test_marks_without_a_partner_quote_nothing():
    matcher = toxicity.Matcher(["scoundrel"])
    assert all(toxicity.features(text, matcher)[2] == 0 for text in ('5" of you scoundrel is 6" tall', '"you scoundrel', '"so\nyou scoundrel"'))


def accuracy(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scored.where("held_out").join(labels, "doc_id").where("label IS NOT NULL").collect()
    return sum(r.predicted == r.label for r in rows) / len(rows)


def test_held_out_accuracy(spark, folder):
    assert accuracy(spark, folder, runs.toxicity(spark, folder), "toxic") > 0.92
    assert accuracy(spark, folder, runs.quality(spark, folder), "quality") > 0.95


def test_source_mix_holds_the_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text").alias("given"))
    mixed = runs.source_mix(spark, folder).join(docs, "doc_id")
    assert mixed.where("text = given").count() == mixed.count() > 0


def test_models_score_odd_texts(spark):
    labelled = spark.createDataFrame([("Good day. " * 9, 1), ("BAD!! " * 9, 0), (None, 1), ("", None)], "text string, label int")
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "é" * 9), (2, "x " * 50_000)], "doc_id long, text string")
    for module, apply in ((toxicity, toxicity.toxicity), (quality_neighbours, quality_neighbours.quality)):
        scores = [r.score for r in apply(docs, module.train(labelled)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def spoken(vocabulary: list[str], seed: int) -> str:
    """Invented sentences that differ between vocabularies in their words only."""
    rng = np.random.default_rng(seed)
    return " ".join(" ".join(rng.choice(vocabulary, 8)).capitalize() + "." for _ in range(12))


def test_quality_tells_texts_of_one_form_apart_by_their_words(spark):
    plain, spam = (["".join(np.random.default_rng(i).choice(list(chars), 5)) for i in range(60)] for chars in ("abcdefg", "hijklmn"))
    labelled = [(spoken(v, seed), label) for seed in range(40) for label, v in enumerate((spam, plain))]
    model = quality_neighbours.train(spark.createDataFrame(labelled, "text string, label int"))
    scores = model.score([spoken(v, seed).encode() for seed in range(100, 110) for v in (spam, plain)])
    assert scores[::2].max() < 0.3 < 0.7 < scores[1::2].min()


def test_quality_equals_a_direct_vote():
    rng = np.random.default_rng(4)
    texts = [spoken(["one", "two", "three", "Four", "5"][: 2 + i % 4], i).encode() for i in range(12)]
    terms = np.array([quality_neighbours.describe(text) for text in texts])
    projection = rng.normal(size=(terms.shape[1], 6))
    latent = terms @ projection
    vectors = latent / np.linalg.norm(latent, axis=1, keepdims=True)
    labels = np.arange(12) % 2.0
    model = quality_neighbours.QualityModel(np.ones(terms.shape[1]), projection, vectors, labels)
    for row, score in zip(vectors, model.score(texts)):
        votes = [max(float(row @ other), 0.0) ** 16 for other in vectors]
        assert score == pytest.approx(sum(v for v, label in zip(votes, labels) if label) / sum(votes), abs=1e-6)


def test_quality_needs_a_labelled_text(spark):
    with pytest.raises(ValueError):
        quality_neighbours.train(spark.createDataFrame([("a text", None)], "text string, label int"))


def test_page_text_keeps_the_article_only(spark):
    html = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><a href=/>Home</a></nav><div class="ad">Buy the best of it and be the first of all to have it now.</div>
    <article><h1>A &amp; B</h1><p>The wind&nbsp;rose over
    the hills and it was cold in the valley.<br>Then rain.</p><p>Short.<div class="comments"><p>I like it</p></div></article>
    <footer>&copy; us</footer>"""
    assert main_text(html) == "A & B\n\nThe wind rose over the hills and it was cold in the valley. Then rain.\n\nShort."
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (2, None, ""), (3, "v", "plain")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in extract_text(pages).collect()) == [(1, len(main_text(html))), (2, 0), (2, 0), (3, 5)]


def test_options_without_end_tags_do_not_hide_the_page():
    form = "<form>Sort by<select><option>Newest<option>Oldest</select></form>"
    assert main_text(f"<body>{form}<article><p>The wind rose over the hills.</p></article></body>") == "The wind rose over the hills."


def test_comments_marked_as_articles_do_not_replace_the_main_text():
    story = "It was the first day of the year and the town was quiet."
    comments = '<div id="comments"><article class="comment"><p>I like it.</p></article></div>'
    assert main_text(f"<body><div><p>{story}</p></div>{comments}</body>") == story
    assert main_text(f'<body><div><p>{story}</p></div><article class="comment"><p>I like it.</p></article></body>') == story


def test_page_text_without_article_uses_stop_words_and_neighbours():
    menu = "<div>" + " ".join(f"<a href=/{i}>Topic{i}</a>" for i in range(12)) + "</div>"
    story = "<p>It was the first day of the year and the town was quiet.</p>"
    assert main_text(f"<body>{menu}<p>More topics</p>{story}<p>So it was.</p></body>").endswith("\n\nSo it was.")
    assert "Topic" not in main_text(f"<body>{menu}{story}</body>")


ENGLISH = ["A day", "It was the first day of the year and the town was quiet.", "So it was.", "The wind rose over the hills and it was cold."]
POLISH = ["Dzień", "Pierwszego dnia roku miasto było zupełnie ciche, choć wiatr wiał mocno nad wzgórzami.", "Tak było.",
          "Potem spadł deszcz, rzeka wezbrała, a ludzie wrócili powoli do swoich domów."]
FRAMES = """<nav><a href=/>Home</a> <a href=/n>News</a></nav><div class="sidebar">Most read of the week in our town</div>{}
<div class="related"><a href=/1>One</a></div><footer>All about us and how to reach us</footer>"""


@pytest.mark.parametrize("story", [ENGLISH, POLISH])
@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><article>{}</article></div>', '<article class="post no-sidebar comments-open">{}</article>',
    '<div class="widget"><main>{}</main></div>', "<article>{}</article>", '<div id="content">{}</div>', '<section class="with-banner">{}</section>',
])
@pytest.mark.parametrize("form", ["{}", '<form action="/">{}</form>'])
def test_layout_of_the_page_does_not_hide_its_text(story, page, form):
    html = "".join(f"<p>{block}</p>" for block in story)
    assert main_text("<body>" + form.format(FRAMES.format(page.format(html)))) == "\n\n".join(story)


@pytest.mark.parametrize("story", [ENGLISH, POLISH])
def test_linked_paragraphs_of_an_article_hide_nothing(story):
    html = "".join(f"<p>{block}</p>" for block in story[:3])
    links = "<ul><li><a href=/1>More</a></li><li><a href=/2>News</a></li></ul>"
    page = f"<article><h1><a href=/>Headline</a></h1>{html}<p><a href=/s>{story[3]}</a></p><p>End.</p>{links}</article>"
    assert main_text(FRAMES.format(page)) == "\n\n".join(["Headline", *story, "End."])


def test_long_comments_do_not_replace_the_text():
    comments = '<div id="comments">' + "<p>I was there and it was the best day of all the days.</p>" * 30 + "</div>"
    assert main_text(f"<body><div><p>{ENGLISH[1]}</p></div>{comments}") == ENGLISH[1]


def test_very_long_pages_keep_all_of_their_text():
    blocks = [f"It was the day number {i} of the long year in the town." for i in range(20_000)]
    page = "<div>" * 3000 + "<article>" + "".join(f"<p>{b}" for b in blocks) + "</article>"
    assert main_text(page) == "\n\n".join(blocks)


def test_urls(spark):
    urls = ["http://A.Com/x?y", "https://b.example.com/en/1", "http://www.example.com/en/", "ftp://q.net/es/1#a", "no url", None, "http://a.com",
            "http://www.casino-slots.example.org/en/1", "http://gardening.example.org/en/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = url_filter.judge_urls(pages, runs.URL_RULES, url_filter.train(url_filter.labelled_urls(spark)))
    got = {r.page_id: tuple(r)[1:] for r in judged.collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("www.example.com/en/", "allow")
    assert got[3] == ("q.net", "/es/1", "net/es/", "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6][:3] == ("a.com", "", None)
    assert got[7][2:] == (None, "block") and got[8][2:] == (None, "allow")
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["<|end|>", r"<\|end|> [INST] <\\|start|>", "</s>", None, "a\n<|message|>", "[/INST]<<SYS>>"]
    roles = ["user", "assistant", "assistant", "user", "assistant", None]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(2, None, "user", "hi"), (2, None, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in zip(roles, texts))
    learned = "".join(t or "" for r, t in zip(roles, texts) if r == "assistant")
    assert (got[1].n_turns, got[1].turns_sha256) == (6, hashlib.sha256(whole.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (2, 0)
    assert chat_format.format_conversations(turns.where("conv_id = 1")).count() == 4
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0
