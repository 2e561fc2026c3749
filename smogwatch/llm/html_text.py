"""Main text of web pages by two passes over their blocks.

The first pass decides each block by itself.  Blocks in menus, headers, footers,
forms, adverts and the like, and lists of links, are boilerplate.  All others are content
if the page marks them as its article.  Else long blocks are judged by their stop words:
many mean content, and hardly any mean boilerplate.  Short blocks stay open: the second
pass gives each the label of the nearest block of running text that is decided.

Stop words are known for a few languages only.  On a page with hardly any, long blocks are
content unless they are mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.words import utf8

LONG_WORDS = 10
MANY_STOP_WORDS, FEW_STOP_WORDS = 0.2, 0.05
MAX_LINK_SHARE = 0.5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which with you
    aber als auch auf aus bei das dem den der des die ein eine einen einer es für hat ich im in ist mit nicht sich sie
    sind über und von war werden wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour
    qu que qui sa se ses son sont sur un une vous
    al como con de del el ella en era es esta este fue ha la las lo los más no para pero por que se ser si sin su sus
    un una y ya
    """.split()
)

_BLOCKS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul select
    """.split()
)
#: Elements whose end tags are usually written, so that nesting can be followed.
_CONTAINERS = frozenset(
    "article aside dialog div footer form header main menu nav ol section table ul button noscript template".split()
)
#: Their end tags are never left out, unlike that of an option.
_NEVER_TEXT = frozenset("script style title textarea select datalist svg iframe object canvas".split())
_FRAME = frozenset("aside dialog footer menu nav button noscript template".split())
_ARTICLE = frozenset(["article", "main"])
#: Words in class, id or role attributes that name parts around the main text.
_FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|login|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Reader comments can be longer than the text they belong to.
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?=$|[\s_-])", re.IGNORECASE)
#: Names that only tell how a part is laid out, such as ``has-sidebar`` or ``comments-open``.
_LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|hide|is|no|not|show|with|without)[_-]\S*|\S+[_-](?:closed|disabled|enabled|off|on|open))(?!\S)", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Part:
    """An element that holds blocks.  ``frame`` is true for parts around the main text.

    A ``doubtful`` frame is one only while it does not hold most of the page's text.
    """

    tag: str
    parent: Part | None = None
    frame: bool = False
    doubtful: bool = False
    article: bool = False
    chars: int = 0


@dataclass
class Block:
    text: str
    links: int
    link_chars: int
    part: Part

    @property
    def in_frame(self) -> bool:
        return self.part.frame

    @property
    def in_article(self) -> bool:
        return self.part.article

    @property
    def mostly_links(self) -> bool:
        return self.link_chars > MAX_LINK_SHARE * len(self.text)


@dataclass
class _Pending:
    parts: list[str] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0


class _Reader(HTMLParser):
    """Splits a page into blocks of text, each with where it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Part] = [Part("")]
        self.parts: list[Part] = self.open[:]
        self.pending = _Pending()
        self.links = 0
        self.silent = ""

    def end_block(self) -> None:
        text = " ".join("".join(self.pending.parts).split())
        if text:
            here = self.open[-1]
            here.chars += len(text) - self.pending.link_chars
            self.blocks.append(Block(text, self.pending.links, self.pending.link_chars, here))
        self.pending = _Pending()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in _NEVER_TEXT:
            self.silent = tag
        elif tag == "a":
            self.links = 1
            self.pending.links += 1
        elif tag == "br":
            self.pending.parts.append(" ")
        if tag in _BLOCKS or tag in _CONTAINERS:
            self.end_block()
            self.links = 0
        if tag in _CONTAINERS:
            here = self.open[-1]
            names = _LAYOUT_NAMES.sub("", " ".join(value for name, value in attrs if name in ("class", "id", "role") and value))
            sure = tag in _FRAME or (tag == "header" and not here.article) or bool(_COMMENT_NAMES.search(names))
            doubtful = not sure and (tag == "form" or bool(_FRAME_NAMES.search(names)))
            self.open.append(Part(tag, here, sure or doubtful, doubtful, here.article or tag in _ARTICLE))
            self.parts.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pending.parts.append(" ")
        elif tag in _BLOCKS:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = ""
            return
        if tag == "a":
            self.links = 0
        if tag in _BLOCKS or tag in _CONTAINERS:
            self.end_block()
        if tag in _CONTAINERS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pending.parts.append(data)
            if self.links:
                self.pending.link_chars += len(data)


def settle_frames(parts: list[Part]) -> None:
    """Pass frames on to the parts inside them; a doubtful one that holds most of the page's text is none.

    ``parts`` come in the order in which they open.  Text of links and of sure frames does not count.
    """
    for part in reversed(parts[1:]):
        if not part.frame or part.doubtful:
            part.parent.chars += part.chars
    for part in parts[1:]:
        if part.doubtful and 2 * part.chars > parts[0].chars:
            part.frame = False
        part.frame |= part.parent.frame


def blocks_of(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    settle_frames(reader.parts)
    return reader.blocks


def stop_word_share(words: list[str]) -> float:
    return sum(word in STOP_WORDS for word in words) / max(len(words), 1)


def classify(block: Block, known_language: bool) -> bool | None:
    """True for content, False for boilerplate, None if the block alone does not tell."""
    if block.mostly_links:
        return False
    words = _WORD.findall(block.text.lower())
    if len(words) >= LONG_WORDS:
        share = stop_word_share(words)
        if share >= MANY_STOP_WORDS or not known_language:
            return True
        if share < FEW_STOP_WORDS:
            return False
    return None


def without_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop blocks of several links, and neighbours that are links; a single one is a headline or a reference."""
    links = [False, *(block.mostly_links for block in blocks), False]
    return [b for i, b in enumerate(blocks, 1) if not links[i] or (b.links == 1 and not links[i - 1] and not links[i + 1])]


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The article if the page marks one, else the second pass: open blocks inherit from the nearest decided running text.

    Menus and other parts that the page itself sets apart do not pass their label
    on.  Between two equally near neighbours the earlier one counts, and without
    any, an open block is content.  Article elements for comments or related links
    do not make a page one with an article.
    """
    running = [block for block in blocks if not block.in_frame]
    article = [block for block in running if block.in_article]
    if article:
        return without_link_lists(article)
    plain = " ".join(block.text for block in running if not block.mostly_links)
    known_language = stop_word_share(_WORD.findall(plain.lower())) >= FEW_STOP_WORDS
    labels = [classify(block, known_language) for block in running]
    before: list[tuple[int, bool] | None] = []
    last = None
    for i, label in enumerate(labels):
        last = last if label is None else (i, label)
        before.append(last)
    kept, after = [], None
    for i in range(len(running) - 1, -1, -1):
        after = after if labels[i] is None else (i, bool(labels[i]))
        near = [n for n in (before[i], after) if n is not None]
        if min(near, key=lambda n: abs(n[0] - i), default=(i, True))[1]:
            kept.append(running[i])
    return kept[::-1]


def main_text(html: str) -> str:
    return "\n\n".join(block.text for block in content_blocks(blocks_of(html)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.decode()) for html in utf8(batch.column("html"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html, ...)``.

    Blocks are in page order with an empty line between them.  A null or empty page
    has an empty text.  Repeated rows are extracted one by one.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), *(F.col(c).cast("string").alias(c) for c in ("url", "html"))
    )
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
