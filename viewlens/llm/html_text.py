"""Main text of web pages, by paths of containers on which the pages of a host agree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.tables import saved

CONTAINERS = frozenset("article main section div td body html".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe noembed noframes template".split())
#: Elements that never hold an article's text.
LEFT_OUT = RAW_TEXT | frozenset("head nav header footer aside button select dialog menu svg canvas object audio video map".split())
#: The same by class, id or role: menus, headers, footers, sidebars, notices, adverts, forms, reader comments.
LEFT_OUT_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs captcha comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion disqus feedback footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification popup promo promotion recommended related reply replies responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: In names like `no-sidebar` or `comments-open` these words tell of the page's layout or state.
STATE_WORDS = frozenset("no not non without with has have is hide show open opened closed enabled disabled allowed layout".split())
#: Readers' comments can outweigh an article, and so can a box that is named as side matter alone,
#: such as `ad`. Any other that holds over half of a page's text, such as a form around the whole
#: page or a `site-header-wrapper`, is no side matter.
COMMENT_WORDS = frozenset("comment comments discussion disqus reply replies responses".split())
#: An element that opens ends these, unless one of the containers around them comes first.
ENDS = {x: frozenset(["p"]) for x in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
ENDS |= {"li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]), "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]), "option": frozenset(["option"])}
LIMITS = CONTAINERS - {"td"} | frozenset("table ul ol dl blockquote".split())

#: A quote begins a value only behind an equals sign. What isn't closed ends with the page, so that
#: each character is read once.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: Python reads no number of over 4300 digits; any of eight is beyond the last character.
LONG_NUMBER = re.compile(r"&#(?=[0-9]{8})0*([0-9]*)")
#: What a container's text is worth to the one around it.
OUTWARD = 0.85


@dataclass(slots=True)
class Element:
    """`doubt` is `sure` or `likely` if its name says that it is no part of the article."""

    tag: str
    path: str
    left_out: bool
    parent: int
    first_block: int
    last_block: int = -1
    doubt: str = ""


@dataclass
class Page:
    """Elements in page order, and the text blocks outside of what is left out."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    owner: list[int] = field(default_factory=list)

    def text(self, element: int) -> str:
        e = self.elements[element]
        return " ".join(filter(None, self.blocks[e.first_block : e.last_block]))

    def leave_out_side_matter(self) -> None:
        """Drop the text of elements named as side matter, except for those that hold most of the page."""
        size = [0, *accumulate(map(len, self.blocks))]
        for e in self.elements:
            e.left_out |= e.parent >= 0 and self.elements[e.parent].left_out
            held = size[e.last_block] - size[e.first_block]
            if not e.left_out and e.doubt and (e.doubt == "sure" or 2 * held <= size[-1]):
                e.left_out = True
                self.blocks[e.first_block : e.last_block] = [""] * (e.last_block - e.first_block)


def decoded(text: str) -> str:
    """The text with its character references replaced, however long their numbers are."""
    return unescape(LONG_NUMBER.sub(lambda m: f"&#{m[1][:8] or 0}", text))


@lru_cache(maxsize=4096)
def _described(tag: str, attributes: str) -> tuple[str, bool, str]:
    """An element's name in paths, with digits generalised, whether it never holds an article's
    text, and whether its name makes that doubtful (see `Element`)."""
    values = {k.lower(): a or b or c for k, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role")).lower().split()
    words = [set(re.split(r"[_-]+", name)) for name in names]
    said = frozenset().union(*(w for w in words if w.isdisjoint(STATE_WORDS))) & LEFT_OUT_WORDS
    sure = said & COMMENT_WORDS or not LEFT_OUT_WORDS.isdisjoint(names)
    doubt = "sure" if sure else "likely" if said or tag == "form" else ""
    label = ".".join([tag, *sorted(set(re.sub(r"\d+", "0", values.get("class", "")).lower().split()))])
    whole_page = tag in ("html", "body", "main")
    return label, tag in LEFT_OUT or (not whole_page and HIDDEN.search(attributes) is not None), "" if whole_page else doubt


def parse(html: str) -> Page:
    """Read markup as browsers do where it matters here: unclosed and stray tags end where they must."""
    page = Page([Element("html", "", False, -1, 0)])
    open_elements, inline, at = [0], [], 0

    def end_block() -> None:
        words = decoded("".join(inline)).split() if inline else None
        inline.clear()
        if words:
            page.blocks.append(" ".join(words))
            page.owner.append(open_elements[-1])

    def close(depth: int) -> None:
        for i in open_elements[depth:]:
            page.elements[i].last_block = len(page.blocks)
        del open_elements[depth:]

    while True:
        m = TOKEN.search(html, at)
        end = m.start() if m else len(html)
        if end > at and not page.elements[open_elements[-1]].left_out:
            inline.append(html[at:end])
        if m is None:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        block = tag not in INLINE
        if not block and not m[1] and not m[3] and page.elements[open_elements[-1]].tag not in INLINE:
            continue  # nothing depends on where plain inline markup ends
        if m[1]:
            for depth in range(len(open_elements) - 1, 0, -1):
                name = page.elements[open_elements[depth]].tag
                if name == tag:
                    if block:
                        end_block()
                    close(depth)
                    break
                if not block and name not in INLINE:
                    break
            else:
                if block:
                    end_block()
            continue
        if block:
            end_block()
        if tag in VOID:
            continue
        ended = ENDS.get(tag, frozenset())
        for depth in range(len(open_elements) - 1, 0, -1):
            name = page.elements[open_elements[depth]].tag
            if name in ended:
                close(depth)
            elif name in LIMITS:
                break
        parent = page.elements[open_elements[-1]]
        label, left_out, doubt = _described(tag, m[3])
        page.elements.append(Element(tag, f"{parent.path}>{label}" if tag in CONTAINERS else parent.path, left_out or parent.left_out, open_elements[-1], len(page.blocks), doubt=doubt))
        open_elements.append(len(page.elements) - 1)
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.start() if end else len(html)
    end_block()
    close(0)
    page.leave_out_side_matter()
    return page


def container_scores(page: Page) -> dict[int, float]:
    """How much text each container holds: all of its own, and less of what lies deeper."""
    scores: dict[int, float] = defaultdict(float)
    for block, element in zip(page.blocks, page.owner, strict=True):
        worth = float(len(block))
        while element >= 0:
            if page.elements[element].tag in CONTAINERS:
                scores[element] += worth
                worth *= OUTWARD
            element = page.elements[element].parent
    return scores


def whole_article(page: Page, element: int) -> int:
    """The nearest article that an element is or lies in, which also holds headlines and short parts
    beside it; else the nearest main, or the outermost section. Without any, the element itself."""
    around = [element]
    while page.elements[around[-1]].parent >= 0:
        around.append(page.elements[around[-1]].parent)
    order = [("article", around), ("main", around), ("section", around[::-1])]
    return next((i for tag, some in order for i in some if page.elements[i].tag == tag), element)


def main_text(html: str | None, agreed: str | None = None) -> str:
    """Text of the articles around the containers on the agreed path; without any, around the page's own best container."""
    page = parse(html or "")
    chosen = [i for i, e in enumerate(page.elements) if agreed and e.tag in CONTAINERS and e.path == agreed and not e.left_out]
    articles = dict.fromkeys(whole_article(page, i) for i in chosen if page.text(i))
    if articles:
        return " ".join(map(page.text, articles))
    scores = container_scores(page)
    return page.text(whole_article(page, max(scores, key=lambda i: (scores[i], -i)))) if scores else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every row of `pages(page_id, url, html)`, without the page around it.

    Each page scores its containers by the text they hold; per host, Spark adds up the shares
    that each path of tags and classes (digits generalised) got, and the path with most votes
    is where the pages of that host are read. A page that lacks it is read at its own best.
    Either is widened to the article, main or section around it.

    Returns page_id, url, text (blocks in page order, white space inside a block made one
    space, blocks joined by one space) and n_chars. Null or empty html gives an empty text.
    Pages without a host vote together. Rows that repeat are read like any other. Very long pages
    are read whole, in time proportional to their length. Bytes that are no UTF-8 become U+FFFD.
    Columns other than these are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", F.col("url").cast("string"), F.make_valid_utf8(F.col("html").cast("string")).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page = parse(html.as_py() or "")
                scores = container_scores(page)
                best = max(scores.values(), default=0)
                for path, share in {page.elements[i].path: s / best for i, s in sorted(scores.items(), key=lambda x: x[1])}.items():
                    votes[name, path] += share if share < 1 else 2.0
            keys = list(votes)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array([votes[k] for k in keys], pa.float64())], ["host", "path", "votes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), p) for h, p in zip(batch.column("html"), batch.column("agreed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes double")
    totals = votes.groupBy("host", "path").agg(F.sum(F.round("votes", 6).cast("decimal(28,6)")).alias("votes"))
    agreed = saved(totals.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("agreed")), "paths")
    id_type = dict(pages.dtypes)["page_id"]
    return pages.join(agreed, "host", "left").select("page_id", "url", "html", "agreed").mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long")
