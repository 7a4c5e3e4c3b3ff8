"""Main text of web pages, without the template that a site repeats around it.

Every page is cut into its block elements. Each element's subtree is hashed, and Spark
counts on how many different pages of a host each subtree stands. Subtrees that recur are
the site's template and are deleted, together with parts whose markup names them as menus, adverts,
comments and the like. What holds most of a page's prose is its article and stays, whatever its
class names and however often it recurs; so do paragraphs and headings that the page itself marks as its article: a
popular quote isn't a template. Only the blocks of text travel between tasks, never the markup.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import blake2b

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import slices
from furrow.llm.frames import fresh_names, materialize

#: Elements that end the line of text before them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol optgroup option p pre script search section select "
    "style summary svg table tbody td template textarea tfoot th thead title tr ul video audio canvas object".split())
#: Elements that never hold the article.
NEVER = frozenset("aside audio button canvas dialog footer form head iframe menu nav noscript object script search select style svg template textarea title video".split())
#: Elements whose content isn't markup.
RAW = frozenset("script style textarea title iframe noscript svg template".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
WHOLE = frozenset("html body main article".split())
VOID = frozenset(("hr",))
#: What a new element closes, up to the containers that stop it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
}
#: Words in a class, id or role that name parts around an article.
PARTS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "masthead contentinfo complementary footer sidebar comment comments disqus respond reply replies cookie cookies consent gdpr notice notices alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations widget toolbar pagination pager search".split())
#: Of these, the ones that name what readers wrote; size doesn't make that an article.
REMARKS = frozenset("comment comments disqus respond reply replies".split())
#: Words beside a part's name that say whether a page has the part, as in "has-sidebar".
STATES = frozenset("has no with without is not enabled disabled".split())
#: A block of so many words is prose and not a label or a link.
PROSE_WORDS = 8
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NONE, _PART, _REMARK = range(3)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    up: _Element | None
    never: bool
    doubt: int  # whether its markup speaks against it
    number: int = -1  # place among the elements that may hold text
    inner: object = field(default_factory=partial(blake2b, digest_size=8))


@dataclass(slots=True)
class Page:
    """Blocks of clean text with the element each stands in. Elements, parents first, have a parent, a tag, a doubt and a subtree hash."""

    blocks: list[tuple[str, int]]
    elements: list[list]


def _doubt(tag: str, attributes: str) -> int:
    """What class names, roles and hiding say about an element."""
    if tag in ("html", "body") or "=" not in attributes and "hidden" not in attributes.lower():
        return _NONE
    found, doubt = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)}, _NONE
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        doubt = _PART
    for name in " ".join(found.get(a, "") for a in ("class", "id", "role")).split():
        words = set(re.split("[_-]+", name))
        if words & STATES:
            continue
        if words & REMARKS:
            return _REMARK
        if words & (PARTS if tag not in ("article", "main") else {"related", "sponsored"}):
            doubt = _PART
    return doubt


def read_page(source: str) -> Page:
    """Cut a page into blocks. Elements that never hold the article are left out with all that they hold."""
    page, text = Page([], []), []
    here: _Element | None = None
    at = 0

    def end_block() -> None:
        if text:
            clean = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if clean and here:
                here.inner.update(clean.encode("utf-8", "replace"))
            if clean and not (here and here.never):
                page.blocks.append((clean, here.number if here else -1))

    def close(upto: _Element | None) -> None:
        nonlocal here
        while here is not upto:
            digest = here.inner.digest()
            if here.number >= 0:
                page.elements[here.number][3] = int.from_bytes(digest, "big", signed=True)
            if here.up:
                here.up.inner.update(digest)
            here = here.up

    while m := _TAG.search(source, at):
        text.append(source[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in BLOCKS:
            if tag == "br":
                text.append(" ")
            elif here and m[3]:
                here.inner.update(m[3].encode("utf-8", "replace"))
            continue
        end_block()
        if m[1]:
            e = here
            while e and e.tag != tag:
                e = e.up
            if e:
                close(e.up)
            continue
        shut, stop = CLOSES.get(tag, ({"p"}, {"button", "table"}))
        e = here
        while e and e.tag not in shut and e.tag not in stop:
            e = e.up
        if e and e.tag in shut:
            close(e.up)
        if tag in VOID:
            continue
        if tag in RAW:
            ended = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = ended.end() if ended else len(source)
            continue
        never = bool(here and here.never) or tag in NEVER or (tag == "header" and not _marked(here))
        here = _Element(tag, here, never, _doubt(tag, m[3]))
        here.inner.update(" ".join(f"{tag} {m[3]}".split()).encode("utf-8", "replace"))
        if not never:
            here.number = len(page.elements)
            page.elements.append([here.up.number if here.up else -1, tag, here.doubt, 0])
    text.append(source[at:])
    end_block()
    close(None)
    return page


def _marked(e: _Element | None) -> bool:
    while e and e.tag not in ("article", "main"):
        e = e.up
    return e is not None


def recurring_candidates(page: Page) -> set[int]:
    """Hashes of the subtrees that may count as template: not whole pages, nor what the page marks as its article's own prose."""
    inside, found = [False] * len(page.elements), set()
    for i, (up, tag, _, subtree) in enumerate(page.elements):
        inside[i] = tag in ("article", "main") or (up >= 0 and inside[up])
        if tag not in WHOLE and not (tag in PROSE and inside[i]):
            found.add(subtree)
    return found


def choose_text(page: Page, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the article, joined by empty lines."""
    elements, n = page.elements, len(page.elements)
    size, prose = [0] * n, [0] * n
    for text, e in page.blocks:
        if e >= 0:
            size[e] += len(text)
            prose[e] += len(text) * (text.count(" ") >= PROSE_WORDS - 1)
    all_prose = sum(len(text) for text, _ in page.blocks if text.count(" ") >= PROSE_WORDS - 1)
    for i in range(n - 1, -1, -1):
        up, _, doubt, _ = elements[i]
        if up >= 0:
            size[up] += size[i] * (doubt == _NONE)
            prose[up] += prose[i]

    # The largest article or main element that isn't a remark keeps what stands around it.
    remark, around = [False] * n, set()
    for i, (up, _, doubt, _) in enumerate(elements):
        remark[i] = doubt == _REMARK or (up >= 0 and remark[up])
    marked = [i for i, e in enumerate(elements) if e[1] in ("article", "main") and not e[2] and not remark[i]]
    e = elements[max(marked, key=size.__getitem__)][0] if marked else -1
    while e >= 0:
        around.add(e)
        e = elements[e][0]

    gone, body, in_article, in_main, title = ([False] * n for _ in range(5))
    may_recur = recurring_candidates(page) & template if template else ()
    for i, (up, tag, doubt, subtree) in enumerate(elements):
        most = 2 * prose[i] > all_prose
        held = up >= 0 and body[up]
        recurs = subtree in may_recur and not held
        body[i] = held or (recurs and most)
        named = doubt == _REMARK or (doubt == _PART and not most)
        gone[i] = (up >= 0 and gone[up]) or (named and i not in around) or (recurs and not most)
        in_article[i] = tag == "article" or (up >= 0 and in_article[up])
        in_main[i] = tag == "main" or (up >= 0 and in_main[up])
        title[i] = tag == "h1" or (up >= 0 and title[up])
    kept = [(text, e) for text, e in page.blocks if e < 0 or not gone[e]]
    article = sum(len(text) for text, e in kept if e >= 0 and in_article[e])
    main = sum(len(text) for text, e in kept if e >= 0 and in_main[e] and not in_article[e] and not title[e])
    if article and article >= main:
        kept = [(text, e) for text, e in kept if e >= 0 and (in_article[e] or (in_main[e] and title[e]))]
    elif main:
        kept = [(text, e) for text, e in kept if e >= 0 and in_main[e]]
    return "\n\n".join(text for text, _ in kept)


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """The article of one page, less the subtrees whose hashes are in ``template``."""
    return choose_text(read_page(source), template)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _ in slices(batches, "html"):
        rows: list[list] = [[], [], []]
        for page, host, source in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html"))):
            for subtree in recurring_candidates(read_page(source)):
                for column, value in zip(rows, (page, host, subtree)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.binary()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.int64())], ["page", "host", "subtree"])


def _pack(batches: Iterator[pa.RecordBatch], source: str, packed: str) -> Iterator[pa.RecordBatch]:
    """Replace the markup of each page by its blocks and elements in short form."""
    zip_up = zstandard.ZstdCompressor(level=6).compress
    for batch, _ in slices(batches, source):
        pages = [read_page(s or "") for s in batch.column(source).to_pylist()]
        short = [zip_up(json.dumps([p.blocks, p.elements], ensure_ascii=False, separators=(",", ":")).encode("utf-8", "surrogatepass")) for p in pages]
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names if n != source} | {packed: pa.array(short, pa.binary())})


def _choose(batches: Iterator[pa.RecordBatch], packed: str, template: str, text: str) -> Iterator[pa.RecordBatch]:
    unzip = zstandard.ZstdDecompressor().decompress
    for batch, _ in slices(batches, packed):
        found = []
        for short, subtrees in zip(batch.column(packed).to_pylist(), batch.column(template).to_pylist()):
            found.append(choose_text(Page(*json.loads(unzip(short).decode("utf-8", "surrogatepass"))), frozenset(subtrees or ())))
        yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names if n not in (packed, template)} | {text: pa.array(found, pa.string())})


def _all_nullable(df: DataFrame):
    shape = df.schema
    for column in shape:
        column.nullable = True
    return shape


def extract_main_text(pages: DataFrame, source: str = "html", url: str = "url", min_pages: int = 5) -> DataFrame:
    """The columns of ``pages`` but the source, plus ``text`` (renamed with an underscore if taken).

    A subtree is template if it stands on at least ``min_pages`` different pages of its host, however many the host has. Equal
    pages count once and get equal texts. A null or empty source gives an empty text; a page without a readable host has no template; an empty
    table stays empty.
    """
    text, page, template, of, packed = fresh_names(pages, "text", "page_hash", "template", "of_page", "packed_page")
    host = F.lower(F.try_parse_url(F.trim(F.col(url)), F.lit("HOST")))
    named = pages.withColumn(page, F.unhex(F.md5(F.concat_ws("\n", F.coalesce(host, F.lit("")), F.col(source)))))
    readable = named.select(F.col(page).alias("page"), host.alias("host"), F.col(source).alias("html")).filter("host is not null and html is not null")
    subtrees = materialize(readable.mapInArrow(_subtrees, "page binary, host string, subtree long").distinct(), "page-subtrees")
    recurring = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages).select("host", "subtree")
    templates = subtrees.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_list("subtree").alias("subtrees"))
    short = named.mapInArrow(partial(_pack, source=source, packed=packed), _all_nullable(named.drop(source).withColumn(packed, F.lit(b""))))
    joined = short.join(templates.select(F.col("page").alias(of), F.col("subtrees").alias(template)), F.col(page) == F.col(of), "left").drop(page, of)
    return joined.mapInArrow(partial(_choose, packed=packed, template=template, text=text), _all_nullable(pages.drop(source).withColumn(text, F.lit(""))))
