"""Main text of web pages by deducing the template of each host.

Every page is read as tokens: the elements it opens and its text blocks, each with
its place among the elements. Tokens that occur equally often on every page of a
host have the same occurrence vector and form a class. A class belongs to the
template where its tokens keep their order and always lie in the same slot of the
class around them. What the template fixes is no content; the text is read from the
slots that remain, without menus, headers, footers, notices, adverts, forms and
comments.

Vectors are compared by a fingerprint that is summed up in groups over all pages, so
no host is ever gathered in one task.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymon.session import cut_lineage, ship_package

MOST_PAGES = 0.6
LEAST_PAGES = 5
BROADCAST_NAMES = 200_000
# The token that stands for the page itself.
PAGE = 0

# Elements whose text is no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "svg", "iframe",
         "object", "template", "noscript"}
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
         "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead",
         "tr", "ul"}
# Words in class, id or role that mark a part as no part of an article.
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
    r"subscribe|sidebar|side-bar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|footer|masthead|comments?|"
    r"disqus|replies|related|share|sharing|social|complementary|contentinfo)(?:$|[\s_-])", re.I)

# Inside an article, a name marks such a part only if all its words are of these two kinds, one at least of the first:
# "share-buttons" does, "social-history" and "entry-header" do not.
ROLE_WORDS = set("ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                 "popup modal newsletter subscribe sidebar widget menu nav navbar navigation breadcrumb breadcrumbs comment "
                 "comments disqus reply replies related share sharing social complementary contentinfo notice".split())
PART_WORDS = set("area articles bar block body box button buttons container content entry even form group icons inline item "
                 "items links list odd post posts section signup slot teaser thread top bottom wrap wrapper".split())

# Names of parts that hold articles of their own, such as comments and teasers. Names that only tell how
# a page is laid out ("no-comments", "sidebar-right") are none of these.
OTHERS = re.compile(
    r"(?:^|\s)(?:comments?|reply|replies|disqus|related|teasers?|promo\w*|sponsor\w*|advert\w*|ads?|sidebar|widget)"
    r"(?:[_-](?!(?:open|closed|on|off|enabled|disabled|allowed|none|free|left|right|layout)(?:\s|$))[\w-]*)?(?:\s|$)", re.I)

# Names that tell what a part has or lacks, not what it is.
STATES = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[_-]\S+", re.I)

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_HEADING = re.compile(r"/h[1-6](?:[./]|$)")
_ARTICLE = re.compile(r"/(?:article|main)(?:\.[^/]*)?$")
_DIGITS = re.compile(r"\d+")


@lru_cache(10_000)
def _roles(named: str) -> tuple[bool, bool, bool]:
    """Whether the names of a part mark it as one with articles of its own, as no content, and so within an article."""
    within = False
    for name in named.lower().split():
        words = {w for w in re.split(r"[_\-\d]+", name) if w}
        within = within or bool(words & ROLE_WORDS) and words <= ROLE_WORDS | PART_WORDS
    return bool(OTHERS.search(named)), bool(ROLES.search(named) and ROLES.search(STATES.sub("", named))), within


@lru_cache(10_000)
def _place_name(named: str) -> str:
    """The names without numbers, which often differ from page to page."""
    return _DIGITS.sub("", named).replace("/", " ")


def parts(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """(name of the place, in a dropped part, in an article, text) of every block and, without text, every opened element.

    Elements that are never closed end with the element around them, a new
    paragraph ends the open one, and a page may break off anywhere. What the
    names around an article or main element say of a part does not hold inside
    it, unless they name a part for comments, teasers or adverts.
    """
    # Tag, place, whether it is dropped for good or by its name, and whether it is in a main (1) or article (2) element.
    open_: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
    held: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, bool, bool, str]]:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            _, path, dropped, named, area = open_[-1]
            yield path, dropped or named, area > 0, text

    while at < len(page):
        found = _PART.search(page, at)
        if not found:
            held.append(page[at:])
            break
        held.append(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
            continue
        if tag in BLOCK or tag in ASIDE or tag in RAW:
            yield from block()
        if found[1]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in BLOCK:
            continue
        if tag in BLOCK and (tag in ("p", "li", "dd", "dt", "tr", "td", "th") or open_[-1][0] == "p"):
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag or open_[k][0] == "p":
                    del open_[k:]
                    break
                if open_[k][0] in BLOCK:
                    break
        if tag in BLOCK or tag in ASIDE:
            named = " ".join("".join(m) for m in _NAMED.findall(found[3])) if found[3] else ""
            others, no_content, within = _roles(named) if named else (False, False, False)
            _, path, dropped, by_name, area = open_[-1]
            dropped = dropped or tag in ASIDE and not (tag == "header" and area)
            role = not area or within
            if tag not in ("html", "body", "main"):
                dropped = dropped or others and (role or tag == "article")
            if tag in ("article", "main"):
                by_name = by_name and area == 2
                area = 2 if tag == "article" else max(area, 1)
            elif tag not in ("html", "body"):
                by_name = by_name or role and no_content
            place = f"{path}/{tag}.{_place_name(named)}" if named else f"{path}/{tag}"
            open_.append((tag, place, dropped, by_name, area))
            yield place, dropped or by_name, area > 0, ""
    yield from block()


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63) if text else _element(path)


@lru_cache(100_000)
def _element(path: str) -> int:
    return xxhash.xxh64_intdigest(path) - (1 << 63)


def _host_key(url: str | None) -> int:
    return _token("", host_of(url))


def _longs(rows: list[tuple[int, ...]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))], names=names)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs on a page, with a mark that pages of equal content share; PAGE stands once on each."""
    for batch in batches:
        rows: list[tuple[int, ...]] = []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            found = list(parts(page or ""))
            mark = _token("", repr([text for _, dropped, _, text in found if text and not dropped]))
            times = Counter(_token(path, text) for path, _, _, text in found)
            times[PAGE] = 1
            host = _host_key(url)
            rows += [(host, name, mark, n) for name, n in times.items()]
        yield _longs(rows, ["host", "name", "mark", "n"])


def _places(tokens: list[int], classes: dict[int, int]) -> dict[int, int]:
    """Where each token of a class stands on one page: its turn in the class and the slot around that; 0 if it has none.

    A class must repeat its tokens in one order, and each repetition must lie
    within one slot, the gap between two neighbouring tokens, of the class around it.
    """
    where: dict[int, list[int]] = {}
    for at, name in enumerate(tokens):
        if name in classes:
            where.setdefault(classes[name], []).append(at)
    out: dict[int, int] = {}
    spans = []
    for of, at in where.items():
        order = list(dict.fromkeys(tokens[k] for k in at))
        size = len(order)
        if size > 1 and [tokens[k] for k in at] == order * (len(at) // size):
            spans += [(at[k], -at[k + size - 1], of, at[k:k + size]) for k in range(0, len(at), size)]
        else:
            out |= dict.fromkeys(order, 0)
    around: list[tuple[int, int, list[int]]] = []
    for first, last, of, at in sorted(spans):
        while around and around[-1][0] < first:
            around.pop()
        outer, slot = (around[-1][1], bisect(around[-1][2], first)) if around else (0, 0)
        fits = not around or slot == bisect(around[-1][2], -last)
        for turn, k in enumerate(at):
            place = _token(f"{outer} {slot}", str(turn)) if fits else 0
            out[tokens[k]] = place if out.get(tokens[k], place) == place else 0
        if fits:
            around.append((-last, of, at))
    return out


def _with_classes(pages: DataFrame, classes: DataFrame, read: Callable, schema: str) -> DataFrame:
    """``read(batch, classes of each page's host)`` over all pages; ``classes`` has host, name and class."""
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    if classes.count() <= BROADCAST_NAMES:
        by_host: dict[int, dict[int, int]] = {}
        for r in classes.collect():
            by_host.setdefault(r["host"], {})[r["name"]] = r["class"]
        held = spark.sparkContext.broadcast(by_host)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield read(batch, [held.value.get(_host_key(u), {}) for u in batch.column("url").to_pylist()])

        return pages.mapInArrow(run, schema)

    # With very many hosts the classes travel to the pages by a join.
    def with_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = pa.array([_host_key(u) for u in batch.column("url").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, hosts], names=["page_id", "url", "html", "of"])

    def run_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield read(batch, [{c["name"]: c["class"] for c in found or ()} for found in batch.column("classes").to_pylist()])

    per_host = classes.groupBy("host").agg(F.collect_list(F.struct("name", "class")).alias("classes"))
    placed = pages.mapInArrow(with_host, "page_id long, url string, html string, of long")
    return placed.join(per_host, F.col("of") == F.col("host"), "left").select(
        "page_id", "url", "html", "classes").mapInArrow(run_joined, schema)


def templates(pages: DataFrame) -> DataFrame:
    """(host, name, class): the tokens of each host's template and the class that each belongs to.

    A class stands on at least 60 in 100 pages of its host. Copies of a page
    count once. Hosts of fewer than five different pages have no template.
    """
    seen = pages.select("url", "html").mapInArrow(_counts, "host long, name long, mark long, n long")
    vectors = seen.groupBy("host", "name", "mark").agg(F.max("n").alias("n")).groupBy("host", "name").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("mark", "n")).alias("class"))
    frequent = cut_lineage(vectors.where(f"pages >= {LEAST_PAGES}"))
    whole = frequent.where(f"name = {PAGE}").select(F.col("host").alias("of"), F.col("pages").alias("all_pages"))
    classes = cut_lineage(frequent.join(whole, F.col("host") == F.col("of")).where(
        F.col("pages") >= MOST_PAGES * F.col("all_pages")).select("host", "name", "class"))

    def places(batch: pa.RecordBatch, found: list[dict[int, int]]) -> pa.RecordBatch:
        rows: list[tuple[int, ...]] = []
        for url, page, known in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), found):
            if known:
                tokens = [PAGE, *(_token(path, text) for path, _, _, text in parts(page or ""))]
                host = _host_key(url)
                rows += [(host, name, known[name], place) for name, place in _places(tokens, known).items()]
        return _longs(rows, ["host", "name", "class", "place"])

    nested = _with_classes(pages, classes, places, "host long, name long, class long, place long")
    return nested.groupBy("host", "name", "class").agg(F.min("place").alias("low"), F.max("place").alias("high")).where(
        "low = high and low <> 0").select("host", "name", "class")


def _text(page: str, template: dict[int, int]) -> str:
    """The text in the slots of the template.

    Within an article the template fixes only what stands there as often as the
    article itself, and no headings, since they belong to the text below them. An
    article without any text of its own in its slots keeps the fixed text.
    """
    kept: list[tuple[bool, bool, str]] = []
    frame = None
    for path, dropped, article, text in parts(page):
        if dropped:
            continue
        if text:
            of = template.get(_token(path, text)) if template else None
            heading = article and bool(_HEADING.search(path))
            if of is None or article:
                kept.append((article, of is not None and of == frame and not heading, text))
        elif template and _ARTICLE.search(path):
            frame = template.get(_token(path, ""))
    articles = [(fixed, text) for article, fixed, text in kept if article]
    if not articles:
        return "\n".join(text for _, _, text in kept)
    own = [text for fixed, text in articles if not fixed]
    return "\n".join(own or [text for _, text in articles])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Where article or main elements hold text that is kept, the page's text is theirs.
    Null and empty pages have an empty text; pages without a usable url share
    one template. Repeated rows each give a row, very long pages are read whole,
    and further columns are ignored. Blocks are joined by line ends, white space
    inside them is one space, and character references are decoded.
    """
    ship_package(pages.sparkSession)

    def texts(batch: pa.RecordBatch, found: list[dict[int, int]]) -> pa.RecordBatch:
        out = [_text(page or "", known) for page, known in zip(batch.column("html").to_pylist(), found)]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(out, pa.string()),
             pa.array([len(t) for t in out], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return _with_classes(pages, cut_lineage(templates(pages)), texts, "page_id long, url string, text string, n_chars long")
