"""Extract the main text of web pages with wrappers inferred from all pages of the same host.

Pages of a host are filled-in copies of a few templates.  A page is read as a sequence of *places*: the chain
of containers around each block of text.  A text that nearly all pages of the host with that place have there is
the template's own; whatever else stands in the place was filled in.  Copies of a page count as one.

A page's main text is what stands in its article, or, without one, on the whole page, less the template's own
text and everything in menus, headers, footers, sidebars, notices, adverts, forms and comments.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.hosts import host_of
from gradeflow.llm.stored import shipped, stored

#: A text is the template's own if so many different pages of a host, and this share of those with its place, have it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.9

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?>"[^"]*"|'[^']*'|[^>"'])*+)>|<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*)[^>]*>""",
    re.I | re.S,
)
_CLOSED = re.compile(r"(?:-->|</[a-z]+\s*>)\Z", re.I)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold blocks, and elements that are one.
_CONTAINERS = frozenset("article aside body div fieldset figure footer form header html head main menu nav ol section table title ul dialog".split())
_BLOCKS = frozenset("address blockquote caption dd details dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li option p pre summary tbody td tfoot th thead tr".split())
#: Containers that never hold main text, by element and by whole class names, ids and roles.
_APART = frozenset("aside button dialog footer form head header menu nav select title".split())
_APART_LABELS = frozenset(
    (
        "ad ads ad-banner ad-container advert advertisement adsbygoogle banner breadcrumb breadcrumbs comment comments comment-list comments-area comment-respond complementary"
        " consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer header main-navigation menu modal nav navbar navigation newsletter"
        " newsletter-signup notice notices page-footer page-header popup promo related related-articles related-posts replies search share share-buttons sharing sidebar site-footer"
        " site-header site-navigation social social-links social-share sponsor sponsored subscribe widget-area"
    ).split()
)
#: Any other class name that speaks of comments, unless it only says whether there are some.
_COMMENTS = re.compile(r"(?<![^\s])(?!(?:no|has|with|without|show|hide)[-_])(?:[a-z0-9]+[-_])*comments?(?:[-_][a-z0-9]+)*(?!\S)")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open head.
_BODY = (_BLOCKS | _CONTAINERS | _APART) - {"title"}
_MAIN = frozenset(["article", "main"])
#: Elements whose labels describe the page, not what they hold.
_WHOLE = _MAIN | {"html", "body"}


def _is_apart(name: str, labels: str) -> bool:
    return name in _APART or (name not in _WHOLE and (not _APART_LABELS.isdisjoint(labels.split()) or bool(_COMMENTS.search(labels))))


def blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """Yield (place, in an article, apart from the main text, text) for every block of text in page order."""
    open_: list[tuple[str, str, bool, bool]] = [("", "", False, False)]  # element, place, in an article, apart
    text: list[str] = []
    heading = ""

    def block() -> Iterator[tuple[str, bool, bool, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield open_[-1][1] + heading, open_[-1][2], open_[-1][3], joined

    def close(name: str) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] == name:
                del open_[depth:]
                break

    at = 0
    # behind the last > there are no more tags; a comment that begins there never ends
    last = page.rfind(">") + 1
    for token in _TOKEN.finditer(page, 0, last):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        end = token["end"] or token["end2"]
        if not end and (name == "body" or open_[-1][0] == "head" and name != "title" and name in _BODY):
            yield from block()
            close("head")  # its end tag may be left out
        if name == "br":
            text.append(" ")
        elif name in _BLOCKS:
            yield from block()
            heading = "/heading" if name in _HEADINGS and not end else ""
        elif name in _CONTAINERS or name in _APART:
            yield from block()
            if end:
                close(name)
            else:
                labels = " ".join(a or b or c for a, b, c in _LABELS.findall(token["rest"] or "")).lower()
                _, place, main, apart = open_[-1]
                label = "" if name in _WHOLE or not labels else "." + re.sub(r"\d+", "#", labels)  # numbers tell pages apart, not places
                open_.append((name, f"{place}/{name}{label}", main or name in _MAIN, apart or _is_apart(name, labels)))
        if at == last and (token["raw"] or token[0].startswith("<!--")) and not _CLOSED.search(token[0]):
            yield from block()  # a script or comment without an end takes the rest of the page
            return
    text.append(page[at:].partition("<!--")[0])
    yield from block()


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode(), digest_size=8).digest(), signed=True)


def _content(page: str) -> list[tuple[str, bool, str]]:
    """(place, in an article, text) of the blocks that are not apart."""
    return [(place, main, text) for place, main, apart, text in blocks(page) if not apart]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page, a digest of its main text, and its places and texts as numbers."""
    for batch in batches:
        digests, places = [], []
        for page in batch.column("html").to_pylist():
            found = _content(page)
            digests.append(_key(*([text for _, main, text in found if main] or [text for _, _, text in found])))
            pairs = {(_key(place), _key(place, text)) for place, _, text in found} | {(_key(place), None) for place, _, _ in found}
            places.append([{"place": place, "text": text} for place, text in pairs])
        columns = [batch.column("host"), pa.array(digests, pa.int64()), pa.array(places, pa.list_(pa.struct({"place": pa.int64(), "text": pa.int64()})))]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "digest", "places"])


def template_texts(pages: DataFrame) -> DataFrame:
    """Return (host, fixed) for ``pages`` (host, html): the template's own texts with their places, as numbers.

    Texts are counted before the shuffle, so a host with very many pages costs no more.
    """
    read = pages.select("host", "html").mapInArrow(_read, "host string, digest long, places array<struct<place: long, text: long>>")
    seen = read.dropDuplicates(["host", "digest"]).select("host", F.inline("places")).groupBy("host", "place", "text").agg(F.count("*").alias("n"))
    seen = stored(seen.where(F.col("n") >= TEMPLATE_PAGES), "texts")
    places = seen.where("text IS NULL").select("host", "place", F.col("n").alias("of"))
    own = seen.where("text IS NOT NULL").join(places, ["host", "place"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("of"))
    return stored(own.groupBy("host").agg(F.collect_set("text").alias("fixed")), "wrappers")


def main_text(page: str, fixed: set[int]) -> str:
    """The main text of one page; ``fixed`` are its template's own texts.  An article keeps all its headings."""
    found = _content(page)
    in_article = any(main for _, main, _ in found)
    own_heading = lambda place: in_article and place.endswith("/heading")
    return "\n\n".join(text for place, main, text in found if main == in_article and (own_heading(place) or _key(place, text) not in fixed))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks of text stand apart by a blank line, white space within them is one space, and character
    references are decoded.  A null or empty page has an empty text.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    wrappers = template_texts(pages.where("html != ''"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, set(fixed or ())) for page, fixed in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = pages.join(shipped(wrappers, "10 * size(fixed)"), "host", "left").select("page_id", "url", "html", "fixed")
    return joined.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
