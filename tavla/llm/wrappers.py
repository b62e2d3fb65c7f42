"""Extract the main text of web pages with wrappers inferred from pages of the same host.

Pages of one host come from one template. Their streams of tags and text slots are aligned
one after another into a union-free regular expression: what follows itself becomes a
repeated group, what only some pages have becomes optional, and text becomes a slot. This
expression describes the template. Every page counts: pages are aligned in small shares, and
what the shares found is put together for each host. Where the articles are is read from the text itself: if
most running text that differs from page to page stands in an article or main element, that
whole element is read on every page of the host; otherwise the whole page is, without the
texts that all pages repeat.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left
out wherever they stand. A page without the place its host's wrapper names is read whole,
but for these parts.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.session import fresh_location

# The pages of a host are dealt into shares of about this many, and so are the wrappers found in them.
SHARE_PAGES = 24
# Text belongs to the template if all of at least this many different pages have it.
LEAST_PAGES = 3

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANK = re.compile(r"\s+")
# The part of a place down to its outermost article or main element.
_ARTICLE = r"^(?:\S+ )*?(?:article|main)(?:\.\S*)?(?= |$)"

# Elements whose content is not markup, those that never hold any, and those within a line.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s",
    "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Elements that end when the next one of their kind begins.
_SOFT = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6", "thead", "tbody", "tfoot"}

# Elements that a new one of these ends, if they are open.
_ENDED_BY = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Elements whose classes describe the page or its layout, not what kind of text they hold.
_WHOLE = {"html", "body", "main", "article"}

# Parts of a page that are not its article, by element and by word of a class, id or role.
_ASIDE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg"} | _RAW
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "related",
    "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}


@dataclass(frozen=True)
class Repeated:
    """A group that follows itself one or more times."""

    items: tuple

    def __str__(self) -> str:
        return f"({' '.join(map(str, self.items))})+"


@dataclass(frozen=True)
class Block:
    """Text between two breaks of a page: the containers around it, its text, and how much is links."""

    place: tuple[str, ...]
    text: str
    linked: int


def _named(name: str, rest: str) -> str:
    """An element with the words of its class, id and role, such as ``div.ad``."""
    words = [word for groups in _NAMES.findall(rest) for word in " ".join(groups).split()]
    return ".".join([name, *words])


def _aside_words(element: str) -> set[str]:
    """The words of an element's class, id and role that say it is no part of an article."""
    name, *words = element.lower().split(".")
    return {part for word in words for part in re.split(r"[^a-z]+", word)} & (_ASIDE_WORDS | {"header"}) if name not in _WHOLE else set()


@lru_cache(4096)
def _is_aside(place: tuple[str, ...]) -> bool:
    within_article = False
    for element in place:
        name, parts = element.lower().split(".")[0], _aside_words(element)
        if name in _ASIDE_ELEMENTS or parts & _ASIDE_WORDS or (name == "header" or "header" in parts) and not within_article:
            return True
        within_article |= name in ("article", "main")
    return False


def read_page(page: str) -> tuple[list[str], list[Block]]:
    """The tags and text slots of a page in order, and its blocks of text."""
    tokens: list[str] = []
    blocks: list[Block] = []
    open_elements: list[str] = []
    pieces: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = _BLANK.sub(" ", "".join(pieces)).strip()
        if text:
            blocks.append(Block(tuple(open_elements), text, linked))
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) * bool(links)
            if text.strip() and (not tokens or tokens[-1] != "#text"):
                tokens.append("#text")

    while match := _MARKUP.search(page, at):
        take(page[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        if name == "a":
            links = 0 if match["close"] else 1
        if match["close"]:
            tokens.append(f"</{name}>")
            if name not in _INLINE:
                own = next((i for i in reversed(range(len(open_elements))) if open_elements[i].split(".")[0] == name), None)
                if own is not None:
                    del open_elements[own:]
            continue
        element = _named(name, match["rest"])
        tokens.append(f"<{element}>")
        if name not in _INLINE and open_elements:
            last = open_elements[-1].split(".")[0]
            if last in _ENDED_BY.get(name, {name}) & _SOFT or last == "p":
                open_elements.pop()
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _INLINE | _SOFT | _EMPTY or name in _SOFT and _aside_words(element) & _ASIDE_WORDS:
            open_elements.append(element)
    take(page[at:])
    end_block()
    return tokens, blocks


def folded(tokens: list[str], longest: int = 12) -> list:
    """The tokens with every group that follows itself written once, as a repeated group."""
    out: list = []
    for token in tokens:
        out.append(token)
        size = 1
        while size <= min(longest, len(out) - 1):
            tail = tuple(out[-size:])
            before = out[-size - 1]
            if isinstance(before, Repeated) and before.items == tail:
                del out[-size:]
                size = 0
            elif tuple(out[-2 * size : -size]) == tail:
                out[-2 * size :] = [Repeated(tail)]
                size = 0
            size += 1
    return out


@lru_cache(4096)
def _items(tokens: tuple[str, ...]) -> tuple[str, ...]:
    """The folded tokens as text; pages of one template often have the same."""
    return tuple(str(item) for item in folded(list(tokens)))


def _optional(item: str) -> str:
    return item if item.endswith(")?") else f"({item})?"


def aligned(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper widened so that it also matches what ``other``, a page or a wrapper, matches."""
    ours, theirs = ([item[1:-2] if item.endswith(")?") else item for item in items] for items in (wrapper, other))
    result: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
        if kind == "equal":
            result += [one if one == two else _optional(one) for one, two in zip(wrapper[a:b], other[c:d])]
        elif ours[a:b] == [str(Repeated(tuple(other[c:d])))]:
            result += wrapper[a:b]  # the other has the group once
        elif theirs[c:d] == [str(Repeated(tuple(wrapper[a:b])))]:
            result += other[c:d]
        else:
            result += map(_optional, wrapper[a:b] + other[c:d])
    return result


def _at(place: tuple[str, ...], wanted: tuple[str, ...]) -> bool:
    """Whether ``place`` lies in ``wanted``: the same elements, with the words of class, id and role that it names."""
    return len(place) >= len(wanted) and all(
        name == own and words <= have
        for (name, words), (own, have) in (
            [(parts[0], set(parts[1:])) for parts in (element.split(".") for element in pair)] for pair in zip(wanted, place)
        )
    )


def _without(element: str, words: set[str]) -> str:
    return ".".join(word for word in element.split(".") if word not in words)


def described(pages: list[str]) -> tuple[list[str], dict[str, int], list[str] | None]:
    """What pages of one template tell: their wrapper, the running text at each place, and the texts that all of them have.

    The last is None for too few different pages.
    """
    wrapper: list[str] = []
    running: dict[str, int] = defaultdict(int)
    seen: dict[tuple[str, str], int] = defaultdict(int)
    different: set[frozenset[str]] = set()
    read = [(tokens, blocks) for tokens, blocks in map(read_page, pages) if blocks]
    # Words that only one of several pages has, such as the id of its article, say nothing about the template.
    met = Counter(word for tokens, _ in read for word in {word for token in set(tokens) for word in token.strip("<>").split(".")[1:]})
    own_words = {word for word, count in met.items() if count == 1 and len(read) >= LEAST_PAGES}
    streams = (tuple(f"<{_without(token[1:-1], own_words)}>" if "." in token else token for token in tokens) for tokens, _ in read)
    for items in dict.fromkeys(map(_items, streams)):
        wrapper = aligned(wrapper, list(items)) if wrapper else list(items)
    for _, blocks in read:
        own = [block for block in blocks if not _is_aside(block.place)]
        different.add(frozenset(block.text for block in own))
        for block in own:
            place = " ".join(_without(element, own_words) for element in block.place)
            seen[place, block.text] += 1
            # What many pages repeat belongs to the template, and links are not running text.
            running[place] += max(0, len(block.text) - 2 * block.linked) // seen[place, block.text]
    return wrapper, running, sorted(frozenset.intersection(*different)) if len(different) >= LEAST_PAGES else None


def infer(pages: list[str]) -> tuple[str, str, list[str]]:
    """The wrapper of pages of one template as an expression, the place of its articles, and texts there that are not theirs."""
    wrapper, running, repeated = described(pages)
    article = re.search(_ARTICLE, max(sorted(running), key=running.__getitem__, default=""))
    return " ".join(wrapper), article[0] if article else "", [] if article else repeated or []


def main_text(page: str, place: str | None, repeated: Collection[str] = ()) -> str:
    """The article of a page: its blocks at ``place`` but for ``repeated`` texts, joined by single spaces."""
    blocks = [block for block in read_page(page)[1] if not _is_aside(block.place)]
    wanted = tuple((place or "").split())
    own = [block.text for block in blocks if _at(block.place, wanted) and block.text not in repeated]
    return " ".join(own or [block.text for block in blocks])


def host(url: Column | str) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _stored(table: DataFrame, label: str) -> DataFrame:
    at = fresh_location(table.sparkSession, label)
    table.write.parquet(at)
    return table.sparkSession.read.parquet(at)


def _joined_wrappers(shares: DataFrame, most: int, share_pages: int) -> DataFrame:
    """``host, wrapper``: the wrappers of each host's shares, of which it has ``most`` at most, aligned group by group into one."""

    def join(key, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "share": [key[1]], "items": [reduce(aligned, map(list, group.sort_values("share")["items"]))]})

    wrappers = shares.select("host", "share", "items")
    while most > 1:
        grouped = wrappers.groupBy("host", F.floor(F.col("share") / share_pages).alias("group"))
        wrappers = _stored(grouped.applyInPandas(join, "host string, share long, items array<string>"), "wrappers-joined")
        most = -(-most // share_pages)
    return wrappers.select("host", F.concat_ws(" ", "items").alias("wrapper"))


def infer_wrappers(pages: DataFrame, share_pages: int = SHARE_PAGES) -> DataFrame:
    """One wrapper a host, from all its pages: ``host, wrapper, place, repeated``.

    The place is where the shares of a host have most running text together. Texts count as
    repeated if all pages have them in most of its shares, so that a few odd pages change nothing.
    """
    hosts = pages.filter("html is not null").select(host("url").alias("host"), "html")
    counts = _stored(hosts.groupBy("host").agg(F.ceil(F.count("*") / share_pages).alias("shares")), "hosts")
    dealt = hosts.join(counts, "host").select("host", F.pmod(F.xxhash64("html"), "shares").alias("share"), "html")

    def describe(key, group: pd.DataFrame) -> pd.DataFrame:
        items, running, repeated = described(sorted(group["html"]))
        found = {"items": items, "places": list(running), "running": list(running.values()), "repeated": repeated}
        return pd.DataFrame({"host": [key[0]], "share": [key[1]], **{name: [value] for name, value in found.items()}})

    # Copies of a page tell nothing new.
    different = dealt.repartition("host", "share").dropDuplicates(["host", "share", "html"])
    columns = "host string, share long, items array<string>, places array<string>, running array<long>, repeated array<string>"
    shares = _stored(different.groupBy("host", "share").applyInPandas(describe, columns), "shares")

    at_place = shares.select("host", F.explode(F.arrays_zip("places", "running")).alias("at")).groupBy("host", F.col("at.places").alias("place"))
    fullest = at_place.agg(F.sum("at.running").alias("n")).groupBy("host").agg(F.min(F.struct(-F.col("n"), "place"))["place"].alias("place"))
    places = fullest.select("host", F.regexp_extract("place", _ARTICLE, 0).alias("place"))
    telling = shares.filter("repeated is not null").join(places.filter("place = ''"), "host", "left_semi")
    in_shares = telling.select("host", F.explode("repeated").alias("text")).groupBy("host", "text").count()
    most = in_shares.join(telling.groupBy("host").agg(F.count("*").alias("all")), "host").filter("2 * count > all")
    repeated = most.groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("repeated"))
    wrappers = _joined_wrappers(shares, counts.agg(F.max("shares")).first()[0] or 0, share_pages)
    return wrappers.join(places, "host", "left").join(repeated, "host", "left").select("host", "wrapper", "place", "repeated")


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text``; empty where there is none or ``html`` is null."""
    wrappers = _stored(infer_wrappers(pages), "wrappers")

    def extract_batch(markup: pa.Array, places: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = zip(markup, places, repeated)
        return pa.array([main_text(page.as_py() or "", place.as_py(), texts.as_py() or ()) for page, place, texts in rows], pa.string())

    text = F.arrow_udf(extract_batch, "string")("html", "place", "repeated")
    return (
        pages.select("page_id", "url", "html", host("url").alias("host"))
        .join(wrappers.select("host", "place", "repeated"), "host", "left")
        .select("page_id", "url", text.alias("text"))
    )


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of all pages with its length in code points."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
