"""Extract main texts from web pages, with templates agreed on per host.

Pages of one host share a template, so the place of the article is better known from all of
them than from one.  Each page scores its containers by the plain text they hold; its best
container votes with a generalised path (tags and classes, numbers left out).  Spark counts
the votes per host.  Each page is then read again at the path that won on its host, widened
by the headings, introductions and sections that stand around it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlane.llm.texts import map_texts, written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s\"'=<>/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

CONTAINERS = {"body", "main", "article", "section", "div", "td", "center"}
BLOCKS = CONTAINERS | set(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
    "header hr html li menu nav ol p pre summary table tbody tfoot thead tr ul".split()
)
NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "head", "dialog"}
#: Classes and ids of menus, notices, adverts, comments and the like; also joined, as in ``cookie-notice``.
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that only say where on the page something is, or how it is boxed: ``right-sidebar``, ``comment-list``.
LAYOUT_WORDS = set(
    "area bar block body bottom box col column container desktop div fixed float floating form global group holder inner item "
    "items layer left link links list main mobile outer overlay panel primary region right row secondary section site slot "
    "sticky text thread top unit wrap wrapper zone".split()
)
#: Words that make a header one of the site; other headers belong to an article or a section.
SITE_WORDS = {"site", "main", "global", "top", "bar", "mobile", "desktop", "sticky", "fixed", "container", "wrapper", "wrap", "inner"}
#: Share of a page's text from which on an element is a wrapper, whatever its class, if the page has no article.
WRAPPER = 0.8
#: What a container keeps of its inner containers' text, per level; the innermost that holds most wins.
FADING = 0.8
#: Share of a host's votes from which on a path counts as one of its templates.
LEAST_VOTES = 0.05


class Block(NamedTuple):
    text: str
    container: int
    noise: bool
    linked: int
    group: int


def is_noise_name(name: str) -> bool:
    """Whether a class or id names noise, besides its place: ``siteFooter`` does, ``has-sidebar`` is no sidebar."""
    words = {word.lower() for word in re.findall(r"[^\W\d_A-Z]+|[A-Z]+[^\W\d_A-Z]*", name)}
    noise = words & NOISE_WORDS
    return bool(noise) and words - noise <= (SITE_WORDS if noise == {"header"} else LAYOUT_WORDS)


def is_hidden(attributes: str, given: dict[str, str]) -> bool:
    bare = ATTRIBUTE.sub(" ", attributes).lower().replace("/", " ").split()
    return "hidden" in given or "hidden" in bare or bool(re.search(r"(?:^|;)\s*display\s*:\s*none", given.get("style", ""), re.I))


class Page:
    """Text blocks of a page in order, and its containers as generalised paths."""

    def __init__(self, source: str | None):
        self.paths, self.parents = [""], [-1]
        self.blocks: list[Block] = []
        source = source or ""
        # Articles, and elements marked as noise by name or as hidden: whether each is either, and the one around it.
        self.groups: list[tuple[bool, bool, int]] = []
        # Open block elements: tag, container, whether noise by tag, group.
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, -1)]
        self.words: list[str] = []
        self.linked, self.in_link, at = 0, False, 0
        for token in TOKEN.finditer(source):
            self._text(source[at : token.start()])
            at = token.end()
            if token["tag"]:
                self._tag(token["tag"].lower(), bool(token["end"]), token["attributes"])
        self._text(source[at:])
        self._close_block()
        noise = self._noise_groups()
        self.blocks = [b._replace(noise=b.noise or b.group >= 0 and noise[b.group]) for b in self.blocks]

    def _text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self.words.append(text)
            self.linked += len(text.strip()) if self.in_link else 0

    def _close_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            _, container, noise, group = self.open[-1]
            self.blocks.append(Block(text, container, noise, min(self.linked, len(text)), group))
        self.words, self.linked = [], 0

    def _tag(self, tag: str, ends: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not ends
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag not in BLOCKS and tag not in NOISE_TAGS:
            return
        self._close_block()
        if ends:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break
            return
        if tag == "hr":
            return
        while tag != "li" and self.open[-1][0] == "p" or tag in ("li", "tr") and self.open[-1][0] in (tag, "p"):
            self.open.pop()
        _, container, noise, group = self.open[-1]
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
        names = given.get("class", "")
        if tag in CONTAINERS:
            kind = ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names.lower().split()} - {""})])
            self.paths.append(f"{self.paths[container]}/{kind}")
            self.parents.append(container)
            container = len(self.paths) - 1
        marked = any(map(is_noise_name, [*names.split(), given.get("id", "")])) or is_hidden(attributes, given)
        marked = marked and tag not in ("html", "body", "main")
        in_article = any(t in ("article", "main") for t, *_ in self.open)
        noise = noise or tag in NOISE_TAGS or tag == "header" and not in_article
        if tag == "article" or marked:
            self.groups.append((tag == "article", marked, group))
            group = len(self.groups) - 1
        self.open.append((tag, container, noise, group))

    def _noise_groups(self) -> list[bool]:
        """For each group, whether its text is noise: it is marked, or lies in one that is, and is no wrapper.

        A wrapper holds the page's longest article or, on a page without articles, nearly all text.
        Articles within marked elements, such as reader comments, count only if there is no other.
        """
        sizes = [0] * len(self.groups)
        for block in self.blocks:
            at = -1 if block.noise else block.group
            while at >= 0:
                sizes[at] += len(block.text)
                at = self.groups[at][2]
        within: list[bool] = []
        for _, marked, around in self.groups:
            within.append(marked or around >= 0 and within[around])
        articles = [i for i, (article, *_) in enumerate(self.groups) if article and sizes[i]]
        articles = [i for i in articles if not within[i]] or articles
        wrappers = set()
        if articles:
            at = max(articles, key=lambda i: sizes[i])
            while at >= 0:
                wrappers.add(at)
                at = self.groups[at][2]
        else:
            total = sum(len(b.text) for b in self.blocks if not b.noise)
            wrappers = {i for i, size in enumerate(sizes) if size >= WRAPPER * total}
        noise: list[bool] = []
        for i, (_, marked, around) in enumerate(self.groups):
            noise.append(marked and i not in wrappers or around >= 0 and noise[around])
        return noise

    def _inside(self, container: int, wanted: set[int]) -> bool:
        while container >= 0 and container not in wanted:
            container = self.parents[container]
        return container >= 0

    def _is_article(self, container: int) -> bool:
        return self.paths[container].rpartition("/")[2].partition(".")[0] == "article"

    def best_path(self) -> str | None:
        """Path of the container with the highest score, or None without any text."""
        scores: dict[int, float] = defaultdict(float)
        for block in self.blocks:
            if not block.noise:
                worth, at = len(block.text) - 2 * block.linked, block.container
                while at >= 0:
                    scores[at] += worth
                    # An article's text speaks for nothing around the article.
                    worth, at = worth * FADING, -1 if self._is_article(at) else self.parents[at]
        return self.paths[max(scores, key=lambda c: (scores[c], c))] if scores else None

    def text_at(self, paths: list[str]) -> str:
        """Main text around the first path that holds any, else around the page's own best."""
        blocks = [b for b in self.blocks if not b.noise]
        for path in [*paths, self.best_path()]:
            wanted = {i for i, p in enumerate(self.paths) if p == path}
            found = [self._inside(b.container, wanted) for b in blocks]
            if any(found):
                first = blocks[found.index(True)].container
                wanted.add(self._widest(first, [b for b, inside in zip(blocks, found) if not inside]))
                return "\n\n".join(b.text for b in blocks if self._inside(b.container, wanted))
        return ""

    def _widest(self, container: int, others: list[Block]) -> int:
        """The outermost container around ``container`` that can be reached without adding mostly links.

        What stands outside an article is never part of it.
        """
        around = []
        while container >= 0 and not (around and self._is_article(around[-1])):
            around.append(container)
            container = self.parents[container]
        # What the other blocks add, plain less linked text, at the innermost container that holds them.
        added = dict.fromkeys(around, 0)
        for block in others:
            at = block.container
            while at >= 0 and at not in added:
                at = self.parents[at]
            if at >= 0:
                added[at] += len(block.text) - 2 * block.linked
        widest, worth = around[0], 0
        for at in around:
            worth += added[at]
            if worth >= 0:
                widest, worth = at, 0
        return widest


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, paths): the paths that won each host's vote, most votes first, from (host, html)."""

    def prepare():
        return lambda sources: {"path": [Page(s).best_path() for s in sources]}

    votes = map_texts(pages.select("host", "html"), "html", {"path": ("string", pa.string())}, prepare)
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("host"))
    won = counted.withColumn("share", share).where(F.col("share") >= LEAST_VOTES)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("order"), "path")))
    return won.groupBy("host").agg(ranked["path"].alias("paths"))  # 20 paths at most


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Replace the column ``source`` by ``text`` and ``n_chars`` (its length in characters).

    The text is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments.  White space inside a block becomes one space;
    blocks are joined by an empty line.  A null or empty page gives an empty text.  Pages
    without a host in their url are taken as one host.  Repeated rows each get their text;
    columns of the new names are replaced.
    """
    names = [c for c in pages.columns if c not in (source, "text", "n_chars")]
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), host.alias("host"), F.col(f"`{source}`").alias("html"))
    # The page and its host's paths go to the task as one text, the paths first.
    known = rows.join(written(host_templates(rows)), "host", "left").select(
        "row", F.concat(F.concat_ws("\t", "paths"), F.lit("\n"), F.coalesce("html", F.lit(""))).alias("html")
    )

    def prepare():
        def work(sources):
            texts = []
            for value in sources:
                paths, _, page = value.partition("\n")
                texts.append(Page(page).text_at(paths.split("\t") if paths else []))
            return {"text": texts, "n_chars": [len(t) for t in texts]}

        return work

    columns = {"text": ("string", pa.string()), "n_chars": ("bigint", pa.int64())}
    return map_texts(known, "html", columns, prepare).select(*(F.col("row")[c].alias(c) for c in names), *columns)
