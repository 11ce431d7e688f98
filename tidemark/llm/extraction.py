"""Extract the main text of web pages by paths that the pages of a host agree on.

Each page scores its containers by the running text they hold. The best one,
or the main or article element around it, votes by that score for its path of
tags and classes with numbers blanked out. Spark adds up the votes of each
host, and every page is read again at its host's winning path. Pages without
that path use their own best container.

Where no main or article element tells how far the article goes, parts beside
the container join it if they read like article text: the title before it,
what stands in between, and parts with a full paragraph. The host decides here
too: a part that stays the same while the articles differ is no article text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored
from tidemark.session import ship_package

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)"
PARAGRAPH_CHARS = 140  # running text that makes a part beside the article's container a part of the article
LEAST_SHARE = 0.05  # of a host's pages must have a part before the host can tell that it never changes
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z!?][^>]*(?:>|\Z)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr acronym del ruby rt rp picture source".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset head figure".split()) - {"figure"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|respond|replies|consent|cookies?|gdpr|disqus|footer|header|"
    r"masthead|menu|nav|navbar|navigation|newsletter|subscribe|signup|notice|alert|pagination|pager|popup|modal|promo\w*|"
    r"related|recommended|share|sharing|social|sidebar|side|sponsor\w*|toolbar|widget|login|search)(?:$|[-_\s\d])", re.I)
_NAMED_FIRST = re.compile(_ASIDE_NAMES.pattern.replace(r"(?:^|[-_\s])", "^", 1), re.I)
_DISCUSSION = re.compile(r"^(?:comments?|respond|replies|disqus)(?:$|[-_\d])", re.I)
_CLOSED_BY_BLOCK = frozenset(("p", "li", "dt", "dd", "tr", "td", "th", "option"))
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_PARAGRAPH = re.compile(r"(?:p|h\d|li|pre|blockquote)\b")
_HEADING = re.compile(r"h([1-6])(?:\.|$)")
_SPACE = re.compile(r"\s+")
_SHOWN, _APART, _HEADINGS_ONLY = range(3)


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(text)} if text else {}


def _hidden(names: dict[str, str]) -> bool:
    return "hidden" in names or names.get("aria-hidden") == "true" or bool(_UNSEEN.search(names.get("style", "")))


def _step(tag: str, attrs: str) -> tuple[str, bool, list[str]]:
    """The element's generalised step in a path, whether it is set apart from the article, and names that may do so."""
    names = _attributes(attrs)
    # Some pages hide themselves until their scripts have run.
    apart = tag in _ASIDE_TAGS or (tag not in ("html", "body") and _hidden(names)) or names.get("role") in (
        "navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert")
    kind = " ".join(sorted(names.get("class", "").split()))
    aside = [] if tag in ("html", "body", "article", "main") else [
        n for n in {*kind.split(), *names.get("id", "").split()} if _ASIDE_NAMES.search(n)]
    return tag + ("." + re.sub(r"\d+", "#", kind) if kind else ""), apart, aside


def _running(text: str, linked: int) -> int:
    return max(0, len(text) - 2 * linked)


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


class _Elements:
    """The elements of a page by number, each after the one around it, with the names that may set them apart."""

    def __init__(self) -> None:
        self.around, self.aside, self.outermost, self.cores = [0], {}, {}, []
        self._open: Counter[str] = Counter()

    def open(self, around: int, tag: str, names: list[str]) -> int:
        number = len(self.around)
        self.around.append(around)
        if names:
            self.aside[number] = names
            self.outermost[number] = [n for n in names if not self._open[n]]
            self._open.update(names)
        if tag in ("article", "main"):
            self.cores.append((tag, number))
        return number

    def close(self, number: int) -> None:
        self._open.subtract(self.aside.get(number, ()))

    def set_apart(self, weights: list[int], holders: list[int]) -> list[bool]:
        """Which elements their names set apart, without those that only lay out the page around its article.

        An element stays if it holds the main element or the longest article,
        or if one of its names covers most of the page's running text. A name
        that begins with the telling word, like ``sidebar``, must cover nearly all.
        """
        held, named = [0] * len(self.around), [False] * len(self.around)
        for weight, holder in zip(weights, holders, strict=True):
            held[holder] += weight
        for e in range(1, len(named)):
            named[e] = named[self.around[e]] or e in self.aside
        free = sum(weight for weight, e in zip(held, named, strict=True) if not e)
        for e in range(len(held) - 1, 0, -1):
            held[self.around[e]] += held[e]
        covered: dict[str, int] = defaultdict(int)
        for e, names in self.outermost.items():
            for name in names:
                covered[name] += held[e]
        layout = {n for n, weight in covered.items() if weight > held[0] * (0.9 if _NAMED_FIRST.search(n) else 0.5)}
        kept = {e for e, names in self.aside.items() if layout.intersection(names)}
        for tag in ("main", "article"):
            core = max((e for kind, e in self.cores if kind == tag), key=held.__getitem__, default=0)
            if core and (tag == "main" or held[core] > free):
                while core := self.around[core]:
                    # Single comments are often articles too.
                    if tag == "main" or not any(map(_DISCUSSION.search, self.aside.get(core, ()))):
                        kept.add(core)
        apart = [False] * len(named)
        for e in range(1, len(apart)):
            apart[e] = apart[self.around[e]] or (e in self.aside and e not in kept)
        return apart


class Page:
    """A page's text blocks outside of menus and the like, in a tree of generalised paths.

    Path ``i`` is ``steps[i]`` after path ``parents[i]``, which has a smaller
    number; path 0 is the page. A block is its path, its text and how many of
    its characters are links. Time and memory grow with the page, however
    deep its elements nest.

    Hidden elements are left out. Of a header inside an article, its headings stay.
    """

    def __init__(self, html: str) -> None:
        self.steps, self.parents, self.blocks = [""], [-1], []
        self._read(html)

    def _read(self, html: str) -> None:
        elements, numbers, holders = _Elements(), {}, []
        stack, open_tags = [("", 0, 0, _SHOWN, False)], Counter()  # tag, path, element, what shows, in an article
        text, linked, in_link, at = [], 0, False, 0
        veil = None  # a hidden inline element: tag, how often it is open, the block elements around it

        def close_block() -> None:
            nonlocal linked
            _, path, element, shows, _ = stack[-1]
            if shows == _SHOWN and (line := _SPACE.sub(" ", unescape("".join(text))).strip()):
                self.blocks.append((path, line, linked))
                holders.append(element)
            text.clear()
            linked = 0

        def close_element() -> None:
            tag, _, element, *_ = stack.pop()
            open_tags[tag] -= 1
            elements.close(element)

        for found in _MARKUP.finditer(html):
            if not veil:
                text.append(html[at:found.start()])
                linked += (found.start() - at) * in_link
            at, tag = found.end(), (found["tag"] or "").lower()
            if tag == "a":
                in_link = not found["end"]
            if tag == "br":
                text.append(" ")
            if not tag or tag in _INLINE or tag == "br":
                if veil and tag == veil[0]:
                    veil = (tag, veil[1] + (-1 if found["end"] else 1), veil[2])
                    veil = veil if veil[1] else None
                elif (not veil and tag in _INLINE and tag not in _VOID and found["attrs"] and not found["end"]
                      and _hidden(_attributes(found["attrs"]))):
                    veil = (tag, 1, len(stack))
                continue
            close_block()
            if found["end"]:
                if open_tags[tag]:
                    while stack[-1][0] != tag:
                        close_element()
                    close_element()
            elif tag not in _VOID and not found["attrs"].endswith("/"):
                if stack[-1][0] in _CLOSED_BY_BLOCK and (tag == stack[-1][0] or stack[-1][0] == "p"):
                    close_element()
                _, path, element, shows, in_article = stack[-1]
                step, apart, names = _step(tag, found["attrs"])
                if tag == "header" and in_article and shows == _SHOWN:
                    shows, names = _HEADINGS_ONLY, []
                elif apart:
                    shows = _APART
                elif shows == _HEADINGS_ONLY and _HEADING.match(tag):
                    shows = _SHOWN
                if (path, step) not in numbers:
                    numbers[path, step] = len(self.steps)
                    self.steps.append(step)
                    self.parents.append(path)
                open_tags[tag] += 1
                stack.append((tag, numbers[path, step], elements.open(element, tag, names), shows,
                              in_article or tag in ("article", "main")))
            if veil and len(stack) < veil[2]:
                veil = None
        if not veil:
            text.append(html[at:])
        close_block()
        if elements.aside:
            apart = elements.set_apart([_running(line, links) for _, line, links in self.blocks], holders)
            self.blocks = [block for block, e in zip(self.blocks, holders, strict=True) if not apart[e]]

    @cached_property
    def keys(self) -> list[int]:
        """A 64-bit name of every path, the same on all pages."""
        keys = [0]
        for parent, step in zip(self.parents[1:], self.steps[1:], strict=True):
            keys.append(_digest(keys[parent].to_bytes(8, "big", signed=True) + step.encode("utf-8", "replace")))
        return keys

    def path(self, number: int) -> tuple[str, ...]:
        steps = []
        while number:
            steps.append(self.steps[number])
            number = self.parents[number]
        return tuple(reversed(steps))

    def _delimits_article(self, path: int) -> bool:
        return self.steps[path].partition(".")[0] in ("main", "article")

    def best_container(self) -> tuple[int, float]:
        """The container whose own paragraphs hold most running text, those of its children counting half.

        If it is inside a main or article element, that element is taken.
        """
        scores = [0.0] * len(self.steps)
        for path, text, linked in self.blocks:
            weight, holder = _running(text, linked), self.parents[path] if _PARAGRAPH.match(self.steps[path]) else path
            for share in (1, 0.5, 0.25):
                if holder <= 0:
                    break
                scores[holder] += weight * share
                holder = self.parents[holder]
        best = up = max(range(len(scores)), key=scores.__getitem__)
        score = scores[best]
        while up := max(0, self.parents[up]):
            if self._delimits_article(up):
                best = up
        return best, score

    def inside(self, container: int) -> list[bool]:
        """For every block, whether it is in the container."""
        under = [i == container for i in range(len(self.steps))]
        for i in range(container + 1, len(under)):
            under[i] = under[i] or under[self.parents[i]]
        return [under[path] for path, _, _ in self.blocks]

    def parts_beside(self, container: int) -> list[int]:
        """For every block, the largest part of the page that holds it but not the container; none beside an article element."""
        if not container or self._delimits_article(container):
            return []
        around, up = {0}, container
        while up := self.parents[up]:
            around.add(up)
        part = [0]
        for i in range(1, len(self.steps)):
            part.append(i if i in around or self.parents[i] in around else part[self.parents[i]])
        return [part[path] for path, _, _ in self.blocks]

    def article(self, container: int, fixed: frozenset[int] = frozenset()) -> list[str]:
        """The texts of the container and of the parts beside it that read like article text, but for ``fixed`` parts."""
        chosen, parts = self.inside(container), self.parts_beside(container)
        if parts and True in chosen:
            first = chosen.index(True)
            levels = [int(h[1]) if (h := _HEADING.match(self.steps[path])) else 7 for path, _, _ in self.blocks]
            beside = [not c and self.keys[p] not in fixed for c, p in zip(chosen, parts, strict=True)]
            highest = min(level for level, c in zip(levels, chosen, strict=True) if c)
            title = min(((levels[i], -i) for i in range(first) if beside[i] and levels[i] < highest), default=(7, -first))
            full = {p for p, (_, text, linked) in zip(parts, self.blocks, strict=True)
                    if _running(text, linked) >= PARAGRAPH_CHARS}
            chosen = [c or (b and (-title[1] <= i < first or p in full))
                      for i, (c, b, p) in enumerate(zip(chosen, beside, parts, strict=True))]
        return [text for (_, text, _), c in zip(self.blocks, chosen, strict=True) if c]


def main_text(html: str, winner: int | None = None, fixed: frozenset[int] = frozenset()) -> str:
    """The article at the path of key ``winner``, or at the page's own best container where that has no text."""
    page = Page(html)
    at = page.keys.index(winner) if winner in page.keys else None
    if at is None or True not in page.inside(at):
        at = page.best_container()[0]
    return "\n".join(page.article(at, fixed))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's vote for a path, and what the parts beside its container say."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = Page(html)
            best, score = page.best_container()
            rows.append((host, page.keys[best], score, None, None))
            if parts := page.parts_beside(best):
                said: dict[int, list[str]] = defaultdict(list)
                for part, inside, (_, text, _) in zip(parts, page.inside(best), page.blocks, strict=True):
                    said[-1 if inside else part].append(text)
                told = {p: _digest("\n".join(texts).encode("utf-8", "replace")) for p, texts in said.items()}
                rows += [(host, page.keys[p], None, text, told.get(-1)) for p, text in told.items() if p >= 0]
        yield pd.DataFrame(rows, columns=["host", "path", "score", "part", "article"]).astype(
            {"path": "int64", "score": "float64", "part": "Int64", "article": "Int64"})


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["id", "url"]].assign(text=[
            main_text(html, None if pd.isna(path) else int(path), frozenset() if fixed is None else frozenset(map(int, fixed)))
            for html, path, fixed in zip(batch["html"], batch["path"].astype("Int64"), batch["fixed"], strict=True)])


def host_layouts(pages: DataFrame) -> DataFrame:
    """``host, path, fixed`` from ``host, html``: where a host's articles are, and the parts beside them that never change."""
    # Votes for one path add up before the shuffle, so a host of very many pages is no hot spot.
    votes = stored(pages.select("host", "html")
                   .mapInPandas(_votes, "host string, path long, score double, part long, article long")
                   .groupBy("host", "path").agg(
                       F.sum(F.round("score")).alias("score"), F.count("score").alias("votes"), F.count("part").alias("parts"),
                       ((F.min("part") == F.max("part")) & (F.min("article") < F.max("article"))).alias("unchanged")), "host-votes")
    hosts = votes.groupBy("host").agg(F.max_by("path", F.when(F.col("score") > 0, F.struct("score", "path"))).alias("path"),
                                      F.sum("votes").alias("pages"))
    # At most 1 / LEAST_SHARE times the parts of an average page are left for a host.
    fixed = (votes.where("unchanged").select("host", F.col("path").alias("part"), "parts").join(hosts, "host")
             .where(F.col("parts") >= F.col("pages") * LEAST_SHARE).groupBy("host").agg(F.collect_list("part").alias("fixed")))
    return stored(hosts.join(fixed, "host", "left").select("host", "path", "fixed"), "host-layouts")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``id, url, text`` for every page: its article, one line per block.

    A null page or one without text gives an empty text. Pages whose URL is
    null or has no host form one host. Repeated rows are pages like any other.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract(url_col, HOST, 1), F.lit(""))).alias("host"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(host_layouts(rows), "host", "left").mapInPandas(_extract, f"id {id_type}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_main_text(load(spark, tables_dir, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
