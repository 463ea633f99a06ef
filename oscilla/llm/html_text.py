"""Main text of web pages, found by consensus among the pages of a host.

Pages of one host share a template, so the container that holds the article has the same
path of tags and classes on most of them. Every page scores its own containers and votes
for one generalised path (known by its digest); the votes are added up per host in Spark; then every page is
extracted again with its host's winning path. A page that lacks it uses its own container.
Titles and leads often stand outside that container, so every page widens it to its whole article.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oscilla.llm.steps import Steps, if_few

#: A comment, a declaration, or a tag with its name and attributes (quoted values may hold ">").
_MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""", re.S)
_CLASS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
#: Elements that never hold main text.
SKIPPED = {"nav", "footer", "aside", "form", "template", "svg", "button", "select", "dialog", "menu", "head", "object", "audio", "video", "canvas"}
#: Elements that can be a page's main container.
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
#: Elements that leave the words before and after them in one line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that mark page furniture, or a layout element that has room for some.
FURNITURE = {"ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
             "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
             "navigation", "newsletter", "notice", "notices", "notification", "pagination", "popup", "promo", "promotion", "recommended",
             "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
             "toolbar", "topbar", "widget"}
#: Those that mark readers' replies, which can be longer than the article.
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}
_WORDS = re.compile(r"[a-z]+")


def _is_hidden(attributes: str) -> bool:
    """Whether an element is hidden by an attribute of its own; the word inside a value says nothing."""
    if "hidden" not in attributes.lower():
        return False
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    return "hidden" in values or values.get("aria-hidden", "").lower() == "true"


class Page:
    """Text blocks of one page, each with the containers around it."""

    def __init__(self, source: str):
        self.paths = ["html"]
        self.parents = [-1]
        self.tags = ["html"]
        self._marked: dict[int, bool] = {}  # containers named like furniture, and whether like replies
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters inside links
        self._text: list[str] = []
        self._linked = 0
        self._open: list[tuple[str, int, bool]] = [("html", 0, False)]  # tag, container, skipped
        self._read(source)
        if self._marked:
            self._drop_furniture()

    def _flush(self) -> None:
        text = " ".join(entities.unescape("".join(self._text)).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._linked))
        self._text, self._linked = [], 0

    def _read(self, source: str) -> None:
        at, links, size = 0, 0, len(source)
        while at < size:
            mark = _MARKUP.search(source, at)
            stop = mark.start() if mark else size
            if stop > at and not self._open[-1][2]:
                self._text.append(source[at:stop])
                self._linked += (stop - at) * (links > 0)
            if not mark:
                break
            at = mark.end()
            if mark[2] is None:
                continue
            tag = mark[2].lower()
            if tag == "br" or tag == "hr":
                self._text.append(" ")
            elif mark[1]:
                links -= tag == "a" and links > 0
                if tag not in INLINE:
                    self._flush()
                if tag not in INLINE or self._open[-1][2]:
                    self._close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*+>", re.I).search(source, at)
                at = end.end() if end else size
            elif tag == "a":
                links += 1
            else:
                self._start(tag, mark[3])
        self._flush()

    def _start(self, tag: str, attributes: str) -> None:
        _, container, skipped = self._open[-1]
        names = " ".join(a or b or c for a, b, c in _CLASS.findall(attributes)).lower() if attributes else ""
        own = tag not in ("html", "body", "main", "article")
        # Inline elements are words of a sentence, whatever their class says.
        marked = own and tag not in INLINE and bool(names) and not FURNITURE.isdisjoint(_WORDS.findall(names))
        skip = skipped or tag in SKIPPED or own and _is_hidden(attributes or "") or tag == "header" and not any(t in ("article", "main") for t, _, _ in self._open)
        if tag in INLINE and not skip:
            return
        if tag not in INLINE:
            self._flush()
        if tag in VOID:
            return
        if (tag in CONTAINERS or marked) and not skip:
            words = _WORDS.findall(names)
            self.parents.append(container)
            self.tags.append(tag)
            # A digest, since the full path of a deeply nested container would be as long as it is deep.
            step = f"{self.paths[container]}>{tag}.{'-'.join(words)}"
            self.paths.append(hashlib.blake2b(step.encode("utf-8", "replace"), digest_size=12).hexdigest())
            container = len(self.paths) - 1
            if marked:
                self._marked[container] = not REPLIES.isdisjoint(words)
        if tag in CONTAINERS or tag in SKIPPED or marked or skip and not skipped or tag == self._open[-1][0]:
            self._open.append((tag, container, skip))

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break

    def _drop_furniture(self) -> None:
        """Drop the text of marked containers, except those that are the page's layout.

        Layout holds most of the running text, is not named like replies, and no article or main stands
        beside it. If hardly any text would be left, all marked containers without one beside them are layout.
        """
        n = len(self.paths)
        score, named = [0] * n, [int(t in ("article", "main")) for t in self.tags]
        for container, text, linked in self.blocks:
            score[container] += max(0, len(text) - 2 * linked)
        total, around = sum(score), [0] * n
        for i in range(n - 1, 0, -1):
            named[self.parents[i]] += named[i]
        for i in range(1, n):
            around[i] = around[self.parents[i]] + (self.tags[i] in ("article", "main"))
        beside = {i for i in self._marked if named[i] + around[i] < named[0]}
        furniture = set()
        for i in range(n - 1, 0, -1):
            if i in self._marked and (i in beside or self._marked[i] or 2 * score[i] <= total):
                furniture.add(i)
            else:
                score[self.parents[i]] += score[i]
        if 10 * score[0] < total:
            furniture &= beside
        inside = [False] * n
        for i in range(1, n):
            inside[i] = i in furniture or inside[self.parents[i]]
        self.blocks = [b for b in self.blocks if not inside[b[0]]]

    def best(self) -> tuple[int, float]:
        """The innermost container that still holds nearly all running text, and how much text it holds."""
        score = [0.0] * len(self.paths)
        for container, text, linked in self.blocks:
            score[container] += max(0, len(text) - 2 * linked)
        for i in range(len(score) - 1, 0, -1):
            score[self.parents[i]] += score[i]
        at = 0
        for i in range(1, len(score)):
            if self.parents[i] == at and score[i] >= 0.8 * score[at] and score[i]:
                at = i
        return at, score[at]

    def _whole(self, at: int, plain: list[int]) -> int:
        """The outermost article or main around ``at``; without one, the outermost container that adds more than links."""
        named, prose = None, at
        while at >= 0:
            if self.tags[at] in ("article", "main"):
                named = at
            if plain[at] > plain[prose]:
                prose = at
            at = self.parents[at]
        return prose if named is None else named

    def text(self, path: str | None) -> str:
        """Text of the articles around all containers at ``path``, in page order; around the page's own best one if it has none."""
        plain = [0] * len(self.paths)
        for container, text, linked in self.blocks:
            plain[container] += len(text) - 2 * linked
        for i in range(len(plain) - 1, 0, -1):
            plain[self.parents[i]] += plain[i]
        inside = [False] * len(self.paths)
        chosen = {self._whole(i, plain) for i in [i for i, p in enumerate(self.paths) if p == path] or [self.best()[0]]}
        for i in range(len(inside)):
            inside[i] = i in chosen or i > 0 and inside[self.parents[i]]
        return " ".join(text for container, text, _ in self.blocks if inside[container])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str | None, str], float] = {}
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            page = Page(source)
            at, score = page.best()
            if score:
                key = host, page.paths[at]
                votes[key] = votes.get(key, 0) + min(1.0, score / 500)  # a page of a few words says little
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                          pa.array(list(votes.values()), pa.float64())], ["host", "path", "votes"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source).text(path) for source, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_of(url):
    """Host of a URL column, lower-cased, without user and port; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", host)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host; ties go to the path that sorts last."""
    votes = pages.select(host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html")).where(
        F.col("host").isNotNull()).mapInArrow(_vote, "host string, path string, votes double")
    return votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def main_text(pages: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded and white space inside a block becomes one space; blocks are
    joined by one space. A null or empty page has an empty text. A page without a host uses its own
    best container.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    paths = Steps(pages.sparkSession, "html_text", work_dir).save(host_paths(pages), "paths")
    found = rows.join(if_few(paths), "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
