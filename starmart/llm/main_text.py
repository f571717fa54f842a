"""The main text of web pages: what is left without menus, notices, adverts, comments and markup.

Each page is a tree of block elements with texts as its leaves. A node holds main text
only, some, or none. How likely each is follows from the node itself (its tag, what its
class says, the length of its text, its share of links) and, through potentials between
parent and child, from its neighbours: messages pass from the leaves to the root and
back (sum-product), which gives each text its exact probability given the whole page.
A short line inside an article is kept, a long one among comments is not.

The tables of the model are counted from pages whose main text is known.

A page without html, or without any text that is likely main text, has an empty text.
Unclosed tags end where browsers end them; what a page opens and never closes ends with it.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns

#: What a node holds: no main text, some, or nothing else.
NONE, SOME, ALL = range(3)
STATES = (NONE, SOME, ALL)

#: Elements that stand on their own lines; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never read as text of the page.
UNREAD = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements that end an open one of the same group, up to the element that holds the group.
GROUPS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
#: Words in tags, classes, ids and roles of page parts that hold the main text, and of those that don't.
MAIN_WORDS = frozenset("article articlebody blog body content entry main maincontent news page post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert aside author banner breadcrumb breadcrumbs byline category comment comments consent "
    "contentinfo cookie cookies copyright dialog discussion disqus feedback footer form gdpr header login masthead menu meta "
    "modal nav navbar navigation newsletter notice pagination pager popup privacy promo promotion rail recommended related "
    "reply replies respond review search share sharing shoutbox sidebar signup social sponsor sponsored subscribe tags teaser "
    "toolbar topbar tracking warning widget".split())
#: A tag or comment that the page ends in, which is no text.
_UNENDED = re.compile(r"<[!?/A-Za-z]")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Occurrences that each feature value has in each state before any page is counted.
PRIOR = 0.5


class _Page(HTMLParser):
    """The block elements and texts of a page; a parent always stands before its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.roles, self.texts, self.links = [-1], ["html"], [""], [None], [0]
        self._open, self._count = [0], Counter()
        self._text, self._linked, self._in_link, self._unread = [], 0, False, None
        self.feed(html)
        if _UNENDED.match(self.rawdata):
            self.reset()
        self.close()
        self._end_text()

    def _add(self, tag: str, role: str, text: str | None, links: int) -> None:
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.roles.append(role)
        self.texts.append(text)
        self.links.append(links)

    def _end_text(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._add("", "", text, min(self._linked, len(text)))
        self._text, self._linked = [], 0

    def _end(self, tags: tuple[str, ...]) -> None:
        """Ends the innermost open element of these tags, and all in it."""
        while len(self._open) > 1:
            tag = self.tags[self._open.pop()]
            self._count[tag] -= 1
            if tag in tags:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unread and tag != "body":
            return
        self._unread = None
        if tag in UNREAD:
            self._unread = tag
        elif tag == "a":
            self._in_link = True
        elif tag not in BLOCKS:
            self._text.append(" " if tag in ("br", "img") else "")
        elif tag not in ("html", "hr"):
            self._end_text()
            self._in_link = False
            if self._count["p"]:
                self._end(("p",))
            group, holders = GROUPS.get(tag, ((), ()))
            for node in reversed(self._open if any(self._count[t] for t in group) else ()):
                if self.tags[node] in holders:
                    break
                if self.tags[node] in group:
                    self._end(group)
                    break
            self._add(tag, _role(tag, attrs), None, 0)
            self._open.append(len(self.tags) - 1)
            self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            self._unread = None if tag == self._unread else self._unread
        elif tag == "a":
            self._in_link = False
        elif self._count[tag]:
            self._end_text()
            self._end((tag,))
        elif tag in BLOCKS:
            self._end_text()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)
            self._linked += len(data) if self._in_link else 0


def _role(tag: str, attrs: list) -> str:
    """Whether an element's names speak for main text, against it, or neither."""
    named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
    words = {word.lower() for word in _WORD.findall(named)}
    if tag in OTHER_WORDS or words & OTHER_WORDS:
        return "other"
    return "main" if tag in ("article", "main") or words & MAIN_WORDS else ""


def _features(page: _Page) -> tuple[list[int], list[list[tuple[str, str]]]]:
    """The length of the text in each node, and what is seen of the node."""
    chars, links = [len(t or "") for t in page.texts], list(page.links)
    for node in range(len(chars) - 1, 0, -1):
        chars[page.parents[node]] += chars[node]
        links[page.parents[node]] += links[node]
    seen = []
    for tag, role, text, length, linked in zip(page.tags, page.roles, page.texts, chars, links):
        kind = "text" if text else "element"
        features = [(f"{kind} links", str(math.ceil(3 * linked / length) if length else 0))]
        if text:
            features += [("words", str(text.count(" ").bit_length())), ("end", str(text[-1] in ".!?:;…\"'”»)"))]
        else:
            features += [("tag", tag), ("role", role)]
        seen.append(features)
    return chars, seen


@dataclass(frozen=True)
class MainTextModel:
    """Probabilities of what is seen of a node, and of a child's state, given the node's state."""

    seen: dict[tuple[str, str], tuple[float, ...]]
    children: dict[str, tuple[tuple[float, ...], ...]]

    def main_text(self, html: str | None) -> str:
        page = _Page(html or "")
        chars, features = _features(page)
        own = []
        for text, node in zip(page.texts, features):
            odds = [math.prod(self.seen[f][s] for f in node if f in self.seen) for s in STATES]
            own.append([odds[NONE], 0.0, odds[ALL]] if text else odds)
        likely = self._marginals(page, chars, own)
        return "\n\n".join(text for text, p in zip(page.texts, likely) if text and p[ALL] >= 0.5)

    def _marginals(self, page: _Page, chars: list[int], own: list[list[float]]) -> list[list[float]]:
        """The probability of each state of each node, from messages up to the root and down again."""
        up = [None] * len(own)
        for node in range(len(own) - 1, 0, -1):
            if chars[node]:
                parent = page.parents[node]
                table = self.children[page.roles[parent]]
                up[node] = _scaled([sum(row[s] * own[node][s] for s in STATES) for row in table])
                own[parent] = _scaled([a * b for a, b in zip(own[parent], up[node])])
        likely = [_scaled(own[0])]
        for node in range(1, len(own)):
            if not chars[node]:
                likely.append([1.0, 0.0, 0.0])
                continue
            parent = page.parents[node]
            table = self.children[page.roles[parent]]
            others = _scaled([p / m if m else 0.0 for p, m in zip(likely[parent], up[node])])
            likely.append(_scaled([own[node][s] * sum(others[r] * table[r][s] for r in STATES) for s in STATES]))
        return likely


def _scaled(values: list[float]) -> list[float]:
    total = sum(values)
    return [v / total for v in values] if total else [1 / len(values)] * len(values)


def _count_page(html: str, main: str, counts: Counter) -> None:
    page = _Page(html)
    chars, features = _features(page)
    blocks = Counter(main.split("\n\n"))
    known = [0] * len(chars)
    for node, text in enumerate(page.texts):
        if text and blocks[text]:
            blocks[text] -= 1
            known[node] = len(text)
    for node in range(len(chars) - 1, 0, -1):
        known[page.parents[node]] += known[node]
    states = [NONE if not k else ALL if k == c else SOME for k, c in zip(known, chars)]
    for node, state in enumerate(states):
        if chars[node]:
            for name, value in features[node]:
                counts["seen", name, value, state] += 1
            if node:
                parent = page.parents[node]
                counts["child", page.roles[parent], str(states[parent]), state] += 1


def train(labelled: DataFrame) -> MainTextModel:
    """Learns from pages (`html`) and their main text (`text`: blocks with an empty line between them).

    Rows without one of them are left out. The counts are summed on Spark; a model has some hundred entries.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                _count_page(html, text, counts)
        keys = list(zip(*counts)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys[:3]), pa.array(keys[3], pa.int32()),
                                          pa.array(counts.values(), pa.int64())], ["kind", "name", "value", "state", "n"])

    known = labelled.select("html", "text").dropna()
    rows = known.mapInArrow(count, "kind string, name string, value string, state int, n long") \
        .groupBy("kind", "name", "value", "state").agg(F.sum("n").alias("n")).collect()
    seen, children, totals = defaultdict(lambda: [PRIOR] * 3), defaultdict(lambda: [PRIOR] * 3), defaultdict(lambda: [0.0] * 3)
    for kind, name, value, state, n in rows:
        if kind == "seen":
            seen[name, value][state] += n
        else:
            children[name, int(value)][state] += n
    for (name, _), counts in seen.items():
        totals[name] = [a + b for a, b in zip(totals[name], counts)]
    return MainTextModel(
        {key: tuple(n / total for n, total in zip(counts, totals[key[0]])) for key, counts in seen.items()},
        {role: tuple(tuple(_scaled(children[role, parent])) for parent in STATES) for role in ("", "main", "other")})


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """`pages` with the column `text`, the main text of `html`; a column of that name is replaced."""
    return add_columns(pages, "text string", lambda batch: [
        pa.array([model.main_text(html.as_py()) for html in batch.column("html")], pa.string())])
