"""Main text of web pages, by a wrapper inferred for the pages of each host.

A wrapper is a union-free regular expression over element names with slots for text.
It starts as the first page's own structure; every other page is aligned with it, and
what one side lacks becomes optional, what comes again becomes a repeated group, and
texts that differ become slots. Its slots inside articles then give each page's text.
Wrappers merge in any order, so each task infers its own and only those are exchanged.
"""

from __future__ import annotations

import functools
import html
import json
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shift_analytics.llm.staging import bound_batches, stage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)

#: Elements inside a line of text; all others begin and end blocks.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SELF_CLOSING = set("p li dt dd tr td th option".split())
#: Elements of what surrounds an article.
CHROME = set("head nav aside footer form button select textarea dialog menu".split())
#: A class, id or role names surroundings if it has one of these words, and otherwise only words of layout.
CHROME_WORDS = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation "
    "breadcrumb breadcrumbs footer sidebar aside complementary contentinfo cookie cookies consent notice "
    "popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended "
    "comment comments respond reply replies disqus toolbar pagination pager".split()
)
LAYOUT_WORDS = set(
    "area bar block body bottom box button buttons container content desktop form global group holder icons inner item "
    "items left link links list main mobile outer page panel post posts primary region right row secondary section site "
    "slot stories text thread title top unit widget widgets wrap wrapper".split()
)
#: Words that mark an article element as a reader's comment, an advert or a teaser.
LESSER_ARTICLE_WORDS = set("ad ads advert advertisement sponsored promo related recommended comment comments reply replies".split())
#: Page headers; inside an article, a header holds its title.
HEADER_WORDS = {"header", "masthead"}
ARTICLE = {"article", "main"}
#: Elements that divide a page; a whole one can belong to a host's template.
DIVISIONS = set("center div dl ol section table ul".split())

SLOT = "#"
#: Containers nested deeper lie flat in the one at this depth.
DEEPEST = 100
#: Wrappers of so many tasks are merged at once.
MERGED_TASKS = 1000


class Container:
    """An element of a page that holds blocks of text."""

    __slots__ = ("name", "label", "parent", "depth", "closed", "surrounds", "is_header", "inside", "outside", "path", "parts")

    def __init__(self, name: str, attributes: str, parent: Container | None):
        named = ("".join(g or "" for g in m.groups()) for m in _NAMING.finditer(attributes))
        tokens = {tuple(re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", t).lower())) for n in named for t in n.split()} - {()}
        self.name = name
        self.label = ".".join([name, *sorted("-".join(t) for t in tokens)])
        self.parent, self.depth = parent, parent.depth + 1 if parent else 0
        marks = lambda words: any(words & set(t) and set(t) <= words | CHROME_WORDS | LAYOUT_WORDS for t in tokens)
        words = LESSER_ARTICLE_WORDS if name in ARTICLE else set() if name in ("html", "body") else CHROME_WORDS
        self.surrounds = name in CHROME or marks(words) or bool(_HIDDEN.search(attributes))
        self.is_header = name == "header" or name not in ARTICLE | {"html", "body"} and marks(HEADER_WORDS)
        self.closed = False
        self.parts: list[Container | str] = []

    def place(self) -> None:
        """Settle, after its parent, where the container lies: within an article, or outside one (2), or so until an article begins (1)."""
        above = self.parent
        self.inside, self.outside = (above.inside, above.outside) if above else (False, 0)
        self.path = f"{above.path}/{self.label}" if above and self.depth <= DEEPEST else above.path if above else self.label
        if self.outside == 1 and self.name in ARTICLE | {"body"}:
            self.outside = 0  # surroundings that no end tag closes end where an article begins
        if self.surrounds or self.is_header and not self.inside:
            self.outside = max(self.outside, 1 + self.closed)
        self.inside = self.inside or self.name in ARTICLE and not self.outside


def read_containers(page: str) -> tuple[list[Container], list[tuple[Container, str]]]:
    """The containers of a page, each after its parent, and its blocks of text outside the surroundings."""
    root = Container("", "", None)
    containers, stack, blocks, words = [root], [root], [], []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            stack[-1].parts.append(text)
            blocks.append((stack[-1], text))

    def close(name: str, by_tag: bool) -> None:
        depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), None)
        if depth is not None:
            stack[depth].closed = by_tag
            del stack[depth:]

    at = 0
    for tag in _MARKUP.finditer(page):
        words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            words.append(" " if name in ("br", "img", "wbr") else "")
            continue
        close_block()
        if tag["end"]:
            close(name, True)
            continue
        if stack[-1].name == "p" or name in SELF_CLOSING and stack[-1].name == name:
            close(stack[-1].name, False)  # a paragraph ends where any other block begins
        if name not in VOID and not tag["attributes"].endswith("/"):
            container = Container(name, tag["attributes"], stack[-1])
            stack[-1].parts.append(container)
            containers.append(container)
            stack.append(container)
    words.append(page[at:])
    close_block()
    for container in containers:
        container.place()
    return containers, [(container, text) for container, text in blocks if not container.outside]


# A part of a wrapper is [optional, digest of its text or None where texts differ, content]; content is a
# list of groups in order, each [repeated, {label: part}], and has each label once.


def align_parts(part: list, other: list) -> list:
    """The part that covers both."""
    return [part[0] or other[0], part[1] if part[1] == other[1] else None, align(part[2], other[2])]


def align(wrapper: list, other: list) -> list:
    """The content that covers both: what one side lacks is optional, what changes places is one repeated group."""
    mine, theirs = ({label for _, parts in content for label in parts} for content in (wrapper, other))
    merged = [[again, {x: p if x in theirs else [True, *p[1:]] for x, p in parts.items()}] for again, parts in wrapper]
    at = 0
    for again, parts in other:
        parts = {x: p if x in mine else [True, *p[1:]] for x, p in parts.items()}
        met = [i for i, group in enumerate(merged) if not parts.keys().isdisjoint(group[1])]
        if not met:
            merged.insert(at, [again, parts])
            at += 1
            continue
        lo, hi = met[0], max(met[-1] + 1, at)
        group = [again or hi - lo > 1 or merged[lo][0], {x: p for _, known in merged[lo:hi] for x, p in known.items()}]
        for label, part in parts.items():
            group[1][label] = align_parts(group[1][label], part) if label in group[1] else part
        merged[lo:hi] = [group]
        at = lo + 1
    return merged


def fold(parts: Iterable[tuple[str, list]]) -> list:
    """The content of one container: from a label that comes again, everything since is one repeated group."""
    content: list = []
    place: dict[str, int] = {}
    for label, part in parts:
        at = place.get(label)
        if at is None:
            place[label] = len(content)
            content.append([False, {label: part}])
            continue
        group = [True, {x: p for _, known in content[at:] for x, p in known.items()}]
        group[1][label] = align_parts(group[1][label], part)
        if len(content) > at + 1:
            place.update(dict.fromkeys(group[1], at))
        content[at:] = [group]
    return content


def page_wrapper(page: str) -> list:
    """The wrapper of a single page; surroundings have no part in it."""
    digest = lambda data: blake2b(data.encode(), digest_size=16).hexdigest()
    found: dict[int, list[tuple[str, list]]] = {}
    containers, _ = read_containers(page)
    for container in reversed(containers):
        parts: list[tuple[str, list]] = []
        for part in container.parts:
            if isinstance(part, Container):
                parts += found.pop(id(part))
            elif not container.outside:
                parts.append((SLOT, [False, digest(part), []]))
        if parts and 0 < container.depth <= DEEPEST:
            parts = [(container.label, [False, digest("".join(p[1] or "" for _, p in parts)), fold(parts)])]
        found[id(container)] = parts
    return fold(found[id(containers[0])])


def expression(content: list) -> str:
    """A wrapper's content as a regular expression, such as ``h1(#) (p(#) ul(li(#)+)?)+``."""
    groups = []
    for again, parts in content:
        shown = [f"{x}{f'({expression(p[2])})' if p[2] else ''}{'?' if p[0] else ''}" for x, p in parts.items()]
        groups.append(f"({' '.join(shown)})+" if again else shown[0] if len(shown) == 1 else f"({' '.join(shown)})")
    return " ".join(groups)


def text_slots(content: list) -> tuple[list[str], list[str]]:
    """Paths of the containers with slots for text: those in articles, and others that are not the host's template.

    Template are whole divisions outside articles that every page of a host has with
    the same text, where other text differs between its pages.
    """
    inside: list[str] = []
    others: list[tuple[str, bool, bool]] = []

    def visit(content: list, path: str, in_article: bool, everywhere: bool, template: bool) -> None:
        for _, parts in content:
            for label, (optional, digest, below) in parts.items():
                if label == SLOT:
                    inside.append(path) if in_article else others.append((path, template, digest is None))
                    continue
                name, always = label.split(".")[0], everywhere and not optional
                same = template or always and digest is not None and name in DIVISIONS
                visit(below, f"{path}/{label}", in_article or name in ARTICLE, always, same)

    visit(content, ".", False, True, False)
    varied = any(differs for _, _, differs in others)
    return inside, [path for path, template, _ in others if not (varied and template)]


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its wrapper as an ``expression``, and its slots in articles and elsewhere, one path a line.

    Pages without a readable ``url`` share the host ``''``; null and empty pages count for nothing.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(*(column.to_pylist() for column in batch.columns)):
                wrapper = page_wrapper(page)
                found[host] = align(found[host], wrapper) if host in found else wrapper
        task = TaskContext.get().partitionId() // MERGED_TASKS
        rows = [{"host": host, "task": task, "wrapper": json.dumps(wrapper)} for host, wrapper in found.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def merged_row(rows: pa.Table) -> tuple[str, list]:
        return rows["host"][0].as_py(), functools.reduce(align, map(json.loads, rows["wrapper"].to_pylist()))

    def merge(rows: pa.Table) -> pa.Table:
        host, wrapper = merged_row(rows)
        return pa.table({"host": [host], "wrapper": [json.dumps(wrapper)]})

    def finish(rows: pa.Table) -> pa.Table:
        host, wrapper = merged_row(rows)
        inside, others = map("\n".join, text_slots(wrapper))
        return pa.table({"host": [host], "expression": [expression(wrapper)], "in_articles": [inside], "elsewhere": [others]})

    given = pages.select(_host().alias("host"), "html").where(F.length("html") > 0)
    found = given.mapInArrow(of_task, "host string, task long, wrapper string")
    merged = found.groupBy("host", "task").applyInArrow(merge, "host string, wrapper string")
    return merged.groupBy("host").applyInArrow(finish, "host string, expression string, in_articles string, elsewhere string")


@functools.lru_cache(maxsize=256)
def _paths(lines: str) -> frozenset[str]:
    return frozenset(lines.split("\n"))


def article_text(page: str, in_articles: str, elsewhere: str) -> str:
    """The page's texts in its host's slots inside articles, one block a line; a page with none there gives its other slots."""
    _, blocks = read_containers(page)
    at = lambda slots: [text for container, text in blocks if f".{container.path}" in slots]
    return "\n".join(at(_paths(in_articles)) or at(_paths(elsewhere)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the article's blocks in page order, one a line, in place of ``html``.

    Null and empty pages give an empty text. Rows map one to one; other columns pass
    through, and an earlier ``text`` is replaced.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(page: pd.Series, in_articles: pd.Series, elsewhere: pd.Series) -> pd.Series:
        return pd.Series([article_text(*row) if row[0] else "" for row in zip(page, in_articles, elsewhere)], dtype=object)

    wrappers = stage(infer_wrappers(pages).drop("expression"), "page-wrappers")
    kept = F.struct(*[c for c in pages.columns if c not in ("html", "text")]).alias("page")
    given = pages.select(kept, "html", _host().alias("host"))
    return given.join(wrappers, "host", "left").select("page.*", main_text("html", "in_articles", "elsewhere").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
