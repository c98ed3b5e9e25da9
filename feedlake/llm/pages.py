"""Extracting the main text of web pages with wrappers induced from pages of the same host.

The pages of each host are aligned pairwise by tree matching, from the roots down and in page
order. A node whose text is the same in both pages of a pair speaks for template, one whose text
differs for content. The counts of all pairs, summed over the host for each kind of node (its path
of tags and classes), make the host's wrapper; where a host has too few pairs, those of all hosts
decide. Elements that never hold an article, such as menus and forms, are left out anyway.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import passing_tables, table, written

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b[^<>]*+>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^<>]*+>|[^<]+|<", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold a page's article, by tag and by a whole name in their class, id or role.
NEVER = set("head nav aside footer form button select menu dialog".split())
NEVER_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header
menu modal nav navbar navigation newsletter notice popup promo related reply replies search share sharing sidebar social sponsored subscribe toolbar widget""".split())
# Elements around the article, whose classes tell about the page.
AROUND = set("html body main article".split())
#: Pages of a host are compared in parts of about so many.
PART = 1000
#: A wrapper trusts its own host's pairs from this many on.
PAIRS = 3


@lru_cache(100_000)
def _path(parent: int, tag: str, names: str) -> int:
    """A hash of the tags and classes from the root down to an element."""
    words = [w for w in re.split(r"[^a-z]+", names) if w]
    return int.from_bytes(blake2b(f"{parent} {tag} {' '.join(words)}".encode(), digest_size=8).digest(), "big", signed=True)


class Node:
    __slots__ = ("path", "never", "inner", "texts", "children", "tag")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, names = tag, names.lower()
        self.inner = tag in ("article", "main") or (parent is not None and parent.inner)
        excluded = tag in NEVER or (tag == "header" and not self.inner) or (tag not in AROUND and not NEVER_WORDS.isdisjoint(names.split()))
        self.never = excluded or (parent is not None and parent.never)
        self.path = _path(parent.path if parent else 0, tag, names)
        self.texts: list[str] = []
        self.children: list[Node] = []


class Shape(NamedTuple):
    """What is compared of an element: a hash stands for its texts, 0 for none."""

    path: int
    texts: int
    children: list[Shape]


def flattened(root: Node) -> tuple[list[int], list[int], list[int]]:
    """Paths, hashes of texts and places of parents of all elements below ``root``, parents first."""
    nodes, parents = [root], [-1]
    for at, node in enumerate(nodes):  # grows on the way
        nodes += node.children
        parents += [at] * len(node.children)
    texts = [int.from_bytes(blake2b("\n".join(n.texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) if n.texts else 0 for n in nodes]
    return [n.path for n in nodes], texts, parents


def shaped(paths: list[int], texts: list[int], parents: list[int]) -> list[Shape]:
    """The tree that was flattened; its root comes first."""
    shapes = [Shape(path, text, []) for path, text in zip(paths, texts, strict=True)]
    for shape, parent in zip(shapes[1:], parents[1:], strict=True):
        shapes[parent].children.append(shape)
    return shapes


def parse(page: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of block elements and the blocks of text in page order, each with the element it stands in."""
    root = Node("page", "", None)
    stack, blocks, parts = [root], [], []
    is_open: dict[str, int] = defaultdict(int)

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                stack[-1].texts.append(text)
                blocks.append((stack[-1], text))
            parts.clear()

    def close() -> None:
        is_open[stack.pop().tag] -= 1

    for m in TOKEN.finditer(page):
        tag = m[3]
        if tag is None:
            if not m[0].startswith("<") or m[0] == "<":
                parts.append(m[0])
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or (tag in VOID and tag != "hr"):
            continue
        flush()
        if m[2]:
            if is_open[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag != "hr":
            while stack[-1].tag == "p" or (tag == "li" and stack[-1].tag == "li"):  # a block ends an open paragraph, an item the one before
                close()
            names = " ".join(next((x for x in n if x), "") for n in NAMED.findall(m[4])) if m[4] else ""
            node = Node(tag, names, stack[-1])
            stack[-1].children.append(node)
            stack.append(node)
            is_open[tag] += 1
    flush()
    return root, blocks


def aligned(xs: list[Shape], ys: list[Shape]) -> list[tuple[Shape, Shape]]:
    """Nodes of two lists that match in order: the n-th of a kind with the other list's n-th, as many as don't cross."""
    places, seen = defaultdict(list), defaultdict(int)
    for j, y in enumerate(ys):
        places[y.path].append(j)
    pairs = []
    for i, x in enumerate(xs):
        n = seen[x.path]
        seen[x.path] = n + 1
        if n < len(places.get(x.path, ())):
            pairs.append((i, places[x.path][n]))
    # The longest rising run of places in ``ys``.
    ends, at, before = [], [], [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        to = bisect_left(ends, j)
        ends[to:to + 1], at[to:to + 1] = [j], [k]
        before[k] = at[to - 1] if to else -1
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append((xs[pairs[k][0]], ys[pairs[k][1]]))
        k = before[k]
    return out


def match(a: Shape, b: Shape) -> Iterator[tuple[Shape, Shape]]:
    """Pairs of matching nodes of two trees: the roots, and below each pair the children that match."""
    waiting = [(a, b)]
    while waiting:
        pair = waiting.pop()
        yield pair
        waiting += aligned(pair[0].children, pair[1].children)


def _host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]+://([^/:?#]+)", 1), F.lit(""))


def wrappers(pages: DataFrame, part: int = PART) -> DataFrame:
    """``host, template``: hashes of the node paths that hold template on each host.

    They are learned from all different pages of a host. Each is compared with the next one by
    hash; large hosts are dealt into parts of about ``part`` pages, whose counts are added up.
    """
    def shapes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            flat = [flattened(parse(page)[0]) for page in frame["html"]]
            yield pd.DataFrame({"host": frame["host"], "digest": frame["digest"], **{c: [f[i] for f in flat] for i, c in enumerate(["paths", "texts", "parents"])}})

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest, last = None, None, None
        for frame in frames:
            counts: dict[tuple[str, int], list[int]] = {}
            for host, dealt, own, *flat in zip(*[frame[c] for c in ["host", "part", "digest", "paths", "texts", "parents"]], strict=True):
                if ((host, dealt), own) == (group, digest):
                    continue  # a copy tells nothing about what changes between pages
                tree = shaped(*[x.tolist() for x in flat])
                for node in tree:
                    if node.texts:
                        counts.setdefault((host, node.path), [0, 0])
                if (host, dealt) == group:
                    for a, b in match(last, tree[0]):
                        if a.texts or b.texts:
                            seen = counts.setdefault((host, b.path), [0, 0])
                            seen[0] += 1
                            seen[1] += a.texts == b.texts
                group, digest, last = (host, dealt), own, tree[0]
            yield pd.DataFrame([(*k, *v) for k, v in counts.items()], columns=["host", "path", "pairs", "same"])

    hosts = pages.filter(F.col("html").isNotNull()).select(_host(F.col("url")).alias("host"), F.xxhash64("html").alias("digest"), "html")
    with passing_tables(pages.sparkSession, "wrappers") as kept:
        known = kept(hosts.mapInPandas(shapes, "host string, digest long, paths array<long>, texts array<long>, parents array<int>"), "shapes")
        parts = known.groupBy("host").agg(F.ceil(F.count_distinct("digest") / part).alias("parts"))
        dealt = known.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("digest"), "parts")).drop("parts")
        dealt = dealt.repartition("host", "part").sortWithinPartitions("host", "part", "digest").select("host", "part", "digest", "paths", "texts", "parents")
        counts = kept(dealt.mapInPandas(compared, "host string, path long, pairs long, same long").groupBy("host", "path").agg(
            F.sum("pairs").alias("pairs"), F.sum("same").alias("same")), "counts")
        every = counts.groupBy("path").agg(F.sum("pairs").alias("all_pairs"), F.sum("same").alias("all_same"))
        constant = F.when(F.col("pairs") >= PAIRS, F.col("same") * 2 > F.col("pairs")).otherwise(F.col("all_same") * 2 > F.col("all_pairs"))
        return written(counts.join(every, "path").filter(constant).groupBy("host").agg(F.collect_set("path").alias("template")), "wrappers")


def extract(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id, url, text, n_chars``.

    Blocks of text are joined by newlines. A null or empty page has an empty text; a null url
    counts as one host. Repeated rows are kept; other columns are ignored.
    """
    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known: dict[str, set[int]] = {}
            out = []
            for host, page, own in zip(frame["host"], frame["html"], frame["template"], strict=True):
                if host not in known:
                    known[host] = set() if own is None else set(own.tolist())
                template = known[host]
                out.append("\n".join(t for n, t in parse(page or "")[1] if not n.never and n.path not in template))
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": out, "n_chars": [len(t) for t in out]})

    keyed = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(wrappers(pages), "host", "left")
    return keyed.select("page_id", "url", "html", "host", "template").mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(table(spark, tables_dir, "pages"))
