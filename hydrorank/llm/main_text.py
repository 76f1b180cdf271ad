"""The main text of web pages, found by a minimum cut.

A page is cut into blocks of text. A logistic regression on their markup, links and length
gives each block the odds of belonging to the article; these become its ties to the two
ends of a flow network. Blocks that follow each other, and blocks of one parent, are tied
to each other, so a doubtful block goes with its surroundings. The cheapest cut through
all ties parts the article from menus, notices and everything else.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hydrorank.llm.words import text_slices
from hydrorank.sources.tables import table_path

#: Comments, tags (a quoted value may hold ">") and other declarations; what is never closed runs to the end of the page.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|itemprop|style|aria-hidden)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.I)
HIDDEN = re.compile(r"""(?<=\s)hidden(?=[\s/=]|$)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold menus, controls and asides wherever they stand.
AWAY = {"nav", "aside", "footer", "form", "dialog", "menu", "button", "select", "fieldset", "noscript", "template", "svg", "object", "audio", "video", "canvas"}
MAIN = {"article", "main"}
BLOCKS = HEADINGS | AWAY | MAIN | set(
    "address blockquote body caption center dd details div dl dt figcaption figure head header hgroup hr html legend li ol "
    "option p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that an opening tag closes, up to the nearest element that may hold several of them.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
AWAY_ROLES = {"navigation", "complementary", "contentinfo", "banner", "search", "dialog", "alertdialog", "alert", "menu", "menubar", "form", "toolbar"}
#: Words in class names and ids.
AWAY_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu menus breadcrumb breadcrumbs sidebar "
    "widget related recommended recommendations share sharing social cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe "
    "subscription signup login comment comments disqus discussion reply replies respond reactions footer copyright pagination pager toolbar masthead".split())
MAIN_NAMES = {"article", "main", "post", "entry", "story", "content", "text"}

#: Ties between a block and the next, and between a block and the next one of the same parent.
NEXT_TIE, SIBLING_TIE = 0.8, 0.4

#: Page layouts made up for training. "+12." is a block of 12 words that ends a sentence and belongs to the article, "-3" one of 3 words that does not.
LAYOUTS = (
    "<header><h1>-3</h1><p>-6</p></header><nav><ul><li><a>-1</a><li><a>-2</a></ul></nav><main><article><h1>+8</h1><p>+60.</p><p>+4.</p><h2>+3</h2><p>+35.</p>"
    "<ul><li>+5<li>+2</ul><p>+1.</p><p><a>+4</a></p><aside><h2>-2</h2><p>-30.</p></aside></article></main><aside><p>-25.</p><a>-4</a></aside><footer><p>-9.</p></footer>",
    "<div class='top-menu'><a>-1</a></div><div class='ad'>-14.</div><article><header><h1>+7</h1><p>-5</p></header><p>+2.</p><p>+80.</p><div class='ad-slot'>-12.</div><blockquote>+20.</blockquote>"
    "<p>+3</p><form><p>-7.</p><button>-1</button></form><section class='comments'><h2>-2</h2><p>-40.</p><p>-3.</p></section></article><div id='cookie-notice'><p>-30.</p></div><footer>-8.</footer>",
    "<div class='header'><h1>-2</h1>-5</div><div class='sidebar'><h3>-2</h3><p>-28.</p></div><div class='content'><h1>+6</h1><p>+45.</p><p>+5.</p><p>+2</p><table><tr><td>+1<td>+3</table></div>"
    "<div class='related'><a>-7</a></div><div id='comments'><p>-22.</p></div><div class='footer'>-6.</div>",
    "<div><a>-1</a><a>-1</a></div><div><h1>+7</h1><p>+50.</p><p>+30.</p><p>+12.</p></div><div><a>-3</a></div><div><a>-2</a></div><p>-4</p>",
    "<h1>+5</h1><p>+40.</p><p>+25.</p><p>+70.</p><hr><a>-2</a><a>-1</a>",
    "<div role='navigation'><p>-8.</p></div><div role='main'><h2>+4</h2><p>+16.</p><p>+1</p><figure><figcaption>+9.</figcaption></figure></div><div role='alert'>-11.</div><div style='display:none'>-18.</div>")


@dataclass
class Block:
    """A run of text without block-level tags in it."""

    text: str
    parent: int
    heading: bool
    linked: int
    signs: list[float] = field(default_factory=list)


def _marks(tag: str, attributes: str) -> tuple[bool, bool, bool, bool]:
    """Whether an element is main, away, away only by its name, or a header."""
    values = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if "=" in attributes else {}
    role = values.get("role", "").lower()
    names = {x.lower() for key in ("class", "id", "itemprop") for x in NAME_PART.findall(values.get(key, ""))}
    unseen = "none" in re.findall(r"display\s*:\s*(\w+)", values.get("style", "").lower()) or values.get("aria-hidden", "").lower() == "true" or bool(HIDDEN.search(attributes))
    by_name = bool(names & AWAY_NAMES)
    return (tag in MAIN or role in ("main", "article") or bool(names & MAIN_NAMES) and not by_name and "header" not in names,
            tag in AWAY or role in AWAY_ROLES or unseen, by_name, tag == "header" or "header" in names)


def read_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order, with character references decoded and white space narrowed."""
    blocks: list[Block] = []
    tags, parents, marks, wraps = ["html"], [0], [(False,) * 4], [False]  # every block-level element of the page
    stack, open_tags = [0], Counter()
    pieces: list[str] = []
    linked, link_depth, at = 0, 0, 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                blocks.append(Block(text, stack[-1], tags[stack[-1]] in HEADINGS, linked))
            pieces.clear()
        linked = 0

    def close(to: int) -> None:
        """Close the innermost elements down to place ``to`` of the stack."""
        nonlocal link_depth
        for element in stack[to:]:
            open_tags[tags[element]] -= 1
        del stack[to:]
        link_depth = min(link_depth, len(stack)) if link_depth <= len(stack) else 0

    def close_tag(names: set[str], up_to: set[str] = frozenset()) -> None:
        if any(open_tags[name] for name in names):
            for place in range(len(stack) - 1, 0, -1):
                if tags[stack[place]] in names:
                    return close(place)
                if tags[stack[place]] in up_to:
                    return None

    while True:
        found = MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            pieces.append(text)
            linked += len(text) if link_depth else 0
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in RAW and not found["end"]:
            end = RAW[tag].search(html, at)
            at = end.start() if end else len(html)
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            link_depth = 0 if found["end"] else len(stack)
        elif tag in BLOCKS:
            finish()
            if found["end"]:
                close_tag({tag})
                continue
            close_tag({"p"})
            if tag in SIBLINGS:
                close_tag(*SIBLINGS[tag])
            if tag == "hr":
                continue
            element = len(tags)
            tags.append(tag)
            parents.append(stack[-1])
            marks.append(_marks(tag, found["attributes"]))
            wraps.append(False)
            if tag in MAIN:
                # A name such as "with-sidebar" on what surrounds the article says nothing about the article.
                up = stack[-1]
                while not wraps[up]:
                    wraps[up] = True
                    up = parents[up]
            stack.append(element)
            open_tags[tag] += 1
    finish()

    # An element is in all that its parents are in; a main element inside away ones stays away.
    inside = [(False, False, False)]
    for element in range(1, len(tags)):
        main, away, header = inside[parents[element]]
        own_main, own_away, by_name, own_header = marks[element]
        inside.append((main or own_main, away or own_away or by_name and not wraps[element], header or own_header and not wraps[element]))
    has_main = any(inside[b.parent][0] and not inside[b.parent][1] for b in blocks)
    for b in blocks:
        main, away, header = inside[b.parent]
        words = b.text.count(" ") + 1
        linked = min(1.0, b.linked / len(b.text))
        bare = not has_main
        b.signs = [1.0, main, has_main and not main, away, header and not (main and b.heading), bare * math.log1p(words), bare * linked, bare and b.heading,
                   bare and b.text[-1] in ".!?…。", main * linked]
    for b in blocks:  # blocks of one parent: the container of paragraphs, not the paragraph
        b.parent = parents[b.parent]
    return blocks


@lru_cache(maxsize=1)
def fit_layouts(layouts: tuple[str, ...] = LAYOUTS, penalty: float = 0.02, rounds: int = 30) -> np.ndarray:
    """Weights of a penalised logistic regression that tells article blocks from others in the training layouts."""
    x, y = [], []
    for layout in layouts:
        filled = re.sub(r"([+-])(\d+)(\.?)", lambda m: " ".join([m[1] + "word", *["word"] * (int(m[2]) - 1)]) + m[3], layout)
        for block in read_blocks(filled):
            x.append(block.signs)
            y.append(block.text[0] == "+")
    x, y = np.array(x, float), np.array(y, float)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def cheapest_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score ties a node to the source, a negative one to the sink; ``ties`` (a, b,
    capacity) hold in both directions. Nodes whose own score outweighs all their ties are
    settled first, as no neighbour can change their side; a maximum flow settles the others.
    """
    n = len(scores)
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in ties:
        around[a][b] = around[a].get(b, 0.0) + capacity
        around[b][a] = around[b].get(a, 0.0) + capacity
    scores = list(scores)
    side: list[bool | None] = [None] * n
    free = [sum(x.values()) for x in around]
    todo = deque(range(n))
    while todo:
        a = todo.popleft()
        if side[a] is None and abs(scores[a]) >= free[a]:
            side[a] = scores[a] > 0
            for b, capacity in around[a].items():
                if side[b] is None:
                    scores[b] += capacity if side[a] else -capacity
                    free[b] -= capacity
                    del around[b][a]
                    todo.append(b)
    rest = [a for a in range(n) if side[a] is None]
    # Flow from nodes with a surplus to nodes with a lack, along shortest ways.
    while True:
        level = {a: 0 for a in rest if scores[a] > 1e-9}
        queue, reached = deque(level), False
        while queue:
            a = queue.popleft()
            reached |= scores[a] < -1e-9
            for b, capacity in around[a].items():
                if capacity > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if not reached:
            break
        ways = {a: list(around[a]) for a in level}
        for start in [a for a in rest if scores[a] > 1e-9]:
            way = [start]
            while way and scores[start] > 1e-9:
                a = way[-1]
                if scores[a] < -1e-9:
                    steps = list(zip(way, way[1:]))
                    flow = min(scores[start], -scores[a], *(around[x][y] for x, y in steps))
                    scores[start] -= flow
                    scores[a] += flow
                    for x, y in steps:
                        around[x][y] -= flow
                        around[y][x] += flow
                    way = [start]
                    continue
                while ways[a] and not (level.get(ways[a][-1]) == level[a] + 1 and around[a][ways[a][-1]] > 1e-9):
                    ways[a].pop()
                if ways[a]:
                    way.append(ways[a][-1])
                else:
                    way.pop()
                    if way:
                        ways[way[-1]].pop()
    for a in rest:
        side[a] = a in level
    return side


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The blocks of a page's article, parted by empty lines."""
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    scores = (np.array([b.signs for b in blocks], float) @ weights).tolist()
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT_TIE if blocks[i - 1].parent == block.parent else NEXT_TIE / 4))
        if block.parent in last:
            ties.append((last[block.parent], i, SIBLING_TIE))
        last[block.parent] = i
    return "\n\n".join(b.text for b, kept in zip(blocks, cheapest_cut(scores, ties)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``, which has page_id, url and html.

    White space is what Unicode counts as such. A page without an article, a null or an
    empty one gives an empty text; repeated rows give repeated results, other columns are
    not passed on, and an empty table gives no rows.
    """
    weights = fit_layouts()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html", 8 << 20):
                texts = [main_text(html, weights) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
