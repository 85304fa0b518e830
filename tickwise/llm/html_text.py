"""Main text of web pages by composite text density.

The density of a DOM node is its characters per tag, lowered by the share of them in links.
Running text makes dense nodes, and the node whose children's densities add up highest holds
the article. Where that node lies in an element marked as article or main content, all of that
element is taken. The lowest density on the way from there up to the body is the threshold at
which text beside that path still belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""",
    re.S,
)
SPACE = re.compile(r"\s+")
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no mark-up; it ends at their own end tag only.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
NOT_TEXT = RAW | frozenset("head nav footer aside form button select option template svg canvas object dialog menu".split())
#: What an open element of the key is closed by, besides its own end tag.
CLOSED_BY = {
    "p": BLOCK - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"},
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr", "tbody", "tfoot"}),
    "td": frozenset({"td", "th", "tr"}),
    "th": frozenset({"td", "th", "tr"}),
    "option": frozenset({"option"}),
}
CLOSERS = frozenset().union(*CLOSED_BY.values())
#: Elements that an implied end tag does not reach beyond.
SCOPE = frozenset("html body div article section main aside nav header footer form table ul ol dl blockquote".split())
#: Parts of class names, ids and roles that mark what surrounds an article ("has-sidebar" does not).
AROUND = re.compile(
    r"(?<![^\s_-])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|"
    r"sidebar|footer|masthead|banner|(?:site|page)[_-]header|cookies?|consent|notice|newsletter|subscribe|sign-?up|log-?in|"
    r"comments?|respond|disqus|related|recommended|share|sharing|social|popup|modal|widget|copyright|toolbar|pagination|"
    r"pager|search|complementary|contentinfo|dialog|alert)(?![^\s_-])",
    re.I,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements by which a page marks its own articles.
MARKED = ("article", "main")
#: How far an element's names mark it: a section's id is often made from its heading ("related-work").
NOT_NAMED, LIKE_A_HEADING, BY_ID, NAMED = range(4)
#: Share of links in the text from which an element with such a name is no article text.
LINK_SHARE = 0.5
#: Share of the threshold that text beside the path needs; short parts are less dense than the whole.
SHORTER_PART = 0.4


class _Page:
    """DOM of one page, as parallel lists in page order; a parent always stands before its children."""

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped = ["html"], [-1], [False]
        self.around = [NOT_NAMED]  #: whether its names mark the node as surroundings, which its text may refute
        self.holder = [0]  #: nearest marked element that holds the node, or 0
        self.texts: list[tuple[int, str]] = []  #: (node, text as written), or a blank for a line break
        self._parse(html)
        self.never = self.dropped  #: parts that are dropped whatever their text

    def _parse(self, html: str) -> None:
        stack, at, end = [0], 0, len(html)
        while at < end:
            token = TOKEN.search(html, at)
            if token is None or token.start() > at:
                self.texts.append((stack[-1], html[at : token.start() if token else end]))
            if token is None:
                return
            at = token.end()
            tag = (token[2] or token[5] or "").lower()
            if not tag:
                continue
            if token[1] or token[4]:
                self._close(stack, tag)
                continue
            if tag in ("html", "body") and tag in (self.tags[i] for i in stack):
                continue
            if tag in CLOSERS:
                self._imply_ends(stack, tag)
            self._open(stack, tag, token[3] or token[6] or "")
            if tag == "br":
                self.texts.append((stack[-1], " "))
            if tag in RAW:
                closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = closing.end() if closing else end
                stack.pop()

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        parent = stack[-1]
        found = [(name.lower(), a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)] if "=" in attributes else []
        names = " ".join(value for _, value in found)
        never = tag in NOT_TEXT or (tag == "header" and not any(self.tags[i] in MARKED for i in stack))
        around = NOT_NAMED
        if names and tag not in ("html", "body", *MARKED):
            top = self.tags[parent] in ("html", "body")
            never = never or (top and "header" in names.lower().split())
            if tag == "section" or tag in HEADINGS:
                ids = [value.strip() for name, value in found if name == "id"]
                if any(AROUND.search(value) for name, value in found if name != "id"):
                    around = NAMED
                elif tag == "section" and any(map(AROUND.search, ids)):
                    around = BY_ID if any(map(AROUND.fullmatch, ids)) else LIKE_A_HEADING
            elif AROUND.search(names):
                around = NAMED
        elif names and tag == "article":
            never = never or re.search(r"(?:^|[\s_-])comments?(?:$|[\s_-])", names, re.I) is not None
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or never)
        self.around.append(around)
        self.holder.append(len(self.tags) - 1 if tag in MARKED and not self.dropped[-1] else self.holder[parent])
        if tag not in VOID:
            stack.append(len(self.tags) - 1)

    def _close(self, stack: list[int], tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if self.tags[stack[depth]] == tag:
                del stack[depth:]
                return
            if self.tags[stack[depth]] in SCOPE and tag not in SCOPE:
                return

    def _imply_ends(self, stack: list[int], tag: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = self.tags[stack[depth]]
            if tag in CLOSED_BY.get(open_tag, ()):
                del stack[depth:]
                return
            if open_tag in SCOPE:
                return

    def densities(self) -> list[float]:
        """Link-adjusted characters per tag of every node's subtree, without dropped parts."""
        n = len(self.tags)
        chars, link_chars, tags, links = [0] * n, [0] * n, [1] * n, [int(t == "a") for t in self.tags]
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = in_link[self.parents[i]] or self.tags[i] == "a"
        for node, text in self.texts:
            if not self.dropped[node]:
                size = len(text.strip())
                chars[node] += size
                link_chars[node] += size * in_link[node]
        for i in range(n - 1, 0, -1):
            if not self.dropped[i]:
                up = self.parents[i]
                chars[up] += chars[i]
                link_chars[up] += link_chars[i]
                tags[up] += tags[i]
                links[up] += links[i]
        page_share = link_chars[0] / max(chars[0], 1)
        self.link_share = [lc / max(c, 1) for c, lc in zip(chars, link_chars)]
        found = []
        for c, lc, t, lt in zip(chars, link_chars, tags, links):
            if not c:
                found.append(0.0)
                continue
            base = log(c / max(c - lc, 1) * lc + page_share * c + e)
            found.append(c / t * max(0.0, log(max(c / max(lc, 1) * t / max(lt, 1), 1.0)) / max(log(base), 1.0)))
        return found

    def drop_surroundings(self, chosen: int = 0) -> None:
        """Drop what its names mark as surroundings.

        Within an article (or the chosen node) names alone prove nothing: there, an element goes
        only if it is mostly links or much less dense than the article.
        """
        if not any(self.around):
            return
        self.dropped = self.never
        density, article, dropped = self.densities(), [0], [False]
        siblings, node = set(), chosen
        while node > 0:
            if self.tags[node] == "section":
                siblings.add(self.parents[node])
            node = self.parents[node]
        for i in range(1, len(density)):
            parent, around = self.parents[i], self.around[i]
            home = article[parent]
            if around == LIKE_A_HEADING:
                around = not (self.holder[i] or home or parent in siblings)
            elif around == BY_ID:
                around = not home
            elif around and home:
                sparse = self.tags[i] not in HEADINGS and density[i] < SHORTER_PART * density[home]
                around = sparse or self.link_share[i] > LINK_SHARE
            dropped.append(dropped[parent] or self.never[i] or bool(around))
            article.append(home or (i if self.tags[i] == "article" or i == chosen else 0))
        self.dropped = dropped

    def _links_within(self, root: int) -> bool:
        inside = {root}
        for i in range(root + 1, len(self.tags)):
            if self.parents[i] in inside:
                if self.tags[i] == "a":
                    return True
                inside.add(i)
        return False

    def article(self) -> set[int]:
        """Nodes whose subtrees make up the main text."""
        self.drop_surroundings()
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            if not self.dropped[i]:
                sums[self.parents[i]] += density[i]
        best = max(range(len(sums)), key=lambda i: (sums[i], density[i]))
        if not sums[best]:
            return {0}
        holder = self.holder
        if not holder[best]:
            # One article in several marked elements: the others are found beside the densest.
            parts = [i for i in range(1, len(sums)) if self.parents[i] == best and holder[i] == i and density[i]]
            if 2 * sum(density[i] for i in parts) > sums[best]:
                best = max(parts, key=lambda i: density[i])
            else:
                marked = [i for i in range(1, len(sums)) if holder[i] == i and density[i] and not holder[self.parents[i]]]
                # A teaser links to its story; the only marked element without any link is a story itself.
                if len(marked) == 1 and not self._links_within(marked[0]):
                    return {marked[0]}
        if any(self.around) and self.tags[best] not in ("html", "body"):
            self.drop_surroundings(best)
            density = self.densities()
        path = [best]
        while self.parents[path[-1]] >= 0:
            path.append(self.parents[path[-1]])
        inner = [node for node in path if self.tags[node] not in ("html", "body")]
        if not inner:
            return {best}
        threshold = min(density[node] for node in inner)
        best = holder[best] or best
        path = path[path.index(best) :]
        found, child_on_path = {best}, {self.parents[node]: node for node in path}
        follows, headed = {}, {}  # by parent: whether kept text follows, and whether a heading stands before it
        for i in range(len(density) - 1, 0, -1):
            up = self.parents[i]
            if up not in child_on_path or up == best or self.dropped[i] or not (density[i] or i == child_on_path[up]):
                continue
            if self.tags[i] in HEADINGS:
                headed[up] = True
                if self.tags[i] == "h1" or follows.get(up):
                    found.add(i)
                continue
            kept = i == child_on_path[up] or density[i] >= SHORTER_PART * threshold
            follows[up] = kept or (follows.get(up, False) and not headed.get(up))
            headed[up] = False
            if kept and i != child_on_path[up]:
                found.add(i)
        return found


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none.

    Character references are decoded, white space within a block becomes one space, and line
    breaks within a paragraph count as white space. Left out are menus, page headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments. Within the article,
    class names like theirs count only on elements that are mostly links or hold little text.
    """
    if not html:
        return ""
    page = _Page(html)
    roots = page.article()
    inside, block = [False] * len(page.tags), [0] * len(page.tags)
    for i, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        inside[i] = not page.dropped[i] and (i in roots or (parent >= 0 and inside[parent]))
        block[i] = i if tag in BLOCK or parent < 0 else block[parent]
    # Text after a nested block starts a new block, though it has the same parent.
    lines: list[list[str]] = []
    last, seen = None, 0
    for node, text in page.texts:
        if inside[node]:
            opened = any(page.tags[i] in BLOCK for i in range(seen + 1, node + 1)) if node > seen else False
            if block[node] != last or opened:
                lines.append([])
            lines[-1].append(text)
            last = block[node]
        seen = max(seen, node)
    joined = (SPACE.sub(" ", unescape("".join(line))).strip() for line in lines)
    return "\n".join(line for line in joined if line)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``id_column, url_column, text, n_chars``.

    See :func:`main_text`. A null, empty or textless page has an empty text. Rows stay apart
    whatever their ids; other columns are not read.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string, n_chars long"
    return rows.mapInArrow(extracted, schema).withColumnsRenamed({"id": id_column, "url": url_column})
