"""Main text of web pages by tree scoring.

A page becomes a tree of elements and text blocks.  Every paragraph earns
points for its length and its commas, discounted by the share of its text that
lies in links, and passes them to the elements above it, less with each level.
The best container is kept together with those siblings that score well enough
or read like its paragraphs and headings,
and all of its blocks are returned in page order, except for parts that their
element, role, class or id marks as furniture.  A mark is ignored on an element
that wraps the article itself, such as a form around the whole page.

Pages are handled one by one inside Spark tasks and never shuffled.  Broken
markup is read the way browsers do in the common cases: unclosed paragraphs
end at the next block, stray end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import text_slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

# Elements without content, with unparsed content, and those that form blocks.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template xmp noembed noframes svg".split())
# The next element of the page also ends a drawing that was left open.
DRAWING_END = re.compile(r"</svg\b[^>]*>|(?=<(?:p|div|h[1-6]|ul|ol|table|blockquote|/?article|/?main|/?section)\b)", re.I)
BLOCK = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul caption option""".split())
# An open element that a new one of the given kind ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table article section div body html aside nav main td th blockquote".split())
INLINE_SCOPES = BLOCK - {"p"}

FURNITURE = set("nav aside footer form button select menu dialog head".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
FURNITURE_NAME = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|respond|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|toolbar|(?<!elementor-)widget)(?:$|[-_\d])", re.I)
# Names that tell what the text is, and not only where it stands.
TELLING_NAME = re.compile(r"comment|cookie|disqus|related|respond|^[a-z]+$", re.I)
CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
NOT_ITSELF = re.compile(r"(?:^|[-_])(?:has|with|no|without)[-_]|^(?:article|entry|post|story)[-_]header$", re.I)
ARTICLE_NAMES = {"article", "content", "main", "post", "story", "entry", "main-content",
                 "article-body", "post-content", "entry-content"}
PARAGRAPHS = set("p pre td blockquote li dd div section article main body h1 h2 h3 h4 h5 h6".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
SENTENCE_END = re.compile(r"""[.!?:…。！？]["'”’»)\]]*$""")
SIBLING_SHARE = 0.2
LONG_TEXT, FEW_LINKS = 80, 0.25
GROUPS = set("blockquote dl figure ol table ul".split())
MENU_LINKS = 3
# Marks of elements: furniture that may be a mere wrapper, furniture by its content, not shown.
WRAPPER, FURNISHED, UNSEEN = 1, 2, 3
REST_SHARE = 0.1


class Page:
    """Elements as parallel lists, and blocks of text in page order.

    ``within`` is the closest marked element around each element, itself
    included, or -1.  A block is its element and its pieces of text, each with
    its closest marked element, whether it is linked, and the links it begins.
    """

    def __init__(self, source: str):
        self.tags, self.parents, self.within, self.bonus = ["html"], [-1], [-1], [0.0]
        self.in_article = [False]
        self.marks: dict[int, int] = {}
        self.mains: list[int] = []
        self.articles: list[int] = []
        self.blocks: list[tuple[int, list]] = []
        self._parse(source)

    def _open(self, tag: str, parent: int, attributes: str) -> int:
        names, role, mark = [], "", 0
        for key, value in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
            key, value = key.lower(), value.strip("\"'")
            if key in ("class", "id"):
                names += CAMEL_CASE.sub("-", value).split()
            elif key == "role":
                role = value.lower()
            elif key == "hidden" or value.lower() == "true":
                mark = UNSEEN
        article = tag in ("article", "main") or role in ("article", "main") or any(
            n.lower() in ARTICLE_NAMES for n in names)
        furniture = [n for n in names if FURNITURE_NAME.search(n) and not NOT_ITSELF.search(n)]
        node = len(self.tags)
        if tag == "main" or role == "main":
            self.mains.append(node)
        elif (tag == "article" or role == "article") and not furniture:
            self.articles.append(node)
        if tag not in ("html", "body") and not article and not mark:
            if tag == "header" and self.in_article[parent]:
                # The head of an article holds its headline, whatever its class.
                furniture = []
            if (tag in FURNITURE - {"form", "head"} or role in FURNITURE_ROLES - {"form"}
                    or tag == "header" and not self.in_article[parent]
                    or any(TELLING_NAME.search(n) for n in furniture)):
                mark = FURNISHED
            elif tag in FURNITURE or role in FURNITURE_ROLES or furniture:
                mark = WRAPPER
        if mark:
            self.marks[node] = mark
        self.tags.append(tag)
        self.parents.append(parent)
        self.within.append(node if mark else self.within[parent])
        self.bonus.append(25.0 if article else 0.0)
        self.in_article.append(article or self.in_article[parent])
        return node

    def _parse(self, source: str) -> None:
        stack, links, at, size = [0], 0, 0, len(source)
        opened = Counter()
        block = None

        def add(text: str, begun: int = 0) -> None:
            nonlocal block
            if text or begun:
                if block is None:
                    block = (next(i for i in reversed(stack) if self.tags[i] in BLOCK), [])
                    self.blocks.append(block)
                block[1].append((self.within[stack[-1]], text, links > 0, begun))

        def close(position: int) -> None:
            nonlocal links, block
            for node in stack[position:]:
                opened[self.tags[node]] -= 1
                links -= self.tags[node] == "a"
                if self.tags[node] in BLOCK:
                    block = None
            del stack[position:]

        def close_open(tags: set, scopes: set) -> None:
            if not any(opened[tag] for tag in tags):
                return
            for position in range(len(stack) - 1, 0, -1):
                tag = self.tags[stack[position]]
                if tag in tags:
                    return close(position)
                if tag in scopes:
                    return

        while at < size:
            found = TOKEN.search(source, at)
            if not found:
                add(source[at:])
                break
            add(source[at:found.start()])
            at = found.end()
            tag = (found["tag"] or found["tag2"] or "").lower()
            if not tag:
                if found[0].startswith("<![CDATA["):
                    add(html.escape(found[0][9:].removesuffix("]]>")))
                continue
            if found["end"] or found["end2"]:
                if tag in BLOCK:
                    block = None
                close_open({tag}, {"html"} if tag in BLOCK else INLINE_SCOPES)
                continue
            if tag in RAW:
                if tag == "svg" and (found["attributes"] or "").endswith("/"):
                    continue
                end = DRAWING_END if tag == "svg" else re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I)
                stop = end.search(source, at)
                at = stop.end() if stop else size
                continue
            if tag == "br" or tag in VOID and tag != "hr":
                add(" ")
                continue
            if tag in BLOCK:
                block = None
                close_open({"p"}, SCOPES)
                if tag in ENDS:
                    close_open(ENDS[tag], SCOPES - {"td", "th"} - ENDS[tag])
                if tag == "hr":
                    continue
            if tag == "a":
                close_open({"a"}, BLOCK)
            stack.append(self._open(tag, stack[-1], found["attributes"] or ""))
            opened[tag] += 1
            if tag == "a":
                links += 1
                add("", 1)

    def furniture(self) -> set[int]:
        """The marked elements that are left out, with all they hold.

        A mark is ignored if the element holds the main element or the only
        article of the page, or if hardly any unlinked text is left without it.
        The largest elements are judged first.
        """
        inside, own, in_article = [0] * len(self.tags), {-1: 0}, {-1: 0}
        for owner, parts in self.blocks:
            article = self.in_article[owner]
            for mark, text, linked, _ in parts:
                if not linked and (size := len(text.strip())):
                    inside[max(mark, 0)] += size
                    own[mark] = own.get(mark, 0) + size
                    if article:
                        in_article[mark] = in_article.get(mark, 0) + size
        for node in range(len(inside) - 1, 0, -1):
            inside[self.parents[node]] += inside[node]
        around = set()
        for nodes in (self.mains, self.articles if len(self.articles) == 1 else []):
            for node in nodes:
                while node > 0 and node not in around:
                    around.add(node)
                    node = self.parents[node]
        out, rest, rest_article = set(), own[-1], in_article[-1]
        for node in sorted(self.marks, key=lambda n: (-inside[n], n)):
            mark, above = self.marks[node], self.within[self.parents[node]]
            wraps = mark != UNSEEN and above not in out and inside[node] and (
                node in around and (mark == WRAPPER or rest < inside[node])
                or mark == WRAPPER and not rest_article and rest < REST_SHARE * inside[node])
            if wraps:
                rest += own.get(node, 0)
                rest_article += in_article.get(node, 0)
            else:
                out.add(node)
        return out


def main_text(source: str) -> str:
    """The blocks of the main article, one per line; empty if there is none."""
    page = Page(source)
    blocks, out = [], page.furniture() if page.marks else ()
    for owner, parts in page.blocks:
        parts = [x for x in parts if x[0] not in out]
        if text := " ".join(html.unescape("".join(x[1] for x in parts)).split()):
            linked = sum(len(x[1]) for x in parts if x[2])
            blocks.append((owner, text, min(1.0, linked / len(text)), sum(x[3] for x in parts)))
    if not blocks:
        return ""
    parents, tags = page.parents, page.tags
    count = len(tags)
    points, letters, linked, links = {}, [0] * count, [0.0] * count, [0] * count
    for owner, text, density, begun in blocks:
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - density)
        node, level = owner if tags[owner] not in ("p", "li", "td", "dd") else parents[owner], 0
        while node >= 0 and level < 6:
            points[node] = points.get(node, page.bonus[node]) + worth / (1, 2, 6, 9, 12, 15)[level]
            node, level = parents[node], level + 1
        letters[owner] += len(text)
        linked[owner] += len(text) * density
        links[owner] += begun
    # An element comes after the one that holds it.
    for node in range(count - 1, 0, -1):
        for total in (letters, linked, links):
            total[parents[node]] += total[node]
    score = {n: p * (1 - linked[n] / letters[n]) for n, p in points.items() if tags[n] in PARAGRAPHS}
    best = max(score, key=lambda n: (score[n], -n), default=0)
    node = best
    while node > 0:
        # The article element around the best container holds all of the article.
        if page.bonus[node]:
            best = node
        node = parents[node]
    kept = {best}
    if best and not page.bonus[best] or tags[best] == "article":
        least = max(5.0, SIBLING_SHARE * score.get(best, 0))
        kept |= {n for n in score if parents[n] == parents[best] and score[n] >= least}
    beside = set()
    if best and not page.bonus[best]:
        # Paragraphs, lists and plain text beside the container are judged by their own
        # length and links, and a heading goes with what it heads.
        while parents[best] > 0 and letters[parents[best]] == letters[best]:
            best = parents[best]
        common, heads, judged = parents[best], False, {}
        owners = {b[0] for b in blocks}
        # The closest element that is kept, or stands beside the container.
        closest = list(range(count))
        for node in range(1, count):
            if node not in kept and common not in (node, parents[node]):
                closest[node] = closest[parents[node]]
        for i in range(len(blocks) - 1, -1, -1):
            owner, text, density, _ = blocks[i]
            node = closest[owner]
            if node in kept:
                heads = True
                continue
            if node != common and (parents[node] != common or node not in owners and tags[node] not in GROUPS):
                heads = False
                continue
            size = len(text)
            if node != common:
                size, density = letters[node], linked[node] / letters[node]
            if tags[node] not in HEADINGS and node not in judged:
                heads = density < FEW_LINKS and size >= LONG_TEXT or not density and bool(SENTENCE_END.search(text))
                if node != common:
                    judged[node] = heads
            if judged.get(node, heads) and density < FEW_LINKS:
                beside.add(i)

    # All of the article stays, lists of links included.  Only in a container without an
    # article mark, those ahead of its first heading or sentence are a menu.
    inside, menu = [n in kept for n in range(count)], [False] * count
    for node in range(1, count):
        if not inside[node] and inside[parents[node]]:
            inside[node] = True
            menu[node] = menu[parents[node]] or (
                links[node] >= MENU_LINKS and linked[node] > 0.8 * letters[node])
    texts, begun = [], page.bonus[best] > 0
    for i, (owner, text, density, _) in enumerate(blocks):
        if i in beside or inside[owner] and (begun or not menu[owner]):
            texts.append(text)
            begun |= density < FEW_LINKS and (
                tags[owner] in HEADINGS or len(text) >= LONG_TEXT or bool(SENTENCE_END.search(text)))
    return "\n".join(texts)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
                 ) -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, or one without an article, has an empty text.
    Repeated rows are extracted again.
    """
    def run(batches):
        for rows, sources in text_slices(batches, "_html"):
            texts = [main_text(s.decode("utf-8", "replace")) for s in sources]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[1:], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=[*keep, "text", "n_chars"])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return (pages.select(pages[html_col].alias("_html"), *[pages[c] for c in keep])
            .mapInArrow(run, f"{fields}, text string, n_chars long"))
