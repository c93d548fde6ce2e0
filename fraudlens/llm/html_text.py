"""Main text of web pages by composite text density.

Every block element gets the characters per tag of its subtree, adjusted for
the share that lies in links. The subtree whose children have the largest sum
of densities holds the article. Parts that name themselves as menus, notices,
adverts or comments are left out before.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.sources.tables import read_table

# Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements whose content is no running text.
LEFT_OUT = frozenset("""aside button dialog footer form header iframe input menu nav noscript object select svg
textarea title""".split())
RAW = "script|style|template|noscript|iframe|textarea|title|svg"
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class names and ids that mark a part as something else than the article.
HINTS = frozenset("""ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related
respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
# A class name that starts with one of these tells what the part has or lacks, not what it is.
MODIFIERS = ("has", "no", "with", "without", "hide", "show", "is")
# How many times more text than the rest the parts with listed names may hold before the names are not believed.
MOST_OTHER_TEXT = 10
SPACES = re.compile(r"[\x20\x09-\x0D]+")


@dataclass
class Node:
    """A block element with its place in the page and what its subtree holds."""

    tag: str
    parent: Node | None
    skipped: bool
    named: bool = False
    children: list[Node] = field(default_factory=list)
    first: int = 0
    end: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0

    def density(self, body: Node) -> float:
        """Characters per tag, less for every character that is part of a link."""
        if not self.chars:
            return 0.0
        plain = max(1, self.chars - self.link_chars)
        base = math.log(self.chars * self.link_chars / plain + body.link_chars * self.chars / max(1, body.chars) + math.e)
        links = self.chars / max(1, self.link_chars) * max(1, self.tags) / max(1, self.link_tags)
        return self.chars / max(1, self.tags) * math.log(max(links, 1.0) + math.e) / base


def _is_other_part(tag: str, attributes: str) -> bool:
    """Whether an element's tag, role or ``hidden`` attribute says that it is no part of the article."""
    if tag in LEFT_OUT:
        return True
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "role" and value in ROLES:
            return True
    return False


def _is_named_other(attributes: str) -> bool:
    """Whether a class name or id has a word for parts beside the article."""
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        if name.lower() in ("class", "id"):
            for words in (re.split(r"[^a-z0-9]+", v) for v in "".join(values).lower().split()):
                if words[0] not in MODIFIERS and HINTS.intersection(words):
                    return True
    return False


def parse(page: str, believe_names: bool = True) -> tuple[Node, list[str]]:
    """The tree of block elements and the page's lines of text outside left-out parts.

    Parts whose class name or id speaks against them are left out too, unless
    they hold nearly all of the page's text.
    """
    body = Node("body", None, False)
    node, lines, pieces, in_link, at, named_chars = body, [], [], 0, 0, 0

    def end_line() -> None:
        if pieces:
            line = SPACES.sub(" ", "".join(pieces)).strip(" ")
            pieces.clear()
            if line:
                lines.append(line)

    def close(upto: Node) -> None:
        nonlocal node
        while node is not upto:
            node.end = len(lines)
            parent = node.parent
            if not node.skipped:
                parent.chars += node.chars
                parent.tags += node.tags + 1
                parent.link_chars += node.link_chars
                parent.link_tags += node.link_tags
            node = parent

    def text(upto: int) -> None:
        nonlocal named_chars
        if node.named:
            named_chars += len(page[at:upto].strip())
        if upto > at and not node.skipped:
            piece = html.unescape(page[at:upto])
            pieces.append(piece)
            size = len(piece.strip())
            node.chars += size
            node.link_chars += size if in_link else 0

    for token in TOKEN.finditer(page):
        text(token.start())
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag in BLOCKS or tag in LEFT_OUT:
            end_line()
            if tag in ("body", "hr", "input"):
                continue
            if closing:
                open_ = node
                while open_ is not body and open_.tag != tag:
                    open_ = open_.parent
                if open_ is not body:
                    close(open_.parent)
                continue
            # A new block ends an open paragraph, and an item ends the one before.
            if node.tag == "p" or node.tag == tag and tag in ("li", "dd", "dt", "td", "th", "tr"):
                close(node.parent)
            other = node.skipped or _is_other_part(tag, attributes)
            named = node.named or not other and believe_names and _is_named_other(attributes)
            child = Node(tag, node, other or named, named and (node.named or not other), first=len(lines))
            node.children.append(child)
            node = child
        elif not node.skipped:
            if tag == "br":
                pieces.append(" ")
            if not closing:
                node.tags += 1
                node.link_tags += tag == "a"
            if tag == "a":
                in_link = 0 if closing else 1
    text(len(page))
    end_line()
    close(body)
    body.end = len(lines)
    if named_chars > MOST_OTHER_TEXT * body.chars:
        return parse(page, believe_names=False)
    return body, lines


def main_text(page: str) -> str:
    """The article of a page, one block per line; empty when there is none."""
    body, lines = parse(page)
    best, best_sum, stack = body, -1.0, [body]
    densities: dict[int, float] = {}
    while stack:
        node = stack.pop()
        kept = [child for child in node.children if not child.skipped]
        total = 0.0
        for child in kept:
            densities[id(child)] = child.density(body)
            total += densities[id(child)]
        if total > best_sum:
            best, best_sum = node, total
        stack += kept
    # The least dense node on the way to the body is the threshold for what stands beside the article.
    way, node = [], best
    while node is not body:
        way.append(node)
        node = node.parent
    threshold = min((densities[id(n)] for n in way), default=0.0)
    for node in way:
        beside = [c for c in node.parent.children if c is not node and not c.skipped and c.chars]
        if node.tag in ("article", "main") or not any(
                c.tag in ("h1", "h2") or densities[id(c)] >= threshold for c in beside) and node.parent.tag != "article":
            continue
        best = node.parent
    return "\n".join(lines[best.first:best.end])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order. A null, empty
    or text-free page has an empty text; broken and cut-off markup is read as
    far as it goes.
    """
    return with_batch_columns(pages, f"{text_col} string", lambda: lambda batch: [
        pa.array([main_text(page.as_py() or "") for page in batch.column(html_col)], pa.string())])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    texts = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
