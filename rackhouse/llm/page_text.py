"""Main-text extraction from HTML by scoring the element tree.

Text blocks pass points for length and commas to their ancestors, discounted by how much of their text
is links. The best container is widened to the whole article or main element around it and kept together
with its siblings that are not mostly links, other articles included; their blocks are joined in page
order. Menus, adverts, forms, comments and other page furniture are taken out
beforehand by element name, role and class, unless they hold the page's title or most of its prose.

A page is read whole, however long. Null and empty pages give an empty text, repeated rows each give their
own, and an empty table gives no rows.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackhouse.llm.rows import per_batch

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*"|'[^']*')*+)>)""", re.S)
# Elements whose content is raw text up to their end tag.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in
       ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "object", "annotation", "annotation-xml")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav aside footer form button select dialog menu head fieldset audio video canvas".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu menubar toolbar form".split())
FURNITURE_NAMES = frozenset("""
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent gdpr notice notification alert popup modal overlay
    comment comments commentlist disqus reply replies respond share sharing social related recommended newsletter
    subscribe subscription signup login search pagination pager toolbar widget skip hidden""".split())
# Words that may stand beside those in a class or id without changing what it names.
NEUTRAL_NAMES = frozenset("""
    site page main primary secondary global top bottom left right header box bar block container wrapper wrap inner outer area
    section content list item items group panel unit slot link links button buttons form notice message post posts article
    articles stories media text js id""".split())
CONSENT_NAMES = frozenset("cookie cookies consent gdpr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset("""
    address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()) | FURNITURE
# An open element of the value ends when one of the key starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot".split())
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]++))?""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Element:
    tag: str
    parent: Element | None
    furniture: bool = False
    score: float = 0.0
    pieces: list = field(default_factory=list)  # text, and child elements
    text_size: int = 0
    link_size: int = 0
    titled: bool = False  # taken back from the furniture, as it holds the page's title


def names_furniture(token: str) -> bool:
    """Whether a class or id as a whole names page furniture: `site-nav` does, `has-sidebar` does not."""
    parts = {part.lower() for part in NAME_PARTS.findall(token) if not part.isdigit()}
    if not parts.isdisjoint(CONSENT_NAMES):
        parts.discard("policy")
    return not parts.isdisjoint(FURNITURE_NAMES) and parts <= FURNITURE_NAMES | NEUTRAL_NAMES


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its name, role or class."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if tag == "label" and name == "for":  # names a control
            return True
        if name == "role" and value.lower() in FURNITURE_ROLES:
            return True
        # The id of a heading is a link target made from its words.
        if (name == "class" or name == "id" and tag not in HEADINGS) and any(map(names_furniture, value.split())):
            return True
    return False


def parse(page: str) -> Element:
    """The element tree of a page; unclosed and stray tags are mended the way browsers do for simple cases."""
    root = here = Element("html", None)
    at, depth_of = 0, {"article": 0}

    def close(element: Element) -> Element:
        return element.parent or root

    def add(text: str) -> None:
        if text:
            here.pieces.append(html.unescape(text) if "&" in text else text)

    while found := TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        ending, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            node = here
            while node.parent and node.tag != tag and not (tag not in BLOCKS and node.tag in BLOCKS):
                node = node.parent
            if node.tag == tag and node.parent:
                here = node.parent
            continue
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            here.pieces.append(" ")
            continue
        if tag in VOID:
            here.pieces.append("\n" if tag == "hr" else " ")
            continue
        if tag in BLOCKS:
            node = here
            while node.parent and node.tag != "p" and (node.tag not in BLOCKS):
                node = node.parent
            if node.tag == "p":
                here = node.parent
            node = here
            while tag in CLOSES and node.parent and node.tag not in HOLDERS:
                if node.tag in CLOSES[tag]:
                    here = node.parent
                    break
                node = node.parent
        inside, node = False, here
        if tag == "header":
            while node and not inside:
                inside, node = node.tag in ("article", "main"), node.parent
        child = Element(tag, here, is_furniture(tag, attributes, inside))
        here.pieces.append(child)
        if not attributes.endswith("/") or tag in BLOCKS or tag == "a":
            here = child
    add(page[at:])
    return root


def take_back(top: Element) -> None:
    """Unmark furniture that holds the page's only titles, or most of its prose if no article or main element has any."""
    order, prose, titles, outside = [], {}, set(), {id(top)}
    stack = [top]
    while stack:
        element = stack.pop()
        order.append(element)
        stack += [piece for piece in element.pieces if isinstance(piece, Element)]
        if element.parent and id(element.parent) in outside and not element.furniture:
            outside.add(id(element))
    for element in reversed(order):
        own = 0 if element.tag == "a" else sum(len(p.strip()) if isinstance(p, str) else prose[id(p)] for p in element.pieces)
        prose[id(element)] = own
        if element.tag == "h1" or any(id(p) in titles for p in element.pieces if isinstance(p, Element)):
            titles.add(id(element))
    untitled = not any(e.tag == "h1" and id(e) in outside for e in order)
    unmarked = not any(e.tag in ("article", "main") and id(e) in outside and prose[id(e)] for e in order)
    for element in order:
        if element.furniture:
            element.titled = untitled and id(element) in titles
            element.furniture = not (element.titled or unmarked and 2 * prose[id(element)] > prose[id(top)])


def text_blocks(top: Element) -> list[tuple[str, Element, int]]:
    """Blocks of text outside furniture, in page order: (text, nearest block element, characters in links)."""
    blocks, parts, links = [], [], 0
    owner, stack = top, [(top, iter(top.pieces), False)]

    def finish() -> None:
        nonlocal parts, links
        if text := " ".join("".join(parts).split()):
            blocks.append((text, owner, links))
        parts, links = [], 0

    while stack:
        element, pieces, in_link = stack[-1]
        piece = next(pieces, None)
        if piece is None:
            stack.pop()
            if element.tag in BLOCKS:
                finish()
                owner = next((e for e, _, _ in reversed(stack) if e.tag in BLOCKS), top)
        elif isinstance(piece, str):
            parts.append(piece)
            links += len(piece) if in_link else 0
        elif piece.furniture:
            if piece.tag in BLOCKS:
                finish()
        else:
            if piece.tag in BLOCKS:
                finish()
                owner = piece
            stack.append((piece, iter(piece.pieces), in_link or piece.tag == "a"))
    return blocks


def main_text(page: str | None) -> str:
    """The page's main text: blocks joined by an empty line, each with single spaces; "" if there is none."""
    top = parse(page or "")
    take_back(top)
    blocks = text_blocks(top)
    candidates: dict[int, Element] = {}
    for text, owner, links in blocks:
        points = (1 + text.count(",") + text.count("، ") + min(len(text) / 100, 3)) * (1 - min(1, links / len(text)))
        if owner.tag in ("h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "summary"):
            points /= 4
        holder, share = (owner.parent or owner) if owner.tag not in ("div", "body", "article", "section", "main", "html", "td") else owner, 1.0
        while holder and share > 0.1:
            holder.score += points * share
            candidates[id(holder)] = holder
            holder, share = holder.parent, share / 2
        node = owner
        while node:
            node.text_size, node.link_size, node = node.text_size + len(text), node.link_size + links, node.parent
    if not candidates:
        return ""
    for element in candidates.values():
        element.score *= 1 - element.link_size / max(element.text_size, 1)
        if element.tag in ("article", "main"):
            element.score = element.score * 2 + 5
    best = max(candidates.values(), key=lambda e: e.score)
    around, marked = best, False
    while around:
        if around.tag == "article" or around.tag == "main" and best.tag != "article":
            best, marked = around, True
        around = around.parent
    while best.parent and best.parent.text_size == best.text_size:
        best = best.parent
    kept = {id(best)}
    for sibling in best.parent.pieces if best.parent else ():
        if isinstance(sibling, Element) and sibling.text_size and not sibling.furniture:
            # Beside an article or main element, sections without a mark of their own are seldom part of it.
            own = not marked or sibling.tag in HEADINGS or sibling.tag in ("article", "p") or best.parent.tag == "main"
            if sibling.titled or own and (sibling.tag in HEADINGS or 2 * sibling.link_size < sibling.text_size):
                kept.add(id(sibling))

    def is_kept(node: Element | None) -> bool:
        while node:
            if id(node) in kept:
                return True
            node = node.parent
        return False

    return "\n\n".join(text for text, owner, _ in blocks if is_kept(owner))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Return id and `text` for each row. A null page counts as empty; other columns are ignored."""
    return per_batch(pages.select(id_col, html_col), lambda ids, found: [ids, pa.array(map(main_text, found), pa.string())], {"text": "string"})


def page_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_text(keyed, "page").select("page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))
