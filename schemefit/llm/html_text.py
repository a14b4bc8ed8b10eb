"""Main text of web pages by block rules.

A page is cut into blocks, without those in menus, footers and the like.  A first pass decides
each block by what it is made of: links speak against it, length with stop words for it, or length alone where the
language has no list of stop words.  A second pass gives blocks too short to judge the label of the nearest decided
blocks around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about all also an and are as at be been but by can for from had has have he her his if in into is it its more
    no not of on one or our she so that the their them there they this to was we were what when which who will with
    would you your
    als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich
    ihr im ist kann mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wenn wie wir wird zu
    zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ont ou par pas
    plus pour qu que qui sa se ses son sont sur un une vous à été
    al como con cuando del desde donde el ella ellos era esta este esto fue ha hay las lo los más muy no nos o para
    pero por porque que se ser si sin sobre su sus también te tiene todo una uno y ya""".split()
)
MIN_CHARS = 70
MIN_STOP_SHARE = 0.08
MAX_LINK_SHARE = 0.4

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|iframe|object|canvas|textarea|select|math|title"
BOILERPLATE = frozenset("nav footer aside form menu dialog button head".split())
ARTICLE = frozenset(("article", "main"))
#: What a page's head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta".split())
BOILERPLATE_TAG = re.compile(rf"<(/?)({'|'.join(sorted(BOILERPLATE - {'head', 'form'}))})\b", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Whole class and id names that mark boilerplate, alone or with words for a place or a kind of box:
#: "sidebar" and "site-footer", but neither "has-sidebar" nor "related-work".
MARKED = re.compile(
    r"""(?:(?:site|page|main|top|bottom|primary|secondary)[-_])*(?:MARK)(?:[-_]+(?:MARK|area|bar|block|box|buttons?|container|inner|"""
    r"""links?|list|posts|articles|section|wrapper|wrap|\d+))*""".replace(
        "MARK",
        r"""ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|"""
        r"""navigation|newsletter|notice|notification|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"""
        r"""(?:site|page)-header|social|sponsor\w*|subscribe|toolbar|widget""",
    ),
    re.IGNORECASE,
)
#: What may stand in a tag.  A quote opens a value only after "=", and a new tag ends a broken one, so
#: that no part of a page is read over and over.
INSIDE = r"""(?:[^<>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b{INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({INSIDE})>|<[!?/][^<>]*>""",
    re.IGNORECASE | re.DOTALL,
)
LETTERS = re.compile(r"[^\W\d_]+")
NOT_LATIN = re.compile(r"[^\W\d_\u0000-\u024f\u1e00-\u1eff]")
#: Chinese, Japanese and Korean characters, each of which says as much as about three letters.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    text: str
    linked: int
    boilerplate: bool
    article: int  # number of the enclosing article, 0 outside


def is_marked(attributes: str) -> bool:
    """Whether a class, id or role name says that an element is boilerplate."""
    return any(MARKED.fullmatch(name) for value in ATTRIBUTE.finditer(attributes) for name in value[value.lastindex].split())


def blocks_of(page: str) -> list[Block]:
    """Cut a page into blocks of text at every element that is not inline.

    Names mark an element as boilerplate unless it is, or holds, the main element or the first article
    (one named as a comment or the like does not count as the first).  The same holds for forms and for
    menus and the like that the page never closes; without an article, they are text if they hold most
    of it.
    """
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool, int, int]] = []  # name; around it: boilerplate, article, mark
    open_names: Counter[str] = Counter()
    marks_of: list[int] = []  # for each block, the innermost marked element around it, 0 for none
    mark, around, void, soft, seen_article = 0, [0], [True], [], False  # of each mark: the one around it, whether it counts
    ends = Counter((m[2].lower(), m[1]) for m in BOILERPLATE_TAG.finditer(page))
    unclosed = {"form", *(name for name, end in ends if ends[name, ""] > ends[name, "/"])}
    texts: list[str] = []
    linked = links = articles = link_depth = 0
    in_item = link_in_item = False
    boilerplate, article = False, 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(texts)).split()):
            blocks.append(Block(text, linked, boilerplate, article))
            marks_of.append(mark)
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        texts.append(text)
        if links:
            linked += len(text.strip())

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if not (name := (m[3] or "").lower()):
            if m[1]:
                close()
            continue
        if name == "a":
            links, link_depth, link_in_item = 0 if m[2] else 1, len(open_elements), in_item
        if name in INLINE:
            continue
        close()
        if open_names["head"] and not m[2] and name not in IN_HEAD:
            m_head = next(i for i, element in enumerate(open_elements) if element[0] == "head")
            _, boilerplate, article, mark = open_elements[m_head]
            open_names.subtract(element[0] for element in open_elements[m_head:])
            del open_elements[m_head:]
        if name in VOID:
            continue
        if name in ("p", "li"):  # these often lack their end
            links = 0 if link_in_item else links
            in_item = not m[2]
        elif m[2]:
            while open_names[name]:
                closed, boilerplate, article, mark = open_elements.pop()
                open_names[closed] -= 1
                if closed == name:
                    break
            links = links if len(open_elements) >= link_depth else 0
        else:
            open_elements.append((name, boilerplate, article, mark))
            open_names[name] += 1
            if name == "main" or (name == "article" and not seen_article and not boilerplate and not is_marked(m[4])):
                outer = mark
                while not void[outer]:
                    void[outer], outer = True, around[outer]
                seen_article = seen_article or name == "article"
            if name in ARTICLE and not article:
                articles += 1
                article = articles
            page_header = name == "header" and not article
            if (name in BOILERPLATE and name not in unclosed) or page_header:
                boilerplate = True
            elif name in unclosed or (name not in ("html", "body", *ARTICLE) and is_marked(m[4])):
                around.append(mark)
                void.append(False)
                mark = len(around) - 1
                if name in unclosed:
                    soft.append(mark)
    add(page[at:])
    close()
    if soft and not articles:
        held = [0] * len(around)
        for block, inner in zip(blocks, marks_of):
            held[inner] += len(block.text) if not block.boilerplate and judge(block) else 0
        for inner in range(len(around) - 1, 0, -1):
            held[around[inner]] += held[inner]
        for inner in soft:
            void[inner] = 2 * held[inner] > held[0]
    for inner in range(1, len(around)):
        void[inner] = void[inner] and void[around[inner]]
    for block, inner in zip(blocks, marks_of):
        block.boilerplate = block.boilerplate or not void[inner]
    return blocks


def is_long(text: str) -> bool:
    return len(text) >= MIN_CHARS or (not text.isascii() and len(text) + 2 * len(DENSE.findall(text)) >= MIN_CHARS)


def judge(block: Block) -> bool | None:
    """Whether a block is main text, judged by itself; None if it is too short or lacks stop words."""
    if block.linked > MAX_LINK_SHARE * len(block.text):
        return False
    if not is_long(block.text):
        return None
    words = LETTERS.findall(block.text.lower())
    return True if sum(map(STOP_WORDS.__contains__, words)) >= MIN_STOP_SHARE * len(words) > 0 else None


def accept_without_stop_words(blocks: list[Block], labels: list[bool | None]) -> None:
    """Label long blocks as text whose lack of stop words says nothing against them.

    These are blocks in another script than the stop words, blocks of an article (code, tables,
    quotations), and all on pages where most of the long text has no stop words.
    """
    plain = [i for i, block in enumerate(blocks) if labels[i] is None and is_long(block.text)]
    known = sum(len(block.text) for block, label in zip(blocks, labels) if label)
    unlisted = sum(len(blocks[i].text) for i in plain) > known
    for i in plain:
        text = blocks[i].text
        if unlisted or blocks[i].article or 2 * len(NOT_LATIN.findall(text)) > sum(map(len, LETTERS.findall(text))):
            labels[i] = True


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the main text; those within boilerplate elements are out from the start.

    Undecided blocks follow the nearest decided ones, within their article if they are in one.

    If those disagree at the same distance, or nothing is decided, an article's blocks are text,
    and others only on pages without an article.  Links alone decide nothing about an article.
    """
    blocks = [block for block in blocks if not block.boilerplate]
    labels = [judge(block) for block in blocks]
    accept_without_stop_words(blocks, labels)
    with_text = {block.article for block, label in zip(blocks, labels) if label}
    has_article = any(block.article for block in blocks)

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        out, last = [None] * len(blocks), {}
        for i in order:
            if labels[i] is not None:
                last[blocks[i].article] = (i, labels[i])
            out[i] = last.get(blocks[i].article)
        return out

    final = list(labels)
    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    for i, block in enumerate(blocks):
        if labels[i] is None:
            around = sorted((abs(i - at), label) for at, label in filter(None, (before[i], after[i])))
            if around and (not block.article or block.article in with_text) and (len(around) == 1 or around[0][0] < around[1][0] or around[0][1] == around[1][1]):
                final[i] = around[0][1]
            else:
                final[i] = bool(block.article) or not has_article
    return [block for block, label in zip(blocks, final) if label]


def extract(page: str | None) -> str:
    return " ".join(block.text for block in main_blocks(blocks_of(page or "")))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points, to ``pages``.

    Blocks are trimmed, with each run of white space as one space, and joined by one space in page
    order.  A NULL or empty page, and one without main text, has an empty text.
    """

    def texts(column: pa.Array) -> list[pa.Array]:
        return [pa.array([extract(page.as_py()) for page in column], pa.string())]

    out = map_texts(pages, F.col(html_col), [c for c in pages.columns if c != html_col], "text string", lambda: texts)
    return out.withColumn("n_chars", F.length("text").cast("long"))
