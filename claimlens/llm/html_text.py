"""Extract a page's main content by scoring its element tree.

Each text block is scored by its length and comma count, and the score propagates to its ancestors
with decreasing weights. An element's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to continue the article.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.llm import batches
from claimlens.llm.columns import text_or_empty
from claimlens.llm.html_tree import (
    BOILERPLATE_LABEL,
    HEADINGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for an element whose tag or attributes mark it as content.
CONTENT_BONUS = 25
# Score threshold for siblings: a fraction of the best score, and an absolute minimum.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
# A list or container above this link density is treated as a menu.
MENU_LINK_DENSITY = 0.5
# Fewer non-link characters than this may be incidental text rather than an article.
ARTICLE_CHARS = 200

_TABLE_TAGS = ("table", "thead", "tbody", "tfoot", "tr")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the :func:`main_text` of each full ``html`` document.

    The text is empty for null or empty HTML, and for pages that contain only boilerplate. Rows are
    processed independently, with no limit on length or nesting depth, and malformed markup is
    tolerated.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        decoded = (
            html.decode(errors="replace")
            for html in htmls.cast(pa.binary()).to_pylist()
        )
        return pa.array([main_text(html) for html in decoded], pa.string())

    return pages.withColumn(
        "text", batches.map_slices(extract, text_or_empty("html"), "string")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Two consecutive
    line breaks end a block. Ties between containers go to the one scored first.
    """
    page = Page(html)
    blocks = _remove_labelled_containers(page, _candidate_blocks(page))
    if not blocks:
        return ""
    chars = _subtree_sums(page, blocks, lambda block: len(block.text))
    link_chars = _subtree_sums(page, blocks, lambda block: block.link_chars)
    link_density = {
        element: link_chars[element] / size for element, size in chars.items()
    }
    scores = _score_elements(blocks, chars, link_density)

    best = max(scores, key=scores.get)
    container = _expand_container(best, chars)
    sibling_threshold = max(SIBLING_POINTS, SIBLING_SHARE * scores[best])
    selected = {container}
    for element in page.elements[1:]:
        if element not in chars:
            continue
        is_menu = link_density[element] > MENU_LINK_DENSITY
        if element.parent in selected:
            if not is_menu or element.tag not in (
                "div",
                "section",
                "ul",
                "ol",
                "table",
            ):
                selected.add(element)
        elif element.parent is container.parent and not is_menu:
            if _is_article_continuation(
                element, container, scores[element] >= sibling_threshold
            ):
                selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in selected)


def _candidate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside boilerplate elements.

    An element that wraps the headline and most of the text is treated as a layout wrapper,
    regardless of its name. So are the wrappers of the longest article, if neither a headline nor an
    article is found outside boilerplate.
    """
    prose_chars = _subtree_sums(page, page.blocks, _prose_chars)
    headline_ancestors = _find_with_ancestors(
        page, lambda element: element.tag in ("h1", "main")
    )
    wrappers = {
        el
        for el in headline_ancestors
        if 2 * prose_chars[el] > prose_chars[page.elements[0]]
    }
    blocks = _remove_boilerplate(page, wrappers)
    if sum(map(_prose_chars, blocks)) >= ARTICLE_CHARS:
        return blocks
    if any(
        el.tag == "h1" or el.is_article
        for el in _subtree_sums(page, blocks, _prose_chars)
    ):
        return blocks

    possible_wrappers = wrappers | {
        element for element in page.elements if element.may_wrap
    }
    sizes = _subtree_sums(
        page, _remove_boilerplate(page, possible_wrappers), _prose_chars
    )
    articles = [
        el for el, size in sizes.items() if el.is_article and size >= ARTICLE_CHARS
    ]
    longest = max(articles, key=sizes.get, default=None)
    return _remove_boilerplate(page, wrappers.union(_iter_self_and_ancestors(longest)))


def _remove_boilerplate(page: Page, wrappers: set[Element]) -> list[Block]:
    """Drop blocks in boilerplate, exempting ``wrappers`` and headings in an article's header."""
    dropped = set()
    in_article = set()
    article_headers = set()
    for element in page.elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        is_header = element.tag == "header" or "header" in element.classes
        if element.parent in article_headers and element.tag in HEADINGS:
            continue
        if element.parent in dropped:
            dropped.add(element)
        elif element.is_furniture and element in in_article and is_header:
            dropped.add(element)
            article_headers.add(element)
        elif (
            element.tag == "header" or element.is_furniture and element not in wrappers
        ):
            dropped.add(element)
    return [block for block in page.blocks if block.owner not in dropped]


def _remove_labelled_containers(page: Page, blocks: list[Block]) -> list[Block]:
    """Drop blocks in containers that start with a boilerplate label such as "3 comments".

    A container that holds the headline, or has no article text before it, is kept because it may be
    the article itself.
    """
    label_indices, chars_seen = [], 0
    for index, block in enumerate(blocks):
        if (
            chars_seen >= ARTICLE_CHARS
            and BOILERPLATE_LABEL.fullmatch(block.text)
            and not block.link_chars
        ):
            label_indices.append(index)
        chars_seen += _prose_chars(block)
    if not label_indices:
        return blocks

    block_counts = _subtree_sums(page, blocks, lambda block: 1)
    opened = _opened_elements(blocks)
    protected = _find_with_ancestors(
        page, lambda element: element.tag in ("h1", "main")
    )
    dropped = set()
    for index in label_indices:
        container = next(
            (element for element in opened[index] if block_counts[element] > 1), None
        )
        if (
            container
            and container.tag in ("div", "section")
            and not container.is_content
            and container not in protected
        ):
            dropped.add(container)
    for element in page.elements:
        if element.parent in dropped:
            dropped.add(element)
    return [block for block in blocks if block.owner not in dropped]


def _opened_elements(blocks: list[Block]) -> list[list[Element]]:
    """For each block, return the elements that start with it, innermost first."""
    opened, seen = [], set()
    for block in blocks:
        opened.append(
            list(
                takewhile(
                    lambda element: element not in seen,
                    _iter_self_and_ancestors(block.owner),
                )
            )
        )
        seen.update(opened[-1])
    return opened


def _find_with_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate``, and all their ancestors."""
    found = set()
    for element in page.elements[:0:-1]:
        if element in found or predicate(element):
            found.update((element, element.parent))
    return found


def _prose_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _subtree_sums(
    page: Page, blocks: list[Block], size_fn: Callable[[Block], int]
) -> Counter:
    """Sum ``size_fn`` over the blocks in each element's subtree, omitting elements with none."""
    sums = Counter()
    for block in blocks:
        sums[block.owner] += size_fn(block)
    for element in page.elements[:0:-1]:
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _score_elements(
    blocks: list[Block], chars: Counter, link_density: dict[Element, float]
) -> Counter:
    scores = Counter()
    for block in blocks:
        length, owner = len(block.text), block.owner
        block_score = (
            min(length / 25, 1)
            + min(length / 100, 3)
            + sum(map(block.text.count, ",，、"))
        )
        # An element containing a single block counts as a paragraph, regardless of its tag.
        is_paragraph = (
            owner.tag in PROSE_TAGS or chars[owner] == length and not owner.is_content
        )
        container = owner.parent if is_paragraph and owner.parent else owner
        for weight, ancestor in zip(
            ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
        ):
            scores[ancestor] += block_score * weight
    for element in scores:
        bonus = CONTENT_BONUS * element.is_content
        scores[element] = (scores[element] + bonus) * (1 - link_density[element])
    return scores


def _expand_container(best: Element, chars: Counter) -> Element:
    """Return the article enclosing ``best``, or else its outermost wrapper that adds no text."""
    for element in _iter_self_and_ancestors(best):
        if element.tag == "article":
            return element
    while best.parent and (
        chars[best.parent] == chars[best]
        or best.tag in PROSE_TAGS
        or best.tag in _TABLE_TAGS
    ):
        best = best.parent
    return best


def _is_article_continuation(
    sibling: Element, container: Element, meets_threshold: bool
) -> bool:
    """Return whether a sibling of the best container continues the article."""
    if container.tag in ("article", "main"):
        return sibling.tag == "h1" or sibling.tag == container.tag and meets_threshold
    same_markup = (sibling.tag, sibling.classes) == (container.tag, container.classes)
    is_distinctive = bool(sibling.classes) or sibling.tag == "section"
    return (
        meets_threshold or sibling.tag in PROSE_TAGS or same_markup and is_distinctive
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
