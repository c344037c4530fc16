"""Parse HTML into an element tree and text blocks, flagging boilerplate elements.

Tags are matched with a single regex, because ``html.parser`` takes quadratic time on malformed
markup and treats a truncated tag as text.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements, and the block-level containers that group them.
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption summary".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    """div section article main header footer nav aside form fieldset details dialog menu center
    hgroup table caption thead tbody tfoot tr td th""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not readable page text.
NON_TEXT_TAGS = frozenset(
    """script style title template noscript iframe svg canvas audio video
    select textarea button""".split()
)

# Tags, roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())
BOILERPLATE_WORDS = frozenset(
    """navigation banner contentinfo complementary dialog alert alertdialog search
    nav navbar menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar skip
    header masthead footer foot copyright legal sidebar side rail aside widget widgets
    notice notification cookie cookies consent gdpr popup modal newsletter subscribe signup login
    ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo
    share sharing social related recommended popular trending
    comment comments commentlist replies reply respond discussion""".split()
)
# Boilerplate keywords that also appear on article wrappers, as in sidebar-left.
LAYOUT_WORDS = frozenset(
    "sidebar side rail widget widgets ad ads share sharing social".split()
)
# Keywords that indicate the article itself, and those that indicate content in general.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main", "text", "body"}
# Matches the full text of a heading or label that introduces comments, ads or related articles.
BOILERPLATE_LABEL = re.compile(
    r"(?:[0-9]+ )?(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)"
    r"|kommentare?|commentaires?|comentarios?"
    r"|advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like)(?: \([0-9]+\))?:?",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![A-Za-z]))[^>]*+>?"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)"""
    r"""(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Inside raw text elements, only their own end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Classes such as has-sidebar or tag-social describe an element's features or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python will not parse integers with thousands of digits. Eight already exceed any code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is itself if block-level, or else its nearest such ancestor.

    ``is_furniture`` flags boilerplate. On such elements, ``may_wrap`` means that some sites use the
    same tag or name for the article's wrapper.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    classes: str = ""
    is_silent: bool = False
    is_furniture: bool = False
    may_wrap: bool = False
    is_content: bool = False
    is_article: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its containing element and link text length."""

    text: str
    owner: Element
    link_chars: int


class Page:
    """A parsed page: its ``elements``, parents first, and its text ``blocks`` in document order."""

    def __init__(self, html: str):
        root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["end"]:
                self._start(tag, markup["rest"])
            if markup["end"] or tag in NON_TEXT_TAGS and markup["rest"].endswith("/"):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._open = [element for element in self._open if not element.is_silent]
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            implied_ends = _IMPLIED_ENDS.get(tag, ())
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in implied_ends:
                self._end(open_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self._end(tag)
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        element = _build_element(tag, attrs, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_silent:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].is_silent:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(text, self._open[-1].block, link_chars))
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(tag, parent, parent.block, attributes.get("class", ""))
    element.is_silent = parent.is_silent or tag in NON_TEXT_TAGS
    element.is_furniture = tag in BOILERPLATE_TAGS
    element.may_wrap = tag == "form" or not element.is_furniture
    element.is_content = element.is_article = tag in ("article", "main")
    if attributes:
        # A heading's id is generated from its text, so it does not indicate the element's role.
        keys = (
            ("class", "role")
            if tag in HEADINGS
            else ("class", "id", "role", "itemprop")
        )
        names = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attributes.get(key, "") for key in keys)
        )
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        if tag in HEADINGS:
            words.discard("header")
        # In code, a class such as comment is syntax highlighting rather than boilerplate.
        in_code = parent.block.tag == "pre" or parent.tag == "code"
        element.is_furniture |= not (in_code or words.isdisjoint(BOILERPLATE_WORDS))
        element.may_wrap &= words & BOILERPLATE_WORDS <= LAYOUT_WORDS
        element.is_content |= not words.isdisjoint(CONTENT_WORDS)
        element.is_article |= attributes.get("id") == "content" or bool(
            words & ARTICLE_WORDS
        )
        label = attributes.get("aria-label", "")
        if tag in BLOCK_TAGS and (
            "data-ad-slot" in attributes or BOILERPLATE_LABEL.fullmatch(label)
        ):
            element.is_furniture, element.may_wrap = True, False
        element.is_silent |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )
    if tag in BLOCK_TAGS:
        element.block = element
    else:
        element.is_silent |= element.is_furniture
    return element
