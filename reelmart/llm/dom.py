"""A lenient HTML parser that builds a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Deeper elements are attached to the deepest allowed ancestor, as in browsers. No text is lost.
MAX_DEPTH = 120

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?![^\s/>])
            (?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML element categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav object select svg template
    video""".split()
)

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")


@dataclass(slots=True, eq=False)
class Text:
    """A block's unescaped, whitespace-normalized text and its number of characters inside links."""

    content: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``label`` is its tag and classes; ``role`` is inferred from its markup."""

    label: str
    role: str = ""
    children: list[Element | Text] = field(default_factory=list)


def parse(page: str) -> Element:
    """Parse a page into a tree, skipping scripts, styles, comments and hidden inline elements."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            builder.text(page[position : markup.start()])
        position = markup.end()
        _, slash, tag, raw_attrs = markup.groups()
        if tag and slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), raw_attrs)
    builder.text(page[position:])
    builder.end_text()
    return builder.root


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, str]:
    """Return the label and role: "furniture" (boilerplate), "header", "article", "main" or ""."""
    label, words, attributes = tag, set(), {}
    if raw_attrs:
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
        }
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        label = " ".join([tag, *(re.sub(r"\d+", "", name) for name in names)])
        semantic_names = " ".join(
            name for name in names if not name.startswith(_STATE_PREFIXES)
        )
        words = set(re.findall("[a-z]+", semantic_names))
    style = attributes.get("style", "").replace(" ", "")
    if tag == "main" or attributes.get("role") == "main":
        return label, "main"
    if (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        return label, "furniture"
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return label, "furniture"
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        return label, "article"
    return label, "header" if tag == "header" or "header" in words else ""


class _TreeBuilder:
    """Builds the tree from tags and text. Unclosed inline elements are closed with their block."""

    def __init__(self) -> None:
        self.root = Element("page")
        self._open: list[tuple[str, Element]] = [("", self.root)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._muting_tag, self._muting_depth = "", 0
        self._has_headline = False

    def text(self, raw: str) -> None:
        if not self._muting_depth:
            self._parts.append(html.unescape(raw))
            if self._in_link and not self._n_open["h1"]:
                self._link_chars += len(self._parts[-1].strip())

    def end_text(self) -> None:
        if self._parts:
            if content := " ".join("".join(self._parts).split()):
                self._parent().children.append(Text(content, self._link_chars))
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS:
            if tag in _BLOCK_TAGS or not raw_attrs.endswith("/"):
                self._open_block(tag, raw_attrs)
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif self._muting_depth:
            self._muting_depth += tag == self._muting_tag
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            if (
                raw_attrs
                and not self._n_open["pre"]
                and _classify_element(tag, raw_attrs)[1] == "furniture"
            ):
                self._muting_tag, self._muting_depth = tag, 1

    def close(self, tag: str) -> None:
        if self._n_open[tag]:
            self.end_text()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._parts.append(" ")
        elif self._muting_depth and tag == self._muting_tag:
            self._muting_depth -= 1
        self._in_link &= tag != "a"

    def _open_block(self, tag: str, raw_attrs: str) -> None:
        self.end_text()
        while tag in _BLOCK_TAGS and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        element = Element(*_classify_element(tag, raw_attrs))
        self._parent().children.append(element)
        self._open.append((tag, element))
        self._n_open[tag] += 1

        # Some sites wrap the whole page in a form or in a container named after its sidebar, so
        # reclassify those ancestors of the main content to avoid dropping them as boilerplate.
        is_headline = (
            tag == "h1" and self._n_open["article"] > 0 and not self._has_headline
        )
        self._has_headline |= is_headline
        if is_headline or element.role == "main":
            self._acquit(("div", "section", "form", "article"))
        elif element.role == "article":
            self._acquit(("form",))

    def _acquit(self, tags: tuple[str, ...]) -> None:
        for tag, element in self._open[:MAX_DEPTH]:
            if tag in tags and element.role in ("furniture", "header"):
                element.role = "article" if tag == "article" else ""

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        self._in_link, self._muting_depth = False, 0
        return tag

    def _parent(self) -> Element:
        return self._open[min(len(self._open) - 1, MAX_DEPTH)][1]
