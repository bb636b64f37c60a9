"""Parse an HTML page into text blocks, with numeric features that separate main content from boilerplate.

Hints from tags and class names are only reported as features, alongside word and link counts that may contradict them.
This module never decides whether a visible block is main content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

FEATURES = (
    "n_words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_prose",
    # Non-link word count of the blocks in the same container, relative to the highest such count on the page.
    "sibling_words",
    "sibling_link_density",
    # Position relative to the headline: -1 before it, 0 for the headline itself, 1 after it, 2 if the page has none.
    "headline_order",
    # Nesting depth within the lead container, which holds the text after the headline. -1 if outside of it.
    "lead_depth",
    # For the nearest enclosing element that looks like boilerplate: hint strength, share of the page's non-link words,
    # and link density.
    "furniture_hint",
    "furniture_words",
    "furniture_link_density",
    # 2 within <article>, 1 within <main> or a content-named element, else 0; and the gap to the page's highest mark.
    "article_mark",
    "marks_missed",
)
NO_HINT, DOUBTFUL_HINT, CLEAR_HINT = range(3)

# Tags grouped by their HTML parsing and rendering behavior.
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_GROUPING_TAGS = set("dl figure ol table tbody tfoot thead tr ul".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "address article body center details div fieldset hgroup main section summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | {"hr", "legend"}
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)

# Keywords that identify page sections in class, id and role attributes. Weak keywords can also be article topics.
_CONTENT_KEYWORDS = set("article content entry main post story".split())
_STRONG_BOILERPLATE_KEYWORDS = set(
    """ad ads complementary contentinfo gdpr header masthead navbar navigation pager pagination popup promo replies
    signup sponsored subscribe toolbar topbar""".split()
)
_WEAK_BOILERPLATE_KEYWORDS = set(
    """banner consent copyright dialog disclaimer discussion foot login modal notice recommended related reply share
    sharing side social sponsor widget""".split()
)
# Stems that indicate boilerplate even when concatenated with other words, as in "sitefooter".
_STRONG_BOILERPLATE_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!ar)|cookie|footer|menu$|nav$|newsletter|sidebar"
)
# Modifier classes such as "has-comments" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with|without)[-_][\w-]*"
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the nearest enclosing element of each kind. It spans the block range ``[first, stop)``.

    An ``inset`` is an inline element with a strong boilerplate hint. Its text forms a separate block.
    """

    name: str
    height: int = 0
    first: int = 0
    stop: int | None = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    outer_container: "_Element | None" = None
    furniture: "_Element | None" = None
    article: "_Element | None" = None
    inset: "_Element | None" = None
    depth: int = 0
    mark: int = 0
    hint: int = NO_HINT
    is_link: bool = False
    is_hidden: bool = False
    holds_paragraph: bool = False


_SENTINEL_ELEMENT = _Element("", stop=0)


@dataclass(slots=True)
class _Block:
    element: _Element
    pieces: list[str] = field(default_factory=list)
    n_link_words: int = 0


def flatten(html: str) -> tuple[list[str], list[tuple]]:
    """Return block texts and features in page order, with character references decoded and whitespace collapsed."""
    page = _Page(_parse_blocks(html))
    return page.texts, list(page.features())


class _Page:
    """A page's blocks, their non-link word counts (``plain``), and the containers that group them."""

    def __init__(self, blocks: list[_Block]):
        block_words = ["".join(block.pieces).split() for block in blocks]
        self.texts = list(map(" ".join, block_words))
        self.elements = [block.element for block in blocks]
        self.sizes = [
            (len(words), min(block.n_link_words / len(words), 1.0))
            for words, block in zip(block_words, blocks)
        ]
        self.plain = [n_words * (1 - density) for n_words, density in self.sizes]
        self._plain_before = [0, *accumulate(self.plain)]
        self._words_before = [0, *accumulate(map(len, block_words))]
        # A block that is alone in its container is grouped under the parent container.
        block_counts = Counter(element.container for element in self.elements)
        containers = (element.container for element in self.elements)
        self.groups = [
            container if block_counts[container] > 1 else container.outer_container
            for container in containers
        ]

    def features(self) -> Iterator[tuple]:
        plain_by_group = Counter()
        words_by_group = Counter()
        padded_sizes = [(0, 0), *self.sizes, (0, 0)]
        for group, n_plain, (n_words, _) in zip(self.groups, self.plain, self.sizes):
            plain_by_group[group] += n_plain
            words_by_group[group] += n_words
        max_group_plain = max([*plain_by_group.values(), 1])

        headline_idx, lead, boilerplate = (
            self._headline(),
            _SENTINEL_ELEMENT,
            [element.furniture for element in self.elements],
        )
        if (
            headline_idx is not None
            and (lead := self._lead(headline_idx)) is not _SENTINEL_ELEMENT
        ):
            # An element that contains both the headline and the lead text is a layout wrapper, regardless of its name.
            boilerplate = [
                (
                    None
                    if ancestor
                    and ancestor.first <= headline_idx
                    and lead.stop <= ancestor.stop
                    else ancestor
                )
                for ancestor in boilerplate
            ]
        max_mark = max(
            (
                element.mark
                for element, ancestor in zip(self.elements, boilerplate)
                if not ancestor
            ),
            default=0,
        )

        for idx, (element, group, ancestor) in enumerate(
            zip(self.elements, self.groups, boilerplate)
        ):
            size_features = *self.sizes[idx], *padded_sizes[idx], *padded_sizes[idx + 2]
            sibling_features = (
                plain_by_group[group] / max_group_plain,
                1 - plain_by_group[group] / words_by_group[group],
            )
            headline_order = (
                2
                if headline_idx is None
                else (idx > headline_idx) - (idx < headline_idx)
            )
            lead_depth = (
                max(element.depth - lead.depth, 0)
                if lead.first <= idx < lead.stop
                else -1
            )
            markup_features = (
                *self._as_furniture(ancestor),
                element.mark,
                max_mark - element.mark,
            )
            yield *size_features, element.block.name in _PROSE_TAGS, *sibling_features, headline_order, lead_depth, *markup_features

    def _plain_in(self, element: _Element) -> float:
        return self._plain_before[element.stop] - self._plain_before[element.first]

    def _share_in(self, element: _Element) -> float:
        return self._plain_in(element) / max(self._plain_before[-1], 1)

    def _as_furniture(self, element: _Element | None) -> tuple:
        n_words = (
            self._words_before[element.stop] - self._words_before[element.first]
            if element
            else 0
        )
        return (
            (
                element.hint,
                self._share_in(element),
                1 - self._plain_in(element) / n_words,
            )
            if n_words
            else (NO_HINT, 0, 0)
        )

    def _headline(self) -> int | None:
        """Return the block index of the headline, ranking headings by article mark, then by amount of lead text."""
        max_mark = max(
            (element.mark for element in self.elements if not element.furniture),
            default=0,
        )

        def is_candidate(element: _Element) -> bool:
            if element.mark >= max_mark:
                return element.block.name in ("h1", "h2")
            return element.block.name == "h1" and not element.furniture

        def score_heading(idx: int) -> tuple:
            element = self.elements[idx]
            lead_share = self._share_in(self._lead(idx))
            return (
                element.mark,
                not element.furniture or lead_share > 0.5,
                lead_share * (4 if element.block.name == "h1" else 1),
            )

        candidates = (
            idx
            for idx, element in enumerate(self.elements)
            if self.plain[idx] and is_candidate(element)
        )
        return max(candidates, key=score_heading, default=None)

    def _lead(self, heading_idx: int) -> _Element:
        """Return the container that starts with the heading, falling back to that of the next non-link text."""
        next_idx = next(
            (idx for idx in range(heading_idx + 1, len(self.plain)) if self.plain[idx]),
            None,
        )
        if next_idx is None:
            return _SENTINEL_ELEMENT
        container = self.elements[heading_idx].container
        starts_container = (
            container.name not in ("", "body")
            and self._plain_before[container.first] == self._plain_before[heading_idx]
        )
        return (
            container
            if starts_container and next_idx < container.stop
            else self.groups[next_idx]
        )


def _parse_blocks(html: str) -> list[_Block]:
    """Parse blocks in a single pass, tolerating unclosed and unmatched tags. One <br> is a space; two end a block."""
    root = _Element("")
    root.block = root.container = root.outer_container = root
    stack = [root]
    open_by_name = defaultdict(list)
    blocks = []
    open_blocks = {}
    pos = 0
    after_break = False

    def close_element(element: _Element) -> None:
        while len(stack) > element.height:
            closed = stack.pop()
            closed.stop = len(blocks)
            del open_by_name[closed.name][-1:]

    while True:
        tag = _MARKUP_PATTERN.search(html, pos)
        current = stack[-1]
        text = html[pos : tag.start() if tag else None]
        if text and not current.is_hidden:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            block = open_blocks.get(current.inset)
            n_words = len(text.split()) if current.is_link else bool(text.strip())
            if n_words and not block:
                blocks.append(
                    block := open_blocks.setdefault(current.inset, _Block(current))
                )
            elif n_words and block.element.furniture is not current.block.furniture:
                block.element = current
            if block:
                block.pieces.append(text)
                block.n_link_words += n_words * current.is_link
                after_break = after_break and not n_words
        if not tag:
            close_element(root)
            return blocks
        pos, name = tag.end(), (tag[2] or "").lower()
        if name in _BLOCK_TAGS or (name == "br" and after_break):
            open_blocks = {}
        if name == "br" and current.inset in open_blocks:
            open_blocks[current.inset].pieces.append(" ")
            after_break = True
        elif tag[1]:
            # As in browsers, an inline end tag closes nested inline elements but does not cross a block boundary.
            for element in open_by_name[name][-1:]:
                if (
                    name in _BLOCK_TAGS
                    or name == "a"
                    or current.is_hidden
                    or element.height > current.block.height
                ):
                    close_element(element)
        elif name in _RAW_TEXT_END_PATTERNS and not tag[3].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).end()
        elif name:
            while name in _IMPLICITLY_CLOSED_BY.get(stack[-1].block.name, ()):
                close_element(stack[-1].block)
            if name not in _VOID_TAGS and not (tag[3].endswith("/") and name != "a"):
                stack.append(_open_element(name, tag[3], stack[-1], len(blocks)))
                open_by_name[name].append(stack[-1])


def _open_element(
    name: str, attribute_text: str, parent: _Element, n_blocks: int
) -> _Element:
    attributes, tokens = {}, set()
    if attribute_text:
        attributes = {
            key.lower(): value
            for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        identifiers = _MODIFIER_CLASS_PATTERN.sub(
            "",
            " ".join(
                attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
            ),
        )
        tokens = (
            set()
            if name in ("html", "body")
            else {token.lower() for token in _NAME_TOKEN_PATTERN.findall(identifiers)}
        )
    ancestors = (
        parent.block,
        parent.container,
        parent.container,
        parent.furniture,
        parent.article,
        parent.inset,
    )
    element = _Element(
        name, parent.height + 1, n_blocks, None, *ancestors, parent.depth, parent.mark
    )
    element.is_link = parent.is_link or (name == "a" and "href" in attributes)
    is_invisible = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    element.is_hidden = parent.is_hidden or name in _NON_TEXT_TAGS or is_invisible
    if name in _BLOCK_TAGS:
        element.block, element.inset = element, None
    if name in _CONTAINER_TAGS or name == "td":
        element.container, element.depth = element, parent.depth + 1

    strong_hints = {
        token
        for token in tokens
        if token in _STRONG_BOILERPLATE_KEYWORDS
        or _STRONG_BOILERPLATE_PATTERN.search(token)
    } | {name} & _BOILERPLATE_TAGS
    # Treat an <article> as a user comment if it is nested in an article that has its own paragraphs.
    outer_article, element.article = parent.article, (
        element if name == "article" else parent.article
    )
    if outer_article and name == "p" and parent.furniture is outer_article.furniture:
        outer_article.holds_paragraph = True
    elif outer_article and name == "article" and outer_article.holds_paragraph:
        strong_hints.add("comment")
    if name == "main" or attributes.get("role", "").strip("\"'") == "main":
        element.mark, element.furniture = max(parent.mark, 1), None
    elif strong_hints - {"header"} or (strong_hints and not parent.mark):
        element.hint, element.furniture, element.inset = (
            CLEAR_HINT,
            element,
            None if name in _BLOCK_TAGS else element,
        )
    elif tokens & _WEAK_BOILERPLATE_KEYWORDS and name not in _HEADING_TAGS:
        element.hint, element.furniture = DOUBTFUL_HINT, element
    elif name in _BLOCK_TAGS and tokens & _CONTENT_KEYWORDS:
        element.mark = max(parent.mark, 1)
    if name == "article" and not strong_hints:
        element.mark = 2
    return element
