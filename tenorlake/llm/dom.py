"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_NODE_TAG = "#text"
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# HTML elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Void elements (no end tag) and root elements, which pages often leave unclosed.
_VOID_OR_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements implicitly closed by each start tag. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "tbody", "thead"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element or a text run.

    ``links`` and ``link_chars`` count the links and linked characters in a run's ``text``.
    ``has_words`` is true if the run has a letter or digit outside its links. ``first_text`` and
    ``begins_with_link`` describe the node's first text run.
    """

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    links: int = 0
    link_chars: int = 0
    has_words: bool = False
    first_text: str = ""
    begins_with_link: bool = False


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, body first. Hidden and non-content text is skipped."""
    builder = _TreeBuilder()
    # The standard parser rejects unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        if node.first_text:
            node.parent.first_text = node.first_text
            node.parent.begins_with_link = node.begins_with_link
    return builder.nodes


@dataclass
class _OpenElement:
    """An open element and the parser state that applies to its text."""

    tag: str
    block: Node
    in_link: bool = False
    unread: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self._stack = [_OpenElement("body", self.nodes[0])]
        self._open = Counter()
        self._begin_run()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        if tag in _VOID_OR_ROOT_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._begin_block(tag, attributes)
        elif tag == "a":
            self.handle_endtag("a")
        parent = self._stack[-1]
        is_link = tag == "a" and "href" in attributes
        block = self.nodes[-1] if tag in _BLOCK_TAGS else parent.block
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(tag, block, parent.in_link or is_link, is_skipped)
        )
        self._open[self._scope(tag)] += 1
        self._links += is_link

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_run()
        while self._open[self._scope(tag)]:
            self._open[self._scope(self._stack[-1].tag)] -= 1
            if self._stack.pop().tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unread:
            self._run.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._link_chars += len(" ".join(data.split()))
                self._begins_with_link |= self._link_chars > 0 and not self._has_words
            elif not self._has_words:
                self._has_words = any(map(str.isalnum, data))

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            run = Node(TEXT_NODE_TAG, self._stack[-1].block, text=text, first_text=text)
            run.link_chars = min(self._link_chars, len(text))
            run.links = max(self._links, run.link_chars > 0)
            run.has_words, run.begins_with_link = (
                self._has_words,
                self._begins_with_link,
            )
            self._add(run)
        self._begin_run()

    def _begin_run(self) -> None:
        self._run, self._links, self._link_chars = [], 0, 0
        self._after_break = self._has_words = self._begins_with_link = False

    def _begin_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_run()
        while (
            current := self._stack[-1].block.tag
        ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(current)
        self._add(Node(tag, self._stack[-1].block, attributes))

    def _add(self, node: Node) -> None:
        node.parent.children.append(node)
        self.nodes.append(node)

    def _scope(self, tag: str) -> tuple[str, Node | None]:
        """Return the key used to match an end tag. Inline tags only match within their block."""
        return tag, (
            None
            if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
            else self._stack[-1].block
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
