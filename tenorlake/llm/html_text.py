"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011).

1. A node's text density is its characters per tag, penalised for link content.
2. The core of the article is the subtree with the highest sum of child densities.
3. The densities on the path from the core to the body set the thresholds used to add sibling nodes
   to the article and to remove boilerplate (link blocks, adverts and comments) from it.

Labels only weight these scores; see :mod:`tenorlake.llm.page_hints`. A label never removes an
ancestor of the core, and link-free prose in the article is never dropped for being too short.
"""

import itertools
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.dom import HEADING_TAGS, TEXT_NODE_TAG, Node, parse_page
from tenorlake.llm.page_hints import (
    PLAIN,
    VAGUE,
    PageHints,
    is_comment_thread,
    is_title,
    tokenize_labels,
    extract_page_hints,
    collect_subtree_nodes,
)
from tenorlake.llm.rows import sanitize_text

# Elements that hold article content, as opposed to layout elements.
_PROSE_TAGS = HEADING_TAGS | {
    TEXT_NODE_TAG,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "table",
    "ul",
}
_BOX_TAGS = frozenset({"center", "div", "fieldset", "section"})
_LIST_TAGS = frozenset({"dd", "dl", "li", "ol", "ul"})
# Elements that are only selected together with their enclosing list or table.
_ITEM_TAGS = frozenset({"dd", "dt", "li", "tbody", "tfoot", "thead", "tr"})

# Density sum multiplier for nodes inside an article element or directly after a headline.
_ARTICLE_PRIOR = 4
# Lower bound on a page's link ratio, since the formula favours short nodes when links are rare.
_MIN_LINK_SHARE = 0.1


def extract_main_text(
    pages: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column with the main content of the full page in ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null or empty HTML, or a page without an article, yields an empty string.
    Malformed markup of any length and depth is parsed leniently, and density ties go to the first
    subtree. Rows are processed independently without a shuffle, so duplicate rows and all other
    columns are preserved. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array([parse_main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn(text, main_text_udf(sanitize_text(html)))


@dataclass
class NodeStats:
    """Statistics for a node's subtree. ``peak`` is the highest density among its text nodes."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    has_words: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    peak: float = 0.0


def parse_main_text(html: str) -> str:
    nodes = parse_page(html)
    hints = extract_page_hints(nodes)
    page = _ScoredPage(nodes, hints, compute_node_stats(nodes, hints))
    content = collect_subtree_nodes(nodes, page.parts()) - hints.outside
    selected = content - collect_subtree_nodes(
        nodes, set(filter(page.is_inset, content))
    )
    selected -= collect_subtree_nodes(
        nodes, _find_orphaned_headings(nodes, selected, page.weights)
    )
    return "\n\n".join(node.text for node in nodes if node.text and node in selected)


def compute_node_stats(nodes: list[Node], hints: PageHints) -> dict[Node, NodeStats]:
    """Compute each node's counts, composite density and sum of child densities.

    Elements marked as outside the article are scored as if they contained only links.
    """
    stats = {
        n: NodeStats(len(n.text), n.links, n.link_chars, n.links, n.has_words)
        for n in nodes
    }
    for node in reversed(nodes[1:]):
        node_stats = stats[node]
        parent_stats = stats[node.parent]
        # A text node with siblings is delimited by line breaks, which also count as tags.
        counts_as_tag = node.tag != TEXT_NODE_TAG or len(node.parent.children) > 1
        if node in hints.outside:
            node_stats.link_chars, node_stats.links, node_stats.has_words = (
                node_stats.chars,
                node_stats.tags,
                False,
            )
        parent_stats.chars += node_stats.chars
        parent_stats.tags += node_stats.tags + counts_as_tag
        parent_stats.link_chars += node_stats.link_chars
        parent_stats.links += node_stats.links
        parent_stats.has_words |= node_stats.has_words
    for node in reversed(nodes):
        node_stats = stats[node]
        node_stats.density = _composite_density(node_stats, stats[nodes[0]])
        node_stats.peak = (
            node_stats.density if node.tag == TEXT_NODE_TAG else node_stats.peak
        )
        if node.parent and node not in hints.outside:
            parent_stats = stats[node.parent]
            parent_stats.density_sum += node_stats.density * hints.labels.get(node, 1)
            parent_stats.peak = max(parent_stats.peak, node_stats.peak)
    return stats


def _composite_density(node: NodeStats, body: NodeStats) -> float:
    """Return characters per tag, scaled by a logarithmic link penalty. Zero divisors become 1."""
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    if not chars:
        return 0.0
    page_link_ratio = max(body.link_chars / body.chars, _MIN_LINK_SHARE)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(node.links, 1), base)
    )


class _ScoredPage:
    """A scored page, with the ``path`` from its core to the body and that path's thresholds."""

    def __init__(
        self, nodes: list[Node], hints: PageHints, stats: dict[Node, NodeStats]
    ):
        self.hints, self.weights = hints, stats
        self.path = [self._core(nodes)]
        while self.path[-1].parent:
            self.path.append(self.path[-1].parent)
        self.on_path = set(self.path)
        densities = [stats[node].density for node in self.path]
        self.lowest = min(densities)
        self.highest = max(densities)
        self.main_block = self._largest_child(self.path[0])

    def parts(self) -> set[Node]:
        """Return the core and related siblings along the path, keeping article elements whole."""
        roots = {self.path[0]}
        in_article = self.hints.in_article
        for level, (node, parent) in enumerate(itertools.pairwise(self.path)):
            if parent in in_article or (node in roots and parent.tag in _LIST_TAGS):
                roots.add(parent)
                continue
            # Allow prose next to prose, or next to a prose container that is not a child of the body.
            allow_prose = node.tag in _PROSE_TAGS - {"table"} or (
                level == 0 and parent.parent
            )
            seen_node = False
            for sibling in parent.children:
                seen_node = seen_node or sibling is node
                if (
                    is_title(sibling)
                    and level <= 1
                    and not seen_node
                    and not self.weights[sibling].links
                ):
                    roots.add(sibling)
                elif sibling is not node and self.path[0] not in in_article:
                    is_prose = allow_prose and sibling.tag in _PROSE_TAGS
                    if self._is_dense(sibling, node) and (
                        is_prose or self._alike(node, sibling)
                    ):
                        roots.add(sibling)
        return roots

    def is_inset(self, node: Node) -> bool:
        """Return whether a node in the content is boilerplate, such as a menu, advert or comment."""
        stats = self.weights[node]
        label_weight = self.hints.labels.get(node, 1)
        if stats.links and not stats.has_words:
            # A single link may still be a line of the article or one of its table cells.
            return stats.links > 1 or node.tag in _BOX_TAGS or label_weight < 1
        if node in self.on_path or not stats.chars:
            return False
        if label_weight == PLAIN:
            return stats.density_sum * label_weight < self.highest
        if label_weight == VAGUE and (
            stats.links or self._largest_child(node).tag == TEXT_NODE_TAG
        ):
            return stats.peak < self.highest
        if not stats.links:
            return False
        if node.tag in _LIST_TAGS:
            return is_comment_thread(node) and stats.peak < self.lowest
        is_container = (
            node.tag in _BOX_TAGS and node.children[0].tag not in HEADING_TAGS
        )
        is_low_density = is_container and stats.peak < max(
            self.lowest, self.highest / 2
        )
        return is_low_density and not self._alike(self.main_block, node)

    def _core(self, nodes: list[Node]) -> Node:
        """Return the node with the highest density sum, penalised for each enclosing label.

        The penalty is much stronger if an article is marked outside all labelled nodes.
        """
        hints, label_depths = self.hints, {None: 0}
        for node in nodes:
            label_depths[node] = label_depths[node.parent] + (node in hints.labels)
        article_nodes = hints.in_article | {
            container for container, has_prose in hints.leads.items() if has_prose
        }
        label_weight = (
            VAGUE * PLAIN
            if any(label_depths[node] == 0 for node in article_nodes)
            else VAGUE
        )

        def score(node: Node) -> float:
            prior = (
                _ARTICLE_PRIOR if node in hints.in_article or node in hints.leads else 1
            )
            return (
                self.weights[node].density_sum
                * prior
                * label_weight ** label_depths[node]
            )

        core = max(nodes, key=score)
        while core.tag in _ITEM_TAGS:
            core = core.parent
        return core

    def _is_dense(self, other: Node, path_node: Node) -> bool:
        stats = self.weights[other]
        is_plain_text = [child.tag for child in other.children] == [
            TEXT_NODE_TAG
        ] and not tokenize_labels(other)
        if is_plain_text and other.tag == "div" and other.parent.parent is None:
            # A text-only div in the body has no structure to compare, so it must be as dense as the core.
            return stats.density >= self.weights[path_node].density
        return not stats.links or (
            stats.peak >= self.lowest and not is_comment_thread(other)
        )

    def _alike(self, one: Node, other: Node) -> bool:
        """Return whether both nodes have the same element structure leading to most of their text."""
        while one.tag == other.tag and one.tag not in _PROSE_TAGS:
            classes = (
                set(node.attributes.get("class", "").split()) for node in (one, other)
            )
            labels_match = set.intersection(*classes) or tokenize_labels(
                one
            ) == tokenize_labels(other)
            if not (
                one.children
                and other.children
                and (labels_match or one.tag == "section")
            ):
                return False
            one, other = self._largest_child(one), self._largest_child(other)
        return one.tag == other.tag

    def _largest_child(self, node: Node) -> Node:
        return max(
            node.children, key=lambda child: self.weights[child].chars, default=node
        )


def _find_orphaned_headings(
    nodes: list[Node], wanted: set[Node], stats: dict[Node, NodeStats]
) -> set[Node]:
    """Return the headings, except the first, whose section content has all been removed."""
    orphaned = set()
    headings = [node for node in nodes if node.tag in HEADING_TAGS and node in wanted]
    for parent in {heading.parent for heading in headings[1:]}:
        section_nodes = []
        for child in reversed(parent.children):
            if child.tag in HEADING_TAGS:
                if section_nodes and wanted.isdisjoint(section_nodes):
                    orphaned.add(child)
                section_nodes = []
            elif stats[child].chars:
                section_nodes.append(child)
    return orphaned.intersection(headings[1:])
