"""Markup hints for separating boilerplate from a page's main content.

Tags such as ``nav`` and ``footer`` mark boilerplate explicitly. Classes and ids are weaker signals:
``side-effects`` is not a sidebar and ``comments-open`` is not a comment. They only down-weight a
node's text density, which still determines whether the node is kept.
"""

import re
from dataclasses import dataclass

from tenorlake.llm.dom import HEADING_TAGS, TEXT_NODE_TAG, Node

# Density weights for ambiguous and unambiguous boilerplate labels, respectively.
VAGUE, PLAIN = 1 / 4, 1 / 16

_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
# Keywords in classes, ids and roles: boilerplate terms, ambiguous terms that may also label article
# sections, layout-only terms, and article terms.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies footer gdpr header masthead "
    "nav navbar newsletter notice pager pagination popup promo replies share sidebar signup "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising copyright dialog disclaimer discussion foot menu modal navigation recommended "
    "related reply sharing side social".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box container inline inner item left list main outer page panel "
    "reader right section site slot text top unit user wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_KNOWN_WORDS = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS | _LAYOUT_WORDS | _ARTICLE_WORDS
# Headings that identify an unlabelled container as a comment section or an advert.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?\W*)?comments?|replies|leave a (?:comment|reply)|kommentare"
    r"|commentaires|comentarios|advertisement|sponsored|anzeige|publicité|publicidad)[\W\d]*",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" describe the page rather than the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Minimum lead paragraph length. Shorter text after a headline is treated as a byline or date.
_LEAD_CHARS = 60


@dataclass(frozen=True)
class PageHints:
    """Boilerplate and main-content signals extracted from a page's markup.

    ``outside`` and ``in_article`` hold the nodes in boilerplate and article elements, respectively.
    ``labels`` maps each labelled node to its density weight. ``leads`` maps the container of each
    headline's lead paragraph to True, or the headline's own container to False if it has no lead.
    """

    outside: set[Node]
    in_article: set[Node]
    labels: dict[Node, float]
    leads: dict[Node, bool]


def extract_page_hints(nodes: list[Node]) -> PageHints:
    article_nodes = collect_subtree_nodes(
        nodes, set(filter(_has_article_markup, nodes))
    )
    weights = {
        node: weight
        for node in nodes
        if (weight := _label_weight(node, article_nodes)) < 1
    }
    boilerplate_roots = {
        node
        for node in nodes
        if node.tag in _BOILERPLATE_TAGS
        or (node.tag == "header" and not _is_article_header(node, article_nodes))
    }
    wrappers = boilerplate_roots & _find_page_wrappers(nodes)
    boilerplate_nodes = collect_subtree_nodes(nodes, boilerplate_roots - wrappers)
    weights |= dict.fromkeys(wrappers, PLAIN)
    return PageHints(
        boilerplate_nodes,
        article_nodes,
        weights,
        _find_lead_nodes(nodes, boilerplate_nodes),
    )


def collect_subtree_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def is_title(node: Node) -> bool:
    """Check for a heading, or a container that starts with ``h1`` and is not the site banner."""
    begins_with_headline = bool(node.children) and node.children[0].tag == "h1"
    return node.tag in HEADING_TAGS or (
        begins_with_headline and node.parent.parent is not None
    )


def is_comment_thread(node: Node) -> bool:
    """Check for multiple entries that all start with a link, such as a comment's author link."""
    entries = [child for child in node.children if child.tag not in HEADING_TAGS]
    return len(entries) > 1 and all(entry.begins_with_link for entry in entries)


def tokenize_labels(node: Node) -> list[set[str]]:
    """Return a set of lowercase words for each of the node's class, id and role values."""
    if not node.attributes:
        return []
    # Skip heading ids, which are usually generated from the heading text.
    names = ("class", "role") if node.tag in HEADING_TAGS else ("class", "id", "role")
    labels = _STATE_CLASS_PATTERN.sub(
        "", " ".join(node.attributes.get(name, "") for name in names)
    )
    return [
        {word.lower() for word in _WORD_PATTERN.findall(label) if word[1:]}
        for label in labels.split()
    ]


def _label_weight(node: Node, article_nodes: set[Node]) -> float:
    if node.tag == TEXT_NODE_TAG:
        return 1
    # By HTML convention, a nested article is a reader comment.
    if node.tag == "form" or (node.tag == "article" and node.parent in article_nodes):
        return PLAIN
    if node.tag in ("div", "section"):
        has_comment_blocks = is_comment_thread(node) and node.children[-1].tag in (
            "article",
            "div",
            "section",
        )
        if has_comment_blocks or _BOILERPLATE_HEADING_PATTERN.fullmatch(
            node.first_text[:_LEAD_CHARS]
        ):
            return PLAIN
    weight = 1
    for words in tokenize_labels(node):
        if "header" in words and _is_article_header(node, article_nodes):
            continue
        if words & _BOILERPLATE_WORDS and words <= _KNOWN_WORDS:
            return PLAIN
        if words & _BOILERPLATE_WORDS or words & _AMBIGUOUS_WORDS:
            weight = VAGUE
    return weight


def _has_article_markup(node: Node) -> bool:
    return node.tag == "article" or node.attributes.get("itemprop") == "articleBody"


def _is_article_header(node: Node, article_nodes: set[Node]) -> bool:
    return node in article_nodes or any(
        words & _ARTICLE_WORDS for words in tokenize_labels(node)
    )


def _find_page_wrappers(nodes: list[Node]) -> set[Node]:
    """Find nodes containing ``h1`` or ``main`` and most non-link text, e.g. an unclosed tag."""
    non_link_chars = {node: len(node.text) - node.link_chars for node in nodes}
    landmark_nodes = {node for node in nodes if node.tag in ("h1", "main")}
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        if node in landmark_nodes:
            landmark_nodes.add(node.parent)
    return {
        node
        for node in landmark_nodes
        if 2 * non_link_chars[node] > non_link_chars[nodes[0]]
    }


def _find_lead_nodes(
    nodes: list[Node], boilerplate_nodes: set[Node]
) -> dict[Node, bool]:
    leads, headline, search_scope = {}, None, set()
    for node in nodes:
        if node in boilerplate_nodes:
            continue
        if node.tag == "h1":
            headline, container = node, node.parent
            leads[headline] = container, False
            search_scope = (
                {container, container.parent}
                if container.parent and is_title(container)
                else {container}
            )
        elif node.parent in search_scope:
            search_scope.add(node)
            if len(node.text) - node.link_chars >= _LEAD_CHARS:
                # Treat an element whose only child is this text as a paragraph.
                container = (
                    node.parent.parent
                    if len(node.parent.children) == 1
                    else node.parent
                )
                leads[headline], search_scope = (container, True), set()
    return dict(leads.values())
