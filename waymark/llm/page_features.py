"""Extract markup, text and position features for each DOM node. The model learns their weights."""

import re
from collections import defaultdict
from typing import NamedTuple

from waymark.llm.dom import TEXT_NODE_TAG, Node

# Tag names and class, id and role keywords that identify each category of page section.
_CATEGORY_KEYWORDS = {
    "clutter": frozenset(
        "ad ads adsbygoogle advert advertisement advertising alert aside banner branding breadcrumb breadcrumbs "
        "colophon comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
        "disclaimer discussion disqus feedback foot footer form gdpr legal login mainmenu masthead menu modal nav "
        "navbar navigation newsletter notice pager pagination popup privacy promo rail reactions recommended related "
        "replies reply respond responses search secondary share sharing side sidebar signup social sponsor sponsored "
        "subscribe toolbar topbar topnav trending widget".split()
    ),
    "header": frozenset("head header top".split()),
    "content": frozenset("article content entry main post story".split()),
}
# Matches the tokens in "site-footer" and "cookieBanner", but not the letters in a generated name such as "x7ad3f".
_NAME_TOKEN_PATTERN = re.compile(r"(?<![a-z\d])[a-z]++(?!\d+[a-z])|[A-Z][a-z]+|[A-Z]+")


class NodeFeatures(NamedTuple):
    """Features of a single DOM node.

    ``mark`` is the node's own category and ``zone`` is its category after inheritance. ``to_core``, ``to_story`` and
    ``to_opening`` give its position relative to the likely article body, the article container and the title's parent
    element, respectively. ``opening`` describes the title's parent and is empty if the page has no title.
    """

    tag: str
    mark: str
    zone: str
    to_core: str
    to_story: str
    to_opening: str
    linked_thirds: int
    size_class: int
    is_usual: bool
    is_whole_page: bool
    page_has_landmark: bool
    opening: str

    def features(self) -> tuple[str, ...]:
        if not self.size_class:
            return ("empty",)
        return (
            f"leaf={self.tag.startswith(TEXT_NODE_TAG)}",
            f"tag={self.tag}",
            f"usual={self.is_usual},{self.tag}",
            f"mark={self.mark},{self.zone}",
            f"zone={self.zone}",
            f"landmark={self.page_has_landmark},{self.zone}",
            f"story={self.to_story},{bool(self.opening)}",
            f"opening={self.opening},{self.to_opening}",
            f"opening={self.opening},{self.to_opening},{self.zone}",
            f"place={self.to_core},{self.to_story}",
            f"place={self.to_core},{self.to_story},{self.zone}",
            f"links={self.linked_thirds},{self.to_story}",
            f"links={self.linked_thirds},{self.zone}",
            f"size={self.size_class},{self.zone}",
            f"whole={self.is_whole_page},{self.zone}",
        )


def extract_node_features(nodes: list[Node]) -> list[NodeFeatures]:
    """Return the features of each node.

    ``is_usual`` is true if the node and its siblings with the same tag and names contain most of the parent's text.
    """
    char_counts, link_char_counts, last_descendants = _compute_subtree_totals(nodes)
    category_by_markup = {
        markup: _categorize_element(*markup)
        for markup in {(node.tag, node.names) for node in nodes}
    }
    categories = [category_by_markup[node.tag, node.names] for node in nodes]
    for idx in _find_comment_threads(nodes, char_counts):
        categories[idx] = "thread" if categories[idx] == "none" else categories[idx]
    inherited_categories = _propagate_categories(nodes, categories, char_counts)
    body_idx, article_idx, title_idx = _find_content_containers(
        nodes, inherited_categories, last_descendants
    )
    title_parent_idx = nodes[title_idx].parent if title_idx else body_idx
    num_paragraphs = (
        sum(
            node.parent == title_parent_idx and size > 0
            for node, size in zip(nodes, char_counts)
        )
        - 1
    )
    title_parent_kind = (
        f"{categories[title_parent_idx]}:{min(num_paragraphs, 2)}" if title_idx else ""
    )
    has_landmark = any(
        category == "content" and node.text
        for node, category in zip(nodes, inherited_categories)
    )
    chars_by_sibling_group: dict[tuple, int] = defaultdict(int)
    for node, size in zip(nodes, char_counts):
        chars_by_sibling_group[node.parent, node.tag, node.names] += size

    def get_relative_position(idx: int, other_idx: int) -> str:
        if idx <= other_idx <= last_descendants[idx]:
            return "same" if idx == other_idx else "above"
        return (
            "before"
            if idx < other_idx
            else "inside" if idx <= last_descendants[other_idx] else "after"
        )

    return [
        NodeFeatures(
            f"{TEXT_NODE_TAG}:{nodes[parent].tag}" if text else tag,
            categories[idx],
            inherited_categories[idx],
            get_relative_position(idx, body_idx),
            get_relative_position(idx, article_idx),
            (
                "own"
                if text and title_parent_idx in (parent, nodes[parent].parent)
                else get_relative_position(idx, title_parent_idx)
            ),
            (3 * link_char_counts[idx] + size // 2) // (size or 1),
            min((size.bit_length() + 1) // 2, 6),
            2 * chars_by_sibling_group[parent, tag, names] > char_counts[parent],
            size == char_counts[0],
            has_landmark,
            title_parent_kind,
        )
        for idx, ((tag, parent, names, text, _), size) in enumerate(
            zip(nodes, char_counts)
        )
    ]


def _compute_subtree_totals(
    nodes: list[Node],
) -> tuple[list[int], list[int], list[int]]:
    """Return the character count, link character count and last descendant index of each node's subtree."""
    char_counts = [len(node.text) for node in nodes]
    link_char_counts = [node.link_chars for node in nodes]
    last_descendants = list(range(len(nodes)))
    for idx in range(len(nodes) - 1, 0, -1):
        parent = nodes[idx].parent
        char_counts[parent] += char_counts[idx]
        link_char_counts[parent] += link_char_counts[idx]
        last_descendants[parent] = max(last_descendants[parent], last_descendants[idx])
    return char_counts, link_char_counts, last_descendants


def _categorize_element(tag: str, names: str) -> str:
    tokens = [tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(names))]
    categories = [
        category
        for category, keywords in _CATEGORY_KEYWORDS.items()
        if not keywords.isdisjoint(tokens)
    ] or ["none"]
    return "mixed" if categories == ["clutter", "content"] else categories[0]


def _find_comment_threads(nodes: list[Node], char_counts: list[int]) -> list[int]:
    """Return the indices of elements that consist mostly of multiple posts.

    A post is a short line, such as an author name, followed by more text.
    """
    post_sizes_by_parent: dict[int, list[int]] = defaultdict(list)
    first_line_length = None
    for node, size in zip(reversed(nodes), reversed(char_counts)):
        if node.text:
            first_line_length = (
                len(node.text)
                if len(node.text) < 40 and not nodes[node.parent].tag.startswith("h")
                else None
            )
        elif (
            first_line_length
            and size > first_line_length
            and node.tag in ("article", "div", "li")
        ):
            post_sizes_by_parent[node.parent].append(size)
    return [
        parent
        for parent, sizes in post_sizes_by_parent.items()
        if len(sizes) > 1 and 2 * sum(sizes) > char_counts[parent]
    ]


def _propagate_categories(
    nodes: list[Node], categories: list[str], char_counts: list[int]
) -> list[str]:
    """Propagate categories down the tree and return each node's inherited category.

    Categories on layout wrappers are ignored, such as "with-sidebar" around the title and much of the page's text, or
    "main" around an article with a title.
    """
    contains_title = [node.tag in ("h1", "main") for node in nodes]
    contains_article = [False] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        tag, parent = nodes[idx].tag, nodes[idx].parent
        contains_title[parent] |= contains_title[idx]
        contains_article[parent] |= contains_article[idx] or (
            tag == "article" and contains_title[idx]
        )
    inherited_categories = ["none"]
    for idx in range(1, len(nodes)):
        parent_category = inherited_categories[nodes[idx].parent]
        category = categories[idx]
        if category == "mixed":
            category = "content" if contains_title[idx] else "clutter"
        is_wrapper = (
            category == "clutter"
            and contains_title[idx]
            and 3 * char_counts[idx] > char_counts[0]
        )
        is_wrapper |= category == "content" and contains_article[idx]
        should_inherit = (
            is_wrapper
            or category == "none"
            or parent_category == "clutter"
            or (category, parent_category) == ("header", "content")
        )
        inherited_categories.append(parent_category if should_inherit else category)
    return inherited_categories


def _find_content_containers(
    nodes: list[Node], inherited_categories: list[str], last_descendants: list[int]
) -> tuple[int, int, int | None]:
    """Return the indices of the article body, the article container and the title (None if there is no title).

    The body is the element with the most weighted non-link text in its own paragraphs. The container is the lowest
    common ancestor of the body and the title.
    """
    category_weights = {
        "clutter": 0.001,
        "header": 0.1,
        "thread": 0.1,
        "none": 1,
        "content": 5,
    }
    content_scores = [0.0] * len(nodes)
    for node, category in zip(nodes, inherited_categories):
        if node.text:
            parent_node = nodes[node.parent]
            text_score = (len(node.text) - node.link_chars) * category_weights[category]
            content_scores[node.parent] += text_score * (
                0.9 if parent_node.tag == "p" else 1
            )
            if parent_node.parent >= 0:
                content_scores[parent_node.parent] += text_score * (
                    1 if parent_node.tag == "p" else 0.7
                )
                content_scores[parent_node.parent] += (
                    200 * category_weights[category] * (parent_node.tag == "h1")
                )
    body_idx = article_idx = max(range(len(nodes)), key=content_scores.__getitem__)
    title_indices = [
        idx
        for idx in range(last_descendants[body_idx] + 1)
        if nodes[idx].tag == "h1" and inherited_categories[idx] in ("none", "content")
    ]
    while title_indices and article_idx > title_indices[-1]:
        article_idx = nodes[article_idx].parent
    return body_idx, article_idx, max(title_indices, default=None)
