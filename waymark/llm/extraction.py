"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has one of three states: a wrapper around the article (frame), article content, or boilerplate (clutter).
Learned potentials couple each node's state to its parent's, so a short line inside the article is kept and a long
comment is dropped with the rest of its thread. Sum-product inference gives the exact marginal probability that each
block is article content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import map_values, map_text_batches, sanitize_text
from waymark.llm.dom import Node, parse_page
from waymark.llm.page_features import extract_node_features
from waymark.llm.tree_model import (
    Forest,
    TreeModel,
    fit_tree_model,
    merge_parent_indices,
)

_STATES = _FRAME, _ARTICLE, _CLUTTER = range(3)
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "probability": pa.float64()})
)
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class ContentExtractor:
    """Column functions for extracting content from full HTML pages.

    Null pages and pages without visible text have no blocks.
    """

    model: TreeModel

    def blocks(self, html: str) -> Column:
        """Return each visible block's ``text`` and ``probability`` of being article content, in document order.

        Character references are decoded and whitespace is collapsed. Block elements and line breaks end a block.
        """
        return_type = "array<struct<text: string, probability: double>>"
        return map_text_batches(
            sanitize_text(html), self._scorer, return_type, _BATCH_BYTES
        )

    def main_text(self, html: str, min_probability: float = 0.5) -> Column:
        """Return the article's blocks, one per line, or an empty string if there are none."""
        article_blocks = F.filter(
            self.blocks(html), lambda block: block["probability"] >= min_probability
        )
        return F.array_join(article_blocks["text"], "\n")

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        get_potential = lru_cache(2**14)(
            lambda node_features: self.model.potential(node_features.features())
        )

        def score_batch(pages: pa.Array) -> pa.Array:
            trees = list(map(parse_page, pages.to_pylist()))
            forest = Forest(
                merge_parent_indices([node.parent for node in tree] for tree in trees)
            )
            potentials = np.array(
                [
                    get_potential(node_features)
                    for tree in trees
                    for node_features in extract_node_features(tree)
                ]
            )
            marginals = iter(
                forest.edge_marginals(potentials)[:, :, _ARTICLE].sum(axis=1).tolist()
            )
            return pa.array(
                [
                    [(n.text, p) for n, p in zip(tree, marginals) if n.text]
                    for tree in trees
                ],
                _BLOCKS_ARROW_TYPE,
            )

        return score_batch


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_000
) -> ContentExtractor:
    """Train an extractor on rows of ``html`` and ``main_text``, where ``main_text`` has one article block per line.

    At most ``max_pages`` pages are sampled by hash. Rows with nulls are dropped, and at least one row must remain.
    """
    pages_df = labelled_pages.select("html", "main_text").dropna()
    sample_df = pages_df.orderBy(F.xxhash64("html", "main_text")).limit(max_pages)
    tree_type = "array<struct<parent: int, features: array<string>, state: int>>"
    labeled_tree = map_values(
        F.array(sanitize_text("html"), sanitize_text("main_text")),
        lambda: _build_labeled_tree,
        tree_type,
    )
    trees = sorted(tree for (tree,) in sample_df.select(labeled_tree).collect())
    if not trees:
        raise ValueError("There are no labelled pages to learn from")
    parents = merge_parent_indices([node.parent for node in tree] for tree in trees)
    features, states = zip(
        *((tuple(node.features), node.state) for tree in trees for node in tree)
    )
    return ContentExtractor(fit_tree_model(parents, features, states, len(_STATES)))


def _build_labeled_tree(page: list[str]) -> list[tuple[int, tuple[str, ...], int]]:
    html, main_text = page
    nodes = parse_page(html)
    labeled_nodes = zip(
        nodes,
        extract_node_features(nodes),
        _assign_node_states(nodes, main_text.split("\n")),
    )
    return [
        (node.parent, node_features.features(), state)
        for node, node_features, state in labeled_nodes
    ]


def _assign_node_states(nodes: list[Node], main_blocks: list[str]) -> list[int]:
    """Label each node by aligning the text leaves with the article's blocks.

    The article is rooted at the lowest common ancestor of the matched leaves.
    """
    leaf_indices = [idx for idx, node in enumerate(nodes) if node.text]
    match_counts = [0] * len(nodes)
    matcher = SequenceMatcher(
        None,
        [nodes[leaf_idx].text for leaf_idx in leaf_indices],
        main_blocks,
        autojunk=False,
    )
    for start, _, size in matcher.get_matching_blocks():
        for leaf_idx in leaf_indices[start : start + size]:
            match_counts[leaf_idx] = 1
    for idx in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[idx].parent] += match_counts[idx]
    wrapper_indices = {
        node.parent
        for node, count in zip(nodes, match_counts)
        if count == match_counts[0] > 0
    }
    return [
        _FRAME if idx in wrapper_indices else _ARTICLE if count else _CLUTTER
        for idx, count in enumerate(match_counts)
    ]
