"""Train the DOM node classifier and use it to extract the main text of each page.

The model predicts the log odds that each DOM node contains main text. Independent predictions
could keep a paragraph inside a dropped sidebar, so the most likely *consistent* labeling is decoded
over the whole tree.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.batches import add_computed_columns, text_or_empty
from starhouse.llm.html.boosting import BoostedTrees
from starhouse.llm.html.dom import Forest, parse_pages
from starhouse.llm.html.features import node_features
from starhouse.llm.html.layouts import generate_synthetic_pages
from starhouse.llm.training import bounded_sample


def train_extractor(
    labelled: DataFrame | None = None,
    max_rows: int = 1000,
    max_bytes: int = 16 << 20,
    made_up: int = 1600,
    trees: int = 100,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train the classifier on ``made_up`` synthetic pages and, if given, on annotated pages.

    ``labelled`` contains the ``html`` and its main ``text``, one block per line. The sample taken
    from it is capped at ``max_rows`` rows and ``max_bytes`` in total.
    """
    examples = generate_synthetic_pages(made_up, seed)
    if labelled is not None:
        pairs = labelled.select(
            *(text_or_empty(name).alias(name) for name in ("html", "text"))
        )
        examples += bounded_sample(pairs, "html", max_rows, max_bytes)
    pages, texts = zip(*examples or [("", "")])
    forest = parse_pages(pages)
    return BoostedTrees(
        node_features(forest), _label_nodes(forest, texts), trees, depth, seed
    )


def extract_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, one block per line.

    Character references are decoded, and whitespace within a block collapses to one space. A single
    ``<br>`` becomes a space, while two in a row end the block. Null pages, empty pages and pages
    without main text yield an empty string. Malformed markup is parsed on a best-effort basis, and
    nesting depth is unlimited. Rows are processed independently, so duplicates get identical
    results. An existing ``text`` column is replaced; other columns are preserved.
    """

    def extract_batch(batch: pa.Array) -> list:
        return [extract_main_texts(batch.to_pylist(), model)]

    return add_computed_columns(
        pages, text_or_empty("html"), extract_batch, "text STRING"
    )


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = parse_pages(pages)
    selected = decode_tree(forest, model.logits(node_features(forest)))
    lines = [[] for _ in pages]
    page_ids = forest.pages().tolist()
    block_ids = forest.block.tolist()
    leaves = np.flatnonzero(
        forest.is_leaf() & (selected | (forest.chars == 0))
    ).tolist()
    for (page, _), runs in groupby(
        leaves, lambda leaf: (page_ids[leaf], block_ids[leaf])
    ):
        lines[page].append(
            _collapse_whitespace("".join(forest.texts[leaf] for leaf in runs))
        )
    return ["\n".join(filter(None, blocks)) for blocks in lines]


def decode_tree(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node selection with the highest total log odds.

    A selected node needs a selected parent, and a selected element needs a selected child. The
    bottom-up pass scores each node as its own log odds plus all positive child scores, or the best
    child score if none is positive. The top-down pass traces those choices from each root with a
    positive score. If selecting and dropping a node score the same, it is dropped.
    """
    levels, parent = forest.levels(), forest.parent
    scores = logits.astype(np.float64)
    child_gains = np.zeros(len(logits))
    best_child_score = np.where(forest.is_leaf(), 0, -np.inf)
    for nodes in levels[::-1]:
        scores[nodes] += child_gains[nodes] + np.minimum(best_child_score[nodes], 0)
        if nodes is not levels[0]:
            np.add.at(child_gains, parent[nodes], np.maximum(scores[nodes], 0))
            np.maximum.at(best_child_score, parent[nodes], scores[nodes])
    selected = scores > 0
    for nodes in levels[1:]:
        best_children = nodes[scores[nodes] == best_child_score[parent[nodes]]]
        selected[best_children[np.diff(parent[best_children], prepend=-1) > 0]] = True
        selected[nodes] &= selected[parent[nodes]]
    return selected


def _label_nodes(forest: Forest, texts: tuple[str, ...]) -> np.ndarray:
    """Return training labels: 1 for nodes whose subtree contains text from a main-text block."""
    targets = [set(map(_collapse_whitespace, text.split("\n"))) for text in texts]
    is_main = np.zeros(len(forest.texts))
    page_ids = forest.pages()
    block_ids = forest.block
    leaves = np.flatnonzero(forest.is_leaf())
    for (page, _), runs in groupby(
        leaves, lambda leaf: (page_ids[leaf], block_ids[leaf])
    ):
        runs = list(runs)
        is_main[runs] = (
            _collapse_whitespace("".join(forest.texts[leaf] for leaf in runs))
            in targets[page]
        )
    return (forest.subtree_sums(is_main * (forest.chars > 0)) > 0).astype(np.float64)


def _collapse_whitespace(text: str) -> str:
    return " ".join(text.split())
