"""Main-text extraction: score each DOM node with boosted trees, then decode the labels jointly.

A node is labelled positive if its subtree contains any article text. Classifying nodes
independently could select a long reader comment inside a rejected thread. Decoding instead finds
the highest-scoring set of nodes in which every selected node has a selected parent, and every
selected element has a selected child.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from comanda.llm.batches import (
    with_batch_columns,
    binary_array,
    chunks,
    to_byte_buffers,
    map_batches,
    to_utf8_text,
)
from comanda.llm.web.boosting import BoostedTrees, fit_boosted_trees
from comanda.llm.web.dom import parse_page
from comanda.llm.web.features import Forest, node_features

BLOCK_SEPARATOR = "\n\n"


def fit_content_model(
    labelled_df: DataFrame,
    max_nodes: int = 160_000,
    html_col: str = "html",
    text_col: str = "text",
) -> BoostedTrees:
    """Train on pages with known main text, such as ``layouts.generate_synthetic_pages`` output.

    A text run is labelled as content if it equals a block of the known text. Pages are parsed on
    the executors, and the trees are fitted to a hash-based sample of at most ``max_nodes`` nodes.
    Nulls are treated as empty. Raises ``ValueError`` if no page contains any text to train on.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            feature_matrix, labels = build_training_examples(
                batch["html"].to_pylist(), batch["text"].to_pylist()
            )
            offsets = (
                np.arange(len(labels) + 1)
                * feature_matrix.itemsize
                * len(feature_matrix)
            )
            features = binary_array(feature_matrix.T.tobytes(), offsets).cast(
                pa.binary()
            )
            yield pa.record_batch({"features": features, "label": labels})

    pages_df = labelled_df.select(
        to_utf8_text(html_col).alias("html"), to_utf8_text(text_col).alias("text")
    )
    nodes_df = map_batches(
        pages_df, featurize_batches, "features binary, label boolean"
    )
    sample = nodes_df.orderBy(xxhash64("features"), "label").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("The labelled pages hold no text to learn from")
    feature_rows = (
        to_byte_buffers(sample["features"].combine_chunks())[0]
        .view("f4")
        .reshape(len(sample), -1)
    )
    return fit_boosted_trees(
        np.ascontiguousarray(feature_rows.T), sample["label"].to_numpy()
    )


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, joined by blank lines.

    Null or empty HTML and pages without an article produce empty text. Malformed markup is parsed
    as a browser would, and long pages are not truncated. A subtree that scores exactly zero is
    dropped. Duplicate rows are preserved. Other columns pass through, except that an existing
    ``text`` column is replaced. An empty input produces an empty result. No shuffle is required.
    """

    def extract_batches(html_batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in html_batches:
            yield (extract_batch_texts(batch.to_pylist(), model),)

    return with_batch_columns(
        pages_df, to_utf8_text(html_col), "text string", extract_batches
    )


def extract_batch_texts(documents: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each HTML document in a batch."""
    forest = Forest.of([parse_page(html) for html in documents])
    is_selected = decode(forest, model.log_odds(node_features(forest)))
    content_nodes = np.flatnonzero(is_selected & (forest.chars > 0))
    return [
        BLOCK_SEPARATOR.join([forest.texts[node] for node in page_nodes.tolist()])
        for page_nodes in np.split(
            content_nodes, np.searchsorted(content_nodes, forest.offsets[1:-1])
        )
    ]


def build_training_examples(
    documents: Sequence[str], articles: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix and labels for all nodes whose subtree contains text."""
    pages = [parse_page(html) for html in documents]
    article_blocks = [
        set(article.split(BLOCK_SEPARATOR)) - {""} for article in articles
    ]
    is_content = [
        text in blocks
        for page, blocks in zip(pages, article_blocks)
        for text in page.texts
    ]
    forest = Forest.of(pages)
    has_text = forest.upward(forest.chars) > 0
    labels = forest.upward(np.array(is_content), np.logical_or)
    return node_features(forest)[:, has_text], labels[has_text]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring consistent set of nodes, using dynamic programming.

    ``best_score`` is computed bottom-up as the maximum score of a subtree whose root is selected:
    the root's own score plus that of its positive-scoring children, or of its best child if none
    is positive.
    """
    best_score = np.where(forest.chars > 0, log_odds, -np.inf)
    positive_child_sum = np.zeros(len(best_score))
    max_child_score = np.full(len(best_score), -np.inf)
    for nodes in reversed(forest.levels):
        parents = forest.parents[nodes]
        np.add.at(positive_child_sum, parents, np.maximum(best_score[nodes], 0))
        np.maximum.at(max_child_score, parents, best_score[nodes])
        best_score[parents] = (
            log_odds[parents]
            + positive_child_sum[parents]
            + np.minimum(max_child_score[parents], 0)
        )

    is_selected = best_score > 0
    for nodes in forest.levels:
        parents = forest.parents[nodes]
        fallback_nodes = nodes[
            (positive_child_sum[parents] == 0)
            & (best_score[nodes] == max_child_score[parents])
        ]
        is_selected[
            fallback_nodes[
                np.unique(forest.parents[fallback_nodes], return_index=True)[1]
            ]
        ] = True
        is_selected[nodes] &= is_selected[parents]
    return is_selected
