"""Main text extraction from web pages using a tree-structured conditional random field (CRF) over the DOM.

Each node is classified as an article wrapper, article content or boilerplate. Parent-child potentials let context
influence the labels: a two-word paragraph is kept because it is inside the article, while a long user comment is
dropped along with its section. Belief propagation over the tree gives each text block's exact marginal probability of
being content.

Training pages are labelled with attributes: ``data-label="main"`` on the element enclosing the article, and
``data-label="skip"`` on any boilerplate inside it.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from kerbflow.llm.dom import Node, parse
from kerbflow.llm.dom_features import extract_node_features
from kerbflow.llm.selection import SampleLimit
from kerbflow.llm.tasks import map_slices, sanitize_text
from kerbflow.llm.tree_crf import Tree, TreeCrf, train_tree_crf

# Limit on the labelled pages collected to the driver for training.
TRAINING_SAMPLE = SampleLimit(max_texts=2_000, max_bytes=32 * 2**20)

WRAPPER, CONTENT, BOILERPLATE = STATES = range(3)


def train_content_model(
    labelled_pages: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE
) -> TreeCrf:
    """Train the CRF on a sample of the ``html`` column. Raises ``ValueError`` if the sample is empty."""
    pages = [parse(page) for page in sample_limit.texts(labelled_pages, "html")]
    if not pages:
        raise ValueError("there are no labelled pages to train on")
    states = [state for nodes in pages for state in pop_labels(nodes)]
    return train_tree_crf(
        [_build_feature_tree(nodes) for nodes in pages], states, len(STATES)
    )


def extract_main_text(
    pages: DataFrame, model: TreeCrf, threshold: float = 0.5
) -> DataFrame:
    """Extract the main text from the ``html`` column, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks with a content probability of at least ``threshold`` are joined in page order, separated by blank lines.
    The text is empty if no block qualifies or the HTML is null. Malformed HTML is parsed on a best-effort basis.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["page_id"],
                batch["url"],
                extract_main_text_batch(batch["html"].to_pylist(), model, threshold),
            ]

    input_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    extracted_df = map_slices(
        input_df, process_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_main_text_batch(
    pages: Sequence[str], model: TreeCrf, threshold: float = 0.5
) -> list[str]:
    """Return the main text of each HTML string in ``pages``."""
    parsed = [parse(page) for page in pages]
    marginals = model.marginals([_build_feature_tree(nodes) for nodes in parsed])
    # Text nodes are never wrappers, so normalize over the other two states only.
    content_mask = iter(
        marginals[:, CONTENT]
        >= threshold * (marginals[:, CONTENT] + marginals[:, BOILERPLATE])
    )
    return [
        "\n\n".join(
            node.text
            for node, is_content in zip(nodes, content_mask)
            if is_content and node.text
        )
        for nodes in parsed
    ]


def pop_labels(nodes: list[Node]) -> list[int]:
    """Return each node's state, removing the ``data-label`` attributes in place to prevent label leakage."""
    states = []
    for node in nodes:
        parent_state = states[node.parent] if states else BOILERPLATE
        states.append(
            {"main": CONTENT, "skip": BOILERPLATE}.get(
                node.attributes.pop("data-label", None), parent_state
            )
        )
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != BOILERPLATE and states[nodes[i].parent] == BOILERPLATE:
            states[nodes[i].parent] = WRAPPER
    return states


def _build_feature_tree(nodes: list[Node]) -> Tree:
    return [node.parent for node in nodes], extract_node_features(nodes)
