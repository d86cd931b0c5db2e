"""Extract the main text of web pages using shallow text features (based on Kohlschütter et al., 2010).

Each page is parsed into text blocks, which a decision tree classifies as content or boilerplate. The features are
the word count and link density of the block and its two neighbours, plus a few flags for the surrounding markup.
The flags are needed to distinguish a one-word paragraph from an ad.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.llm.buffers import lengths_to_offsets, slice_ranges
from variantry.llm.decision_tree import Tree, fit_tree, predict
from variantry.llm.html_blocks import compute_block_features, extract_text_blocks
from variantry.llm.rows import utf8_bytes, text_or_empty

BLOCK_SEPARATOR = "\n\n"


def train_block_classifier(
    train_df: DataFrame, max_pages: int = 1000, max_depth: int = 10, min_leaf: int = 5
) -> Tree:
    """Fit a block classifier on labelled pages, where ``main_text`` holds the content blocks of ``html``.

    Samples at most ``max_pages`` by hash. Nulls count as empty. With no training blocks, the tree rejects every block.
    """
    pages = train_df.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    features = [compute_block_features([])]
    labels = []
    for html, main_text in pages.orderBy(F.xxhash64("html", "main_text")).take(
        max_pages
    ):
        blocks, content_texts = extract_text_blocks(html), set(
            main_text.split(BLOCK_SEPARATOR)
        )
        features.append(compute_block_features(blocks))
        labels.extend(block.text in content_texts for block in blocks)
    return fit_tree(
        np.concatenate(features), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``: all blocks of ``html`` that ``tree`` classifies as content, in order, separated by blank lines.

    Null, empty and boilerplate-only pages produce an empty string, never null. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently with no shuffle, so ids and duplicate rows have no effect.
    """

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (
                text
                for rows in slice_ranges(htmls)
                for text in _extract_main_texts(htmls[rows], tree)
            ),
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf(utf8_bytes("html")))


def _extract_main_texts(htmls: pa.Array, tree: Tree) -> Iterator[str]:
    pages = [
        extract_text_blocks(html.decode(errors="replace")) for html in htmls.to_pylist()
    ]
    is_content = predict(
        tree, np.concatenate([compute_block_features(blocks) for blocks in pages])
    )
    for blocks, offset in zip(
        pages, lengths_to_offsets([len(blocks) for blocks in pages])
    ):
        yield BLOCK_SEPARATOR.join(
            block.text for block in compress(blocks, is_content[offset:])
        )
