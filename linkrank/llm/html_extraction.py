"""Extract the main text of web pages using a graphical model over their DOM trees.

The model (see `tree_crf`) is trained on a bounded sample of labelled pages. Extraction then parses
each page in full, without a shuffle, and keeps the blocks classified as content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from linkrank.llm import dom
from linkrank.llm.starter_pages import generate_starter_pages
from linkrank.llm.tree_crf import CONTENT, TreeBatch, fit_weights
from linkrank.llm.words import iter_text_slices
from linkrank.llm.workers import prepare_workers
from linkrank.plans.storage import materialize

_HTML_BYTES_PER_BATCH = 1 << 20


def sample_pages(
    pages: DataFrame, max_pages: int = 100, max_page_bytes: int = 200_000
) -> DataFrame:
    """Return a deterministic sample of up to ``max_pages`` distinct pages within the size limit."""
    bucket = pmod(xxhash64("html"), lit(pages.count() + 1))
    sample = pages.filter(
        (bucket < 2 * max_pages) & (octet_length("html") <= max_page_bytes)
    )
    return materialize(
        sample.dropDuplicates(["html"]).orderBy(bucket, "html").limit(max_pages)
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``html, text`` for pages whose markup unambiguously identifies the main text.

    A page qualifies if it has a single article element containing only a title and body text.
    """

    def in_plain_article(trees: TreeBatch) -> np.ndarray:
        is_article = trees.is_a("article")
        in_article = trees.within(is_article)
        is_plain = trees.is_a("h1", "h2", "p", "blockquote", dom.TEXT) & (
            trees.hint == dom.NO_HINT
        )
        n_non_plain = trees.summed(in_article & ~is_plain)[trees.root] - 1
        return (
            in_article
            & (n_non_plain == 0)
            & (trees.summed(in_article & trees.is_a("h1"))[trees.root] > 0)
        )

    return _with_main_text(pages.select("html"), in_plain_article).filter("text <> ''")


def train_content_model(
    labelled_pages: DataFrame | None = None,
    max_pages: int = 1_000,
    n_starter_pages: int = 300,
) -> np.ndarray:
    """Train on the starter pages and up to ``max_pages`` labelled pages, and return the weights.

    Each labelled page has ``html`` and its main ``text``, one block per line. Rows where either is
    null are ignored.
    """
    examples = generate_starter_pages(n_starter_pages)
    if labelled_pages is not None:
        examples += sample_pages(
            labelled_pages.select("html", "text").dropna(), max_pages
        ).collect()
    pages = [dom.parse_page(html) for html, _ in examples]
    labels = [
        _label_main_blocks(page.blocks, text)
        for page, (_, text) in zip(pages, examples, strict=True)
    ]
    return fit_weights(TreeBatch(pages), np.concatenate(labels))


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from ``html``.

    A block is kept if its marginal probability of being content is at least ``threshold``.
    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    blocks are joined with newlines. Null, empty and contentless pages produce an empty string;
    malformed markup is parsed on a best-effort basis. Rows are processed independently, including
    duplicates.
    """
    return _with_main_text(
        pages, lambda trees: trees.marginals(weights)[..., CONTENT].sum(1) >= threshold
    )


def _with_main_text(
    pages: DataFrame, select_nodes: Callable[[TreeBatch], np.ndarray]
) -> DataFrame:
    def extract_texts(html: pa.Array) -> Iterator[str]:
        for batch_slice in iter_text_slices(html, _HTML_BYTES_PER_BATCH):
            parsed_pages = [
                dom.parse_page(page) for page in html[batch_slice].to_pylist()
            ]
            trees = TreeBatch(parsed_pages)
            keep_flags = iter(select_nodes(trees)[trees.is_text].tolist())
            for page in parsed_pages:
                yield "\n".join(
                    compress(page.blocks, list(islice(keep_flags, len(page.blocks))))
                )

    @arrow_udf("STRING")
    def main_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(list(extract_texts(html)), pa.string())

    prepare_workers(pages.sparkSession)
    return pages.withColumn("text", main_text_udf(make_valid_utf8("html")))


def _label_main_blocks(blocks: Sequence[str], main_text: str) -> np.ndarray:
    """Return a boolean mask of the blocks that make up the main text."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    is_main = np.zeros(len(blocks), bool)
    matcher = SequenceMatcher(None, blocks, lines, autojunk=False)
    for start, _, size in matcher.get_matching_blocks():
        is_main[start : start + size] = True
    return is_main
