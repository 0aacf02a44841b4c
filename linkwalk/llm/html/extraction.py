"""Train the block classifier on labelled pages, and extract the main text of every page."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwalk.llm import batches
from linkwalk.llm.columns import text_or_empty
from linkwalk.llm.html.blocks import (
    LABEL_ATTRIBUTE,
    N_RELATIONS,
    Block,
    extract_block_features,
    extract_leaf_blocks,
    relations,
)
from linkwalk.llm.html.crf import Chain, ChainModel, fit_crf
from linkwalk.llm.html.layouts import generate_page
from linkwalk.llm.training import SampleLimit, sample_texts

# Patterns that detect labelled pages, in priority order: manual annotations, then semantic markup.
_LABEL_PATTERNS = (
    rf"(?i){LABEL_ATTRIBUTE}\s*=\s*[\"']?(main|other)\b",
    r"(?i)<article\b",
)


def train_extractor(
    pages: DataFrame,
    limit: SampleLimit = SampleLimit(400, 8 << 20),
    n_layouts: int = 1200,
    seed: int = 0,
) -> ChainModel:
    """Fit the CRF on a sample of the labelled ``html`` pages.

    Labels come from manual annotations (``data-label="main"`` or ``"other"``), or are inferred from
    the markup if the page has an ``article`` element. Unlabelled and null pages are ignored.

    Args:
        limit: Maximum sample size. Manually labelled pages are sampled first.
        n_layouts: Number of synthetic pages in common layouts to add to the training set.
    """
    candidates = pages.select(F.lit(0).alias("doc_id"), F.col("html").alias("text"))
    sampled, chains = [], []
    for is_labelled in map(F.col("text").rlike, _LABEL_PATTERNS):
        budget = SampleLimit(
            limit.rows - len(sampled),
            limit.bytes - sum(len(html.encode()) for html in sampled),
        )
        sampled += sorted(
            sample_texts(candidates.where(is_labelled), budget, seed)
            .toArrow()["text"]
            .to_pylist()
        )
        candidates = candidates.where(~is_labelled)
    for html in [*sampled, *(generate_page(seed + i) for i in range(n_layouts))]:
        blocks = extract_leaf_blocks(html)
        if labels := block_labels(blocks):
            chains.append(
                Chain(extract_block_features(blocks), relations(blocks), labels)
            )
    return fit_crf(chains, N_RELATIONS)


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, and its length in code points as ``n_chars``.

    Blocks classified as main content are joined in page order by single spaces, with character
    references decoded. A page that is null, empty or has no main content yields an empty string.
    Malformed HTML is parsed on a best-effort basis. No shuffle is needed. Each page is loaded fully
    in one task, using about a kilobyte of memory per element.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in htmls.to_pylist()], pa.string()
        )

    extracted = pages.withColumn(
        "text", batches.map_texts(extract_batch, "string", text_or_empty("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text from a single page."""
    blocks = extract_leaf_blocks(html, model.weights)
    labels = model.decode(extract_block_features(blocks), relations(blocks))
    return " ".join(
        block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
    )


def block_labels(blocks: list[Block]) -> list[bool]:
    """Flag main-text blocks from annotations, falling back to markup. Return ``[]`` if unlabelled."""
    elements = [block.element for block in blocks]
    if any(element.label in ("main", "other") for element in elements):
        return [element.label == "main" for element in elements]
    labels = [
        "in:article" in element.context and not element.is_aside for element in elements
    ]
    return labels if any(labels) else []
