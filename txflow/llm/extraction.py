"""Extract the main text of web pages with a two-pass block classifier (Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density,
leaving short and doubtful blocks unresolved. In the second pass these inherit the label of their
nearest resolved neighbours. Markup hints are used where available: blocks in boilerplate such as
menus and adverts are always bad, and the remaining blocks in the article container are good. If the
container was only inferred, blocks outside it go through the usual two passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from txflow.llm.columns import text_or_empty
from txflow.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    UNMARKED,
    Block,
    parse_blocks,
)
from txflow.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
SHORT = "short"
DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    good_length: int = 150
    doubtful_stop_share: float = 0.1
    good_stop_share: float = 0.2
    max_link_share: float = 0.33
    max_link_share_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> str:
        """Classify a block without context. Article blocks are rejected only for link density."""
        in_article = block.zone == ARTICLE
        max_link_density = (
            self.max_link_share_in_article if in_article else self.max_link_share
        )
        if block.zone == FURNITURE or block.link_chars > max_link_density * len(
            block.text
        ):
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.good_stop_share
            and len(block.text) >= self.good_length
        ):
            return GOOD
        return (
            DOUBTFUL
            if in_article or stop_word_density >= self.doubtful_stop_share
            else BAD
        )


def extract_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add ``text`` (the main content of ``html``, one line per block) and ``n_chars`` columns.

    Only ``html`` is read, without truncation, so other columns may be null. Null or empty pages and
    pages without an article produce empty text. Duplicate rows produce identical results. Existing
    output columns are overwritten and other columns are unchanged. Empty input gives empty output.
    """

    @arrow_udf("string")
    def extract_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py(), thresholds) for page in batch), pa.string()
        )

    text_df = pages_df.withColumn("text", extract_udf(text_or_empty("html")))
    return text_df.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the text of a page's content blocks, joined by newlines."""
    blocks = parse_blocks(html)
    labelled = [(block, thresholds.label(block)) for block in blocks]
    if any(block.zone == ARTICLE for block in blocks):
        # An advert or a list of links interrupts an article, but doesn't end it.
        labelled = [
            (block, label if label == BAD or block.zone == UNMARKED else GOOD)
            for block, label in labelled
        ]
    return "\n".join(_select_content_texts(labelled))


def _select_content_texts(labelled: Iterable[tuple[Block, str]]) -> Iterator[str]:
    """Yield the text of good blocks and of unresolved blocks promoted by a good neighbour."""
    runs = [
        list(run) for _, run in groupby(labelled, lambda pair: pair[1] in (GOOD, BAD))
    ]
    for i, run in enumerate(runs):
        if run[0][1] in (GOOD, BAD):
            yield from (block.text for block, label in run if label == GOOD)
            continue
        prev_block, prev_label = runs[i - 1][-1] if i else (None, BAD)
        next_block, next_label = runs[i + 1][0] if i + 1 < len(runs) else (None, BAD)
        if prev_label == next_label:
            promoted = run if prev_label == GOOD else []
        elif prev_label == GOOD:
            promoted = run[: _count_promoted_blocks(run, prev_block, frozenset())]
        else:
            promoted = run[
                len(run) - _count_promoted_blocks(run[::-1], next_block, HEADINGS) :
            ]
        yield from (block.text for block, _ in promoted)


def _count_promoted_blocks(
    run: list[tuple[Block, str]], good_block: Block, promotable_tags: frozenset[str]
) -> int:
    """Count the blocks to promote, from the start of ``run`` through the last qualifying block."""
    qualifying_distances = (
        distance
        for distance, (block, label) in enumerate(run, 1)
        if label == DOUBTFUL
        or block.element.tag in promotable_tags
        or (
            block.element.tag == "p"
            and block.element.parent is good_block.element.parent
        )
    )
    return max(qualifying_distances, default=0)
