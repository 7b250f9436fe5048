"""Extract main text from HTML with a two-pass block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density.
Short and borderline blocks remain ambiguous, so the second pass labels them from their nearest
classified neighbours, since content and boilerplate both tend to be contiguous. Semantic markup is
used when available. Navigation, adverts and similar elements are always boilerplate, and the
boundaries of a marked-up article count as content, so articles of only short lines are still found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from string import punctuation

from pyspark.sql import DataFrame

from claimyard.llm.html_blocks import (
    ARTICLE,
    MAIN,
    NAMED_CONTENT,
    Block,
    Page,
    split_blocks,
)
from claimyard.llm.support.batches import annotate
from claimyard.llm.support.stop_words import STOP_WORDS

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short_below: int = 70
    long_from: int = 200
    some_stop_words: float = 0.10
    many_stop_words: float = 0.18
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, in_article: bool) -> str:
        """Classify a block in isolation. In an article, only link density can make it ``BAD``."""
        link_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.link_density > link_limit:
            return BAD
        if len(block.text) < self.short_below:
            return SHORT
        words = block.text.lower().split()
        density = sum(
            word.strip(punctuation) in self.stop_words for word in words
        ) / len(words)
        if density < self.some_stop_words:
            return SHORT if in_article else BAD
        is_long = len(block.text) >= self.long_from
        return GOOD if is_long and density >= self.many_stop_words else NEAR_GOOD


def _find_nearest_labels(
    labels: Sequence[str], targets: Iterable[str], default: str
) -> Iterator[tuple[str, str]]:
    """Return each block's nearest preceding and following label in ``targets``, or ``default``."""

    def forward_fill(values: Iterable[str]) -> list[str]:
        return list(
            accumulate(
                values, lambda acc, x: x if x in targets else acc, initial=default
            )
        )

    return zip(forward_fill(labels[:-1]), reversed(forward_fill(reversed(labels[1:]))))


def _resolve_content_flags(
    blocks: list[Block], labels: list[str], in_article: bool
) -> Iterator[bool]:
    """Run the second pass, resolving ambiguous blocks from their nearest classified neighbours."""
    boundary_label = GOOD if in_article else BAD
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    labels = [
        (
            (GOOD if in_article or GOOD in neighbours else BAD)
            if label == NEAR_GOOD
            else label
        )
        for label, neighbours in zip(
            labels, _find_nearest_labels(labels, (GOOD, BAD), boundary_label)
        )
    ]
    for block, label, (before, after) in zip(
        blocks, labels, _find_nearest_labels(labels, (GOOD, BAD), boundary_label)
    ):
        if label != SHORT:
            yield label == GOOD
        elif block.context.heading:
            yield after == GOOD or (in_article and block is blocks[0])
        else:
            yield GOOD in (before, after) if in_article else before == after == GOOD


def _is_boilerplate(block: Block) -> bool:
    context = block.context
    is_title = context.heading and context.claim >= MAIN
    return context.furniture or context.form or (context.header and not is_title)


def _find_article_blocks(page: Page, labels: list[str]) -> list[Block]:
    """Return the blocks marked up as the article, provided they hold enough of the page's prose.

    Falls back to an element that starts with the title and has few link-heavy navigation blocks.
    """
    prose_lengths = [
        len(b.text) * (label in (GOOD, NEAR_GOOD))
        for b, label in zip(page.blocks, labels)
    ]
    for content_level in (ARTICLE, MAIN, NAMED_CONTENT):
        candidates = [
            b
            for b in page.blocks
            if b.context.claim >= content_level and not _is_boilerplate(b)
        ]
        outside_chars = sum(
            size
            for b, size in zip(page.blocks, prose_lengths)
            if b.context.claim < content_level
        )
        if (
            sum(len(b.text) * (1 - b.link_density) for b in candidates)
            > outside_chars / 2**content_level
        ):
            return candidates

    prose_cumsum = list(accumulate(prose_lengths, initial=0))
    nav_cumsum = list(
        accumulate((b.link_density > 0.5 for b in page.blocks), initial=0)
    )
    for section in page.titled:
        prose_chars = prose_cumsum[section.stop] - prose_cumsum[section.start]
        nav_count = nav_cumsum[section.stop] - nav_cumsum[section.start]
        if (
            3 * prose_chars > prose_cumsum[-1]
            and 5 * nav_count < section.stop - section.start
        ):
            return [
                block for block in page.blocks[section] if not _is_boilerplate(block)
            ]
    return []


def extract_main_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the text of a page's content blocks in document order, one per line."""
    page = split_blocks(html)
    labels = [
        BAD if _is_boilerplate(block) else thresholds.label(block, False)
        for block in page.blocks
    ]
    if article := _find_article_blocks(page, labels):
        labels = [thresholds.label(block, True) for block in article]
    blocks = article or page.blocks
    content_flags = _resolve_content_flags(blocks, labels, in_article=bool(article))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_flags) if is_content
    )


def extract_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    *,
    html_column: str = "html",
) -> DataFrame:
    """Add each full page's main ``text`` and its length in code points, ``n_chars``.

    Pages that are null, empty or have no content produce an empty string. Rows are processed
    independently without a shuffle, so ids and URLs are ignored and duplicates get the same result.
    """

    def extract_chunk(chunk: list[bytes]):
        texts = (
            extract_main_text(html.decode(errors="replace"), thresholds)
            for html in chunk
        )
        return ((text, len(text)) for text in texts)

    return annotate(pages, extract_chunk, "text string, n_chars bigint", html_column)
