"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The rules follow Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011),
and also use semantic elements such as ``<article>`` and ``<nav>`` when present.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.batches import map_texts
from rollcall.llm.html_blocks import FURNITURE, PLAIN, Block, split_blocks
from rollcall.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near-good"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Rules and thresholds for classifying blocks as content or boilerplate.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Return the text of the good blocks in document order, separated by blank lines."""
        blocks = split_blocks(html)
        labels = [self.classify(block) for block in blocks]
        zone = _find_content_zone(blocks, labels)
        labels = [
            label if block.zone >= zone else BAD for block, label in zip(blocks, labels)
        ]
        keep_mask = _classify_by_context(blocks, labels)
        return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)

    def classify(self, block: Block) -> str:
        """Classify a block without considering its neighbours (first pass).

        Inside an article or ``<main>``, a block with low stop word density is near-good rather
        than bad, since it may be a table, code or text in another language.
        """
        in_content_zone = block.zone != PLAIN
        link_limit = (
            self.max_article_link_density if in_content_zone else self.max_link_density
        )
        if block.zone == FURNITURE or block.link_chars > link_limit * len(block.text):
            return BAD
        if not in_content_zone and "\N{COPYRIGHT SIGN}" in block.text:
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = [word.strip(punctuation) for word in block.text.lower().split()]
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            NEAR_GOOD
            if in_content_zone or stop_density >= self.low_stop_density
            else BAD
        )


def _find_content_zone(blocks: list[Block], labels: list[str]) -> int:
    """Return the most specific zone containing the content: ``ARTICLE``, ``MAIN`` or ``PLAIN``.

    A zone with no good block and under a fifth of the candidate text is skipped as a teaser.
    """
    candidates = [
        (block, label) for block, label in zip(blocks, labels) if label != BAD
    ]
    total_chars = sum(len(block.text) for block, _ in candidates)
    for zone in sorted({block.zone for block, _ in candidates}, reverse=True):
        in_zone = [
            (len(block.text), label)
            for block, label in candidates
            if block.zone >= zone
        ]
        if (
            any(label == GOOD for _, label in in_zone)
            or 5 * sum(size for size, _ in in_zone) >= total_chars
        ):
            return zone
    return PLAIN


def _find_nearest_blocks(
    labels: list[str], target_labels: tuple[str, ...]
) -> list[list[int]]:
    """For each block, return the index of the nearest block with a target label on each side.

    A side with no such block is omitted.
    """
    neighbours: list[list[int]] = [[] for _ in labels]
    for scan_order in (range(len(labels)), reversed(range(len(labels)))):
        last_match = None
        for index in scan_order:
            if last_match is not None:
                neighbours[index].append(last_match)
            if labels[index] in target_labels:
                last_match = index
    return neighbours


def _classify_by_context(blocks: list[Block], labels: list[str]) -> list[bool]:
    """Return a mask of the blocks to keep (second pass).

    Near-good blocks, then short ones, are reclassified using their nearest good or bad neighbours.
    """
    labels = list(labels)
    no_good_blocks = GOOD not in labels
    for index, neighbours in enumerate(_find_nearest_blocks(labels, (GOOD, BAD))):
        if labels[index] == NEAR_GOOD:
            has_good_neighbour = any(labels[i] == GOOD for i in neighbours)
            in_content_zone = blocks[index].zone != PLAIN
            labels[index] = (
                GOOD if has_good_neighbour or in_content_zone or no_good_blocks else BAD
            )
    for index, neighbours in enumerate(_find_nearest_blocks(labels, (GOOD, BAD))):
        if labels[index] == SHORT:
            labels[index] = (
                GOOD
                if _should_keep_short_block(blocks, labels, index, neighbours)
                else BAD
            )
    return [label == GOOD for label in labels]


def _should_keep_short_block(
    blocks: list[Block], labels: list[str], index: int, neighbours: list[int]
) -> bool:
    """Return whether to keep a short block, based on its neighbours.

    It is kept between two good blocks and dropped between two bad ones. With one of each, it is
    kept if it is the good block's heading or sibling. For blocks inside an article, the article
    boundary and any boilerplate within the article count as good neighbours.
    """
    block = blocks[index]
    good_neighbours = [i for i in neighbours if labels[i] == GOOD]
    if block.zone != PLAIN:
        bad_neighbours = [
            i
            for i in neighbours
            if i not in good_neighbours and blocks[i].zone == block.zone
        ]
        is_link_list_heading = (
            block.heading and index + 1 in bad_neighbours and bool(good_neighbours)
        )
        return len(bad_neighbours) < 2 and not is_link_list_heading
    return len(good_neighbours) == 2 or any(
        i > index if block.heading else blocks[i].parent == block.parent
        for i in good_neighbours
    )


def extract_main_text(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("page_id", "url"),
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Return ``keep_columns`` and the main ``text`` extracted from ``html`` for each input row.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are removed. Blocks are separated by a blank line. The text is empty if the page is
    null or has no main content. Pages are processed in linear time, without truncation. Duplicate
    rows are preserved, and other columns are not read.
    """

    def extract_batch(documents: pa.Array) -> list[list[str]]:
        return [[rules.main_text(html or "") for html in documents.to_pylist()]]

    return map_texts(pages, extract_batch, "text string", keep_columns, column="html")
