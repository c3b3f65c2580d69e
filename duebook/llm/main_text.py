"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikalek, "Removing boilerplate and duplicate content from web corpora" (2011). The first
pass classifies each block by its length, link density and stop word density. The second pass labels
the undecided blocks from their nearest good or bad neighbours.

An article identified by its markup or headline is an additional signal: inside it, blocks with few
stop words stay undecided, and its boundaries count as good neighbours. It may contain only part of
the text, or a teaser, so the blocks outside it also go through both passes.
"""

import string
from collections.abc import Collection, Sequence
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from duebook.llm.arrays import decode_strings, text_udf
from duebook.llm.html_blocks import (
    FURNITURE,
    HEADINGS,
    PLAIN,
    Block,
    Page,
    split_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he her his i if in is it its not of on
    or she that the their there they this to was we were which will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht noch oder sich sie sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())

SHORT_CHARS = 70
LONG_CHARS = 200
STOP_WORD_DENSITY_LOW = 0.10
STOP_WORD_DENSITY_HIGH = 0.18
MAX_LINK_DENSITY = 0.25
MAX_LINK_DENSITY_IN_ARTICLE = 0.5

# Minimum fraction of a page's unlinked text for an unmarked element to count as the article.
ARTICLE_SHARE = 0.25

# Layout containers, as opposed to prose elements such as paragraphs and quotes.
_CONTAINER_TAGS = frozenset(["", "body", "center", "div", "html"])

GOOD = "good"
LIKELY = "likely"
SHORT = "short"
BAD = "bad"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def extract_main_text(
    pages_df: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add a ``text`` column with the main text of ``html``. Duplicate rows are preserved."""
    return pages_df.withColumn("text", main_text("html", stop_words))


def main_text(html: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return the main content blocks of the full page in document order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is
    parsed on a best-effort basis. Null input or a page with no good blocks yields an empty string.
    """
    stop_words = frozenset(word.lower().encode() for word in stop_words)

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(split_blocks(markup), stop_words)
            for markup in decode_strings(pages)
        )
        return pa.array(texts, pa.string())

    return text_udf(extract_batch, "string")(html)


def _extract_page_text(page: Page, stop_words: Collection[bytes]) -> str:
    article_indices = _find_marked_article(page.blocks) or _find_headline_container(
        page
    )
    blocks = {
        i: b
        for i, b in enumerate(page.blocks)
        if not article_indices or b.zone != FURNITURE
    }
    article_set = set(article_indices)
    labels = {
        i: _classify_block(block, i in article_set, stop_words)
        for i, block in blocks.items()
    }

    def select_good_blocks(indices: list[int], in_article: bool) -> set[int]:
        keep_mask = _classify_by_context(
            [blocks[i] for i in indices], [labels[i] for i in indices], in_article
        )
        return set(compress(indices, keep_mask))

    good_indices = select_good_blocks(article_indices, in_article=True)
    labels |= dict.fromkeys(_find_side_notes(blocks, labels, article_set), BAD)
    labels |= {i: GOOD if i in good_indices else BAD for i in article_indices}
    # An opening headline must not count as a good neighbour for the blocks before it.
    split_index = (
        article_indices[0]
        if article_indices and blocks[article_indices[0]].tag == "h1"
        else 0
    )
    for section in (
        [i for i in blocks if i < split_index],
        [i for i in blocks if i >= split_index],
    ):
        good_indices |= select_good_blocks(section, in_article=False)
    return "\n".join(blocks[i].text for i in sorted(good_indices))


def _find_side_notes(
    blocks: dict[int, Block], labels: dict[int, str], article_indices: set[int]
) -> list[int]:
    """Return the indices of bare text in other containers beside a longer, paragraph-based article.

    Return no indices if the article has only a lead or its own bare text, as it may continue there.
    """
    prose_indices = [
        i
        for i, block in blocks.items()
        if labels[i] != BAD
        and len(block.text) >= SHORT_CHARS
        and block.tag not in HEADINGS
    ]
    body_blocks = [blocks[i] for i in prose_indices if i in article_indices]
    if len(body_blocks) < 2 or any(
        block.tag in _CONTAINER_TAGS for block in body_blocks
    ):
        return []
    prose_parents = {
        blocks[i].parent for i in prose_indices if blocks[i].tag not in _CONTAINER_TAGS
    }
    candidates = [
        i
        for i in prose_indices
        if blocks[i].tag in _CONTAINER_TAGS and blocks[i].parent not in prose_parents
    ]
    is_shorter = sum(blocks[i].unlinked_chars for i in candidates) < sum(
        b.unlinked_chars for b in body_blocks
    )
    return candidates if is_shorter else []


def _find_marked_article(blocks: list[Block]) -> list[int]:
    """The places of the marked article with its headline, or none if no mark is credible.

    Teasers are often marked as articles too, so it must hold a headline or most unlinked text.
    """
    zone = max((block.zone for block in blocks), default=PLAIN)
    if zone <= PLAIN:
        return []
    content_indices = [i for i, block in enumerate(blocks) if block.zone != FURNITURE]
    article_indices = [i for i in content_indices if blocks[i].zone == zone]
    if any(blocks[i].tag == "h1" for i in article_indices):
        return article_indices
    sizes = [block.unlinked_chars for block in blocks]
    if 2 * sum(sizes[i] for i in article_indices) < sum(
        sizes[i] for i in content_indices
    ):
        return []
    preceding_indices = content_indices[: content_indices.index(article_indices[0])]
    return [
        i for i in preceding_indices[-1:] if blocks[i].tag == "h1"
    ] + article_indices


def _find_headline_container(page: Page) -> list[int]:
    """Return block indices of the smallest element with a leading headline and enough text, if any."""
    sizes = (block.unlinked_chars * (block.zone != FURNITURE) for block in page.blocks)
    prefix_sums = list(accumulate(sizes, initial=0))
    candidates = [
        element
        for element in page.elements
        if page.blocks[element.start].tag == "h1"
        and not page.blocks[element.start].link_density
        and prefix_sums[element.stop] - prefix_sums[element.start]
        >= ARTICLE_SHARE * prefix_sums[-1]
        and len(element) < len(page.blocks)
    ]
    return [
        i
        for i in min(candidates, key=len, default=())
        if page.blocks[i].zone != FURNITURE
    ]


def _classify_block(
    block: Block, in_article: bool, stop_words: Collection[bytes]
) -> str:
    """Classify a block without considering its neighbours."""
    if block.zone == FURNITURE:
        return BAD
    if block.link_density > (
        MAX_LINK_DENSITY_IN_ARTICLE if in_article else MAX_LINK_DENSITY
    ):
        return BAD
    if "\N{COPYRIGHT SIGN}" in block.text and not in_article:
        return BAD
    if len(block.text) < SHORT_CHARS:
        return SHORT
    words = block.text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    density = sum(map(stop_words.__contains__, words)) / max(1, len(words))
    if density >= STOP_WORD_DENSITY_HIGH and len(block.text) >= LONG_CHARS:
        return GOOD
    if density >= STOP_WORD_DENSITY_LOW:
        return LIKELY
    return SHORT if in_article or block.tag in HEADINGS else BAD


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[bool]:
    """Return a mask of blocks to keep, resolving each undecided run from its two neighbours."""
    keep_mask = [label == GOOD for label in labels]
    boundaries = [
        -1,
        *(i for i, label in enumerate(labels) if label in (GOOD, BAD)),
        len(labels),
    ]
    for left, right in zip(boundaries, boundaries[1:]):
        run = range(left + 1, right)
        left_is_good = keep_mask[left] if left >= 0 else in_article
        right_is_good = keep_mask[right] if right < len(labels) else in_article
        likely_indices = [i for i in run if labels[i] == LIKELY]
        if in_article:
            anchors = run if left_is_good or right_is_good or likely_indices else []
        elif left_is_good or right_is_good:
            # Extend from a good neighbour to the furthest likely block, sibling or its own heading.
            good_indices = [left] * left_is_good + [right] * right_is_good
            sibling_keys = {(blocks[i].parent, blocks[i].tag) for i in good_indices}
            siblings = [
                i for i in run if (blocks[i].parent, blocks[i].tag) in sibling_keys
            ]
            headings = [i for i in run if right_is_good and blocks[i].tag in HEADINGS]
            anchors = good_indices + likely_indices + siblings + headings
        elif (
            len(likely_indices) > 1
            and sum(len(blocks[i].text) for i in likely_indices) >= LONG_CHARS
        ):
            # Treat several likely blocks in the same run as one long block.
            anchors = likely_indices + [
                i for i in run if i < likely_indices[0] and blocks[i].tag in HEADINGS
            ]
        else:
            anchors = []
        for i in range(min(anchors, default=0), max(anchors, default=-1) + 1):
            keep_mask[i] = True
    return keep_mask
