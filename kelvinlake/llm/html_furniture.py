"""Detect boilerplate lines from a page's markup, ignoring markers that look unreliable."""

import re

import numpy as np

from kelvinlake.llm.arrays import lengths_to_offsets
from kelvinlake.llm.html_lines import HEADING_TAGS, ROOT_TAGS, Element, Line
from kelvinlake.llm.html_names import SIDEBAR_KEYWORDS

# Matches headings that start a comments section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ (comments?|repl(y|ies)|responses?)|((reader|user) )?comments( \(\d+\))?"
    r"|leave a (comment|reply)):?",
    re.IGNORECASE,
)


def detect_boilerplate(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Return a mask of the lines inside elements marked as boilerplate by their name or heading.

    Markers are ignored on elements that wrap the article, such as a form around the whole page,
    and on an article header that contains the headline.
    """
    cum_chars = lengths_to_offsets([line.unlinked_chars for line in lines])
    cum_headlines = lengths_to_offsets([line.block == "h1" for line in lines])
    in_main = _build_line_mask(len(lines), [block for block in blocks if block.is_main])
    in_article = (
        _build_line_mask(
            len(lines), [block for block in blocks if block.tag == "article"]
        )
        | in_main
    )
    cum_main_lines = lengths_to_offsets(in_main)
    cum_landmarks = cum_headlines + lengths_to_offsets(in_article)

    def is_exempt(block: Element) -> bool:
        if block.tag in ROOT_TAGS or 0 < cum_main_lines[-1] == block.total(
            cum_main_lines
        ):
            return True
        if block.tag == "header" or block.declared == {"header"}:
            return block.total(cum_headlines) > 0 and in_article[block.first]
        return (
            block.total(cum_headlines) > 0
            and 2 * block.total(cum_chars) > cum_chars[-1]
        )

    marked_blocks = (
        block
        for block in blocks
        if block.n_lines and _is_marked_boilerplate(block, lines)
    )
    marked_blocks = [block for block in marked_blocks if not is_exempt(block)]
    boilerplate_mask = _build_line_mask(len(lines), marked_blocks)
    largest = max(marked_blocks, key=lambda block: block.total(cum_chars), default=None)
    if largest is None or largest.tag not in ("div", "form"):
        return boilerplate_mask

    # Treat an element with nested boilerplate as a wrapper if removing it would leave no text, or
    # if it is named like a sidebar but holds most of the text, with no article landmarks elsewhere.
    others_mask = _build_line_mask(
        len(lines), [block for block in marked_blocks if block is not largest]
    )
    remaining_chars, exclusive_chars = (
        np.diff(cum_chars)[mask].sum()
        for mask in (~boilerplate_mask, boilerplate_mask & ~others_mask)
    )
    is_layout = (
        bool(largest.declared & SIDEBAR_KEYWORDS)
        and largest.total(cum_landmarks) == cum_landmarks[-1]
    )
    is_wrapper = (
        not remaining_chars or is_layout and 2 * exclusive_chars > cum_chars[-1]
    )
    return (
        others_mask
        if is_wrapper and others_mask[largest.first : largest.stop].any()
        else boilerplate_mask
    )


def _is_marked_boilerplate(block: Element, lines: list[Line]) -> bool:
    first_line = lines[block.first]
    has_subheading = (
        block.n_lines > 1
        and first_line.block in HEADING_TAGS
        and first_line.block != "h1"
    )
    return bool(
        block.declared
        or has_subheading
        and _COMMENTS_HEADING_PATTERN.fullmatch(first_line.text)
    )


def _build_line_mask(n_lines: int, blocks: list[Element]) -> np.ndarray:
    deltas = np.zeros(n_lines + 1, np.int64)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.stop] -= 1
    return deltas.cumsum()[:-1] > 0
