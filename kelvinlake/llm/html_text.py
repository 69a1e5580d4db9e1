"""Main content extraction from web pages using text-to-tag ratios.

Per-line ratios are smoothed with a Gaussian kernel, and 2-means clustering finds the threshold that
separates content from boilerplate, following Weninger et al., "CETR: Content Extraction via Tag
Ratios" (2010). The region of content lines is then expanded to its enclosing element, which
preserves an article's headings and short paragraphs despite their low ratios.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import lengths_to_offsets
from kelvinlake.llm.html_furniture import detect_boilerplate
from kelvinlake.llm.html_lines import (
    HEADING_TAGS,
    LIST_TAGS,
    TEXT_BLOCK_TAGS,
    ROOT_TAGS,
    Element,
    Line,
    split_lines,
)
from kelvinlake.llm.tasks import map_batches, valid_text

_NON_REGION_TAGS = TEXT_BLOCK_TAGS | LIST_TAGS | {"header"}
_LINK_DENSITY_THRESHOLD = 0.7
# Content score multiplier for an element that contains the page's headline.
_HEADLINE_BONUS = 4
# Maximum number of lines added to a region to include a headline above it.
_HEAD_LINES = 3
# Minimum fraction of the content that a region without a headline must contain.
_CONTENT_THRESHOLD = 0.7


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` per page, with no shuffle; see ``main_text``."""
    input_df = pages.select(
        F.col("page_id").cast("long"), valid_text("url"), valid_text("html")
    )

    def extract_batch(batch):
        texts = [main_text(html, sigma) for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_batches(input_df, extract_batch, "page_id long, url string, text string")


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """Return the article text, one block per line, with whitespace normalized and entities decoded.

    ``<br>`` ends a block, and an unterminated tag or comment hides the rest, as in a browser.
    Returns an empty string for null input or a page with only boilerplate or links. ``sigma`` is
    the standard deviation of the smoothing kernel, in lines.
    """
    lines, blocks = split_lines(html or "")
    unlinked_chars = np.array([line.unlinked_chars for line in lines], np.int64)
    # Treat text in boilerplate and link lists as markup.
    eligible = ~(
        detect_boilerplate(lines, blocks)
        | np.array(list(map(_is_link_heavy, lines)), bool)
    )
    weights = unlinked_chars * eligible
    if not weights.any():
        return ""
    # Log scaling stops one very long paragraph forming its own cluster; 0 anchors the lower cluster.
    ratios = np.log1p(
        smooth(weights / np.array([max(line.tags, 1) for line in lines]), sigma)
    )
    content = weights * (ratios >= split_threshold(np.append(ratios, 0)))
    region = _find_main_region(
        lines, blocks, content if content.any() else weights, eligible
    )
    return "\n".join(lines[i].text for i in region if eligible[i])


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, padding by repeating the edge values."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values[np.arange(-radius, len(values) + radius).clip(0, len(values) - 1)]
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def split_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the exact optimal 2-means clustering."""
    values = np.sort(values)
    n_lower = np.arange(1, len(values))
    deviations = np.cumsum(values - values.mean())[:-1]
    return values[1 + np.argmax(deviations**2 / (n_lower * (len(values) - n_lower)))]


def _is_link_heavy(line: Line) -> bool:
    is_prose = line.block == "p" or line.block in HEADING_TAGS
    return not is_prose and line.unlinked_chars <= (1 - _LINK_DENSITY_THRESHOLD) * len(
        line.text
    )


def _find_main_region(
    lines: list[Line], blocks: list[Element], content: np.ndarray, eligible: np.ndarray
) -> range:
    """Return the article's line range, expanding from the element with most exclusive content."""
    content_cdf = lengths_to_offsets(content) / content.sum()
    tags = np.array([line.block for line in lines])
    headline_tag = "h1" if (eligible & (tags == "h1")).any() else "h2"
    headline_cumsum = lengths_to_offsets(eligible & (tags == headline_tag))
    scores = _compute_exclusive_totals(blocks, content_cdf)
    n_headlines = _compute_exclusive_totals(blocks, headline_cumsum)
    core = max(
        scores,
        key=lambda element: scores[element]
        * (_HEADLINE_BONUS if n_headlines[element] else 1),
    )
    if any(
        _is_continuation(core, other) and other.total(content_cdf) for other in blocks
    ):
        core = core.parent
    region = _find_enclosing_article(core, headline_cumsum, eligible) or next(
        ancestor
        for ancestor in core.lineage()
        if ancestor.total(content_cdf) >= _CONTENT_THRESHOLD
    )
    if region.tag not in ROOT_TAGS:
        return range(region.first, region.stop)
    # With no enclosing element, extend the content to the nearest boilerplate or link on each side.
    content_idx = np.flatnonzero(content)
    excluded_idx = np.flatnonzero(~eligible)
    start = excluded_idx[excluded_idx < content_idx[0]].max(initial=-1) + 1
    return range(
        start, excluded_idx[excluded_idx > content_idx[-1]].min(initial=len(lines))
    )


def _compute_exclusive_totals(
    blocks: list[Element], running_sum: np.ndarray
) -> dict[Element, float]:
    """Return each container element's total over its lines, excluding nested containers."""
    root = blocks[0]
    totals = {root: root.total(running_sum)}
    container_of = {root: root}
    for block in blocks[1:]:
        container_of[block] = container_of[block.parent]
        if block.n_lines > 1 and block.tag not in _NON_REGION_TAGS:
            totals[block], container_of[block] = block.total(running_sum), block
            totals[container_of[block.parent]] -= totals[block]
    return totals


def _find_enclosing_article(
    core: Element, headline_cumsum: np.ndarray, eligible: np.ndarray
) -> Element | None:
    """Return the enclosing ``article``, else the nearest ancestor that is main or has the headline."""

    def is_article_container(ancestor: Element) -> bool:
        is_close = ancestor.n_lines - core.n_lines <= _HEAD_LINES
        starts_with_headline = (
            headline_cumsum[ancestor.first] < headline_cumsum[ancestor.first + 1]
        )
        is_contiguous = (
            starts_with_headline and eligible[ancestor.first : core.first].all()
        )
        return (
            ancestor.is_main
            or ancestor.total(headline_cumsum) > 0
            and (is_close or is_contiguous)
        )

    articles = (ancestor for ancestor in core.lineage() if ancestor.tag == "article")
    return next(articles, None) or next(
        filter(is_article_container, core.lineage()), None
    )


def _is_continuation(element: Element, other: Element) -> bool:
    """Check for siblings with the same tag and class. Only sections may match without a class."""
    signature, other_signature = (
        (node.tag, node.attributes.get("class")) for node in (element, other)
    )
    is_specific = element.tag == "section" or bool(signature[1])
    return (
        other is not element
        and other.parent is element.parent
        and signature == other_signature
        and is_specific
    )
