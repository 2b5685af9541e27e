"""Extract the main content of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (WWW 2010). Each line's text-to-tag
ratio is smoothed with a Gaussian, and the lines are clustered into dense and sparse. The dense lines then determine
which element is the content region, so that its headings and short paragraphs are retained too.
"""

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Block,
    Line,
    LineParser,
)
from ebbwatch.llm.runs import bounds_from_lengths, coverage_mask
from ebbwatch.llm.words import text_udf

SMOOTHING_LINES = 1.0

# Score multiplier for lines inside an <article> element and for regions near the page title.
_MARKUP_BONUS = 3
_MAX_TITLE_DISTANCE = 2
# Headings that start a comment section, in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Add each page's main content as ``text``, and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are excluded.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    with newlines. ``sigma`` is the standard deviation of the Gaussian, in lines.

    Each row's ``html`` is parsed independently and in full, however long, deeply nested or malformed. A null page, or
    one without main content, yields an empty string. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    @text_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        decoded = (
            (raw_html or b"").decode("utf-8-sig", errors="replace")
            for raw_html in html_batch.to_pylist()
        )
        return pa.array([main_text(html, sigma) for html in decoded], pa.string())

    extracted_df = pages.withColumn(
        "text", extract_text_udf(F.col("html").cast("binary"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    """Extract the main content of a single HTML page."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    lines, blocks = parser.lines, parser.blocks
    eligible = _eligible_line_mask(lines, blocks)
    ratios = eligible * np.array([line.prose / max(line.tags, 1) for line in lines])
    if not ratios.any():
        return ""
    density = gaussian_smooth(ratios, sigma)
    threshold = cluster_threshold(density[ratios > 0])
    region = _find_content_region(
        lines, blocks, eligible, (ratios > 0) & (density >= threshold)
    )
    styles = {
        (line.block.tag, line.block.classes)
        for line, ratio in zip(lines, ratios * region)
        if ratio >= threshold
    }
    return "\n".join(
        line.text
        for line, inside in zip(lines, region)
        if inside and _is_content_line(line, styles)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian filter with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(density: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Clustering uses square roots, so that one very long paragraph doesn't make ordinary ones look sparse.
    """
    upper = np.sqrt(density)
    while upper.min() < (boundary := upper.mean() / 2):
        upper = upper[upper >= boundary]
    return boundary**2


def _inside(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    ranges = [(block.first, block.stop) for block in blocks]
    return coverage_mask(*zip(*ranges), n_lines) if ranges else np.zeros(n_lines, bool)


def _eligible_line_mask(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Return a mask of the lines that could be main content, based on markup alone."""
    char_offsets = bounds_from_lengths([len(line.text) for line in lines])
    is_title = np.array([line.block.tag == "h1" for line in lines], bool)
    is_heading = np.array([line.block.tag in HEADINGS for line in lines], bool)
    titles = bounds_from_lengths(is_title)
    articles = [block for block in blocks if block.tag == "article"]

    def is_page_wrapper(block: Block) -> bool:
        if block.tag == "form" and block.stop - block.first == len(lines):
            return is_heading.any()
        has_most_text = (
            2 * (char_offsets[block.stop] - char_offsets[block.first])
            > char_offsets[-1]
        )
        is_large = block.tag == "article" or block.tag in CONTAINERS and has_most_text
        return is_large and titles[block.stop] > titles[block.first]

    def is_article_header(block: Block) -> bool:
        in_article = (
            block.parent.tag == "article"
            or block.parent.tag == "main"
            and titles[-1] == 1
            and not articles
        )
        return in_article and (block.tag == "header" or "header" in block.classes)

    boilerplate = [
        block for block in blocks if block.furniture and not is_page_wrapper(block)
    ]
    eligible = ~_inside(
        (block for block in boilerplate if not is_article_header(block)), len(lines)
    )
    in_title_block = _inside(
        (block for block in boilerplate if titles[block.stop] > titles[block.first]),
        len(lines),
    )
    eligible &= (
        is_title | is_heading & ~in_title_block | ~_inside(boilerplate, len(lines))
    )
    eligible &= ~_comment_section_mask(lines)

    titles = bounds_from_lengths(is_title & eligible)
    semantic_blocks = [
        block for block in articles if titles[block.stop] > titles[block.first]
    ]
    semantic_blocks = semantic_blocks or [
        block for block in blocks if block.tag == "main"
    ]
    return (
        eligible & _inside(semantic_blocks, len(lines)) if semantic_blocks else eligible
    )


def _comment_section_mask(lines: list[Line]) -> np.ndarray:
    """Mark lines from a subheading like "3 Comments" to the next same- or higher-level heading, or its parent's end."""
    is_comment = np.zeros(len(lines), bool)
    section_heading = None
    for i, line in enumerate(lines):
        tag = line.block.tag
        if section_heading and (
            i >= section_heading.parent.stop
            or tag in HEADINGS
            and tag <= section_heading.tag
        ):
            section_heading = None
        if (
            not section_heading
            and tag in HEADINGS
            and tag != "h1"
            and _COMMENTS_HEADING.fullmatch(line.text)
        ):
            section_heading = line.block
        is_comment[i] = section_heading is not None
    return is_comment


def _find_content_region(
    lines: list[Line], blocks: list[Block], eligible: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return a mask of the eligible lines in the main content region.

    The region is the container with the most dense text, expanded to its article or matching siblings, plus the title.
    """
    container = {blocks[0]: blocks[0]}
    article = {blocks[0]: None}
    depth = {blocks[0]: 0}
    for block in blocks[1:]:
        is_container = (
            block.tag == "article"
            or block.tag in CONTAINERS
            and block.stop - block.first > 1
        )
        container[block] = block if is_container else container[block.parent]
        article[block] = block if block.tag == "article" else article[block.parent]
        depth[block] = depth[block.parent] + (block.tag == "div")
    scores: Counter[Block] = Counter()
    for line in (lines[i] for i in np.flatnonzero(dense)):
        scores[container[line.block]] += line.prose * (
            _MARKUP_BONUS if article[line.block] else 1
        )

    is_title = eligible & np.array([line.block.tag == "h1" for line in lines])
    titles = bounds_from_lengths(is_title)

    def score_container(block: Block) -> int:
        has_title = (
            titles[block.stop] > titles[max(block.first - _MAX_TITLE_DISTANCE, 0)]
        )
        return scores[block] * (_MARKUP_BONUS if has_title else 1)

    best = max(scores, key=score_container)
    if article[best]:
        # Exclude nested articles, which are comments or teasers.
        region = np.array([article[line.block] is article[best] for line in lines])
    else:
        best = _expand_to_lead_paragraph(best, lines, is_title, dense)
        parts = (
            b
            for b in blocks
            if _are_split_text_blocks(b, best)
            or b in scores
            and _is_continuation(b, best, lines)
        )
        region = _inside(parts, len(lines))
    # Exclude nested divs after the container's own last line, which are comment threads or teasers.
    tail_start = 1 + max(
        i for i, line in enumerate(lines) if container[line.block] is best
    )
    region[tail_start:] &= np.array(
        [depth[line.block] < depth[best] + 2 for line in lines[tail_start:]], bool
    )
    if not (region & is_title).any():
        preceding = slice(
            max(region.argmax() - _MAX_TITLE_DISTANCE, 0), region.argmax()
        )
        region[preceding] = is_title[preceding]
    return region & eligible


def _expand_to_lead_paragraph(
    block: Block, lines: list[Line], is_title: np.ndarray, dense: np.ndarray
) -> Block:
    """Return the parent if the block's preceding siblings include the title and a dense paragraph, else the block."""
    parent = block.parent
    if (
        parent is None
        or parent.tag not in ("div", "main", "section", "td")
        or is_title[block.first : block.stop].any()
    ):
        return block
    siblings = [
        i for i in range(parent.first, block.first) if lines[i].block.parent is parent
    ]
    return (
        parent
        if is_title[siblings].any()
        and any(dense[i] and lines[i].block.tag == "p" for i in siblings)
        else block
    )


def _is_continuation(block: Block, other: Block, lines: list[Line]) -> bool:
    """Return whether ``block`` is a sibling of ``other`` under ``<main>`` and contains only body text."""
    if block.parent is not other.parent or block.parent.tag != "main":
        return False
    return all(
        line.block.parent is block and line.block.tag in TEXT_BLOCKS
        for line in lines[block.first : block.stop]
    )


def _are_split_text_blocks(block: Block, other: Block) -> bool:
    """Return whether two blocks are parts of the same text, split by an intervening element."""
    same_markup = (block.parent, block.tag, block.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )
    return (
        block is other
        or same_markup
        and (bool(block.classes) or block.tag == "section")
    )


def _is_content_line(line: Line, dense_styles: set[tuple[str, str]]) -> bool:
    """Return whether to keep a line of the content region. Only link lists and standalone labels are dropped."""
    block = line.block
    if block.tag == "p" or block.tag in HEADINGS:
        return True
    if 2 * line.prose < len(line.text):
        return False
    return (
        block.tag in TEXT_BLOCKS
        or not block.classes
        or (block.tag, block.classes) in dense_styles
    )
