"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path contains long, punctuated text. Text length and
punctuation counts are aggregated per path and combined into one score. Scores are smoothed over the DOM tree so that
headings and lists score like adjacent paragraphs, and blocks close to the page's top score are kept as content. Pages
are processed independently, so the job runs in a single pass with no shuffle.

See Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013).
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.columns import select_inputs, select_outputs
from spokehouse.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Page, parse_page
from spokehouse.llm.tasks import Columns, replace_columns

PUNCTUATION = ".,;:!?。、，！？،؟।"

# Multipliers for scores that propagate out of a container, and for elements outside `article` or `main`.
SCORE_DECAY = 0.3
UNMARKED_CONTENT_WEIGHT = 0.1


def extract_main_text(
    pages_df: DataFrame, threshold: float = 0.5, carry: Sequence[str] = ()
) -> DataFrame:
    """Extract the main text from each row of `pages_df` (page_id, url, html).

    Keeps blocks that score at least `threshold` times the page's top score. Menus, headers, footers, sidebars, notices,
    ads, forms, scripts, styles and comments are removed. Returns page_id, url, text (the blocks in document order,
    joined by two newlines), n_chars, n_blocks (the number kept) and n_blocks_dropped for each row.

    Null or empty html, or a page with no article, produces empty text. Malformed markup is parsed on a best-effort
    basis, and pages are never truncated. Paths with equal scores are all kept or all dropped. IDs and URLs are passed
    through, so they may be null or duplicated. Empty input produces an empty result.
    """

    def extract_batch(html: pa.Array) -> Columns:
        parsed_pages = [parse_page(source or "") for source in html.to_pylist()]
        return {
            "blocks": [select_content(page, threshold) for page in parsed_pages],
            "n_all_blocks": [len(page.blocks) for page in parsed_pages],
        }

    df = select_inputs(pages_df, carry, page_id="bigint", url="string", html="string")
    extracted_df = replace_columns(
        df, ["html"], extract_batch, "blocks array<string>, n_all_blocks bigint"
    )
    text = F.array_join("blocks", "\n\n")
    n_blocks = F.size("blocks").cast("bigint")
    output_columns = {
        "text": text,
        "n_chars": F.length(text).cast("bigint"),
        "n_blocks": n_blocks,
        "n_blocks_dropped": F.col("n_all_blocks") - n_blocks,
    }
    return select_outputs(
        extracted_df.withColumns(output_columns),
        ["page_id", "url", *output_columns],
        carry,
    )


@dataclass(slots=True)
class PathTotals:
    """Aggregated text statistics for the blocks that share a tag path."""

    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.punctuation += sum(map(block.text.count, PUNCTUATION))

    @property
    def is_mostly_links(self) -> bool:
        return 2 * self.link_chars > self.chars

    @property
    def fused(self) -> float:
        """The geometric mean of length, punctuation count and their per-block averages. Length excludes link text."""
        length = self.chars - self.link_chars
        return (
            length
            * length
            / self.blocks
            * (1 + self.punctuation)
            * (1 + self.punctuation / self.blocks)
        ) ** 0.25


def select_content(page: Page, threshold: float) -> list[str]:
    """Return the text of each block classified as main content."""
    elements = page.elements
    weights = _markup_weights(page)
    blocks = [block for block in page.blocks if weights[block.element]]
    path_totals = defaultdict(PathTotals)
    for block in blocks:
        path_totals[elements[block.element].path].add(block)
    raw_scores = {
        block.element: weights[block.element]
        * path_totals[elements[block.element].path].fused
        for block in blocks
    }
    scores = _smooth_scores(page, raw_scores)
    cutoff = threshold * max(scores)

    def is_content(idx: int) -> bool:
        element = elements[idx]
        # Use a lower cutoff for headlines, which often sit just outside the paragraphs' container.
        min_score = SCORE_DECAY * cutoff if element.tag == "h1" else cutoff
        is_prose = (
            element.tag in HEADINGS or not path_totals[element.path].is_mostly_links
        )
        return is_prose and scores[idx] > 0 and scores[idx] >= min_score

    return [block.text for block in blocks if is_content(block.element)]


def _markup_weights(page: Page) -> list[float]:
    """Return a weight per element: 0 inside boilerplate, 1 inside `article` or `main`, and a low weight elsewhere."""
    elements = page.elements
    char_counts = [0] * len(page.elements)
    for block in page.blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    has_main, has_headline = (
        [element.tag == tag for element in elements] for tag in ("main", "h1")
    )
    for idx in range(len(elements) - 1, 0, -1):
        for totals in (char_counts, has_main, has_headline):
            totals[elements[idx].parent] += totals[idx]

    weights = [UNMARKED_CONTENT_WEIGHT]
    for idx, element in enumerate(elements[1:], 1):
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        has_most_text = 2 * char_counts[idx] > char_counts[0]
        wraps_page = has_main[idx] or (
            has_headline[idx] and has_most_text and element.tag != "header"
        )
        if not weights[element.parent] or (
            element.is_furniture and element.tag != "body" and not wraps_page
        ):
            weights.append(0.0)
        else:
            weights.append(
                1.0 if element.tag in ("article", "main") else weights[element.parent]
            )
    return weights


def _smooth_scores(page: Page, raw_scores: dict[int, float]) -> list[float]:
    """Propagate maximum scores up and then down the tree. Scores decay only when they leave a prose container."""
    elements = page.elements
    scores = [raw_scores.get(idx, 0.0) for idx in range(len(elements))]
    sibling_counts = Counter(
        (elements[idx].parent, elements[idx].path) for idx in raw_scores
    )
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        parent = elements[element.parent]
        is_paragraph = (
            idx in raw_scores
            and sibling_counts[element.parent, element.path] > 1
            and parent.tag not in ("html", "body")
        )
        skip_decay = element.tag in PROSE_TAGS or is_paragraph or parent.in_article
        scores[element.parent] = max(
            scores[element.parent], scores[idx] * (1 if skip_decay else SCORE_DECAY)
        )
    for idx, element in enumerate(elements):
        scores[idx] = max(scores[idx], scores[element.parent])
    return scores
