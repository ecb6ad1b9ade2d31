"""Main content extraction from HTML using maximum subsequence segmentation (Pasternack and Roth, 2009).

Each token feature has a probability of belonging to the main content. A word scores that probability, and a
tag is penalized in proportion to its complement. A linear scan then finds the highest-scoring contiguous span.

The probabilities are learned from labelled pages, whose main content is wrapped in an ``article`` element
by the author or by manual annotation. They generalize to pages without such markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietbid.llm.batches import (
    ddl_to_arrow_schema,
    configure_arrow_batch_size,
    make_text_udf,
    iter_text_batches,
)
from quietbid.llm.html_tokens import (
    ARTICLE_CLAIM,
    INLINE_TAGS,
    LAYOUT_TAGS,
    LINK_WORDS,
    LIST_TAGS,
    PROSE_TAGS,
    Page,
)

# Penalty for a tag that never occurs in main content, relative to a score of 1 for a word that always does.
_TAG_PENALTY = 5.0
# Minimum effective word count of a headline, enough to offset one layout tag between it and the body text.
_HEADLINE_WORDS = 6
# Learned probabilities are clipped to [1 - _MAX_PROBABILITY, _MAX_PROBABILITY].
_MAX_PROBABILITY = 0.98
# Weight of the prior during smoothing, as a token pseudocount.
_PRIOR_TOKENS = 50
_PRIORS = {
    **{f"<{name}>": 0.98 for name in INLINE_TAGS | PROSE_TAGS},
    **{f"<{name}>": 0.95 for name in LIST_TAGS},
    **{f"words in {name}": 0.95 for name in PROSE_TAGS | LIST_TAGS},
    **{f"words in {name}": 0.7 for name in LAYOUT_TAGS},
    "<a>": 0.85,
    LINK_WORDS: 0.1,
}
_DEFAULT_PRIOR = 0.3
# Odds multiplier for tokens outside the densest text region, on pages without a marked article.
_ODDS_AWAY_FROM_PROSE = 0.01
_TOKEN_COUNTS_SCHEMA = "feature string, inside long, total long"


@dataclass(frozen=True)
class ContentModel:
    """Probability that each token feature belongs to the main content. Missing features fall back to their priors."""

    probabilities: Mapping[str, float] = field(default_factory=dict)

    def main_text(self, html: Column) -> Column:
        """Extract the main content of each page, decoding HTML entities and normalizing whitespace.

        Null, empty and boilerplate-only pages return an empty string. Long pages are never
        truncated, and malformed markup is parsed on a best-effort basis.
        """

        def extract_batch(pages: Sequence[bytes]) -> dict:
            return {
                "text": [self.extract(page.decode(errors="replace")) for page in pages]
            }

        return make_text_udf(extract_batch, "text string")(html)["text"]

    def extract(self, html: str) -> str:
        page = Page(html)
        start, end = find_max_subarray(self._scores(page))
        # Expand the span to block boundaries if it starts or ends at inline markup.
        while 0 < start < end and not page.tokens[start - 1].ends_block:
            start -= 1
        while start < end < len(page.tokens) and not page.tokens[end].ends_block:
            end += 1
        return " ".join("".join(token.text for token in page.tokens[start:end]).split())

    def _scores(self, page: Page) -> Iterator[float]:
        content_score, _, start, end, _ = page.marked or (0, 0, 0, 0, False)
        inside_factor = math.exp(content_score)
        outside_factor = math.exp(-content_score)
        prose_range = (
            range(len(page.tokens)) if content_score == ARTICLE_CLAIM else page.densest
        )
        for index, (feature, n_words, _) in enumerate(page.tokens):
            probability = self.probabilities.get(feature) or _PRIORS.get(
                feature, _DEFAULT_PRIOR
            )
            odds = (
                probability
                / (1 - probability)
                * (inside_factor if start <= index < end else outside_factor)
            )
            odds *= 1 if index in prose_range else _ODDS_AWAY_FROM_PROSE
            weight = (
                max(n_words, _HEADLINE_WORDS)
                if n_words and feature == "words in h1"
                else n_words
            )
            yield (-_TAG_PENALTY if n_words is None else weight * odds) / (1 + odds)


def train_content_model(pages: DataFrame) -> ContentModel:
    """Train on the labelled pages in the ``html`` column of ``pages``. Null and duplicate pages are allowed.

    Falls back to the priors if no page is labelled. Collecting is safe, as there are fewer than 200 features.
    """
    configure_arrow_batch_size(pages.sparkSession)
    schema = ddl_to_arrow_schema(_TOKEN_COUNTS_SCHEMA)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for html in (
            html
            for batch in batches
            for texts in iter_text_batches(batch["html"])
            for html in texts
        ):
            page = Page(html.decode(errors="replace"))
            if page.marked and page.marked.claim == ARTICLE_CLAIM:
                for index, (feature, n_words, _) in enumerate(page.tokens):
                    weight = 1 if n_words is None else n_words
                    total[feature] += weight
                    inside[feature] += weight * (
                        page.marked.start <= index < page.marked.end
                    )
        yield pa.record_batch(
            [list(total), [inside[feature] for feature in total], list(total.values())],
            schema,
        )

    counts = (
        pages.select("html")
        .mapInArrow(count_tokens, _TOKEN_COUNTS_SCHEMA)
        .groupBy("feature")
    )
    probabilities = {}
    for feature, inside, total in counts.agg(F.sum("inside"), F.sum("total")).collect():
        smoothed = (inside + _PRIOR_TOKENS * _PRIORS.get(feature, _DEFAULT_PRIOR)) / (
            total + _PRIOR_TOKENS
        )
        probabilities[feature] = min(
            max(smoothed, 1 - _MAX_PROBABILITY), _MAX_PROBABILITY
        )
    return ContentModel(probabilities)


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open bounds of the first maximum-sum subarray, or an empty span if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = end, 0.0
        elif current_sum > best_sum:
            best_span, best_sum = (start, end), current_sum
    return best_span
