"""Extract a page's main text as its maximum-scoring subsequence.

Each word and tag is scored, and a linear scan finds the contiguous range with the highest sum
(Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation",
2009). A token's score depends on how often tokens with the same feature are labelled as content:
words score up to 1, and tags always incur a penalty that grows the rarer they are in content.

Text with a boilerplate hint in its markup has separate weights per hint. The scan can skip such
text when its score is negative, so an advert inside an article does not split the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from floodpulse.llm.frames import sample_by_key_hash, sanitize_text
from floodpulse.llm.html_blocks import (
    ARTICLE,
    DOUBTFUL,
    HEADLINE,
    HINTS,
    MAIN,
    UNMARKED,
    Block,
    TextSpan,
    parse_blocks,
)

# A feature is (zone, token type, kind). The token type is word, linked word or tag. The kind is the
# token's hint, if any, or else its block or tag kind. The zone is "inside" or "outside" the page's
# content markup. On pages without content markup, it is "densest" for the element with the highest
# word density and "elsewhere" for the rest.
Feature = tuple[str, str, str]
Weights = Mapping[Feature, float]
_Tokens = list[tuple[Feature, int]]

_KINDS = ("paragraph", "heading", "item", "loose", "inline", "furniture")

# Prior probability that a token is content, for each kind in _KINDS order.
_PRIOR_SHARES = {
    ("inside", "word"): (0.995, 0.995, 0.995, 0.995),
    ("inside", "link"): (0.995, 0.995, 0.1, 0.1),
    ("inside", "tag"): (0.995, 0.995, 0.995, 0.995, 0.995, 0.995),
    ("outside", "word"): (0.05, 0.05, 0.05, 0.05),
    ("outside", "link"): (0.05, 0.05, 0.05, 0.05),
    ("outside", "tag"): (0.05, 0.05, 0.05, 0.05, 0.05, 0.05),
    ("densest", "word"): (0.99, 0.99, 0.9, 0.9),
    ("densest", "link"): (0.8, 0.6, 0.1, 0.1),
    ("densest", "tag"): (0.98, 0.98, 0.95, 0.75, 0.98, 0.9),
    ("elsewhere", "word"): (0.6, 0.6, 0.55, 0.55),
    ("elsewhere", "link"): (0.4, 0.3, 0.05, 0.05),
    ("elsewhere", "tag"): (0.9, 0.9, 0.7, 0.3, 0.9, 0.3),
}
# Priors for hinted words: low, except for hints that are likely to be content within the article.
_PRIOR_HINTED_SHARE = 0.02
_LIKELY_HINTS = (DOUBTFUL, HEADLINE)
_PRIOR_LIKELY_SHARE = 0.9
# Strength of the priors, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 200
# Penalty, in words, for a tag that never occurs in content.
_TAG_COST = 6.0
# Content markup that covers a smaller fraction of a page's words is treated as a teaser.
_MIN_MARKED_SHARE = 0.1


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``.

    The main text is the highest-scoring range of blocks, joined by blank lines, excluding hinted
    text without a positive score. Ties go to the first range. The text is empty if the HTML is
    null, empty or has no range with a positive score.

    Pages are never truncated, and no shuffle is needed. All rows and other columns are preserved,
    except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", _apply_html_udf(lambda page: extract_page_text(page, weights))
    ).drop("html")


def label_by_markup(pages: DataFrame, key: str, max_pages: int = 2000) -> DataFrame:
    """Return ``html`` and a ``text`` label for each sampled page that has content markup.

    Samples ``max_pages`` values of the ``key`` column. Use this when no hand-labelled pages are
    available.
    """
    sample = sample_by_key_hash(pages, key, max_pages).select("html")
    return sample.withColumn("text", _apply_html_udf(_extract_marked_text)).dropna()


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit feature weights from pages (``html``) labelled with their main ``text``.

    Rows with a null in either column are skipped. With no rows, the weights fall back to the
    priors. Tokens are counted on the executors; only totals for a few hundred features are collected.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[Feature, bool]] = Counter()
        for batch in batches:
            for page, text in zip(batch["html"], batch["text"]):
                for feature, is_content, count in _labelled_tokens(
                    page.as_py(), text.as_py()
                ):
                    counts[feature, is_content] += count
        if counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {"feature": feature, "content": count * is_content, "tokens": count}
                    for (feature, is_content), count in counts.items()
                ]
            )

    totals = (
        labelled_pages.dropna(subset=["html", "text"])
        .select(sanitize_text("html"), sanitize_text())
        .mapInArrow(count_features, "feature array<string>, content long, tokens long")
        .groupBy("feature")
        .agg(F.sum("content"), F.sum("tokens"))
    )
    return weights_from_counts(
        {tuple(feature): counts for feature, *counts in totals.collect()}
    )


def weights_from_counts(counts: Mapping[Feature, Sequence[int]]) -> Weights:
    """Compute each feature's smoothed weight from its content and total token counts."""
    priors = {}
    for (zone, token_type), shares in _PRIOR_SHARES.items():
        priors |= {
            (zone, token_type, kind): share for kind, share in zip(_KINDS, shares)
        }
        if token_type != "tag":
            priors |= {(zone, token_type, hint): _PRIOR_HINTED_SHARE for hint in HINTS}
    for zone in ("inside", "densest"):
        likely_features = [
            (zone, "link", HEADLINE),
            *((zone, "word", hint) for hint in _LIKELY_HINTS),
        ]
        priors |= dict.fromkeys(likely_features, _PRIOR_LIKELY_SHARE)

    weights = {}
    for feature, prior in priors.items():
        content_count, total_count = counts.get(feature, (0, 0))
        share = (content_count + prior * _PRIOR_TOKENS) / (total_count + _PRIOR_TOKENS)
        weights[feature] = (
            _TAG_COST * (share - 1) if feature[1] == "tag" else 2 * share - 1
        )
    return weights


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the main text of one page."""

    def score_tokens(tokens: _Tokens) -> float:
        return sum(weights[feature] * count for feature, count in tokens)

    blocks, scores, texts = parse_blocks(page), [], []
    for block, (tags_before, inline_tags, span_tokens) in zip(
        blocks, _iter_block_tokens(blocks, _content_level(blocks))
    ):
        scored_spans = zip(block.pieces, map(score_tokens, span_tokens))
        selected_spans = [
            (span, score) for span, score in scored_spans if score > 0 or not span.hint
        ]
        scores += [
            score_tokens(tags_before),
            score_tokens(inline_tags) + sum(score for _, score in selected_spans),
        ]
        texts.append(_join_span_text(span for span, _ in selected_spans))
    start, end = find_max_subarray(scores)
    return "\n\n".join(filter(None, texts[start // 2 : end // 2]))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first subarray with the highest positive sum."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum, best_range = current_sum, (start, i + 1)
    return best_range


def _iter_block_tokens(
    blocks: Sequence[Block], content_level: int
) -> Iterator[tuple[_Tokens, _Tokens, list[_Tokens]]]:
    """Yield feature counts for each block's preceding tags, inline tags and words per span."""

    def get_zone(level: int, in_densest: bool) -> str:
        if content_level == UNMARKED:
            return "densest" if in_densest else "elsewhere"
        return "inside" if level >= content_level else "outside"

    prev_in_densest = False
    for block in blocks:
        both_in_densest = prev_in_densest and block.in_densest
        tags_before = [
            ((get_zone(level, both_in_densest), "tag", kind), 1)
            for level, kind in block.tags_before
        ]
        zone, prev_in_densest = (
            get_zone(block.level, block.in_densest),
            block.in_densest,
        )
        span_tokens = [
            [
                ((zone, "word", hint or block.kind), words),
                ((zone, "link", hint or block.kind), links),
            ]
            for _, hint, words, links in block.pieces
        ]
        yield tags_before, [((zone, "tag", "inline"), block.inline_tags)], span_tokens


def _join_span_text(spans: Iterable[TextSpan]) -> str:
    return " ".join("".join(span.text for span in spans).split())


def _likely_content_spans(block: Block) -> list[TextSpan]:
    return [
        span for span in block.pieces if not span.hint or span.hint in _LIKELY_HINTS
    ]


def _count_likely_content_words(block: Block) -> int:
    return sum(span.words for span in _likely_content_spans(block))


def _content_level(blocks: Sequence[Block]) -> int:
    """Return the highest markup level covering more than ``_MIN_MARKED_SHARE`` of the words."""
    word_counts = [0] * (ARTICLE + 1)
    for block in blocks:
        word_counts[block.level] += _count_likely_content_words(block)
    threshold = _MIN_MARKED_SHARE * sum(word_counts)
    return next(
        (level for level in (ARTICLE, MAIN) if sum(word_counts[level:]) > threshold),
        UNMARKED,
    )


def _extract_marked_text(page: str) -> str | None:
    """Return the text marked up as content, excluding link-only lists, or None if unmarked."""
    blocks = parse_blocks(page)
    if (level := _content_level(blocks)) == UNMARKED:
        return None
    prose_blocks = (
        block
        for block in blocks
        if _count_likely_content_words(block) or block.kind in ("paragraph", "heading")
    )
    texts = (
        _join_span_text(_likely_content_spans(block))
        for block in prose_blocks
        if block.level >= level
    )
    return "\n\n".join(filter(None, texts))


def _labelled_tokens(page: str, label_text: str) -> Iterator[tuple[Feature, bool, int]]:
    """Yield ``(feature, is_content, count)`` for the tokens of a labelled page.

    A block is content if it appears in the label, either in full or without its hinted spans. Its
    tags, and all tags between two content blocks, are content too. A page with content markup is
    counted a second time as unmarked, so it also trains the weights for unmarked pages.
    """
    label_blocks = {" ".join(block.split()) for block in label_text.split("\n\n")} - {
        ""
    }
    blocks = parse_blocks(page)
    for level in {_content_level(blocks), UNMARKED}:
        pending_tags, prev_kind = [], None
        for block, (tags_before, inline_tags, span_tokens) in zip(
            blocks, _iter_block_tokens(blocks, level)
        ):
            unhinted_text = _join_span_text(
                span for span in block.pieces if not span.hint
            )
            is_full_match = _join_span_text(block.pieces) in label_blocks
            kind = (
                block.kind if is_full_match or unhinted_text in label_blocks else None
            )
            for span, tokens in zip(block.pieces, span_tokens):
                is_content = is_full_match or bool(kind and not span.hint)
                yield from ((feature, is_content, count) for feature, count in tokens)
            pending_tags += tags_before
            # Hinted non-content text is skipped, so its tags are labelled from the adjacent blocks.
            if unhinted_text or kind:
                yield from (
                    (feature, bool(kind), count) for feature, count in inline_tags
                )
                for feature, count in pending_tags:
                    matches_content_kind = feature[2] in (kind, prev_kind)
                    yield feature, matches_content_kind or bool(
                        kind and prev_kind
                    ), count
                pending_tags, prev_kind = [], kind


def _apply_html_udf(extractor: Callable[[str], str | None]) -> Column:
    @arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extractor(page.as_py()) for page in pages], pa.string())

    return extract_batch(sanitize_text("html"))
