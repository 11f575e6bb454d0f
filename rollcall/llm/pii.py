"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Regexes generate candidate spans, and three labelers (regex, gazetteer and context) vote on each.
The first scan counts vote patterns. Expectation-maximization estimates each labeler's accuracy
from these counts, and a logistic span classifier is trained on the resulting soft labels.
A second scan applies the classifier. No Python runs on the executors, and no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    col,
    concat,
    exp,
    flatten,
    floor,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from rollcall.llm.expressions import bind_once, running
from rollcall.llm.pii_kinds import CONTEXT_CHARS, PII_KINDS, LABELERS, PiiKind
from rollcall.llm.weak_labels import (
    VotePatterns,
    estimate_reliabilities,
    fit_span_classifier,
)

_FEATURE_NAMES = ("unvoted", "assigned", "quoted", "starts_line", "long")
_PAGE_CHARS = 1024


def _extract_features(value: Column, left_context: Column, votes: Column) -> Column:
    """Compute the features in ``_FEATURE_NAMES``, which the classifier uses alongside the votes."""
    return array(
        forall(votes, lambda vote: vote == 0),
        left_context.rlike(r"""[:=]\s*["']?\z"""),
        left_context.rlike(r"""["'(<]\z"""),
        left_context.rlike(r"(?:\A|\n)\z"),
        length(value) > 24,
    ).cast("array<int>")


def _enumerate_vote_patterns() -> Iterator[list[int]]:
    """Yield a zero-count row per kind and vote combination; all features but ``unvoted`` are 0."""
    for kind, votes in product(
        range(len(PII_KINDS)), product((-1, 0, 1), repeat=len(LABELERS))
    ):
        yield [
            kind,
            *votes,
            *(name == "unvoted" and not any(votes) for name in _FEATURE_NAMES),
            0,
        ]


def _find_candidates_of_kind(kind: PiiKind, text: Column) -> Column:
    """Return the matches for one PII kind with offsets, votes and features, or null if none.

    Splitting on the pattern gives the gaps between matches. Offsets are the cumulative sum of
    the gap and match lengths.
    """

    def build_candidate(value: Column, left_context: Column, end: Column) -> Column:
        return bind_once(
            kind.votes(value, left_context),
            lambda votes: struct(
                (end - length(value)).alias("start"),
                lit(PII_KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                (lit(kind.certain) & (votes[0] == 1)).alias("certain"),
                concat(votes, _extract_features(value, left_context, votes)).alias(
                    "features"
                ),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            running(lengths, add),
            lambda end, i: bind_once(
                right(gaps[i], lit(CONTEXT_CHARS)),
                lambda left_context: build_candidate(matches[i], left_context, end),
            ),
        )

    def to_candidates(matches: Column) -> Column:
        candidates = bind_once(
            split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates)

    return bind_once(regexp_extract_all(text, lit(kind.pattern), 0), to_candidates)


@cache
def _find_all_candidates(column: str) -> Column:
    """Return the candidates of all PII kinds, sorted by start and then kind. Null text has none.

    The expression is large, so it is cached to avoid rebuilding it.
    """
    text = col(column)
    hints = sorted({kind.hint for kind in PII_KINDS})

    def combine_candidates(has_hint: Column) -> Column:
        candidates_by_kind = [
            when(has_hint[hints.index(kind.hint)], _find_candidates_of_kind(kind, text))
            for kind in PII_KINDS
        ]
        return sort_array(flatten(array_compact(array(*candidates_by_kind))))

    return bind_once(array(*map(text.rlike, hints)), combine_candidates)


def _with_previous_max_end(spans: Column) -> Column:
    """Pair each span with the maximum end offset of earlier spans. Expects spans sorted by start."""
    max_ends = concat(array(lit(0)), running(spans["end"], greatest))
    return zip_with(
        spans,
        F.slice(max_ends, 1, size(spans)),
        lambda span, prev_max_end: struct(
            span.alias("span"), prev_max_end.alias("reach")
        ),
    )


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and span classifier weights for each PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: list[list[float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiModel":
        """Fit on the candidates in ``text``, collecting only per-pattern counts to the driver.

        If there are no candidates, the labelers keep their initial reliabilities.
        """
        candidates = docs.select(inline(_find_all_candidates("text")))
        pattern_counts = sorted(
            candidates.groupBy("kind", "features").count().collect()
        )
        observed = [
            [kind, *features, count] for kind, features, count in pattern_counts
        ]
        table = np.array([*observed, *_enumerate_vote_patterns()], np.int64)
        votes, span_features = np.split(table[:, 1:-1], [len(LABELERS)], axis=1)
        patterns = VotePatterns(table[:, 0], votes, span_features, table[:, -1])
        accuracy, soft_labels = estimate_reliabilities(patterns, len(PII_KINDS))
        reliabilities = {
            kind.name: dict(zip(LABELERS, row))
            for kind, row in zip(PII_KINDS, accuracy.tolist())
        }
        return cls(
            reliabilities,
            fit_span_classifier(patterns, soft_labels, len(PII_KINDS)).tolist(),
        )

    def spans(self, column: str = "text", min_score: float = 0.6) -> Column:
        """Return PII spans as structs of ``kind``, ``start``, ``end``, ``certain`` and ``score``.

        Offsets are in code points, end-exclusive. Spans are sorted by start, then by ``PII_KINDS``
        order. Well-formed emails, IP addresses, card numbers and international phone numbers are
        ``certain`` and always included. Any other candidate is included if it scores at least
        ``min_score`` and does not start inside another span. Malformed candidates of those four
        kinds are labeled ``<kind>_like``. Null text has no spans.
        """
        weights = array(*map(lit, self.weights))
        names = lit([kind.name for kind in PII_KINDS])
        uncertain_names = lit(
            [kind.name + "_like" * kind.certain for kind in PII_KINDS]
        )

        def score_candidate(candidate: Column) -> Column:
            kind = candidate["kind"]
            is_certain = candidate["certain"]
            terms = zip_with(
                array_prepend(candidate["features"], 1),
                weights[kind],
                lambda x, w: x * w,
            )
            logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
            return struct(
                when(is_certain, names[kind])
                .otherwise(uncertain_names[kind])
                .alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                is_certain.alias("certain"),
                (1 / (1 + exp(-logit))).alias("score"),
            )

        accepted = F.filter(
            transform(_find_all_candidates(column), score_candidate),
            lambda span: span["certain"] | (span["score"] >= min_score),
        )
        return F.filter(
            bind_once(accepted, _with_previous_max_end),
            lambda pair: pair["span"]["certain"]
            | (pair["span"]["start"] >= pair["reach"]),
        )["span"]


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder, merging overlapping spans into one.

    Null text stays null. The text is first split into fixed-size pages, because the cost of a
    substring grows with its offset, which would be quadratic for a long text with many spans.
    """

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        first, last = (
            floor(offset / _PAGE_CHARS).cast("int") for offset in (start, end)
        )
        covering_pages = transform(sequence(first, last), lambda i: get(pages, i))
        return substr(
            array_join(covering_pages, ""), start % _PAGE_CHARS + 1, end - start
        )

    def replace_spans(pii_spans: Column, pages: Column) -> Column:
        def build_segment(pair: Column) -> Column:
            start = pair["span"]["start"]
            prev_max_end = pair["reach"]
            mask = format_string("[%s]", upper(pair["span"]["kind"]))
            return when(
                start >= prev_max_end,
                concat(slice_text(pages, prev_max_end, start), mask),
            )

        suffix = substr(text, array_max(pii_spans["end"]) + 1)
        return concat(
            array_join(transform(_with_previous_max_end(pii_spans), build_segment), ""),
            suffix,
        )

    def mask_text(pii_spans: Column) -> Column:
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
        masked_text = bind_once(
            pages, lambda bound_pages: replace_spans(pii_spans, bound_pages)
        )
        return when(size(pii_spans) > 0, masked_text).otherwise(text)

    return bind_once(spans, mask_text)


def find_pii(docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fit a ``PiiModel`` on the documents and return ``keep_cols`` and ``spans`` for each row.

    Texts are not truncated, and null or empty text has no spans. Duplicate rows are each counted
    and searched. Other columns are not read, and a ``spans`` column in ``keep_cols`` is replaced.
    """
    passthrough_cols = [name for name in keep_cols if name != "spans"]
    return docs.select(*passthrough_cols, PiiModel.fit(docs).spans().alias("spans"))
