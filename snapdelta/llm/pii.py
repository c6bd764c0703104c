"""PII detection using weak supervision.

A single pass over the texts extracts candidate spans, which regex, gazetteer and context labelers vote on. Spark
aggregates the votes and features of all candidates. Expectation-maximisation estimates labeler accuracies and soft
labels from those counts, a logistic span classifier is trained on the soft labels, and Spark applies it. No text is
shuffled or persisted.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdelta.llm.documents import DOC_ID, TEXT, text_or_empty
from snapdelta.llm.label_model import fit_label_model, fit_logistic
from snapdelta.llm.pii_kinds import NON_PII_KEYWORDS, PII_KINDS, PiiKind
from snapdelta.scratch import checkpoint, staged

LABELERS = ("regex", "gazetteer", "context", "boundary")

_CONTEXT_CHARACTERS = 40
_CHARACTER_CLASSES = {"9": r"\d", "a": r"\p{Ll}", "A": r"\p{Lu}"}


class SpanClassifier(NamedTuple):
    """Logistic span classifier, holding the estimated labeler accuracies and the feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def score(self, features: Column) -> Column:
        """The chance that a span with these features is personal data."""
        weight_map = F.map_from_arrays(
            F.lit(["", *self.weights]), F.lit([0.0, *self.weights.values()])
        )
        logit = F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, name: acc + F.coalesce(weight_map[name], F.lit(0.0)),
        )
        return 1 / (1 + F.exp(-logit))


class PiiDetectionResult(NamedTuple):
    """The detected spans for each document, and the classifier trained during detection."""

    documents: DataFrame
    classifier: SpanClassifier


def _extract_candidates(docs: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return one row per regex match, or one row with null match fields for a text with no matches.

    `gap` is the distance from the previous match of the same kind, or from the start of the text.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        DOC_ID,
        text_or_empty().alias(TEXT),
    )
    hint_cols = {
        hint: f"hint_{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in kinds))
    }
    texts = texts.withColumns(
        {name: _contains_any(F.col(TEXT), hint) for hint, name in hint_cols.items()}
    )
    match_exprs = {}
    gap_exprs = {}
    candidate_arrays = []
    for index, kind in enumerate(kinds):
        spans_col = f"spans_{index}"
        gaps_col = f"between_{index}"
        match_exprs[spans_col] = F.when(
            F.col(hint_cols[kind.hint]),
            F.regexp_extract_all(TEXT, F.lit(kind.pattern), 0),
        )
        gap_exprs[gaps_col] = F.when(F.size(spans_col) > 0, F.split(TEXT, kind.pattern))
        candidate_arrays.append(
            _add_span_context(index, F.col(spans_col), F.col(gaps_col))
        )
    candidate = F.explode_outer(
        F.flatten(F.array_compact(F.array(*candidate_arrays)))
    ).alias("found")
    return (
        texts.withColumns(match_exprs)
        .withColumns(gap_exprs)
        .select("row", DOC_ID, candidate)
        .select("row", DOC_ID, "found.*")
    )


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters)) if characters else F.lit(True)


def _add_span_context(kind_index: int, spans: Column, gaps: Column) -> Column:
    def build_candidate(span: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind_index).alias("kind"),
            index.alias("number"),
            F.length(gaps[index]).alias("gap"),
            span.alias("span"),
            F.substring(gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                "before"
            ),
            F.substring(gaps[index + 1], 1, 1).alias("after"),
        )

    return F.transform(spans, build_candidate)


def _dispatch_by_kind(
    kinds: Sequence[PiiKind], build_check: Callable[[PiiKind], Column | None]
) -> Column:
    """Build a CASE expression that applies the check for each candidate's kind; null if the kind has no check."""
    checks = enumerate(map(build_check, kinds))
    branches = [
        (F.col("kind") == index, check) for index, check in checks if check is not None
    ]
    return reduce(
        lambda acc, branch: acc.when(*branch), branches, F.when(F.lit(False), False)
    )


def _votes(kinds: Sequence[PiiKind]) -> dict[str, Column]:
    span, before = F.col("span"), F.col("before")

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    def vote(is_negative: Column, is_positive: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    well_formed = _dispatch_by_kind(
        kinds, lambda kind: kind.well_formed and kind.well_formed(span)
    )
    return {
        "regex": F.coalesce(2 * well_formed.cast("int") - 1, F.lit(0)),
        "gazetteer": vote(
            _dispatch_by_kind(
                kinds, lambda kind: kind.unlisted and span.rlike(kind.unlisted)
            ),
            _dispatch_by_kind(
                kinds, lambda kind: kind.listed and span.rlike(kind.listed)
            ),
        ),
        "context": vote(
            is_preceded_by(NON_PII_KEYWORDS),
            _dispatch_by_kind(kinds, lambda kind: is_preceded_by(kind.cues)),
        ),
        "boundary": vote(
            before.rlike(r"[\p{L}\d/_]\z") | F.col("after").rlike(r"[\p{L}\d/_]"),
            F.lit(False),
        ),
    }


def _apply_labelers(docs: DataFrame, kinds: Sequence[PiiKind]) -> DataFrame:
    """Return each candidate's position, labeler votes and character `classes`, without its text."""
    char_classes = [
        F.when(F.col("span").rlike(pattern), symbol)
        for symbol, pattern in _CHARACTER_CLASSES.items()
    ]
    return _extract_candidates(docs, kinds).select(
        "row",
        DOC_ID,
        "kind",
        "number",
        "gap",
        F.length("span").alias("length"),
        F.concat_ws("", *char_classes).alias("classes"),
        *[vote.alias(labeler) for labeler, vote in _votes(kinds).items()],
    )


def _candidate_features() -> Column:
    """Build a candidate's features: each vote, its kind, and its kind crossed with length bucket and character classes."""
    length_bucket = F.least(F.floor(F.log2("length")), F.lit(6))
    features = [[F.lit(labeler), labeler] for labeler in LABELERS]
    features += [
        [F.lit("kind"), "kind"],
        [F.lit("size"), "kind", length_bucket],
        [F.lit("classes"), "kind", "classes"],
    ]
    return F.array(*[F.concat_ws(" ", *parts) for parts in features])


def _train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and the logistic classifier on all candidates.

    The counts collected to the driver are bounded: at most 54 vote patterns times 56 span shapes per kind.
    """
    grouped = candidates.filter(F.col("kind").isNotNull()).groupBy(
        "kind", F.array(*LABELERS), _candidate_features()
    )
    rows = grouped.count().collect()
    counts = sorted(
        (kind, tuple(votes), tuple(features), count)
        for kind, votes, features, count in rows
    )
    pattern_counts = Counter()
    for kind, votes, _, count in counts:
        pattern_counts[kind, votes] += count
    model = fit_label_model(pattern_counts, len(LABELERS))
    weights = fit_logistic(
        [
            (features, count, model.posterior(kind, votes))
            for kind, votes, features, count in counts
        ]
    )
    return SpanClassifier(dict(zip(LABELERS, model.accuracies)), weights)


def _collect_accepted_spans(
    candidates: DataFrame,
    kinds: Sequence[PiiKind],
    classifier: SpanClassifier,
    threshold: float,
) -> DataFrame:
    is_base_kind = F.get(F.lit([kind.base for kind in kinds]), "kind")
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "kind").orderBy("number")
    )
    scored = (
        candidates.repartition("row")
        .withColumns(
            {
                "end": end,
                "score": classifier.score(_candidate_features()),
                "base": is_base_kind & (F.col("regex") > 0),
            }
        )
        .withColumn("start", F.col("end") - F.col("length"))
    )
    # A non-base span is redundant if it is contained in a base span or in an earlier accepted span.
    is_accepted = F.col("base") | ~is_base_kind & (F.col("score") >= threshold)
    position_window = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    preceding_rows = position_window.rowsBetween(Window.unboundedPreceding, -1)
    is_contained = F.coalesce(
        F.max(F.when(is_accepted, F.col("end"))).over(preceding_rows), F.lit(0)
    ) >= F.col("end")
    accepted_span = F.when(
        F.col("base") | is_accepted & ~is_contained,
        F.struct("kind", "start", "end", "base", "score"),
    )

    kind_names = F.lit([kind.name for kind in kinds])
    sorted_spans = F.sort_array(F.collect_list("span"))
    spans = F.transform(
        sorted_spans, lambda span: span.withField("kind", kind_names[span["kind"]])
    )
    return (
        scored.withColumn("span", accepted_span)
        .groupBy("row", DOC_ID)
        .agg(spans.alias("spans"))
        .drop("row")
    )


def detect_pii(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, threshold: float = 0.5
) -> PiiDetectionResult:
    """Find the personal data in every whole text. The result has a row per row of `docs`, repeated ones too.

    Its `spans` are structs of `kind`, `start` and `end` (code points, end exclusive), `base` and `score`, ordered by
    kind as listed and then by start. Every well-formed match of a base kind is reported, and no other match of
    it; spans of the other kinds need a score of `threshold`. A null or empty text has no spans.
    """
    with staged(_apply_labelers(docs, kinds)) as candidates:
        classifier = _train_span_classifier(candidates)
        return PiiDetectionResult(
            checkpoint(
                _collect_accepted_spans(candidates, kinds, classifier, threshold)
            ),
            classifier,
        )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in angle brackets. Overlapping spans are merged into the first."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(
            span["start"] >= acc["end"],
            F.concat(gap_text, F.lit("<"), span["kind"], F.lit(">")),
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            F.concat_ws("", acc["text"], segment).alias("text"), end.alias("end")
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )
    typed_spans = sorted_spans.cast("array<struct<start: int, end: int, kind: string>>")
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        typed_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
