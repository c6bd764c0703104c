"""Weak supervision on aggregated counts: estimate labeler accuracies and train a classifier on the combined labels.

Identical examples are aggregated in a `Counter`, whose size depends on the number of labelers and features, not on
the corpus size. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping
from typing import NamedTuple

Votes = tuple[int, ...]

# The priors assume mostly accurate labelers and mostly negative candidates. `_PRIOR_CASES` is their pseudo-count.
_PRIOR_ACCURACY = 0.85
_PRIOR_RATE = 0.25
_PRIOR_CASES = 20
# Labelers are better than random but never perfect. Positive rates stay below 0.5, so a positive label needs votes.
_MIN_ACCURACY, _MAX_ACCURACY = 0.6, 0.99
_MIN_RATE, _MAX_RATE = 0.1, 0.45


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))


def _sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)


class LabelModel(NamedTuple):
    """The positive rate of each group and the accuracy of each labeler."""

    rates: Mapping[Hashable, float]
    accuracies: tuple[float, ...]

    def posterior(self, group: Hashable, votes: Votes) -> float:
        """Return the probability that an example is positive, assuming independent labeler errors."""
        evidence = sum(
            vote * _logit(accuracy)
            for vote, accuracy in zip(votes, self.accuracies, strict=True)
        )
        return _sigmoid(_logit(self.rates.get(group, _PRIOR_RATE)) + evidence)


def fit_label_model(
    vote_counts: Mapping[tuple[Hashable, Votes], int],
    num_labelers: int,
    num_iterations: int = 50,
) -> LabelModel:
    """Fit to (group, votes) counts by expectation-maximisation (Dawid and Skene, 1979). Needs no ground truth."""

    def smoothed_rate(
        successes: float, trials: float, prior: float, low: float, high: float
    ) -> float:
        return min(
            max((successes + _PRIOR_CASES * prior) / (trials + _PRIOR_CASES), low), high
        )

    model = LabelModel({}, (_PRIOR_ACCURACY,) * num_labelers)
    covered_examples = sorted(
        (example, count) for example, count in vote_counts.items() if any(example[1])
    )
    for _ in range(num_iterations):
        positives, group_sizes, correct_votes, total_votes = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for (group, votes), count in covered_examples:
            prob = model.posterior(group, votes)
            positives[group] += count * prob
            group_sizes[group] += count
            for labeler, vote in enumerate(votes):
                correct_votes[labeler] += (
                    count * abs(vote) * (prob if vote > 0 else 1 - prob)
                )
                total_votes[labeler] += count * abs(vote)
        model = LabelModel(
            {
                group: smoothed_rate(
                    positives[group],
                    group_sizes[group],
                    _PRIOR_RATE,
                    _MIN_RATE,
                    _MAX_RATE,
                )
                for group in group_sizes
            },
            tuple(
                smoothed_rate(
                    correct_votes[labeler],
                    total_votes[labeler],
                    _PRIOR_ACCURACY,
                    _MIN_ACCURACY,
                    _MAX_ACCURACY,
                )
                for labeler in range(num_labelers)
            ),
        )
    return model


def fit_logistic(
    examples: list[tuple[tuple[str, ...], int, float]], num_iterations: int = 60
) -> dict[str, float]:
    """Fit L2-regularised logistic regression weights to (active features, count, soft label) by coordinate descent."""
    indices_by_feature = defaultdict(list)
    for idx, (features, _, _) in enumerate(examples):
        for feature in features:
            indices_by_feature[feature].append(idx)
    weights = dict.fromkeys(sorted(indices_by_feature), 0.0)
    margins = [0.0] * len(examples)
    for _ in range(num_iterations):
        for feature in weights:
            gradient, hessian = 0.05 * weights[feature], 0.05
            for idx in indices_by_feature[feature]:
                _, count, label = examples[idx]
                prob = _sigmoid(margins[idx])
                gradient += count * (prob - label)
                hessian += count * prob * (1 - prob)
            step = min(max(-gradient / hessian, -1.0), 1.0)
            weights[feature] += step
            for idx in indices_by_feature[feature]:
                margins[idx] += step
    return weights
