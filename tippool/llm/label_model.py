"""Weak supervision: estimate the accuracy of rules that vote or abstain, without labelled data.

Each document has a latent label, good or bad. Each rule has its own accuracy, and votes are
conditionally independent (Dawid and Skene 1979; Ratner et al., "Data Programming", 2016).
"""

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# There are at most 3 ** MAX_RULES vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 12

# Smooth every estimate with a prior of eight correct votes out of ten. This breaks the symmetry
# between the two classes and stabilises the estimates for rules that rarely vote.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
# Clamp accuracies so that no rule is worse than chance or can override all the others.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.995


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(log_odds, lit(_logit(self.good_share)))))


def fit_label_model(
    votes_df: DataFrame,
    num_rules: int,
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the model to the ``votes`` column using expectation-maximisation (EM).

    Vote pattern counts are sufficient statistics, so all iterations reuse a single aggregation.
    """
    if num_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(_PRIOR_ACCURACY, (_PRIOR_ACCURACY,) * num_rules)
    for _ in range(max_iterations):
        previous = model
        model = _run_em_step(model, pattern_counts)
        estimates = [(previous.good_share, model.good_share)]
        estimates += zip(previous.accuracies, model.accuracies)
        if max(abs(old - new) for old, new in estimates) < tolerance:
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: list[tuple[list[int], int]]
) -> LabelModel:
    weights = [_logit(accuracy) for accuracy in model.accuracies]
    correct = [0.0] * len(weights)
    totals = [0] * len(weights)
    good_docs = total_docs = 0
    for votes, count in pattern_counts:
        log_odds = sum(vote * weight for vote, weight in zip(votes, weights))
        p_good = 1 / (1 + exp(-log_odds - _logit(model.good_share)))
        good_docs += count * p_good
        total_docs += count
        for i, vote in enumerate(votes):
            if vote != ABSTAIN:
                correct[i] += count * (p_good if vote == GOOD else 1 - p_good)
                totals[i] += count
    accuracies = (
        min(max(a, _LEAST_ACCURACY), _MOST_ACCURACY)
        for a in map(_smoothed_rate, correct, totals)
    )
    return LabelModel(_smoothed_rate(good_docs, total_docs), tuple(accuracies))


def _smoothed_rate(hits: float, trials: int) -> float:
    return (hits + _PRIOR_VOTES * _PRIOR_ACCURACY) / (trials + _PRIOR_VOTES)


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))
