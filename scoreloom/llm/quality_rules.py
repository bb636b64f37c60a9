"""Quality filtering with a short, interpretable list of threshold rules learned from labelled documents."""

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from scoreloom.llm.samples import sample_labels, with_texts
from scoreloom.llm.text_statistics import MEAN_COLUMNS, RATIO_COLUMNS, with_statistics

logger = logging.getLogger(__name__)

RULE_STATISTICS = (*RATIO_COLUMNS, *MEAN_COLUMNS, "n_words")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def test(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class RuleSettings:
    """Settings for learning rules from at most ``max_rows`` labelled documents.

    Among the documents not yet covered, a rule must reject at least ``min_cover`` bad ones with a precision of at least
    ``min_precision``. ``max_rules`` and ``max_conditions`` keep the list readable; reaching either logs a warning.
    """

    max_rows: int = 20_000
    max_rules: int = 16
    max_conditions: int = 4
    min_cover: int = 2
    min_precision: float = 0.7


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A document is rejected by the first match, otherwise kept."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
    ) -> "DecisionList":
        """Learn rules from ``labels`` (``doc_id``; ``quality`` 0 or 1). Other values and unknown ids are ignored."""
        valid_labels = labels.filter(col("quality").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        texts = with_texts(
            sample_labels(valid_labels, "quality", settings.max_rows), docs
        )
        table = (
            with_statistics(texts, keep=["doc_id", "label"]).toArrow().sort_by("doc_id")
        )
        statistics = {name: table[name].to_numpy() for name in RULE_STATISTICS}
        return cls.learn(statistics, table["label"].to_numpy() == 0, settings)

    @classmethod
    def learn(
        cls,
        statistics: Mapping[str, np.ndarray],
        is_bad: np.ndarray,
        settings: RuleSettings = RuleSettings(),
    ) -> "DecisionList":
        """Learn by sequential covering: grow a rule on two thirds of the uncovered rows, prune on the rest, and repeat.

        Returns an empty decision list unless both classes are present.
        """
        rules, uncovered = [], np.ones(len(is_bad), bool)
        while len(rules) < settings.max_rules:
            prune_mask = np.zeros(len(is_bad), bool)
            for class_mask in (is_bad, ~is_bad):
                prune_mask[np.flatnonzero(uncovered & class_mask)[1::3]] = True
            unpruned_rule = _grow_rule(
                statistics, is_bad, uncovered & ~prune_mask, settings.max_conditions
            )
            rule = _prune_rule(unpruned_rule, statistics, is_bad, prune_mask)
            covered = uncovered & _evaluate_rule(rule, statistics)
            n_bad = np.count_nonzero(covered & is_bad)
            if not rule or n_bad < max(
                settings.min_cover, settings.min_precision * covered.sum()
            ):
                break
            rules.append(rule)
            uncovered &= ~covered
        if len(rules) == settings.max_rules or settings.max_conditions in map(
            len, rules
        ):
            n_missed = np.count_nonzero(uncovered & is_bad)
            logger.warning(
                "The rules reached max_rules or max_conditions, and miss %d bad examples.",
                n_missed,
            )
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Return a column with the text of the first rule that matches a row's statistics, or null if none does."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.test(col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
        return case_expr

    def apply(self, docs: DataFrame, *, keep: Sequence[str] | None = None) -> DataFrame:
        """Add statistics for each full ``text``, plus ``base_failed``, ``rejected_by`` and ``kept``, without a shuffle.

        Two fixed rules apply first, rejecting texts with fewer than 10 words or with over 20% of their words in
        repeated windows. Null and empty texts therefore fail. Returns one row per input row and preserves the columns
        in ``keep`` (default: all) unless they are overwritten.
        """
        n_words = col("n_words")
        base_failed = (n_words < MIN_WORDS) | (
            100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
        )
        rule_columns = {"base_failed": base_failed, "rejected_by": self.first_match()}
        evaluated = with_statistics(docs, keep=keep).withColumns(rule_columns)
        return evaluated.withColumn(
            "kept", ~col("base_failed") & col("rejected_by").isNull()
        )


def _evaluate_rule(
    rule: Sequence[Condition], statistics: Mapping[str, np.ndarray]
) -> np.ndarray:
    return reduce(
        operator.and_,
        (condition.test(statistics[condition.statistic]) for condition in rule),
        True,
    )


def _grow_rule(
    statistics: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    mask: np.ndarray,
    max_conditions: int,
) -> tuple[Condition, ...]:
    rule = ()
    while len(rule) < max_conditions and is_bad[mask].any() and not is_bad[mask].all():
        splits = [
            split
            for name in statistics
            for split in _best_splits(name, statistics[name][mask], is_bad[mask])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & _evaluate_rule([condition], statistics)
    return rule


def _best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative gap at the threshold, condition)."""
    uniques, inverse = np.unique(values, return_inverse=True)
    cum_bad = np.cumsum(np.bincount(inverse, is_bad))
    cum_total = np.cumsum(np.bincount(inverse))
    sides = {
        False: (cum_bad[:-1], cum_total[:-1]),
        True: (cum_bad[-1] - cum_bad[:-1], cum_total[-1] - cum_total[:-1]),
    }
    splits = []
    for is_above, (n_bad, n_total) in sides.items() if len(uniques) > 1 else ():
        gains = n_bad * np.log2(np.maximum(n_bad, 0.5) / n_total / is_bad.mean())
        low, high = uniques[gains.argmax() : gains.argmax() + 2].tolist()
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(uniques),
                Condition(name, is_above, (low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: tuple[Condition, ...],
    statistics: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``rule`` that maximizes the number of bad minus good rows covered in ``mask``.

    Returns an empty rule if no prefix has a positive score.
    """
    signed_labels = np.where(is_bad, 1, -1)
    scores = [
        0,
        *(
            signed_labels[mask & _evaluate_rule(rule[: i + 1], statistics)].sum()
            for i in range(len(rule))
        ),
    ]
    return rule[: int(np.argmax(scores))]
