"""Rule-based quality filtering with weak supervision, using only built-in Spark functions.

Each rule votes *good* or *junk* when its statistic crosses a threshold, and abstains otherwise. Expectation-maximisation
(EM) estimates each rule's per-class accuracy from the agreement between rules, without labels (Dawid and Skene, 1979).
Documents are classified by posterior probability, so a single unreliable rule does not cause a rejection.

Fitting only needs the document count per vote pattern, so the collected table's size is bounded by the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

GOOD, ABSTAIN, JUNK = 1, 0, -1
MAX_RULES = 12

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPETITION_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the ``statistics`` fields. ``junk`` takes precedence."""

    name: str
    good: str
    junk: str

    def vote(self) -> Column:
        return (
            when(expr(self.junk), JUNK).when(expr(self.good), GOOD).otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", good="n_words >= 50", junk="n_words < 10"),
    Rule(
        "word_length",
        good="word_chars BETWEEN 4.5 * n_words AND 7 * n_words",
        junk="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "symbols", good="n_symbols <= 0.02 * n_words", junk="n_symbols > 0.1 * n_words"
    ),
    Rule(
        "letters",
        good="n_non_letters <= 0.07 * word_chars",
        junk="n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "odd_words",
        good="n_odd_words <= 0.05 * n_words",
        junk="n_odd_words > 0.2 * n_words",
    ),
    Rule(
        "capitals",
        good="n_capitals <= 0.1 * word_chars",
        junk="n_capitals > 0.4 * word_chars",
    ),
    Rule(
        "repeated_lines",
        good="n_lines >= 3 AND n_dup_lines = 0",
        junk="n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_words",
        good="n_repeat_words <= 0.05 * n_words",
        junk="n_repeat_words > 0.2 * n_words",
    ),
)


def statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 for null input. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: words and their code points. ``n_non_letters``, ``n_capitals``: subsets of those code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_odd_words``: words ending in two of ``!?``, or in anything other than a letter, digit or common punctuation.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column, collapsed_text: Column) -> Column:
        odd_ending_pattern = rf"(?:[!?]{{2}}|[^{_WHITESPACE_CHARS}.,;:!?)\]'\"\p{{L}}\p{{M}}\p{{N}}\p{{Pf}}。])(?![^{_WHITESPACE_CHARS}])"
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(collapsed_text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_non_letters": regexp_count(
                collapsed_text, lit(rf"[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]")
            ),
            "n_capitals": regexp_count(collapsed_text, lit(r"\p{Lu}")),
            "n_odd_words": regexp_count(collapsed_text, lit(odd_ending_pattern)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    text = coalesce(text, lit(""))
    normalised_text = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), "\t\n\v\f\r", text
    )
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    # Runs of plain lowercase words match none of the patterns, so collapse each run to one letter before matching.
    collapsed_text = regexp_replace(text, "[a-z][a-z ]*", "a")
    return _let(
        build_counts,
        array_remove(split(normalised_text, " "), ""),
        lines,
        collapsed_text,
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` fields for each row's text."""
    return docs.select("doc_id", inline(array(statistics(col("text")))))


def fails_hard_filter() -> Column:
    """Return a predicate on the ``statistics`` columns: under 10 words or over 20% repetition. It overrides all votes."""
    return (col("n_words") < 10) | (100 * col("n_repeat_words") > 20 * col("n_words"))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the prior probability of a good document and each rule's per-class accuracy when it votes."""

    rules: Sequence[Rule]
    prior: float
    accuracy_on_good: Sequence[float]
    accuracy_on_junk: Sequence[float]

    @classmethod
    def fit(
        cls, stats_df: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-7
    ) -> LabelModel:
        """Run EM on the votes for all rows of ``stats_df`` until the parameters change by at most ``tolerance``.

        Estimates are smoothed with pseudo-counts that assume the rules are mostly correct. This breaks the symmetry
        between good and junk, and keeps the model well defined when the input is empty or contains only one class.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(
                f"give 1 to {MAX_RULES} rules, so that the table of their vote patterns stays small"
            )
        pattern_counts = sorted(
            stats_df.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
        )
        model = cls(rules, 0.5, [], [])._maximised([])
        while True:
            posteriors = [
                (votes, count, _sigmoid(model._log_odds(votes)))
                for votes, count in pattern_counts
            ]
            model, previous_model = model._maximised(posteriors), model
            if (
                math.dist(model._parameters(), previous_model._parameters())
                <= tolerance
            ):
                return model

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add the columns ``base_failed``, ``kept``, ``posterior`` (probability of being good) and ``objections``.

        A document is kept if it passes the hard filter and its posterior is at least 0.5. ``objections`` lists the
        rules that voted junk.
        """
        log_odds = lit(_logit(self.prior))
        junk_rule_names = []
        for rule_index, rule in enumerate(self.rules):
            log_likelihood_ratios = array(
                *(
                    lit(self._evidence(rule_index, vote))
                    for vote in (JUNK, ABSTAIN, GOOD)
                )
            )
            log_odds += log_likelihood_ratios[rule.vote() + 1]
            junk_rule_names.append(when(rule.vote() == JUNK, rule.name))
        return stats_df.withColumns(
            {
                "base_failed": fails_hard_filter(),
                "kept": ~fails_hard_filter() & (log_odds >= 0),
                "posterior": 1 / (1 + exp(-log_odds)),
                "objections": concat_ws(",", *junk_rule_names),
            }
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the rows the model keeps, preserving the schema and avoiding a shuffle."""
        stats_df = docs.select(
            struct("*").alias("row"), inline(array(statistics(col("text"))))
        )
        return self.judge(stats_df).where("kept").select("row.*")

    def _parameters(self) -> list[float]:
        return [self.prior, *self.accuracy_on_good, *self.accuracy_on_junk]

    def _evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio of a rule's vote for good versus junk documents."""
        good_accuracy = self.accuracy_on_good[rule_index]
        junk_accuracy = self.accuracy_on_junk[rule_index]
        return math.log(
            {
                GOOD: good_accuracy / (1 - junk_accuracy),
                ABSTAIN: 1,
                JUNK: (1 - good_accuracy) / junk_accuracy,
            }[vote]
        )

    def _log_odds(self, votes: Sequence[int]) -> float:
        return _logit(self.prior) + sum(
            self._evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )

    def _maximised(
        self, patterns: list[tuple[Sequence[int], int, float]]
    ) -> LabelModel:
        """Run the M-step: re-estimate the parameters from (votes, count, probability of being good) tuples."""
        good_counts = [
            (votes, count * posterior) for votes, count, posterior in patterns
        ]
        junk_counts = [
            (votes, count * (1 - posterior)) for votes, count, posterior in patterns
        ]

        def estimate_accuracies(
            weighted_votes: list, label: int, pseudo_correct: int, pseudo_total: int
        ) -> list[float]:
            return [
                (
                    pseudo_correct
                    + sum(
                        weight
                        for votes, weight in weighted_votes
                        if votes[rule_index] == label
                    )
                )
                / (
                    pseudo_total
                    + sum(
                        weight
                        for votes, weight in weighted_votes
                        if votes[rule_index] != ABSTAIN
                    )
                )
                for rule_index in range(len(self.rules))
            ]

        prior = (4 + sum(weight for _, weight in good_counts)) / (
            5 + sum(count for _, count, _ in patterns)
        )
        # Pseudo-counts are asymmetric: good text passes nearly every rule, while junk passes rules aimed at other junk types.
        return LabelModel(
            self.rules,
            prior,
            estimate_accuracies(good_counts, GOOD, 49, 50),
            estimate_accuracies(junk_counts, JUNK, 2, 4),
        )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, compared by 64-bit hash. Most texts have none and skip the sort."""
    starts = sequence(lit(0), size(words) - _REPETITION_WINDOW)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = sort_array(arrays_zip(hashes.alias("hash"), starts.alias("start")))
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            _let(count_covered_words, _let(find_duplicate_starts, ngrams))
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(ngrams, i - 1)["hash"], get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(
                start - get(dup_starts, i - 1), lit(_REPETITION_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(_REPETITION_WINDOW))
        ),
    )
    return when(size(words) <= _REPETITION_WINDOW, 0).otherwise(
        _let(count_from_hashes, hashes)
    )


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value once even if ``body`` references it for every array element."""
    names = [f"value_{i}" for i in range(len(values))]
    bindings = struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )
    return transform(
        array(bindings), lambda fields: body(*(fields[name] for name in names))
    )[0]


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
