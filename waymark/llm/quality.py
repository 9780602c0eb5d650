"""Quality filtering with weak supervision, using only built-in Spark functions.

Each labeling rule votes good, votes bad or abstains. Rules have no preset weights: expectation-maximisation (EM)
estimates each rule's accuracy on good and bad documents from inter-rule agreement (Dawid and Skene, 1979). Documents
are filtered on their posterior probability of being good, so a single unreliable bad vote does not drop a document.

The model is fitted on all documents, but needs only the count of each vote pattern: at most 3 ** n_rules rows.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import WORD_PATTERN, bind_once, unpack_input_columns, words
from waymark.runtime import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1


class LabelingRule(NamedTuple):
    """SQL predicates over the quality signals. ``bad`` takes precedence; the rule abstains if neither matches."""

    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "length": LabelingRule("n_words < 10", "false"),
    "word_length": LabelingRule(
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    "symbols": LabelingRule(
        "n_symbols > 0.1 * n_words + 1", "n_symbols < 0.02 * n_words"
    ),
    "plain_words": LabelingRule(
        "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    "function_words": LabelingRule(
        "n_words >= 50 AND n_function_words < 0.03 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    "capitals": LabelingRule(
        "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    "sentences": LabelingRule(
        "n_sentence_lines < 0.5 * n_lines", "n_sentence_lines > 0.9 * n_lines"
    ),
    "repeated_lines": LabelingRule(
        "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 AND n_lines >= 3"
    ),
    "repeated_passages": LabelingRule(
        "n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.05 * n_words"
    ),
    "stutter": LabelingRule(
        "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"
    ),
    "vocabulary": LabelingRule(
        "n_distinct_words < least(0.55 * n_words, 2.5 * sqrt(n_words))", "n_words >= 20"
    ),
}

# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = """
    a and are as be by for from in is it of that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
""".split()

# A word or number, optionally quoted or parenthesised, with at most one trailing punctuation mark.
_PLAIN_WORD_PATTERN = (
    r"""^["'(«“]?[\p{L}\p{N}][\p{L}\p{M}\p{N}'’.,-]*+["')»”]?[.,;:?!]?["')»”]?$"""
)
_SENTENCE_END_PATTERN = r"""(?<![.!?])[.!?。]["')»”]?\s*$"""
_WINDOW_WORDS = 5
_EM_STEPS = 50
# Accuracies are smoothed towards the prior with a pseudo-count of 1 + _PRIOR_SHARE * the number of distinct texts.
_PRIOR_ACCURACY, _PRIOR_SHARE = 0.9, 0.002


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy on good and on bad documents."""

    rules: Mapping[str, LabelingRule]
    good_share: float
    accuracies: Mapping[str, tuple[float, float]]

    def evidence(self, rule_name: str, vote: int) -> float:
        """Return the vote's log-likelihood ratio of good to bad, or 0 if the rule is no better than chance."""
        good_accuracy, bad_accuracy = self.accuracies[rule_name]
        if vote == ABSTAIN or good_accuracy + bad_accuracy <= 1:
            return 0.0
        return math.log(
            good_accuracy / (1 - bad_accuracy)
            if vote == GOOD
            else (1 - good_accuracy) / bad_accuracy
        )

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its signal columns."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for name, rule in self.rules.items():
            log_odds += F.get(
                F.lit([self.evidence(name, vote) for vote in (BAD, ABSTAIN, GOOD)]),
                rule.vote() + 1,
            )
        return 1 / (1 + F.exp(-log_odds))


def assess_quality(
    documents: DataFrame,
    passthrough_cols: Sequence[str] = ("doc_id",),
    rules: Mapping[str, LabelingRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return ``passthrough_cols``, the quality signals, ``objections``, ``quality`` and ``kept`` for each document.

    ``objections`` lists the rules that voted bad and ``quality`` is the posterior. ``kept`` is true if ``quality`` is
    at least ``min_quality`` and the text contains at least one word.
    """
    signals_df = materialize(compute_quality_signals(documents, passthrough_cols))
    failed_rules = F.array(
        *(F.when(rule.vote() == BAD, name) for name, rule in rules.items())
    )
    scored_df = signals_df.withColumns(
        {
            "objections": F.array_join(failed_rules, ","),
            "quality": fit_label_model(signals_df, rules).posterior(),
        }
    )
    return scored_df.withColumn(
        "kept", (F.col("quality") >= min_quality) & (F.col("n_words") > 0)
    )


def compute_quality_signals(
    documents: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols``, ``text_hash`` and counts over the full ``text`` (all 0 if it is null or blank)."""
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized_df = documents.select(
        F.struct(*passthrough_cols).alias("row"),
        F.coalesce(text, F.lit("")).alias("text"),
        words("text").alias("words"),
        F.filter(
            F.split(F.coalesce(text, F.lit("")), "\n"),
            lambda line: line.rlike(WORD_PATTERN),
        ).alias("lines"),
    )
    next_tokens = F.slice(tokens, 2, F.size(tokens))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(tokens),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(F.filter(lines, _ends_sentence)),
        "n_plain_words": F.size(
            F.filter(tokens, lambda word: word.rlike(_PLAIN_WORD_PATTERN))
        ),
        "n_function_words": F.size(
            F.filter(tokens, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stutters": F.size(
            F.array_remove(
                F.zip_with(tokens, next_tokens, lambda a, b: a.eqNullSafe(b)), False
            )
        ),
    }
    return unpack_input_columns(
        tokenized_df,
        **{name: count.cast("long") for name, count in counts.items()},
        text_hash=F.xxhash64(text),
    )


def fit_label_model(
    signals_df: DataFrame, rules: Mapping[str, LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies without labels. Duplicate texts count once so that they cannot dominate the fit."""
    votes = F.array(*(rule.vote() for rule in rules.values())).alias("votes")
    pattern_counts = sorted(
        signals_df.groupBy(votes).agg(F.count_distinct("text_hash")).collect()
    )
    text_count = sum(count for _, count in pattern_counts)
    pseudo_count = 1 + _PRIOR_SHARE * text_count

    def estimate_accuracy(
        rule_idx: int, true_label: int, weights: list[float]
    ) -> float:
        weighted_votes = [
            (votes[rule_idx], weight)
            for (votes, _), weight in zip(pattern_counts, weights)
            if votes[rule_idx] != ABSTAIN
        ]
        correct_weight = sum(
            weight for vote, weight in weighted_votes if vote == true_label
        )
        return (correct_weight + pseudo_count * _PRIOR_ACCURACY) / (
            sum(weight for _, weight in weighted_votes) + pseudo_count
        )

    # Initialise EM so that each bad vote lowers the probability that a document is good.
    good_weights = [count * 0.4 ** votes.count(BAD) for votes, count in pattern_counts]
    for _ in range(_EM_STEPS):
        bad_weights = [
            count - weight for (_, count), weight in zip(pattern_counts, good_weights)
        ]
        accuracies = {
            name: (
                estimate_accuracy(i, GOOD, good_weights),
                estimate_accuracy(i, BAD, bad_weights),
            )
            for i, name in enumerate(rules)
        }
        model = LabelModel(
            rules, (sum(good_weights) + 1) / (text_count + 2), accuracies
        )
        prior_odds_bad = (1 - model.good_share) / model.good_share
        good_weights = [
            n / (1 + prior_odds_bad * math.exp(-sum(map(model.evidence, rules, votes))))
            for votes, n in pattern_counts
        ]
    return model


def _ends_sentence(line: Column) -> Column:
    """Check for sentence-ending punctuation. After trimming, only the last few characters can match the pattern."""
    return F.right(F.rtrim(line, F.lit(string.whitespace)), F.lit(8)).rlike(
        _SENTENCE_END_PATTERN
    )


def _count_repeated_window_words(tokens: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. Otherwise the n-grams themselves are sorted so
    that duplicates are adjacent. Lambdas avoid column references, which Spark may re-evaluate for every element.
    """
    ngram_count = F.greatest(F.size(tokens) - _WINDOW_WORDS + 1, F.lit(0))
    fields = [f"word_{offset}" for offset in range(_WINDOW_WORDS)]
    ngrams = F.arrays_zip(
        *(
            F.slice(tokens, start, ngram_count).alias(name)
            for start, name in enumerate(fields, 1)
        )
    )
    hashes = F.transform(ngrams, lambda ngram: F.xxhash64(ngram))

    def with_position(ngram: Column, start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(ngram[name] for name in fields)).alias("window"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = bind_once(
        F.sort_array(F.transform(ngrams, with_position)), find_duplicate_starts
    )
    return F.when(F.size(F.array_distinct(hashes)) == ngram_count, 0).otherwise(
        bind_once(starts, count_covered_words)
    )
