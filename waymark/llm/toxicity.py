"""Score texts for toxicity after deobfuscating them.

The classifier is a noisy-OR over the deobfuscated words: each occurrence of a term is an independent chance that the
text is toxic. Unlike averaging, this keeps a long clean text from diluting a single abusive passage. Terms are whole
words and their prefixes, so inflections that are absent from the labelled texts still match.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import map_text_batches, sanitize_text
from waymark.llm.deobfuscation import CharacterModel, Deobfuscator, fit_character_model
from waymark.runtime import broadcast_if_small, materialize, prepare_for_skew_join

THRESHOLD = 0.5

# Terms are prefixes of these lengths, taken after appending a space to the word.
_TERM_LENGTHS = (4, 5, 6, 64)
_MIN_TOXIC_TEXTS = 3
# Minimum ratio of a term's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 4
# Pseudo-count of clean occurrences added to every term, which shrinks unsupported weights to zero.
_PRIOR_CLEAN_COUNT = 2.0
# L2 penalty, which spreads weight across co-occurring terms.
_RIDGE = 5.0
_EM_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which a text is clean with probability ``exp(-(leak + sum of its term weights))``."""

    characters: CharacterModel
    weights: dict[str, float]
    leak: float

    def score(self, text: str) -> Column:
        """Return the probability that each text is toxic. Null and empty texts get the minimum score."""
        return map_text_batches(sanitize_text(text), self._scorer, "double")

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        deobfuscator = Deobfuscator(self.characters)

        def score_batch(texts: pa.Array) -> pa.Array:
            restored_spans, span_idx, text_idx = deobfuscator.spans(texts)
            weight_sums = np.bincount(
                text_idx, self._weigh(restored_spans)[span_idx], len(texts)
            )
            return pa.array(-np.expm1(-self.leak - weight_sums))

        return score_batch

    def _weigh(self, spans: list[str]) -> np.ndarray:
        """Sum the term weights in each span of deobfuscated words."""
        word_lists = pc.split_pattern(pa.array(spans, pa.string()), " ")
        words = pc.binary_join_element_wise(word_lists.flatten(), "", " ")
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array([*self.weights.values(), 0.0])
        word_weights = np.zeros(len(words))
        word_lengths = pc.utf8_length(words).to_numpy()
        for prev_length, length in zip((0, *_TERM_LENGTHS), _TERM_LENGTHS):
            term_idx = (
                pc.index_in(pc.utf8_slice_codeunits(words, 0, length), terms)
                .fill_null(-1)
                .to_numpy()
            )
            word_weights += weights[term_idx] * (word_lengths > prev_length)
        return np.bincount(
            word_lists.value_parent_indices().to_numpy(), word_weights, len(spans)
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The character model is fitted on all documents and retains the words of toxic examples regardless of frequency.
    The classifier is fitted on at most ``max_examples`` distinct labelled texts, sampled by a hash of their minimum id,
    and learns a weight for every term that is overrepresented in the toxic ones. Null ids and labels are ignored, a
    label applies to every text with its id, and a text with conflicting labels counts as toxic. Without toxic examples
    every text scores below the threshold.
    """
    texts_df = materialize(_select_training_texts(documents, labels, max_examples))
    character_model = fit_character_model(documents, protected=texts_df.where("toxic"))
    examples_df = materialize(
        texts_df.select(
            "example_no", "toxic", character_model.restore("text").alias("restored")
        )
    )
    toxic_count, clean_count = examples_df.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    terms_df = materialize(
        _select_discriminative_terms(examples_df, toxic_count, clean_count)
    )
    # The likelihood only needs total term counts for clean texts, so aggregate them under a null id.
    term_counts_df = (
        examples_df.select(
            F.when(F.col("toxic"), F.col("example_no")).alias("toxic_id"),
            _explode_words(),
        )
        .select("toxic_id", F.explode(_extract_terms(F.col("word"))).alias("term"))
        .join(broadcast_if_small(terms_df), "term")
        .groupBy("toxic_id", "term")
        .count()
    )
    return ToxicityModel(
        character_model,
        *_fit_noisy_or(term_counts_df.toArrow(), toxic_count, clean_count),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return documents.where(model.score(text_col) < THRESHOLD)


def _select_training_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, deduplicating by digest first so duplicates count once toward the limit."""
    valid_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    sample_df = materialize(
        texts_df.select("doc_id", digest.alias("digest"))
        .join(
            prepare_for_skew_join(
                valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
            ),
            "doc_id",
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "digest")
        .limit(max_examples)
        .withColumn("example_no", F.monotonically_increasing_id())
    )
    matched_df = texts_df.join(F.broadcast(sample_df), "doc_id").where(
        digest == F.col("digest")
    )
    return matched_df.groupBy("example_no", "toxic").agg(F.max("text").alias("text"))


def _explode_words() -> Column:
    return F.explode(F.split("restored", " ")).alias("word")


def _extract_terms(word: Column) -> Column:
    return F.array_distinct(
        F.array(*(F.substring(F.concat(word, F.lit(" ")), 1, n) for n in _TERM_LENGTHS))
    )


def _select_discriminative_terms(
    examples_df: DataFrame, toxic_count: int, clean_count: int
) -> DataFrame:
    """Return every ``term`` that meets the minimum support in toxic texts and the minimum lift over clean texts."""
    distinct_words = F.explode(
        F.array_remove(F.array_distinct(F.split("restored", " ")), "")
    ).alias("word")
    lift = (F.col("in_toxic") / max(toxic_count, 1)) / (
        (F.col("in_clean") + 0.5) / (clean_count + 1)
    )
    return (
        examples_df.select("toxic", distinct_words)
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .withColumn("term", F.explode(_extract_terms(F.col("word"))))
        .groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where((F.col("in_toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
        .select("term")
    )


def _fit_noisy_or(
    term_counts: pa.Table, toxic_count: int, clean_count: int
) -> tuple[dict[str, float], float]:
    """Fit the term weights and leak by expectation-maximization.

    The E-step attributes each toxic text to its terms and the leak in proportion to their weights.
    """
    sorted_counts = term_counts.sort_by(
        [("toxic_id", "ascending"), ("term", "ascending")]
    )
    terms, term_idx = np.unique(sorted_counts["term"].to_numpy(), return_inverse=True)
    counts = sorted_counts["count"].to_numpy()
    exposure = np.bincount(term_idx, counts, len(terms)) + _PRIOR_CLEAN_COUNT
    is_toxic = sorted_counts["toxic_id"].is_valid().to_numpy()
    text_idx = np.unique(
        sorted_counts["toxic_id"].drop_null().to_numpy(), return_inverse=True
    )[1]
    term_idx = term_idx[is_toxic]
    counts = counts[is_toxic]

    weights, leak = np.full(len(terms), 0.01), 0.01
    for _ in range(_EM_STEPS):
        inv_toxic_prob = -1 / np.expm1(
            -leak - np.bincount(text_idx, counts * weights[term_idx], toxic_count)
        )
        expected_counts = weights * np.bincount(
            term_idx, counts * inv_toxic_prob[text_idx], len(terms)
        )
        weights = (
            2
            * expected_counts
            / (exposure + np.sqrt(exposure**2 + 4 * _RIDGE * expected_counts))
        )
        # Cap the leak so a text with no weighted terms stays below the threshold, regardless of class balance.
        leak = min(
            (leak * inv_toxic_prob.sum() + 0.5) / (toxic_count + clean_count + 1), 0.5
        )
    return dict(zip(terms, weights.tolist())), float(leak)
