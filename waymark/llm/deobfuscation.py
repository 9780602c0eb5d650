"""Deobfuscate leetspeak, inserted spaces and repeated characters with a noisy-channel model.

Each observed character adds a few arcs to a lattice: it can represent a letter, a repeat of the previous letter, a
word boundary or padding. Viterbi decoding finds the path that minimises the sum of the channel cost and the character
language-model cost, so ``cl0wn``, ``clówn``, ``c l o w n``, ``clo wn`` and ``clooown`` all become
``clown`` if that word occurs in the corpus. The language model is fitted on all documents with Spark.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import map_text_batches, slices_by_size, sanitize_text
from waymark.runtime import materialize

# Maps each digit or symbol to the letters it may represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјαεικνορτυχ", "abekmhopctyxsijaeikvoptux", strict=True)
)
# Accented, circled, full-width and mathematical letters, which Unicode decomposes to base letters.
_LETTER_VARIANT_RANGES = "à-ɏḀ-ỿⓐ-ⓩａ-ｚ𝐀-𝚣"

# Channel-model costs, in nats.
_SUBSTITUTION_COST = 2.0
_HOMOGLYPH_COST = 4.0
_PADDING_COST = 1.0
_DOUBLED_LETTER_COST = 4.0
_STRETCHED_LETTER_COST = 0.5
_DIGIT_AS_SEPARATOR_COST = 6.0

_NGRAM_ORDER = 6
# Minimum interpolation weight given to the lower-order estimate.
_SMOOTHING = 3
_MAX_WORD_LENGTH = 64
_BEAM_WIDTH = 8
_CACHE_SIZE = 2**17
# Minimum number of consecutive single-character tokens to decode as one span.
_MIN_SPACED_RUN_LENGTH = 3
# Number of characters checked on each side of a space to decide whether it may split a word.
_EDGE_LENGTH = 3
_OUTER_PUNCTUATION = ".,;:?*#%&\"'()[]"
_SUSPICIOUS_PATTERN = re.compile(
    rf"(.)\1|[{_LETTER_VARIANT_RANGES}{''.join(HOMOGLYPHS)}]"
)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts of space-padded words. N-grams with a count of at most ``rare_up_to`` may be pruned."""

    counts: Broadcast
    rare_up_to: int

    def restore(self, text_col: str) -> Column:
        """Deobfuscate a text column into lowercase words, dropping punctuation and numbers."""
        return map_text_batches(
            sanitize_text(text_col), lambda: Deobfuscator(self).texts, "string"
        )


def fit_character_model(
    documents: DataFrame,
    text_col: str = "text",
    max_ngrams: int = 200_000,
    protected: DataFrame | None = None,
) -> CharacterModel:
    """Fit a character n-gram model on all unobfuscated words.

    The model keeps up to ``max_ngrams`` of the most frequent n-grams, plus any that also occur in the ``protected``
    documents. It backs off to shorter contexts for pruned n-grams.
    """
    ngrams = materialize(_count_ngrams(documents, text_col))
    # Fewer than sqrt(2n) distinct totals can sum to n, so this histogram is small enough to collect.
    prune_threshold, cumulative_count = 0, 0
    for frequency, ngram_count in sorted(
        ngrams.groupBy("total").count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + ngram_count) > max_ngrams:
            prune_threshold = frequency
            break
    is_common = F.col("total") > prune_threshold
    retained = ngrams.where(is_common)
    if protected is not None and prune_threshold:
        retained = retained.union(
            ngrams.where(~is_common).join(
                _count_ngrams(protected, text_col), "ngram", "left_semi"
            )
        )
    counts = dict(zip(*retained.toArrow().to_pydict().values()))
    return CharacterModel(
        documents.sparkSession.sparkContext.broadcast(counts), prune_threshold
    )


class Deobfuscator:
    """Decodes texts into lowercase words separated by single spaces. Reuse an instance to benefit from its cache."""

    def __init__(self, model: CharacterModel):
        self._counts = model.counts.value
        self._rare_up_to = model.rare_up_to
        self._cost = lru_cache(2 * _CACHE_SIZE)(self._cost)
        self._viterbi = lru_cache(_CACHE_SIZE)(self._viterbi)

    def texts(self, texts: pa.Array) -> pa.Array:
        restored, span_indices, text_indices = self.spans(texts)
        has_words = np.array(list(map(bool, restored)), bool)[span_indices]
        offsets = np.searchsorted(text_indices[has_words], np.arange(len(texts) + 1))
        return _join_tokens(
            pa.array(restored, pa.string()).take(span_indices[has_words]), offsets
        )

    def spans(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the decoded distinct spans, plus the dictionary index and text index of every span in input order."""
        tokens, text_indices = _tokenize(texts)
        is_single_char = pc.utf8_length(tokens).to_numpy() <= 1
        is_same_text = np.diff(text_indices) == 0
        continues_run = np.append(
            False, is_single_char[1:] & is_single_char[:-1] & is_same_text
        )
        run_ids = np.cumsum(~continues_run)
        continues_spaced_word = continues_run & (
            np.bincount(run_ids)[run_ids] >= _MIN_SPACED_RUN_LENGTH
        )
        starts = np.flatnonzero(
            ~continues_spaced_word
            & ~np.append(False, self._may_cut_word(tokens) & is_same_text)
        )
        spans = _join_tokens(tokens, np.append(starts, len(tokens))).dictionary_encode()
        return (
            list(map(self._restore_span, spans.dictionary.to_pylist())),
            spans.indices.to_numpy(),
            text_indices[starts],
        )

    def _may_cut_word(self, tokens: pa.Array) -> np.ndarray:
        """Flag token gaps that may split a word: the adjacent suffix or prefix is rare, but they form a known n-gram."""
        encoded = tokens.dictionary_encode()
        padded = pc.binary_join_element_wise("", encoded.dictionary, "", " ")
        indices = encoded.indices.to_numpy()
        has_common_suffix = self._are_known(
            pc.utf8_slice_codeunits(padded, -_EDGE_LENGTH - 1), self._rare_up_to
        )[indices]
        has_common_prefix = self._are_known(
            pc.utf8_slice_codeunits(padded, 0, _EDGE_LENGTH + 1), self._rare_up_to
        )[indices]
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        is_split = (
            ~(has_common_suffix[:-1] & has_common_prefix[1:])
            & is_nonempty[:-1]
            & is_nonempty[1:]
        )
        suffixes = pc.utf8_slice_codeunits(tokens[:-1].filter(is_split), -_EDGE_LENGTH)
        prefixes = pc.utf8_slice_codeunits(tokens[1:].filter(is_split), 0, _EDGE_LENGTH)
        is_split[np.flatnonzero(is_split)] = self._are_known(
            pc.binary_join_element_wise(suffixes, prefixes, "")
        )
        return is_split

    def _are_known(self, ngrams: pa.Array, count_threshold: int = 0) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        is_known = (
            np.array(
                [self._counts.get(ngram, 0) for ngram in encoded.dictionary.to_pylist()]
            )
            > count_threshold
        )
        return is_known[encoded.indices.to_numpy()]

    def _restore_span(self, span: str) -> str:
        """Decode a span. An alphabetic word is unchanged if its doubled and variant letters are common in context."""
        if not span.isalpha():
            return self._viterbi(span) if any(map(_is_letter, span)) else ""
        for match in _SUSPICIOUS_PATTERN.finditer(padded := f" {span} "):
            if (
                self._counts.get(padded[max(match.start() - 2, 0) : match.end() + 1], 0)
                <= self._rare_up_to
            ):
                return self._viterbi(span)
        return span

    def _viterbi(self, span: str) -> str:
        """Find the lowest-cost decoding. States are language-model contexts; paths are reversed linked lists."""
        states = {" ": (0.0, None)}
        ngram_cost = self._cost
        for arcs in _build_lattice(span):
            next_states = {}
            for context, (path_cost, path) in states.items():
                for letter, arc_cost, allowed_prev in arcs:
                    if allowed_prev and context[-1] not in allowed_prev:
                        continue
                    if not letter or letter == context == " ":
                        state = context
                        candidate = (path_cost + arc_cost, path)
                    else:
                        ngram = context + letter
                        state = " " if letter == " " else ngram[1 - _NGRAM_ORDER :]
                        candidate = (
                            path_cost + arc_cost + ngram_cost(ngram),
                            (letter, path),
                        )
                    if state not in next_states or candidate[0] < next_states[state][0]:
                        next_states[state] = candidate
            if len(states := next_states) > _BEAM_WIDTH:
                states = dict(
                    sorted(next_states.items(), key=lambda entry: entry[1][0])[
                        :_BEAM_WIDTH
                    ]
                )
        letters, path = [], states[" "][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def _cost(self, ngram: str) -> float:
        """Return the negative log probability of an n-gram's last character, interpolated with lower orders."""
        counts = self._counts
        count = self._counts.get(ngram, 0)
        # The heavier smoothing that compensates for pruned counts would outweigh a rare n-gram that was retained.
        smoothing = (
            _SMOOTHING
            if 0 < count <= self._rare_up_to
            else max(self._rare_up_to, _SMOOTHING)
        )
        lower_order_prob = (
            math.exp(-self._cost(ngram[1:])) if len(ngram) > 1 else 1 / 32
        )
        return -math.log(
            (count + smoothing * lower_order_prob)
            / (counts.get(ngram[:-1], 0) + smoothing)
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, split on whitespace and strip outer punctuation. Returns the tokens and their text indices."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    return (
        pc.ascii_trim(tokens.flatten(), _OUTER_PUNCTUATION),
        tokens.value_parent_indices().to_numpy(),
    )


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " "
    )


def _count_ngrams(documents: DataFrame, text_col: str) -> DataFrame:
    total = F.sum("total").alias("total")
    word_counts = documents.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_words, "word string, total long"
    )
    clean_words = (
        word_counts.groupBy("word")
        .agg(total)
        .where(~F.col("word").rlike(rf"^.{{{_MAX_WORD_LENGTH}}}.|(.)\1\1"))
    )
    # Aggregate the longest n-gram ending at each position first, then derive the shorter ones as its suffixes.
    longest_ngrams = (
        clean_words.withColumn("word", F.concat(F.lit(" "), "word", F.lit(" ")))
        .withColumn("end", F.explode(F.sequence(F.lit(2), F.length("word"))))
        .groupBy(F.right(F.left("word", "end"), F.lit(_NGRAM_ORDER)).alias("ngram"))
        .agg(total)
        .withColumn("size", F.explode(F.sequence(F.lit(0), F.length("ngram"))))
    )
    return longest_ngrams.groupBy(F.right("ngram", "size").alias("ngram")).agg(total)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.chunked_array(
            [
                _tokenize(batch["text"][row_slice])[0]
                for row_slice in slices_by_size(batch["text"])
            ]
        )
        counts = pa.record_batch(
            tokens.value_counts().flatten(), names=["word", "total"]
        )
        yield counts.filter(
            pc.match_substring_regex(counts["word"], r"^[\p{L}\p{M}]+$")
        )


def _build_lattice(span: str) -> Iterator[list[tuple[str, float, str]]]:
    """Yield each character's arcs as (output, cost, allowed previous letters). An empty last field allows any."""
    for position, char in enumerate(span):
        letters, arcs = _get_char_candidates(char)
        if letters and position and span[position - 1] == char:
            is_stretched = char * 3 in span[max(position - 2, 0) : position + 2]
            arcs = [
                *arcs,
                (
                    "",
                    _STRETCHED_LETTER_COST if is_stretched else _DOUBLED_LETTER_COST,
                    letters,
                ),
            ]
        yield arcs
    yield [(" ", 0.0, "")]


@lru_cache(_CACHE_SIZE)
def _get_char_candidates(written: str) -> tuple[str, list[tuple[str, float, str]]]:
    """Return the letters a character may represent and its context-independent arcs."""
    costs = dict.fromkeys(LEETSPEAK.get(written, ""), _SUBSTITUTION_COST)
    base_char = HOMOGLYPHS.get(
        written, unicodedata.normalize("NFKD", written)[0].lower()
    )
    if base_char.isascii() and base_char.isalpha():
        costs[base_char] = _HOMOGLYPH_COST
    if _is_letter(written):
        costs[written] = 0.0
    elif unicodedata.category(written)[0] == "M":
        costs |= {written: 0.0, "": _HOMOGLYPH_COST}
    else:
        costs |= (
            {" ": _DIGIT_AS_SEPARATOR_COST}
            if written.isdigit()
            else {" ": 0.0, "": _PADDING_COST}
        )
    return "".join(costs).strip(), [
        (output, cost, "") for output, cost in costs.items()
    ]


def _is_letter(written: str) -> bool:
    """Check for a letter, including circled letters, which Unicode classifies as symbols but which have a case."""
    return written.isalpha() or written.islower()
