"""Detect license statements with a positional inverted index of rare words.

Spark computes the document frequency of each template word. Each template is then indexed only under its highest-IDF
words (prefix filtering): just enough that the remaining words cannot reach the minimum score, so no match is missed.
When a text contains an indexed word, the posting gives a candidate start position for the template. The template's
words are then checked at their expected offsets, and a candidate that scores high enough must also contain every key
phrase.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.columns import map_values, text_bytes
from waymark.llm.license_templates import TEMPLATES, LicenseTemplate

_SCAN_RESULT_SCHEMA = "n_words long, matches array<struct<template_no: int, label: string, first_word: long, score: double>>"
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class _IndexedTemplate:
    """A tokenized template with normalized IDF weights (``shares``) and key phrases with their offsets."""

    label: str
    words: list[bytes]
    shares: list[float]
    key_phrases: list[tuple[int, list[bytes]]]


@dataclass(frozen=True)
class LicenseIndex:
    """Inverted index from each rare word to its (template index, word offset) postings."""

    entries: list[_IndexedTemplate]
    postings: dict[bytes, list[tuple[int, int]]]
    min_score: float
    slack: int

    def scan(self, text: str) -> Column:
        """Scan the full text and return a struct of ``n_words`` and ordered ``matches``. Both are null for null text.

        Each match has the template's index and label, the position of its first key phrase (``first_word``), and a
        ``score``: the fraction of the template's IDF weight found at the expected positions.
        """
        return map_values(text_bytes(text), lambda: self._scan, _SCAN_RESULT_SCHEMA)

    def _scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words, best_scores = _words(text), {}
        if self.postings.keys().isdisjoint(words):
            return len(words), []
        candidates = {
            (template_idx, pos - offset)
            for pos, word in enumerate(words)
            for template_idx, offset in self.postings.get(word, ())
        }
        for template_idx, start in candidates:
            for pos, score in self._verify(self.entries[template_idx], words, start):
                best_scores[pos, template_idx] = max(
                    score, best_scores.get((pos, template_idx), 0.0)
                )
        return len(words), [
            (template_idx, self.entries[template_idx].label, pos, score)
            for (pos, template_idx), score in sorted(best_scores.items())
        ]

    def _verify(
        self, entry: _IndexedTemplate, words: list[bytes], start: int
    ) -> list[tuple[int, float]]:
        score = 1.0
        for pos, (word, weight) in enumerate(zip(entry.words, entry.shares), start):
            if (
                word
                not in words[max(pos - self.slack, 0) : max(pos + self.slack + 1, 0)]
            ):
                if (score := score - weight) < self.min_score:
                    return []
        phrase_positions = [
            list(
                _find_phrase_offsets(
                    phrase,
                    words,
                    start + offset - self.slack,
                    start + offset + self.slack,
                )
            )
            for offset, phrase in entry.key_phrases
        ]
        return (
            [(pos, score) for pos in phrase_positions[0]]
            if all(phrase_positions)
            else []
        )


def build_license_index(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
    min_score: float = 0.7,
    slack: int = 4,
) -> LicenseIndex:
    """Build a template index with IDF weights computed over all documents.

    A word still matches if it is within ``slack`` positions of its expected offset.
    """
    tokenized_templates = [_words(template.text.encode()) for template in templates]
    vocabulary = frozenset(word for words in tokenized_templates for word in words)
    # Add an empty sentinel word to every document so that its count is the total number of documents.
    matched_words = map_values(
        text_bytes(text),
        lambda: lambda raw: [b"", *vocabulary.intersection(_words(raw))],
        "array<binary>",
    )
    doc_freq_df = (
        documents.select(F.explode(matched_words).alias("word")).groupBy("word").count()
    )
    doc_freq = {bytes(word): count for word, count in doc_freq_df.collect()}

    entries, postings = [], defaultdict(list)
    for template_idx, (template, words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        idfs = [
            math.log1p((doc_freq.get(b"", 0) + 1) / (doc_freq.get(word, 0) + 1))
            for word in words
        ]
        entries.append(
            _IndexedTemplate(
                template.label,
                words,
                [idf / sum(idfs) for idf in idfs],
                _locate_key_phrases(template, words),
            )
        )
        unindexed_weight = 1.0
        for offset in sorted(range(len(words)), key=lambda pos: -idfs[pos]):
            postings[words[offset]].append((template_idx, offset))
            if (
                unindexed_weight := unindexed_weight - entries[-1].shares[offset]
            ) < min_score - 1e-9:
                break
    return LicenseIndex(entries, dict(postings), min_score, slack)


def _locate_key_phrases(
    template: LicenseTemplate, words: list[bytes]
) -> list[tuple[int, list[bytes]]]:
    phrases = [_words(phrase.encode()) for phrase in template.key_phrases]
    offsets = [
        next(_find_phrase_offsets(phrase, words, 0, len(words)), None)
        for phrase in phrases
    ]
    if not phrases or not all(phrases) or None in offsets:
        raise ValueError(
            f"A template of {template.label} needs key phrases that stand in its text"
        )
    return list(zip(offsets, phrases))


def _find_phrase_offsets(
    phrase: list[bytes], words: list[bytes], min_offset: int, max_offset: int
) -> Iterator[int]:
    return (
        pos
        for pos in range(max(min_offset, 0), max_offset + 1)
        if words[pos : pos + len(phrase)] == phrase
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
