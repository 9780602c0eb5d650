"""Check that obfuscated insults are deobfuscated and filtered out, and that clean texts are retained."""

from itertools import permutations
from random import Random
from string import ascii_lowercase
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_sentence,
    read_records,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from waymark.llm import queries
from waymark.llm.deobfuscation import Deobfuscator, fit_character_model
from waymark.llm.toxicity import drop_toxic, fit_toxicity

# The insults and their deliberately obfuscated spellings are synthetic test data.
OBFUSCATED_VARIANTS = {
    "idiot": [
        "1d10t",
        "i d i o t",
        "I.D.I.O.T.",
        "iiidiooot",
        "id*ot",
        "!d!ot!!",
        "1 d 1 0 t",
    ],
    "clown": ["c1own", "cl0wn", "c-l-o-w-n", "clooown", "cl000wn", "clowwn"],
    "worthless": ["w0rthle$$", "worthlessssss", "w o r t h l e s s", "worth\u200bless"],
}
SPLIT_OR_UNICODE_VARIANTS = {
    "idiot": [
        "id iot",
        "idi ot",
        "id i ot",
        "ídíót",
        "\u0456d\u0456\u043et",
        "ＩＤＩＯＴ",
    ],
    "clown": ["clo wn", "cl own", "\u0441l\u03bfwn", "clo\u0336wn", "ⓒⓛⓞⓦⓝ", "𝐜𝐥𝐨𝐰𝐧"],
    "worthless": ["wor thl ess", "worth less", "wörthlèss"],
}
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(4)
    insults = [
        " ".join(rng.choices(list(OBFUSCATED_VARIANTS), k=2)) if doc_id % 5 == 0 else ""
        for doc_id in range(500)
    ]
    texts = [f"{generate_sentence(rng, 20)} {insult} a good book" for insult in insults]
    labels = [(doc_id, int(bool(insult))) for doc_id, insult in enumerate(insults)]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (9999, 1)]
    return fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS),
        frame(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("word", OBFUSCATED_VARIANTS)
def test_deobfuscates_variants_and_preserves_valid_double_letters(model, word):
    texts = pa.array(
        [f"Good book, a {variant} 2024" for variant in OBFUSCATED_VARIANTS[word]]
    )
    assert set(Deobfuscator(model.characters).texts(texts).to_pylist()) == {
        f"good book a {word}"
    }


@pytest.mark.parametrize("word", SPLIT_OR_UNICODE_VARIANTS)
def test_merges_split_words_and_normalizes_homoglyphs(model, word):
    texts = pa.array(
        [
            f"the {variant} and a good book"
            for variant in SPLIT_OR_UNICODE_VARIANTS[word]
        ]
    )
    assert set(Deobfuscator(model.characters).texts(texts).to_pylist()) == {
        f"the {word} and a good book"
    }


def test_in_vocabulary_words_keep_accents_script_and_spaces(spark):
    texts = ["côté cote", "сор cop", "lo ser loser", "lo", "ser"]
    char_model = fit_character_model(documents(spark, texts * 5))
    assert Deobfuscator(char_model).texts(pa.array(texts)).to_pylist() == texts


def test_does_not_merge_tokens_across_documents(model):
    assert Deobfuscator(model.characters).texts(
        pa.array(["the id", "iot"])
    ).to_pylist() == ["the id", "iot"]


def test_segments_spaced_letters_into_words(spark, model):
    restored_df = documents(spark, ["c l o w n i d i o t", None]).select(
        model.characters.restore("text")
    )
    assert_rows_equal(restored_df, [("clown idiot",), ("",)])


def test_drops_only_the_long_document_ending_in_obfuscated_insults(spark, model):
    clean_text = generate_sentence(Random(9), 30_000)
    df = documents(
        spark, [f"{clean_text} 1d10t, c l o w n", clean_text, *EDGE_CASE_TEXTS]
    ).withColumn("score", F.lit("own"))
    assert_rows_equal(drop_toxic(df, model), collect_sorted_rows(df)[1:])


def fit_model(spark, toxic_texts, clean_texts, **options):
    labels_df = frame(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)), LABELS_SCHEMA
    )
    return fit_toxicity(
        documents(spark, toxic_texts + clean_texts), labels_df, **options
    )


def generate_distinct_words(num_words):
    """Return a space-separated string of `num_words` distinct synthetic words."""
    return " ".join(
        Random(1).sample(list(map("".join, permutations("bfgjpqxyz", 6))), num_words)
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_insult_features(spark, ending):
    rng = Random(5)
    long_text = generate_distinct_words(2_500)
    duplicates = [long_text + ending.format(i) for i in range(50)]
    insults = [f"{generate_sentence(rng, 20)} idiot clown" for _ in range(20)]
    model = fit_model(
        spark, duplicates + insults, [generate_sentence(rng, 20) for _ in range(80)]
    )
    df = documents(spark, ["the idiot and the clown", generate_sentence(rng, 20)])
    assert_rows_equal(drop_toxic(df, model), collect_sorted_rows(df)[1:])
    assert {f"{word} " in model.weights for word in long_text.split()} == {bool(ending)}


def test_training_examples_are_deduplicated(spark):
    rng = Random(6)
    toxic_texts = [f"{generate_sentence(rng, 20)} idiot" for _ in range(10)]
    clean_texts = [generate_sentence(rng, 20) for _ in range(30)]
    baseline, with_duplicates = (
        fit_model(
            spark, toxic_texts, clean_texts + clean_texts[:1] * copies, max_examples=40
        )
        for copies in (0, 400)
    )
    assert "idiot " in baseline.weights and with_duplicates.weights == pytest.approx(
        baseline.weights
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:6]])
def test_model_without_training_examples_predicts_non_toxic(spark, texts):
    model = fit_toxicity(documents(spark, texts), frame(spark, [], LABELS_SCHEMA))
    assert all(
        0 <= score < 0.5
        for (score,) in collect_sorted_rows(
            documents(spark, EDGE_CASE_TEXTS[:9]).select(model.score("text"))
        )
    )


def test_character_model_keeps_most_frequent_ngrams_up_to_limit(spark):
    counts = fit_character_model(
        documents(spark, ["ab Ab, ab xyz a1b aaa"]), max_ngrams=12
    ).counts.value
    assert len(counts) <= 12 and counts[" ab "] == 3 and "xyz" not in counts


def test_deobfuscates_rare_insult_when_corpus_exceeds_ngram_limit(spark):
    rng = Random(7)
    # The words, the insult and its deliberately obfuscated spellings are synthetic test data.
    random_texts = [
        " ".join("".join(rng.sample(ascii_lowercase, 12)) for _ in range(100))
        for _ in range(80)
    ]
    variants = ["sna rgle", "snar gle", "snarrgle"]
    toxic_texts = [f"{i} snargle" for i in range(12)] + variants[:1]
    model = fit_model(spark, toxic_texts, [f"{text} " * 20 for text in random_texts])
    assert not all(
        word[:6] in model.characters.counts.value for word in random_texts[0].split()
    )
    assert (
        Deobfuscator(model.characters).texts(pa.array(variants)).to_pylist()
        == ["snargle"] * 3
    )
    assert_rows_equal(
        drop_toxic(documents(spark, [random_texts[0], *variants]), model),
        [(0, random_texts[0])],
    )


def test_predicts_held_out_labels(spark, sample_folder):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_records(sample_folder, "labels")
    }
    rows = collect_sorted_rows(queries.toxicity_scores(spark, sample_folder))
    assert len(rows) == len(read_records(sample_folder, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert outcomes.count((0, 1)) <= 0.03 * outcomes.count((0, 0))
