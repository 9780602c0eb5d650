"""Predefined queries that run the corpus operators on a directory of ``<table>.parquet`` files."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import (
    backoff,
    embeddings,
    extraction,
    licenses,
    mixing,
    pii,
    quality,
    simhash,
    toxicity,
)
from waymark.llm.bpe import BytePairTokenizer
from waymark.llm.license_templates import BASE_TEMPLATES, TEMPLATES
from waymark.llm.starter_pages import generate_synthetic_pages

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY_SETTING = "spark.waymark.surrogateSecret"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_trip = BytePairTokenizer.load(spark, RANK_FILE).round_trip("text")
    return (
        _read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            F.size("coded.token_ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("coded.token_ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    score = fit_toxicity_on_folder(spark, data_dir).score("text")
    scores_df = _read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using leave-one-out n-gram counts."""
    return backoff.score_leave_one_out(_read_table(spark, data_dir, "documents"))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the same word count as the corpus and a more balanced source distribution."""
    mixture_df = mixing.mix_sources(_read_table(spark, data_dir, "documents"))
    return mixture_df.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "block_no", "position"
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = simhash.cluster_near_duplicates(
        _read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine >= 0.93) and the minimum id in its connected component."""
    return embeddings.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with an extractor trained on synthetic pages."""
    text = extraction.fit_extractor(generate_synthetic_pages(spark)).main_text("html")
    texts_df = _read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, the positions of its base template matches and its best match score."""
    documents = _read_table(spark, data_dir, "documents")
    scanned_df = documents.select(
        "doc_id", licenses.build_license_index(documents).scan("text").alias("scan")
    )
    base_template_indices = [TEMPLATES.index(template) for template in BASE_TEMPLATES]
    matches = F.col("scan.matches")
    base_matches = F.filter(
        matches, lambda match: match["template_no"].isin(base_template_indices)
    )
    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result. Very short or very repetitive texts always fail."""
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return quality.assess_quality(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
        "objections",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the number and kinds of replacements."""
    return pii.replace_personal_data(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or warn and fall back to a publicly known key meant only for testing."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    warnings.warn(
        f"{SURROGATE_KEY_SETTING} is not set, so surrogates are drawn with a public key.",
        stacklevel=2,
    )
    return "public trial key"


def fit_toxicity_on_folder(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, using the 80% training split of the labels."""
    train_labels_df = _read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.fit_toxicity(
        _read_table(spark, data_dir, "documents"), train_labels_df
    )


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
