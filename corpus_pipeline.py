"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory. Every stage except
the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import mixing, pii, queries, simhash, toxicity
from waymark.llm.bpe import BytePairTokenizer
from waymark.runtime import materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity_on_folder(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null texts and texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pseudonymize_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for modified texts. No rows are dropped."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    pseudonymized_df = pii.replace_personal_data(
        nested_df, queries.get_surrogate_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones, with at most four copies per document."""
    nested_df = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    return mixing.mix_sources(nested_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode back to the original text."""
    round_trip_col = BytePairTokenizer.load(spark, queries.RANK_FILE).round_trip("text")
    return docs.select(
        "doc_id", "lang", "source", "text", round_trip_col.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.token_ids").cast("long").alias("n_tokens"),
        "coded.token_ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize_pii),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared scratch storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
