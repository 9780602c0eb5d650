"""Stupid-backoff language-model scoring (Brants et al., EMNLP 2007), implemented with aggregations and joins.

For each order, the n-grams of all documents are exploded and aggregated into a count table partitioned by n-gram
hash. Scoring joins the exploded n-grams to those tables and sums the per-word log scores for each document. No
table is broadcast or collected, so the model can be as large as the corpus.

Shuffling one row per n-gram would take about ten times the size of the corpus. Documents are therefore grouped into
blocks, and each block's distinct n-grams are shuffled as one packed binary run per shard. This also removes skew,
since an n-gram is sent once per block regardless of its frequency. A shard holds about a million n-grams, keyed by
another 48 bits of their hashes, so the collision rate is a few per billion.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waymark.llm.columns import slices_by_size, sanitize_text
from waymark.runtime import materialize, override_conf, get_shuffle_partitions, spread

_BLOCK_SCHEMA = "doc_ids array<long>, lengths binary, vocabulary binary, words binary, word_count long"
_COUNTS_FIELD = "counts struct<small: binary, large: binary>"
_RUN_SCHEMA = f"shard long, block long, ngrams binary, {_COUNTS_FIELD}"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unknown long, n_full_matches long, log10_score double"
)
_WORDS_PER_SHARD = 1_000_000
# Byte width of an n-gram key, and of an overflow count, within a run.
_HASH_WIDTH_BYTES = 6
_COUNT_OVERFLOW_MARKER = 255
# Odd multipliers for mixing a word hash or a document index into an n-gram hash.
_MIX_WORD = np.uint64(0x9E3779B97F4A7C15)
_MIX_DOCUMENT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class NgramCounts:
    """One count table per order, starting at 1. Each has one row of packed ``ngrams`` and ``counts`` per ``shard``."""

    tables: list[DataFrame]
    shard_count: int
    word_count: int


def count_ngrams(
    documents: DataFrame, order: int = 3, block_bytes: int = 2**22
) -> NgramCounts:
    """Count all n-grams in a corpus. Text is split on ASCII whitespace, and only ASCII letters are lowercased."""
    return _count(_blocks(documents, block_bytes), order, min_count=1)


def score_documents(
    documents: DataFrame,
    counts: NgramCounts,
    backoff: float = 0.4,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) against the n-gram counts of another corpus.

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied
    by ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once more and is given a count
    of one. Contexts do not cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_full_matches`` (words that needed no backoff),
    ``log10_score`` and ``perplexity``. A document with no words gets a score of 0 and a null perplexity.
    """
    return _score_blocks(
        _blocks(documents, block_bytes), counts, backoff, leave_out=False
    )


def score_leave_one_out(
    documents: DataFrame, order: int = 3, backoff: float = 0.4, block_bytes: int = 2**22
) -> DataFrame:
    """Like :func:`score_documents`, but score each row against the counts of all other rows, including duplicates."""
    blocks = _blocks(documents, block_bytes)
    # An n-gram that occurs once is only looked up by its own document, so it can be pruned.
    return _score_blocks(
        blocks, _count(blocks, order, min_count=2), backoff, leave_out=True
    )


def _blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    blocks = texts.mapInArrow(partial(_tokenize_batches, block_bytes), _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _count(blocks: DataFrame, order: int, min_count: int) -> NgramCounts:
    if order < 1:
        raise ValueError("order must be at least 1")
    word_count = _count_total_words(blocks)
    shard_count = max(
        4 * get_shuffle_partitions(blocks.sparkSession), word_count // _WORDS_PER_SHARD
    )
    tables = []
    for n in range(1, order + 1):
        shards = _build_ngram_runs(blocks, n, shard_count).groupBy("shard")
        table = shards.applyInArrow(
            lambda runs: _merge_runs(runs, min_count),
            f"shard long, ngrams binary, {_COUNTS_FIELD}",
        )
        tables.append(_materialize(table))
    return NgramCounts(tables, shard_count, word_count)


def _score_blocks(
    blocks: DataFrame, counts: NgramCounts, backoff: float, leave_out: bool
) -> DataFrame:
    lookups, word_count = [], counts.word_count
    # Salt the join when the scored corpus is much larger than the counted one: each band gets a copy of the shards.
    band_count = max(
        _count_total_words(blocks) // (counts.shard_count * _WORDS_PER_SHARD), 1
    )
    for n, table in enumerate(counts.tables, 1):
        runs = _build_ngram_runs(blocks, n, counts.shard_count).withColumn(
            "band", F.pmod(F.xxhash64("block"), F.lit(band_count))
        )
        shards = table.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(band_count - 1).cast("long")))
        )
        cogrouped = (
            runs.drop("counts")
            .groupBy("shard", "band")
            .cogroup(shards.groupBy("shard", "band"))
        )
        joined = cogrouped.applyInArrow(
            _lookup_counts, f"block long, shard long, {_COUNTS_FIELD}"
        )
        lookups.append(_materialize(joined).withColumn("n", F.lit(n)))
    order = len(lookups)
    by_block = (
        spread(blocks, "block")
        .groupBy("block")
        .cogroup(reduce(DataFrame.union, lookups).groupBy("block"))
    )
    scores = by_block.applyInArrow(
        lambda block, block_lookups: _aggregate_scores(
            block, block_lookups, order, word_count, backoff, leave_out
        ),
        _SCORE_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _count_total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("word_count")).first()[0] or 0


def _build_ngram_runs(blocks: DataFrame, n: int, shard_count: int) -> DataFrame:
    return blocks.drop("doc_ids").mapInArrow(
        partial(_explode_ngrams, n, shard_count), _RUN_SCHEMA
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize a result and clean up its shuffle files, so only one order's n-grams are on disk at a time."""
    with override_conf(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


class _TokenBlock:
    """A block's word hashes as a flat array, with each word's document index and position within that document."""

    def __init__(self, row: dict):
        self.lengths = _decompress_ints(row["lengths"])
        self.words = _decompress_ints(row["vocabulary"]).view(np.uint64)[
            _decompress_ints(row["words"])
        ]
        self.documents = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.positions = (
            np.arange(len(self.words))
            - (np.cumsum(self.lengths) - self.lengths)[self.documents]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end index and hash of each n-gram."""
        ends = np.flatnonzero(self.positions >= n - 1)
        hashes = self.words[ends]
        for offset in range(1, n):
            hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX_WORD + self.words[
                ends - offset
            ]
        return ends, hashes


def _tokenize_batches(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in map(batch.__getitem__, slices_by_size(batch["text"], block_bytes)):
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(rows["text"]))
            is_word = pc.not_equal(tokens.flatten(), "")
            words = tokens.flatten().filter(is_word).dictionary_encode()
            lengths = np.bincount(
                tokens.value_parent_indices().filter(is_word).to_numpy(),
                minlength=len(rows),
            )
            vocabulary = np.fromiter(
                map(xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()),
                np.uint64,
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [rows["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [_compress_ints(lengths)],
                    "vocabulary": [_compress_ints(vocabulary)],
                    "words": [_compress_ints(words.indices.to_numpy())],
                    "word_count": [len(words)],
                }
            )


def _explode_ngrams(
    n: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_width = np.uint64(2**64 // shard_count + 1)
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        ngrams, counts = np.unique(_TokenBlock(row).ngrams(n)[1], return_counts=True)
        shards, sizes = np.unique(ngrams // shard_width, return_counts=True)
        if len(shards):
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int64),
                    "block": np.full(len(shards), row["block"]),
                    "ngrams": _encode_runs(ngrams, sizes),
                    "counts": _encode_count_runs(counts, sizes),
                }
            )


def _merge_runs(runs: pa.Table, min_count: int) -> pa.Table:
    ngrams, inverse = np.unique(_decode_runs(runs["ngrams"]), return_inverse=True)
    counts = np.bincount(inverse, _counts(runs["counts"]))
    ngrams = ngrams[counts >= min_count]
    counts = counts[counts >= min_count]
    sizes = [len(ngrams)]
    return pa.table(
        {
            "shard": runs["shard"][:1],
            "ngrams": _encode_runs(ngrams, sizes),
            "counts": _encode_count_runs(counts, sizes),
        }
    )


def _lookup_counts(runs: pa.Table, shard: pa.Table) -> pa.Table:
    """Left-join one shard's runs to its counts. The output omits the n-gram keys but preserves their order."""
    indices = pc.index_in(
        _decode_runs(runs["ngrams"]), pa.array(_decode_runs(shard["ngrams"]))
    )
    counts = pc.take(_counts(shard["counts"]), indices).fill_null(0).to_numpy()
    sizes = pc.binary_length(runs["ngrams"]).to_numpy() // _HASH_WIDTH_BYTES
    return pa.table(
        {
            "block": runs["block"],
            "shard": runs["shard"],
            "counts": _encode_count_runs(counts, sizes),
        }
    )


def _aggregate_scores(
    blocks: pa.Table,
    lookups: pa.Table,
    order: int,
    word_count: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    (row,) = blocks.to_pylist()
    block = _TokenBlock(row)
    lookups = lookups.sort_by("shard")
    penalty = math.log10(backoff)
    max_orders = np.minimum(block.positions + 1, order)
    context_counts = np.maximum(
        word_count - leave_out * block.lengths[block.documents], 1
    )
    matched_orders = np.zeros(len(max_orders), np.int64)
    scores = -np.log10(context_counts)
    for n in range(1, min(order, max_orders.max(initial=0)) + 1):
        ends, ngrams = block.ngrams(n)
        corpus_counts = _counts(lookups.filter(pc.field("n") == n)["counts"])
        counts = np.zeros(len(max_orders), np.int64)
        counts[ends] = corpus_counts[np.unique(ngrams, return_inverse=True)[1]]
        if leave_out:
            doc_ngram_keys = (
                ngrams + block.documents[ends].astype(np.uint64) * _MIX_DOCUMENT
            )
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= in_doc_counts[inverse]
        is_known = (counts > 0) & (context_counts > 0)
        matched_orders[is_known], scores[is_known] = n, np.log10(
            counts[is_known] / context_counts[is_known]
        )
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(block.documents, values, len(block.lengths)).astype(
            np.float64
        )

    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": block.lengths,
            "n_unknown": sum_by_document(matched_orders == 0).astype(np.int64),
            "n_full_matches": sum_by_document(matched_orders == max_orders).astype(
                np.int64
            ),
            "log10_score": sum_by_document(
                scores + penalty * (max_orders - matched_orders)
            ),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view("<i8")
    )


def _encode_runs(
    values: np.ndarray, sizes: Sequence[int], width: int = _HASH_WIDTH_BYTES
) -> pa.Array:
    """Pack the low ``width`` bytes of each integer into binary runs of the given sizes. The runs share one buffer."""
    data = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    offsets = np.append(0, np.cumsum(sizes) * width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_runs(runs: pa.ChunkedArray, width: int = _HASH_WIDTH_BYTES) -> np.ndarray:
    low_bytes = np.frombuffer(b"".join(runs.to_numpy()), np.uint8).reshape(-1, width)
    return np.pad(low_bytes, ((0, 0), (0, 8 - width))).ravel().view("<i8")


def _encode_count_runs(counts: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Encode counts as runs. Nearly all fit in one byte; the rest are stored in a separate overflow run."""
    is_large = counts >= _COUNT_OVERFLOW_MARKER
    large_sizes = np.diff(
        np.searchsorted(np.flatnonzero(is_large), np.cumsum(sizes)), prepend=0
    )
    parts = [
        _encode_runs(np.minimum(counts, _COUNT_OVERFLOW_MARKER), sizes, 1),
        _encode_runs(counts[is_large], large_sizes),
    ]
    return pa.StructArray.from_arrays(parts, ["small", "large"])


def _counts(runs: pa.ChunkedArray) -> np.ndarray:
    small, large = runs.flatten()
    counts = _decode_runs(small, 1)
    counts[counts == _COUNT_OVERFLOW_MARKER] = _decode_runs(large)
    return counts
