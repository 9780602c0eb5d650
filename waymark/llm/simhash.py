"""SimHash near-duplicate detection, using covering-code anchor points as join keys (Afrati et al., ICDT 2014).

The anchors are the 2^26 codewords of the length-31 Hamming code, which has covering radius 1. Each fingerprint is
indexed under its nearest anchor and probes every anchor within the radius plus the threshold, so by the triangle
inequality it joins with every fingerprint within the threshold. A single code over all 64 bits would need tens of
thousands of probes, so the code is applied to each half: if two fingerprints differ in at most 4 bits, their low
halves differ in at most 2 or their high halves in at most 1. This takes about 170 probes per fingerprint, and two
unrelated fingerprints become a candidate pair with a probability of 1 in 400,000.
"""

import json
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waymark.llm.columns import (
    map_values,
    pack_input_columns,
    text_bytes,
    unpack_input_columns,
)
from waymark.llm.links import assign_component_ids, build_spanning_forest
from waymark.primitives.tiling import plan_tiles
from waymark.runtime import broadcast_if_small, materialize, prepare_for_skew_join

_SEED = 42
_SHINGLES_PER_CHUNK = 2**16
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text column as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, after ASCII lower-casing. A
    text shorter than ``shingle_words`` is treated as one shingle. Null texts and texts without words hash to 0.
    """
    return map_values(
        text_bytes(text), lambda: partial(_compute_simhash, shingle_words), "long"
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with a null id are clustered
    like any other; a cluster containing only such rows has a null ``component_id``.
    """
    fingerprints_df = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per cluster, keeping the lowest ``doc_id`` (nulls last)."""
    key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    keyed_df = pack_input_columns(documents, key=key)
    texts_df = keyed_df.select(F.col("key").alias("doc_id"), "row.text")
    clusters_df = cluster_near_duplicates(texts_df, shingle_words, max_distance)
    is_first = (F.col("doc_id") == F.col("component_id")).alias("is_first")
    key_counts_df = clusters_df.groupBy(F.col("doc_id").alias("key"), is_first).count()
    duplicate_keys_df = materialize(
        key_counts_df.where(~F.col("is_first") | (F.col("count") > 1))
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select("key")), "key", "left_anti"
    )

    # Texts are shuffled only to break ties between rows with the same id and text as their cluster's first row.
    tied_keys_df = duplicate_keys_df.where("is_first").select("key")
    if tied_key_count := tied_keys_df.count():
        tied_groups = keyed_df.join(
            broadcast_if_small(tied_keys_df, tied_key_count), "key", "left_semi"
        ).groupBy("key")
        deduplicated_df = deduplicated_df.unionByName(
            tied_groups.agg(
                F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
            )
        )
    return unpack_input_columns(deduplicated_df)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id`` and ``fingerprint`` rows, merging equal fingerprints first."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    fingerprint_groups = fingerprints_df.groupBy(F.col("fingerprint").alias("node"))
    nodes_df = materialize(
        fingerprint_groups.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    cluster_ids_df = (
        nodes_df.join(
            assign_component_ids(_links(nodes_df, max_distance), nodes_df),
            "node",
            "left",
        )
        .where(F.isnotnull("component_id") | (F.col("copies") > 1))
        .select(
            F.col("node").alias("fingerprint"),
            F.coalesce("component_id", "first_id").alias("shared_id"),
        )
    )
    joined_df = fingerprints_df.select("doc_id", "fingerprint").join(
        broadcast_if_small(materialize(cluster_ids_df)), "fingerprint", "left"
    )
    return joined_df.select(
        "doc_id", "fingerprint", F.coalesce("shared_id", "doc_id").alias("component_id")
    )


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _links(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that yield the same connected components as the full set of pairs within ``max_distance``."""
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    index_df = reduce(
        DataFrame.union,
        (_replicate_to_anchors(nodes_df, half, 0) for half in range(len(thresholds))),
    )
    probes_df = reduce(
        DataFrame.union,
        (
            _replicate_to_anchors(nodes_df, *half_and_threshold)
            for half_and_threshold in enumerate(thresholds)
        ),
    )
    tiling = plan_tiles(index_df, index_df, ["anchor"])
    buckets_df = (
        tiling.left(index_df, "node")
        .groupBy(tiling.tile_keys)
        .agg(F.collect_list("node").alias("residents"))
    )
    candidates_df = tiling.right(probes_df, "node").join(
        prepare_for_skew_join(buckets_df).hint("shuffle_hash"), tiling.tile_keys
    )
    return candidates_df.select("node", "residents").mapInArrow(
        partial(_compare_candidate_pairs, max_distance), "a long, b long"
    )


def _replicate_to_anchors(nodes_df: DataFrame, half: int, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within the covering radius plus ``threshold`` of the given half.

    Flipping bit i XORs a word's syndrome with i + 1, and anchors have syndrome 0. A word's nearby anchors are therefore
    found by applying the low-weight flip masks that have the same syndrome as the word.
    """
    flips_by_syndrome: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            flips_by_syndrome[
                reduce(operator.xor, (bit + 1 for bit in bits), 0)
            ].append(sum(1 << bit for bit in bits))
    flip_lookup = F.from_json(
        F.lit(json.dumps(flips_by_syndrome)), "array<array<long>>"
    )

    word = F.shiftrightunsigned("node", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    syndrome = sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check_bit
        for check_bit, mask in enumerate(parity_masks)
    )
    anchor = word.bitwiseXOR(F.col("flips")) + half * 2**_CODE_BITS
    return nodes_df.select(
        "node", F.explode(F.get(flip_lookup, syndrome)).alias("flips")
    ).select(anchor.alias("anchor"), "node")


def _compare_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch["residents"].flatten().to_numpy()
        probes = np.repeat(
            batch["node"].to_numpy(), batch["residents"].value_lengths().to_numpy()
        )
        is_match = (probes < candidates) & (
            np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
        )
        yield pa.record_batch(
            list(build_spanning_forest(probes[is_match], candidates[is_match])),
            names=["a", "b"],
        )
