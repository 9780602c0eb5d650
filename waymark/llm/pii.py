"""Replace PII and credentials with realistic surrogates, using only built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from a keyed hash. A candidate that collides with a real
entity or another surrogate is regenerated. The mapping is therefore consistent across the corpus and one-to-one, and
a guessed original value cannot be verified without the key. Texts without entity mentions are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm import surrogates
from waymark.llm.columns import bind_once, pack_input_columns, unpack_input_columns
from waymark.llm.entities import (
    GIVEN_NAME,
    MENTION_PATTERN,
    build_mention_or_name_pattern,
    split_mention,
    build_names_pattern,
)
from waymark.runtime import materialize

_MAX_ATTEMPTS = 64


def replace_personal_data(
    documents: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Pseudonymize ``text_col`` and add ``n_replaced`` and ``replaced_kinds`` (sorted and comma-separated).

    Entity kinds are defined in :mod:`waymark.llm.entities`. A person is detected by a title or known given name
    followed by a capitalised word; standalone occurrences of either name in the same text are also replaced. All other
    characters and null texts are preserved. The result depends only on the key and the entities in the corpus. Values
    derived from the key appear in query plans, so treat event logs as being as sensitive as the key itself.
    """
    packed_df = pack_input_columns(documents)
    original_text = F.col("row")[text_col]
    has_mention = F.coalesce(original_text.rlike(MENTION_PATTERN), F.lit(False))
    mentions_df = materialize(
        _extract_mentions(packed_df.where(has_mention), original_text)
    )
    parts_df = materialize(
        mentions_df.select(
            "row_no", F.posexplode("mentions").alias("mention_no", "mention")
        )
        .select(
            "row_no",
            "mention_no",
            F.posexplode(split_mention(F.col("mention"))).alias("part_no", "part"),
        )
        .select("row_no", "mention_no", "part_no", "part.*")
        .withColumn("identity", surrogates.identity(F.col("kind"), F.col("value")))
    )
    replacements_df = _build_replacements(
        parts_df, assign_surrogates(parts_df.where(F.isnotnull("kind")), key)
    )

    gaps = F.split(original_text, build_mention_or_name_pattern(F.col("names")))
    segments = F.zip_with(
        gaps, "replacements", lambda gap, replacement: F.concat_ws("", gap, replacement)
    )
    pseudonymized_df = unpack_input_columns(
        mentions_df.join(replacements_df, "row_no"),
        **{text_col: F.array_join(segments, "")},
        n_replaced=F.size("replacements").cast("long"),
        replaced_kinds=F.col("kinds"),
    )
    unchanged_df = unpack_input_columns(
        packed_df.where(~has_mention),
        n_replaced=F.lit(0).cast("long"),
        replaced_kinds=F.lit(""),
    )
    return unchanged_df.unionByName(pseudonymized_df)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``) pair.

    Surrogates never equal a real identity, except for given names, which are permuted once their list is exhausted.
    """
    entities = materialize(entities.select("kind", "identity").distinct())
    assigned_dfs = [_assign_given_name_surrogates(entities, key)]
    pending_df = entities.where(F.col("kind") != GIVEN_NAME)
    for attempt in range(_MAX_ATTEMPTS):
        digest = surrogates.hmac_sha256(
            key, F.concat_ws(" ", F.lit(attempt), "kind", "identity")
        )
        candidate = bind_once(
            digest,
            lambda seed: surrogates.generate_candidate(
                F.col("kind"), F.col("identity"), seed, attempt
            ),
        )
        candidates_df = pending_df.select(
            "kind", "identity", candidate.alias("surrogate")
        )
        # Reserved values get a null kind, which sorts first, so they always outrank a colliding candidate.
        reserved_dfs = [
            entities.select(F.col("identity").alias("surrogate")),
            *(df.select("surrogate") for df in assigned_dfs),
        ]
        combined_df = candidates_df.unionByName(
            reduce(DataFrame.union, reserved_dfs), allowMissingColumns=True
        )
        rank = F.row_number().over(
            Window.partitionBy("surrogate").orderBy("kind", "identity")
        )
        ranked_df = materialize(
            combined_df.withColumn("wins", rank == 1).where(F.isnotnull("kind"))
        )
        assigned_dfs.append(ranked_df.where("wins").drop("wins"))
        if (pending_df := ranked_df.where(~F.col("wins"))).isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise RuntimeError(
        "Some entities found no free surrogate: their format has too few values"
    )


def _extract_mentions(packed_df: DataFrame, text: Column) -> DataFrame:
    def include_standalone_names(mentions: Column, names: Column) -> Column:
        all_mentions = F.regexp_extract_all(
            text, build_mention_or_name_pattern(names), 0
        )
        return F.struct(
            names.alias("names"),
            F.when(names == "", mentions).otherwise(all_mentions).alias("mentions"),
        )

    initial_mentions = F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0)
    extracted = bind_once(
        initial_mentions,
        lambda mentions: bind_once(
            build_names_pattern(mentions),
            lambda names: include_standalone_names(mentions, names),
        ),
    )
    return packed_df.select("row", F.inline(F.array(extracted))).withColumn(
        "row_no", F.monotonically_increasing_id()
    )


def _assign_given_name_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign surrogates to given names, which come from fixed lists and are safe to collect to the driver."""
    names_df = entities.where(F.col("kind") == GIVEN_NAME)
    name_mapping = surrogates.build_given_name_mapping(
        key, {row.identity for row in names_df.collect()}
    )
    lookup = F.str_to_map(
        F.lit(
            ",".join(f"{name}:{surrogate}" for name, surrogate in name_mapping.items())
        )
    )
    return names_df.withColumn("surrogate", lookup[F.col("identity")])


def _build_replacements(parts_df: DataFrame, surrogates_df: DataFrame) -> DataFrame:
    """Return the ordered replacement strings and the replaced ``kinds`` for each ``row_no``."""
    new_value = surrogates.apply_original_format(
        F.col("kind"), F.col("surrogate"), F.col("value")
    )
    replaced_df = (
        parts_df.join(surrogates_df, ["kind", "identity"])
        .withColumn("value", new_value)
        .drop("surrogate")
    )
    return (
        replaced_df.unionByName(parts_df.where(F.isnull("kind")))
        .repartition("row_no")
        .groupBy("row_no", "mention_no")
        .agg(
            _collect_ordered("part_no", F.concat("lead", "value")).alias("words"),
            F.collect_set("kind").alias("kinds"),
        )
        .groupBy("row_no")
        .agg(
            _collect_ordered("mention_no", F.array_join("words", "")).alias(
                "replacements"
            ),
            F.array_join(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds")))), ","
            ).alias("kinds"),
        )
    )


def _collect_ordered(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]
