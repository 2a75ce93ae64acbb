"""Similarity self-join using MinHash LSH banding.

Two sets with Jaccard similarity ``s`` match on a band of ``r`` signature values with probability ``s^r``, so
joining on band hashes yields the similar pairs with few false positives (Broder 1997; Indyk and Motwani 1998).
The large shuffle carries only a bucket and an id; tokens are joined back after candidates are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode
from pyspark.sql.types import LongType

from nearkin.functions.hashing import token_hashes
from nearkin.functions.minhash import band_hashes, count_matching_positions, minhash
from nearkin.operators.bucket_join import sharing_pairs
from nearkin.operators.collisions import find_colliding_entries, find_colliding_sets
from nearkin.operators.graph import (
    SimilarityGraph,
    extract_best_match,
    join_sets_to_pairs,
    self_pairs,
    with_jaccard,
)
from nearkin.operators.groups import TokenSetGroups, group_equal_sets, with_token_sets
from nearkin.operators.skew import repartition_across_cores, with_next_value
from nearkin.scratch import materialize
from nearkin.settings import DEFAULT_SETTING, HashFamily, LshSetting


@dataclass(frozen=True)
class MinHasher:
    """An LSH setting and its hash functions. Signatures are comparable only if they come from the same hasher."""

    setting: LshSetting
    family: HashFamily

    @classmethod
    def of(
        cls, setting: LshSetting = DEFAULT_SETTING, family: HashFamily | None = None
    ) -> MinHasher:
        """Create a hasher from the first ``setting.k`` functions of ``family``, or from a seeded family by default."""
        return cls(
            setting, family.first(setting.k) if family else HashFamily.seeded(setting.k)
        )

    def signature(self, sets: DataFrame) -> Column:
        """Return the MinHash signature of ``sets.tokens``, which must hold non-null strings or 64-bit hashes."""
        is_hashed = sets.schema["tokens"].dataType.elementType == LongType()
        return minhash("tokens" if is_hashed else token_hashes("tokens"), self.family)

    def band_hashes(self, sets: DataFrame) -> Column:
        return band_hashes(self.signature(sets), self.setting)


def compute_signatures(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``(id, signature)`` for every post with tokens, computed map-side."""
    sets = with_token_sets(repartition_across_cores(posts))
    return sets.select("id", hasher.signature(sets).alias("signature"))


def compute_band_keys(signatures: DataFrame, setting: LshSetting) -> DataFrame:
    """Explode ``(id, signature)`` rows into one ``(id, band, band_values, band_hash)`` row per band."""
    bands = signatures.select(
        "*", posexplode(band_hashes("signature", setting)).alias("band", "band_hash")
    )
    band_values = F.slice("signature", col("band") * setting.r + 1, setting.r).cast(
        "array<bigint>"
    )
    return bands.select("id", "band", band_values.alias("band_values"), "band_hash")


def build_band_table(groups: TokenSetGroups, hasher: MinHasher) -> DataFrame:
    """Compute and materialize ``(rep, band_hashes)`` for every group."""
    sets = repartition_across_cores(groups.sets)
    return materialize(
        sets.select("rep", hasher.band_hashes(sets).alias("band_hashes"))
    )


def assign_post_buckets(groups: TokenSetGroups, hasher: MinHasher) -> DataFrame:
    """Return ``(id, band, band_hash)`` for individual posts. Singleton buckets may be omitted."""
    post_bands = (
        build_band_table(groups, hasher)
        .join(groups.members, "rep")
        .select("id", "band_hashes")
    )
    return find_colliding_entries(
        materialize(post_bands), hasher.setting.bands
    ).withColumnRenamed("bucket", "band_hash")


def find_candidate_pairs(
    groups: TokenSetGroups, band_table: DataFrame, num_bands: int
) -> DataFrame:
    """Return ``(rep_a, rep_b, shared_bands)`` for each distinct pair of groups that share a bucket."""
    return _pair_bucket_entries(
        groups, find_colliding_entries(band_table, num_bands), num_bands
    )


def candidate_graph(groups: TokenSetGroups, hasher: MinHasher) -> SimilarityGraph:
    """Build the graph of all candidate pairs, with ``shared_bands`` and the exact Jaccard ``sim``."""
    num_bands = hasher.setting.bands
    pairs = _pair_bucket_entries(
        groups,
        find_colliding_sets(groups.sets, hasher.band_hashes(groups.sets), num_bands),
        num_bands,
    )
    return SimilarityGraph(
        groups,
        groups,
        with_jaccard(join_sets_to_pairs(pairs, groups.sets, groups.sets)),
    )


def find_similar_pairs(
    posts: DataFrame, hasher: MinHasher, threshold: float | None = None
) -> DataFrame:
    """Return ``(id_a, id_b, sim)`` for candidates at or above ``threshold``, which defaults to the setting's."""
    min_similarity = hasher.setting.threshold if threshold is None else threshold
    return (
        candidate_graph(group_equal_sets(posts), hasher)
        .where(col("sim") >= min_similarity)
        .pairs("sim")
    )


def estimate_similar_pairs(
    posts: DataFrame, hasher: MinHasher, threshold: float
) -> DataFrame:
    """Return ``(id_a, id_b, estimate)`` for candidates whose fraction of equal signature values reaches ``threshold``."""
    groups = group_equal_sets(posts)
    setting = hasher.setting
    sets = repartition_across_cores(groups.sets)
    signatures = materialize(
        sets.select("rep", "copies", hasher.signature(sets).alias("signature"))
    )
    band_table = materialize(
        signatures.select("rep", band_hashes("signature", setting).alias("band_hashes"))
    )
    links = join_sets_to_pairs(
        find_candidate_pairs(groups, band_table, setting.bands), signatures, signatures
    )
    links = links.withColumn(
        "equal",
        explode(count_matching_positions("signature_a", "signature_b", [setting.k])),
    )
    graph = SimilarityGraph(
        groups, groups, links.withColumn("estimate", col("equal") / setting.k)
    )
    return graph.where(col("estimate") >= threshold).pairs("estimate")


def find_best_candidates(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return each post's most similar candidate as ``(id, n_candidates, match_id, sim)``, with no threshold."""
    graph = candidate_graph(group_equal_sets(posts), hasher).stored("sim")
    matches = extract_best_match(graph.top_neighbours(1)).join(
        graph.neighbour_counts().drop("copies"), "rep", "left"
    )
    return matches.selectExpr(
        "id", "coalesce(n_neighbours, 0) AS n_candidates", "match_id", "sim"
    )


def find_next_candidates(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return ``(id_a, id_b, sim)``, pairing each post with the candidate that has the next higher integer id.

    That candidate directly follows the post in one of its buckets, so the cost is linear in the number
    of posts regardless of bucket size.
    """
    groups = group_equal_sets(posts)
    successors = with_next_value(
        assign_post_buckets(groups, hasher).drop("band"), "band_hash", "id"
    ).where("next IS NOT NULL")
    pairs = successors.groupBy(col("id").alias("rep_a")).agg(
        F.min("next").alias("rep_b")
    )
    sets = with_token_sets(posts).selectExpr("id AS rep", "tokens", "set_size")
    return with_jaccard(join_sets_to_pairs(pairs, sets, sets)).selectExpr(
        "rep_a AS id_a", "rep_b AS id_b", "sim"
    )


def _pair_bucket_entries(
    groups: TokenSetGroups, entries: DataFrame, num_bands: int
) -> DataFrame:
    cross_group_pairs = sharing_pairs(entries, ["bucket"]).selectExpr(
        "rep_a", "rep_b", "shared AS shared_bands"
    )
    return cross_group_pairs.unionByName(
        self_pairs(groups.sets).withColumn("shared_bands", lit(num_bands))
    )
