"""A saved index that stores full MinHash signatures, so it can be re-banded without reading the posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nearkin.functions.minhash import band_hashes
from nearkin.operators.graph import SimilarityGraph, join_sets_to_pairs, with_jaccard
from nearkin.operators.groups import TokenSetGroups, group_equal_sets, with_token_sets
from nearkin.operators.lsh import MinHasher, find_candidate_pairs
from nearkin.operators.skew import repartition_across_cores
from nearkin.settings import LshSetting
from nearkin.sources.folders import Folder
from nearkin.sources.search_index import load_hasher, save_hasher

_SIGNATURES_SCHEMA = "rep bigint, copies bigint, signature array<int>"
_BANDS_SCHEMA = "rep bigint, band_hashes array<bigint>"
_MEMBERS_SCHEMA = "id bigint, rep bigint, copies bigint"


@dataclass(frozen=True)
class SignatureIndex:
    """Hasher settings, plus the signature, band hashes and member posts of each distinct token set."""

    hasher: MinHasher
    groups: TokenSetGroups
    bands: DataFrame

    @classmethod
    def build(cls, posts: DataFrame, path: str, hasher: MinHasher) -> SignatureIndex:
        groups = group_equal_sets(posts.select("id", "tokens"))
        sets = repartition_across_cores(groups.sets)
        signatures = sets.select(
            "rep", "copies", hasher.signature(sets).alias("signature")
        )
        return cls._save(TokenSetGroups(signatures, groups.members), path, hasher)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SignatureIndex:
        version = Folder(spark, path).current_version()
        groups = TokenSetGroups(
            (version / "signatures").read(_SIGNATURES_SCHEMA),
            (version / "members").read(_MEMBERS_SCHEMA),
        )
        return cls(
            load_hasher(version), groups, (version / "bands").read(_BANDS_SCHEMA)
        )

    def reband(self, path: str, setting: LshSetting) -> SignatureIndex:
        """Save this index with a different LSH setting, which must not use more hash functions than the current one."""
        return self._save(self.groups, path, MinHasher.of(setting, self.hasher.family))

    def candidate_graph(self, posts: DataFrame) -> SimilarityGraph:
        """Return all candidate pairs with ``shared_bands``, and ``sim`` computed from the indexed ``posts``' tokens."""
        sets = with_token_sets(posts.selectExpr("id AS rep", "tokens")).join(
            self.groups.sets.drop("signature"), "rep"
        )
        links = join_sets_to_pairs(
            find_candidate_pairs(self.groups, self.bands, self.hasher.setting.bands),
            sets,
            sets,
        )
        return SimilarityGraph(self.groups, self.groups, with_jaccard(links))

    def candidate_counts(self) -> DataFrame:
        """Return ``(id, n_candidates)``: the number of other posts that share a band with each post."""
        sizes = self.groups.sets.select("rep", "copies")
        links = join_sets_to_pairs(
            find_candidate_pairs(self.groups, self.bands, self.hasher.setting.bands),
            sizes,
            sizes,
        )
        counts = (
            SimilarityGraph(self.groups, self.groups, links)
            .neighbour_counts()
            .drop("copies")
        )
        members_with_counts = self.groups.members.join(counts, "rep", "left")
        return members_with_counts.selectExpr(
            "id", "coalesce(n_neighbours, 0) AS n_candidates"
        )

    @classmethod
    def _save(
        cls, groups: TokenSetGroups, path: str, hasher: MinHasher
    ) -> SignatureIndex:
        spark = groups.sets.sparkSession
        with Folder(spark, path).next_version() as version:
            save_hasher(version, hasher)
            signatures = (version / "signatures").write(groups.sets)
            band_hashes_col = band_hashes("signature", hasher.setting).alias(
                "band_hashes"
            )
            (version / "bands").write(signatures.select("rep", band_hashes_col))
            (version / "members").write(groups.members)
        return cls.open(spark, path)
