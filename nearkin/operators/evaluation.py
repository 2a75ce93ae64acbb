"""Accuracy and cost metrics for banded LSH, using the exact similarity join as ground truth.

Pairs are counted between groups of identical token sets and weighted by group size, so a million
duplicates of one post cost no more than two.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, coalesce, col, count, lit, row_number

from nearkin.functions.minhash import (
    band_hashes,
    get_band_layout,
    count_matching_positions,
)
from nearkin.operators.bucket_join import sharing_pairs
from nearkin.operators.collisions import find_colliding_sets
from nearkin.operators.exact import exact_graph, build_exact_graph_from_groups
from nearkin.operators.graph import (
    SimilarityGraph,
    join_sets_to_pairs,
    pair_count,
    post_pair_count,
    self_pairs,
    with_jaccard,
)
from nearkin.operators.groups import TokenSetGroups, group_equal_sets
from nearkin.operators.lsh import MinHasher
from nearkin.operators.skew import repartition_across_cores
from nearkin.scratch import run_concurrently, materialize
from nearkin.settings import HashFamily, LshSetting

# The settings under which a pair is a candidate are stored as a bitmask in a single long.
MAX_SETTINGS = 63

# Bands this narrow make a fraction of all pairs that share a token candidates. For settings with up to
# FEW_BANDS such bands, candidates are counted from bucket sizes instead of being enumerated.
NARROW_BAND_VALUES = 2
FEW_BANDS = 6


class _SettingTrial(NamedTuple):
    """An LSH setting, its index in the comparison, and the minimum similarity for a true positive."""

    number: int
    setting: LshSetting
    level: float

    @property
    def columns(self) -> list[str]:
        k, r = self.setting.k, self.setting.r
        return [
            f"{self.number} AS setting_no",
            f"{k} AS k",
            f"{r} AS r",
            f"{self.level!r}D AS threshold",
        ]

    @property
    def is_loose(self) -> bool:
        has_few_narrow_bands = (
            self.setting.r <= NARROW_BAND_VALUES and self.setting.bands <= FEW_BANDS
        )
        return has_few_narrow_bands and self.setting.threshold <= self.level <= 1


def precision_by_setting(
    posts: DataFrame, settings: Sequence[LshSetting], family: HashFamily | None = None
) -> DataFrame:
    """Count each setting's distinct ``candidates`` and those ``passing`` its threshold, and compute precision."""
    thresholds = [setting.threshold for setting in settings]
    counts = _count_candidates(group_equal_sets(posts), settings, thresholds, family)
    return counts.selectExpr(
        "k",
        "r",
        "threshold",
        "candidates",
        "found AS passing",
        "try_divide(found, candidates) AS pair_precision",
    )


def recall_by_setting(
    posts: DataFrame,
    settings: Sequence[LshSetting],
    family: HashFamily | None = None,
    level: float | None = None,
) -> DataFrame:
    """Compute each setting's recall and precision for pairs with ``sim >= level`` (default: its own threshold)."""
    thresholds = [setting.threshold if level is None else level for setting in settings]
    candidate_counts, exact_links = run_concurrently(
        posts.sparkSession,
        lambda: _count_candidates(
            group_equal_sets(posts), settings, thresholds, family
        ),
        lambda: exact_graph(posts, min(thresholds)).links.withColumn(
            "pairs", post_pair_count()
        ),
    )
    true_pair_exprs = [
        _sum_pairs_if_sql(f"sim >= {threshold!r}D") for threshold in thresholds
    ]
    ground_truth = _aggregate_to_rows(
        exact_links,
        [
            f"{i} AS setting_no, {expr} AS true_pairs"
            for i, expr in enumerate(true_pair_exprs)
        ],
    )
    return candidate_counts.join(ground_truth, "setting_no").selectExpr(
        "k",
        "r",
        "threshold",
        "candidates",
        "true_pairs",
        "found",
        "try_divide(found, true_pairs) AS pair_recall",
        "try_divide(found, candidates) AS pair_precision",
    )


def choose_setting(
    posts: DataFrame,
    settings: Sequence[LshSetting],
    level: float,
    min_recall: float,
    family: HashFamily | None = None,
) -> DataFrame:
    """Flag as ``chosen`` the setting with the fewest candidates that achieves ``min_recall`` at ``level``."""
    meets_recall = coalesce(col("pair_recall") >= min_recall, lit(False))
    # An unpartitioned window is safe here: there is only one row per setting.
    rank = row_number().over(
        Window.orderBy(meets_recall.desc(), "candidates", "k", "r")
    )
    metrics = recall_by_setting(posts, settings, family, level)
    return metrics.select(
        "k",
        "r",
        "candidates",
        "pair_recall",
        (meets_recall & (rank == 1)).alias("chosen"),
    )


def compare_with_brute_force(posts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return one row each for brute force and LSH, with the number of pairs scored and similar pairs found."""
    num_posts = posts.where("array_max(tokens) IS NOT NULL").count()
    metrics = recall_by_setting(posts, [hasher.setting], hasher.family).withColumn(
        "posts", F.expr(f"{num_posts}L")
    )
    approaches = metrics.withColumn("all_pairs", pair_count("posts")).selectExpr(
        "posts",
        "all_pairs",
        "stack(2, 'brute_force', all_pairs, true_pairs, 'lsh', candidates, found) "
        "AS (approach, pairs_to_score, pairs_found)",
    )
    return approaches.selectExpr(
        "approach",
        "posts",
        "pairs_to_score",
        "pairs_found",
        "try_divide(all_pairs, pairs_to_score) AS reduction",
    )


def find_missed_pairs(posts: DataFrame, hasher: MinHasher, level: float) -> DataFrame:
    """Return the false negatives: pairs with ``sim >= level`` that collide in no band.

    ``equal_values`` is the number of positions at which their signatures match.
    """
    graph = _links_with_signatures(posts, hasher, level).where(
        "rep_a != rep_b AND NOT collided"
    )
    columns = {
        "equal_values": count_matching_positions(
            "signature_a", "signature_b", [hasher.setting.k]
        )[0],
        "reaches_threshold": col("sim") >= hasher.setting.threshold,
    }
    return SimilarityGraph(
        graph.left, graph.left, graph.links.withColumns(columns)
    ).pairs("sim", *columns)


def collision_curve(
    posts: DataFrame, hasher: MinHasher, level: float, num_bins: int = 20
) -> DataFrame:
    """Compute the observed and expected band collision rates per similarity bin, for ``sim >= level``."""
    setting = hasher.setting
    links = _links_with_signatures(posts, hasher, level).links.withColumn(
        "pairs", post_pair_count()
    )
    sim_bin = F.expr(
        f"int({num_bins}L * overlap div (set_size_a + set_size_b - overlap)) AS sim_bin"
    )
    totals = links.groupBy(sim_bin).agg(
        F.expr("sum(pairs) AS pairs"),
        F.expr(f"{_sum_pairs_if_sql('collided')} AS collided"),
        F.expr(
            f"sum(pairs * (1 - pow(1 - pow(sim, {setting.r}), {setting.bands}))) AS expected"
        ),
    )
    return totals.selectExpr(
        "sim_bin",
        "pairs",
        "collided",
        "collided / pairs AS observed_rate",
        "expected / pairs AS expected_rate",
    )


def signature_errors(
    posts: DataFrame,
    lengths: Sequence[int],
    level: float,
    family: HashFamily | None = None,
) -> DataFrame:
    """Compute the MinHash estimation error per signature length ``k``, over non-identical pairs with ``sim >= level``."""
    hasher = MinHasher.of(LshSetting(max(lengths), max(lengths)), family)
    links = _links_with_signatures(posts, hasher, level).links.where("rep_a != rep_b")
    match_counts = count_matching_positions("signature_a", "signature_b", lengths)
    select_lists = []
    for i, k in enumerate(lengths):
        error = f"abs(equal[{i}] / {k} - sim)"
        select_lists.append(
            f"{k} AS k, coalesce(sum(pairs), 0) AS pairs, "
            f"sum(pairs * {error}) / sum(pairs) AS mean_error, max({error}) AS max_error"
        )
    return _aggregate_to_rows(
        links.withColumns({"pairs": post_pair_count(), "equal": match_counts}),
        select_lists,
    )


def neighbour_stats_by_threshold(
    posts: DataFrame, threshold_percents: Sequence[int]
) -> DataFrame:
    """Count the exact pairs and the posts with and without a neighbour at each threshold, given in percent."""
    graph = exact_graph(posts, min(threshold_percents) / 100)
    directed_links = graph.directed("sim").withColumn("reached", graph.posts_reached())
    degrees = directed_links.groupBy("rep_a", "copies_a").agg(
        *(
            F.expr(f"sum(if(sim >= {percent / 100!r}D, reached, 0)) AS at_{percent}")
            for percent in set(threshold_percents)
        )
    )
    num_posts = graph.left.sets.selectExpr("coalesce(sum(copies), 0)").first()[0]
    stats = _aggregate_to_rows(
        degrees,
        [
            f"{percent} AS level_pct, coalesce(sum(copies_a * at_{percent}), 0) div 2 AS pairs, "
            f"coalesce(sum(if(at_{percent} > 0, copies_a, 0)), 0) AS posts_matched, "
            f"coalesce(max(at_{percent}), 0) AS most_neighbours"
            for percent in threshold_percents
        ],
    )
    unmatched_expr = f"{num_posts} - posts_matched AS posts_alone"
    return stats.selectExpr(
        "level_pct", "pairs", "posts_matched", unmatched_expr, "most_neighbours"
    )


def evaluate_match_quality(
    matches: DataFrame, ground_truth: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compare an index's ``(id, match_id, sim)`` results with those of an exact search, binned by true similarity.

    Each bin reports the number of ``posts``, how many got any match (``matched``) or one as good as the
    best (``matched_best``), and the mean loss in similarity.
    """
    joined = (
        ground_truth.where("match_id IS NOT NULL")
        .selectExpr("id", "sim AS best")
        .join(matches, "id")
    )
    # The epsilon keeps a value exactly on a bin boundary from being rounded into the bin below.
    return joined.groupBy(F.expr(f"int({num_bins} * best + 1e-12D) AS sim_bin")).agg(
        count("*").alias("posts"),
        count("match_id").alias("matched"),
        F.expr("count_if(sim = best) AS matched_best"),
        F.expr("avg(best - coalesce(sim, 0)) AS mean_loss"),
    )


def _count_candidates(
    groups: TokenSetGroups,
    settings: Sequence[LshSetting],
    thresholds: Sequence[float],
    family: HashFamily | None,
) -> DataFrame:
    """Count each setting's ``candidates`` and true positives (``found``) at the corresponding threshold."""
    if not 1 <= len(settings) <= MAX_SETTINGS:
        raise ValueError(
            f"between 1 and {MAX_SETTINGS} settings can be compared at once"
        )
    trials = [
        _SettingTrial(i, *pair)
        for i, pair in enumerate(zip(settings, thresholds, strict=True))
    ]
    counts = [
        _count_from_bucket_sizes(groups, trial, family)
        for trial in trials
        if trial.is_loose
    ]
    if remaining_trials := [trial for trial in trials if not trial.is_loose]:
        counts.append(_count_from_pairs(groups, remaining_trials, family))
    return reduce(DataFrame.unionByName, counts)


def _count_from_bucket_sizes(
    groups: TokenSetGroups, trial: _SettingTrial, family: HashFamily | None
) -> DataFrame:
    """Count candidates exactly without enumerating them, using inclusion-exclusion over band combinations.

    Posts that match in every band of a combination form a bucket, whose size determines its pair count.
    True positives are the pairs from the exact join that collide in at least one band.
    """
    sets = repartition_across_cores(groups.sets)
    band_exprs = [f"band_hashes[{band}]" for band in range(trial.setting.bands)]
    hashes = MinHasher.of(trial.setting, family).band_hashes(sets)
    banded = materialize(sets.select("rep", "copies", hashes.alias("band_hashes")))
    key_exprs = (
        f"struct({1 if size % 2 else -1} AS sign, xxhash64({', '.join(band_subset)}) AS key)"
        for size in range(1, len(band_exprs) + 1)
        for band_subset in combinations(band_exprs, size)
    )
    keyed = banded.selectExpr("copies", f"inline(array({', '.join(key_exprs)}))")
    bucket_sizes = keyed.groupBy("sign", "key").agg(F.sum("copies").alias("posts"))
    candidate_counts = bucket_sizes.select(
        (col("sign") * pair_count("posts")).alias("candidates")
    )

    links = join_sets_to_pairs(
        build_exact_graph_from_groups(groups, trial.level).links,
        banded.drop("copies"),
        banded.drop("copies"),
    )
    true_positives = links.where(
        arrays_overlap("band_hashes_a", "band_hashes_b")
    ).select(post_pair_count().alias("found"))
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("candidates", "found")
    )
    return candidate_counts.unionByName(
        true_positives, allowMissingColumns=True
    ).selectExpr(*trial.columns, *sum_exprs)


def _count_from_pairs(
    groups: TokenSetGroups, trials: Sequence[_SettingTrial], family: HashFamily | None
) -> DataFrame:
    """Count candidates by enumeration, sharing one signature, bucket join and scoring pass across all settings."""
    settings = [trial.setting for trial in trials]
    signature = MinHasher.of(
        max(settings, key=lambda setting: setting.k), family
    ).signature(groups.sets)
    layout = get_band_layout(settings)
    band_masks = (
        sum(
            1 << bit
            for bit, setting in enumerate(settings)
            if setting.r == width and band_index < setting.bands
        )
        for width, band_index in layout
    )
    settings_mask_expr = f"array({', '.join(f'{mask}L' for mask in band_masks)})[band]"

    bucket_entries = find_colliding_sets(
        groups.sets, band_hashes(signature, *settings), len(layout)
    )
    pairs = sharing_pairs(bucket_entries, ["bucket", "band"], settings_mask_expr)
    pairs = pairs.selectExpr("rep_a", "rep_b", "flags AS settings")
    pairs = pairs.union(self_pairs(groups.sets).withColumn("settings", lit(-1)))
    links = with_jaccard(
        join_sets_to_pairs(pairs, groups.sets, groups.sets)
    ).withColumn("pairs", post_pair_count())
    select_lists = []
    for bit, trial in enumerate(trials):
        is_candidate = f"bit_get(settings, {bit}) = 1"
        found_expr = _sum_pairs_if_sql(f"{is_candidate} AND sim >= {trial.level!r}D")
        select_lists.append(
            ", ".join(
                [
                    *trial.columns,
                    f"{_sum_pairs_if_sql(is_candidate)} AS candidates",
                    f"{found_expr} AS found",
                ]
            )
        )
    return _aggregate_to_rows(links, select_lists)


def _links_with_signatures(
    posts: DataFrame, hasher: MinHasher, level: float
) -> SimilarityGraph:
    """Build the exact graph with both signatures and a ``collided`` flag on each link. Only linked sets are hashed."""
    groups = group_equal_sets(posts)
    links = materialize(
        build_exact_graph_from_groups(groups, level).links.drop("tokens_a", "tokens_b")
    )
    linked_sets = groups.sets.join(
        links.selectExpr("explode(array(rep_a, rep_b)) AS rep"), "rep", "left_semi"
    )
    signatures = materialize(
        linked_sets.select("rep", hasher.signature(linked_sets).alias("signature"))
    )
    signatures = signatures.withColumn(
        "band_hashes", band_hashes("signature", hasher.setting)
    )
    links = join_sets_to_pairs(links, signatures, signatures).withColumn(
        "collided", arrays_overlap("band_hashes_a", "band_hashes_b")
    )
    return SimilarityGraph(groups, groups, links)


def _sum_pairs_if_sql(condition: str) -> str:
    return f"coalesce(sum(if({condition}, pairs, 0)), 0)"


def _aggregate_to_rows(table: DataFrame, select_lists: Sequence[str]) -> DataFrame:
    """Return one row per list of aggregate expressions, computed in a single pass, even if the table is empty."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return table.selectExpr(f"array({structs}) AS rows").selectExpr("inline(rows)")
