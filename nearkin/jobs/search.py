"""Batch similarity search over tables of tokenized posts. Jobs fail if their output already exists.

``hash_family`` is the path of a stored hash family, which is created if missing. Set ``hashed`` when the source
contains token hashes instead of tokens.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from nearkin.metering import measure
from nearkin.operators import evaluation
from nearkin.operators.decoding import arrivals_to_queries, extract_valid_arrivals
from nearkin.operators.exact import build_exact_cross_graph, exact_graph
from nearkin.operators.lsh import MinHasher, find_similar_pairs
from nearkin.scratch import materialize
from nearkin.settings import (
    NEAR_DUPLICATE_THRESHOLD,
    DEFAULT_SETTING,
    SWEEP_SETTINGS,
    HashFamily,
    LshSetting,
)
from nearkin.sources import schemas
from nearkin.sources.folders import Folder
from nearkin.sources.signature_index import SignatureIndex
from nearkin.sources.tables import read_posts, get_or_create_hash_family

log = logging.getLogger(__name__)


def lsh_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = DEFAULT_SETTING.k,
    r: int = DEFAULT_SETTING.r,
    threshold: float | None = None,
    hash_family: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Find similar post pairs with MinHash LSH and write them with their exact similarity.

    Signatures have ``k`` values in bands of ``r`` rows. The threshold defaults to the one implied by the banding.
    """
    output_dir = _require_new_folder(spark, output)
    hasher = MinHasher(
        LshSetting(k, r), get_or_create_hash_family(spark, hash_family, k)
    )
    pairs = find_similar_pairs(read_posts(spark, source, hashed), hasher, threshold)
    return output_dir.write(pairs.toDF("index_a", "index_b", "sim"))


def exact_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Write every pair of posts with similarity at or above the threshold. A threshold of 0 writes all pairs."""
    output_dir = _require_new_folder(spark, output)
    pairs = exact_graph(read_posts(spark, source), threshold).pairs("sim")
    return output_dir.write(pairs.toDF("index_a", "index_b", "sim"))


def cross_pairs(
    spark: SparkSession,
    source: str,
    archive: str,
    output: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Run an exact similarity join between two post tables and write the pairs at or above the threshold."""
    output_dir = _require_new_folder(spark, output)
    graph = build_exact_cross_graph(
        read_posts(spark, source), read_posts(spark, archive), threshold
    )
    return output_dir.write(graph.pairs("sim").toDF("post_index", "match_index", "sim"))


def feed_pairs(
    spark: SparkSession,
    messages: str,
    archive: str,
    output: str,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
) -> DataFrame:
    """Write every (recorded message, archived post) pair at or above the threshold, excluding self-matches."""
    output_dir = _require_new_folder(spark, output)
    queries = materialize(
        arrivals_to_queries(
            extract_valid_arrivals(Folder(spark, messages).read(schemas.ENVELOPE))
        )
    )
    pairs = build_exact_cross_graph(
        queries, read_posts(spark, archive), threshold
    ).pairs("sim")
    non_self_pairs = pairs.join(
        queries.selectExpr("id AS id_a", "post_index"), "id_a"
    ).where("post_index != id_b")
    return output_dir.write(
        non_self_pairs.selectExpr(
            "id_a AS msg_seq", "post_index", "id_b AS match_index", "sim"
        )
    )


def sweep(
    spark: SparkSession,
    source: str,
    settings: Sequence[LshSetting] = SWEEP_SETTINGS,
    hash_family: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Report each LSH setting's candidate count and how many candidates meet its threshold, and log the runtime."""
    family = _get_hash_family(spark, hash_family, settings)
    with measure() as usage:
        report = materialize(
            evaluation.precision_by_setting(
                read_posts(spark, source, hashed), settings, family
            )
        )
    log.info("swept %d settings in %.1f s", len(settings), usage.seconds)
    return report


def tune(
    spark: SparkSession,
    source: str,
    settings: Sequence[LshSetting] = SWEEP_SETTINGS,
    level: float = NEAR_DUPLICATE_THRESHOLD,
    recall: float = 0.9,
    hash_family: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Select the LSH setting with the fewest candidates that meets the target recall at similarity ``level``."""
    family = _get_hash_family(spark, hash_family, settings)
    return evaluation.choose_setting(
        read_posts(spark, source, hashed), settings, level, recall, family
    )


def tune_and_search(
    spark: SparkSession,
    source: str,
    hash_family: str,
    output: str,
    settings: Sequence[LshSetting] = SWEEP_SETTINGS,
    level: float = NEAR_DUPLICATE_THRESHOLD,
    recall: float = 0.9,
    hashed: bool = False,
) -> DataFrame:
    """Evaluate the LSH settings, then write the best one's index and its pairs with similarity of at least ``level``.

    Selects the setting with the fewest candidates that meets the target recall, falling back to the one with the
    highest recall. Writes the ``settings``, ``index`` and ``pairs`` tables under ``output``.
    """
    output_dir = _require_new_folder(spark, output)
    posts = read_posts(spark, source, hashed)
    family = _get_hash_family(spark, hash_family, settings)
    report = (output_dir / "settings").write(
        evaluation.recall_by_setting(posts, settings, family, level)
    )
    meets_recall = coalesce(col("pair_recall") >= recall, lit(True))
    best = report.orderBy(
        meets_recall.desc(),
        when(meets_recall, report.candidates).otherwise(-report.found),
        "k",
        "r",
    ).first()
    log.info("chose k=%d, r=%d with a recall of %s", best.k, best.r, best.pair_recall)

    index = SignatureIndex.build(
        posts,
        (output_dir / "index").path,
        MinHasher.of(LshSetting(best.k, best.r), family),
    )
    pairs = (
        index.candidate_graph(posts)
        .where(col("sim") >= level)
        .pairs("shared_bands", "sim")
    )
    columns = (
        "id_a AS index_a",
        "id_b AS index_b",
        f"{best.k} AS k",
        f"{best.r} AS r",
        "shared_bands",
        "sim",
    )
    return (output_dir / "pairs").write(pairs.selectExpr(*columns))


def _get_hash_family(
    spark: SparkSession, path: str | None, settings: Sequence[LshSetting]
) -> HashFamily:
    return get_or_create_hash_family(
        spark, path, max((setting.k for setting in settings), default=1)
    )


def _require_new_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    folder.require_absent()
    return folder
