"""Predict a post's ``label`` from its tokens, using k-nearest neighbours (k-NN) or a TF-IDF linear model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from nearkin.operators.graph import explode_neighbours
from nearkin.operators.nearest import find_nearest_neighbours
from nearkin.operators.skew import get_parallelism
from nearkin.operators.tfidf import IdfModel, idf
from nearkin.scratch import materialize

# Smoothing term added to each token's total weight, so a token seen only once cannot dominate a prediction.
_SMOOTHING = 0.5

# Model weights are fixed-point integers at this scale, so their sums do not depend on the order of addition.
_WEIGHT_SCALE = 10**9


def get_majority_label(training: DataFrame) -> str | None:
    """Return the most frequent label (the lowest on ties), or ``None`` if ``training`` is empty."""
    top_row = training.groupBy("label").count().orderBy(desc("count"), "label").first()
    return top_row and top_row.label


def compute_neighbour_votes(
    training: DataFrame, posts: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return ``(id, n_neighbours, predicted)`` for each k and each post that shares a token with a training post.

    Each exact nearest neighbour gets one vote, and ties go to the label of the nearer neighbour. A single
    search at the largest k is reused for all ``k_values``.
    """
    ranked = find_nearest_neighbours(
        posts.select("id", "tokens"), training.select("id", "tokens"), max(k_values)
    )
    labelled = explode_neighbours(ranked).join(
        training.selectExpr("id AS match_id", "label"), "match_id"
    )
    votes = labelled.repartition("id").withColumn(
        "n_neighbours", explode(lit(sorted(set(k_values))))
    )
    vote_counts = (
        votes.where("place <= n_neighbours")
        .groupBy("id", "n_neighbours", "label")
        .agg(count("*").alias("votes"), F.min("place").alias("place"))
    )
    return vote_counts.groupBy("id", "n_neighbours").agg(
        expr("max_by(label, struct(votes, -place)) AS predicted")
    )


def predict_knn(training: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(id, predicted)`` by k-NN vote, falling back to the majority label for posts without neighbours."""
    return _fill_missing_predictions(
        posts,
        compute_neighbour_votes(training, posts, [k]),
        get_majority_label(training),
    )


def evaluate_knn_accuracy(
    training: DataFrame, test_posts: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return k-NN accuracy on labelled posts per ``n_neighbours``; ``chosen`` flags the best k (smallest on ties)."""
    k_values = sorted(set(k_values))
    correct = (
        compute_neighbour_votes(training, test_posts, k_values)
        .join(test_posts, "id")
        .where("predicted = label")
    )
    score_structs = ", ".join(
        f"struct({k} AS n_neighbours, count_if(n_neighbours = {k}) AS correct)"
        for k in k_values
    )
    scores = correct.selectExpr(f"array({score_structs}) AS scores").selectExpr(
        f"{test_posts.count()}L AS tested",
        "array_position(scores.correct, array_max(scores.correct)) - 1 AS best",
        "posexplode(scores) AS (at, score)",
    )
    return scores.selectExpr(
        "score.n_neighbours",
        "tested",
        "score.correct",
        "try_divide(score.correct, tested) AS accuracy",
        "at = best AS chosen",
    )


@dataclass(frozen=True)
class TfIdfClassifier:
    """Sparse linear classifier. ``weights`` has one row per ``token``, with a ``votes`` array of ``(label, weight)``.

    A token's weight for a label is its IDF times the label's share of the token's total weight in the L2-normalized
    TF-IDF vectors of the training posts. A post's score for a label is the sum of these weights over its tokens.
    """

    weights: DataFrame
    default: str | None

    @classmethod
    def fit(cls, training: DataFrame) -> TfIdfClassifier:
        model = IdfModel.fit(training)
        terms = model.weigh(training.select("id", "label", "tokens")).where(
            "weight > 0"
        )
        l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("id")))
        normalized = terms.withColumn(
            "weight", (col("weight") / l2_norm).cast("decimal(12, 10)")
        )
        label_weights = normalized.groupBy("token", "df", "label").agg(
            F.sum("weight").alias("mass")
        )
        # The collected list stays small: each token has one row per label, however many posts contain it.
        token_weights = label_weights.groupBy("token", "df").agg(
            collect_list(struct("label", "mass")).alias("masses"),
            (
                idf("df", model.posts) * _WEIGHT_SCALE / (F.sum("mass") + _SMOOTHING)
            ).alias("scale"),
        )
        votes_expr = "transform(masses, m -> struct(m.label, bigint(m.mass * scale) AS weight)) AS votes"
        return cls(
            materialize(token_weights.selectExpr("token", votes_expr)),
            get_majority_label(training),
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Return ``(id, predicted)`` with the highest-scoring label of each post (the lowest label on ties)."""
        weighted_tokens = posts.select("id", explode("tokens").alias("token")).join(
            self.weights, "token"
        )
        # Repartition by post before exploding the votes, so the exploded rows are not shuffled.
        votes = weighted_tokens.repartition(
            get_parallelism(posts.sparkSession), "id"
        ).select("id", inline("votes"))
        scores = votes.groupBy("id", "label").agg(F.sum("weight").alias("score"))
        predictions = scores.groupBy("id").agg(
            expr("min_by(label, struct(-score, label)) AS predicted")
        )
        return _fill_missing_predictions(posts, predictions, self.default)


def _fill_missing_predictions(
    posts: DataFrame, predictions: DataFrame, default: str | None
) -> DataFrame:
    predicted = coalesce("predicted", lit(default)).alias("predicted")
    return posts.select("id").join(predictions, "id", "left").select("id", predicted)
