"""Queries for TF-IDF features and forum classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nearkin.operators import classify, tfidf
from nearkin.plans.inputs import (
    ARCHIVE_SQL,
    TITLES_SQL,
    archive,
    scored_pairs_sql,
    read_titles,
)
from nearkin.sources.tables import read_table

LAST_TRAINING_YEAR = 2014
NEIGHBOUR_COUNTS = (1, 3, 5, 9, 15)


def hashed_tf_idf(spark: SparkSession, data_dir: str, features: int = 20) -> DataFrame:
    """Compute TF-IDF weights for each archive post, hashing its tokens into a fixed number of features."""
    posts = read_table(spark, data_dir, "post_tokens").withColumnRenamed(
        "filtered", "tokens"
    )
    return tfidf.hashed_tf_idf(posts, features).select(
        "post_index", "feature_no", "post_id", "tokens", "tf", "weight"
    )


def tf_idf_vectors(spark: SparkSession, data_dir: str, features: int = 20) -> DataFrame:
    """Return each archive post's Spark ML hashed term-frequency and TF-IDF vectors as arrays."""
    posts = read_table(spark, data_dir, "post_tokens").withColumnRenamed(
        "filtered", "tokens"
    )
    array_cols = (
        vector_to_array(col(name)).alias(name) for name in ("raw_features", "features")
    )
    return tfidf.tf_idf_vectors(posts, features).select(
        "post_index", "post_id", *array_cols
    )


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that occur in at least 0.1% of archive posts and so behave like stop words."""
    return tfidf.find_frequent_tokens(archive(spark, data_dir))


FREQUENT_TOKENS_SQL = f"""
    WITH {ARCHIVE_SQL},
    counts AS (
        SELECT token, count(DISTINCT id) AS posts, count(*) AS occurrences
        FROM (SELECT id, unnest(tokens) AS token FROM stored) GROUP BY token
    )
    SELECT counts.*, ln((n + 1) / (posts + 1)) AS idf, posts * (posts - 1) // 2 AS pair_load
    FROM counts, (SELECT count(*) AS n FROM stored) WHERE 1000 * posts >= n
"""


def knn_forum_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each test post's forum by a vote of its ``k`` nearest neighbours in the training set."""
    return classify.predict_knn(*_train_test_split(spark, data_dir), k).toDF(
        "post_id", "predicted_forum"
    )


def knn_size_selection(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Evaluate k-NN accuracy on the labelled test posts for each of ``k_values``, and flag the best value."""
    train_df, test_df = _train_test_split(spark, data_dir)
    return classify.evaluate_knn_accuracy(
        train_df, test_df.where("label IS NOT NULL"), k_values
    )


KNN_SIZE_SELECTION_SQL = f"""
    WITH {TITLES_SQL},
    training AS (SELECT * FROM posts WHERE post_year <= {LAST_TRAINING_YEAR} AND forum IS NOT NULL),
    tests AS (SELECT * FROM posts WHERE post_year > {LAST_TRAINING_YEAR} AND forum IS NOT NULL),
    {scored_pairs_sql("tests", "training")},
    sizes AS (SELECT unnest({list(NEIGHBOUR_COUNTS)}) AS n_neighbours),
    ranked AS (
        SELECT id_a, forum, row_number() OVER (PARTITION BY id_a ORDER BY sim DESC, id_b) AS place
        FROM scored JOIN training ON id = id_b
    ),
    winners AS (
        SELECT n_neighbours, id_a AS id, forum FROM ranked JOIN sizes ON place <= n_neighbours
        GROUP BY n_neighbours, id_a, forum
        QUALIFY row_number() OVER (PARTITION BY n_neighbours, id_a ORDER BY count(*) DESC, min(place)) = 1
    ),
    scores AS (
        SELECT n_neighbours, (SELECT count(*) FROM tests) AS tested, count(id) AS correct
        FROM sizes LEFT JOIN (SELECT * FROM winners SEMI JOIN tests USING (id, forum)) USING (n_neighbours)
        GROUP BY n_neighbours
    )
    SELECT *, correct / nullif(tested, 0) AS accuracy,
           row_number() OVER (ORDER BY correct DESC, n_neighbours) = 1 AS chosen
    FROM scores
"""


def tf_idf_forum_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test post's forum with a TF-IDF classifier fitted on the training set."""
    train_df, test_df = _train_test_split(spark, data_dir)
    return (
        classify.TfIdfClassifier.fit(train_df)
        .predict(test_df)
        .toDF("post_id", "predicted_forum")
    )


def _train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    posts = read_titles(spark, data_dir, "forum", "post_year").withColumnRenamed(
        "forum", "label"
    )
    is_training_year = f"post_year <= {LAST_TRAINING_YEAR}"
    return posts.where(f"{is_training_year} AND label IS NOT NULL"), posts.where(
        f"NOT {is_training_year}"
    )
