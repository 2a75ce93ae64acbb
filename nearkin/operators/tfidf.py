"""Term frequencies and inverse document frequencies.

As in Spark ML, ``idf = ln((N + 1) / (df + 1))``, where ``N`` counts all posts, including those without tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    size,
    transform,
)

from nearkin.functions.hashing import token_hash
from nearkin.functions.text import distinct_tokens, to_token_list
from nearkin.operators import skew
from nearkin.operators.graph import pair_count
from nearkin.operators.skew import skew_safe_join
from nearkin.scratch import materialize


def idf(doc_freq: Column | str, num_posts: int) -> Column:
    return log((num_posts + 1) / (coalesce(doc_freq, lit(0)) + 1))


def count_terms(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct ``token``, with its term frequency ``tf``."""
    passthrough_cols = [name for name in posts.columns if name != "tokens"]
    terms = posts.select(*passthrough_cols, explode("tokens").alias("token")).where(
        "token IS NOT NULL"
    )
    return terms.groupBy(*passthrough_cols, "token").agg(count("*").alias("tf"))


@dataclass(frozen=True)
class IdfModel:
    """A fitted IDF model: the number of ``posts``, and ``frequencies``, a materialized ``(token, df)`` table of any size."""

    posts: int
    frequencies: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame) -> IdfModel:
        tokens = posts.select(explode(distinct_tokens("tokens")).alias("token"))
        return cls(
            posts.count(),
            materialize(tokens.groupBy("token").agg(count("*").alias("df"))),
        )

    def weigh(self, posts: DataFrame) -> DataFrame:
        """Return :func:`count_terms` with ``df`` and the TF-IDF ``weight``. Unseen tokens are weighted as ``df = 0``."""
        terms = count_terms(posts).join(self.frequencies, "token", "left")
        return terms.withColumn("weight", col("tf") * idf("df", self.posts))


def hashed_tf(posts: DataFrame, num_features: int = 20) -> DataFrame:
    """Return one row per post and ``feature_no`` that its tokens hash to, with those ``tokens`` and their count ``tf``."""
    if num_features < 1:
        raise ValueError("there must be at least one feature")

    def hash_to_feature(token: Column) -> Column:
        return pmod(token_hash(token), lit(num_features)).cast("int")

    hashed_posts = posts.withColumn("tokens", to_token_list("tokens")).withColumn(
        "hashed", transform("tokens", hash_to_feature)
    )
    rows = hashed_posts.withColumn("feature_no", explode(array_distinct("hashed")))
    rows = rows.withColumn(
        "tokens", F.filter("tokens", lambda _, i: col("hashed")[i] == col("feature_no"))
    )
    return rows.withColumn("tf", size("tokens").cast("bigint")).drop("hashed")


def hashed_tf_idf(posts: DataFrame, num_features: int = 20) -> DataFrame:
    """Return :func:`hashed_tf` with ``weight``. Posts are not shuffled if the features are few enough to broadcast."""
    counts = hashed_tf(posts, num_features)
    doc_freqs = counts.groupBy("feature_no").agg(count("*").alias("df"))
    if num_features <= skew.BROADCAST_ROWS:
        rows = counts.join(broadcast(doc_freqs), "feature_no")
    else:
        rows = skew_safe_join(counts, doc_freqs, "feature_no")
    return rows.withColumn("weight", col("tf") * idf("df", posts.count())).drop("df")


def tf_idf_vectors(posts: DataFrame, num_features: int = 20) -> DataFrame:
    """Add ``raw_features`` (hashed counts) and ``features`` (weighted) as vectors for Spark ML estimators."""
    tokenized = posts.withColumn("tokens", to_token_list("tokens"))
    featurized = HashingTF(
        inputCol="tokens", outputCol="raw_features", numFeatures=num_features
    ).transform(tokenized)
    if featurized.isEmpty():
        return featurized.withColumn("features", col("raw_features"))
    return (
        IDF(inputCol="raw_features", outputCol="features")
        .fit(featurized)
        .transform(featurized)
    )


def find_frequent_tokens(posts: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the tokens found in at least ``1 / one_in`` of all posts, with the number of post pairs sharing each."""
    num_posts = posts.count()
    # Concatenate each post's distinct tokens with all its tokens, so one pass counts both posts and occurrences.
    with_distinct_tokens = posts.select(
        "tokens", distinct_tokens("tokens").alias("once")
    )
    terms = with_distinct_tokens.selectExpr(
        "size(once) AS n_once", "posexplode(concat(once, tokens)) AS (at, token)"
    )
    counts = terms.groupBy("token").agg(
        expr("count_if(at < n_once) AS posts"),
        expr("count_if(at >= n_once) AS occurrences"),
    )
    frequent_tokens = counts.where(
        col("token").isNotNull() & (col("posts") * one_in >= num_posts)
    )
    return frequent_tokens.withColumns(
        {"idf": idf("posts", num_posts), "pair_load": pair_count("posts")}
    )
