"""Queries that apply similarity search to reposts, forums, threads and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.operators import forums, reposts, threads
from nearkin.operators.exact import exact_graph
from nearkin.operators.lsh import MinHasher
from nearkin.operators.preparation import tokenize_titles
from nearkin.plans.inputs import (
    TITLES_SQL,
    scored_pairs_sql,
    stop_words,
    read_titles,
    tokens_sql,
    words_sql,
)
from nearkin.settings import NEAR_DUPLICATE_THRESHOLD, NEAR_DUPLICATE_SETTING
from nearkin.sources.tables import read_table, register_views

# ``links`` holds each pair of posts with similar titles, in both orders; ``sources`` those where ``b`` was created first.
_LINKS_SQL = f"""{TITLES_SQL}, {scored_pairs_sql("posts", "posts")},
    links AS (
        SELECT a, b, sim FROM scored JOIN posts a ON a.id = id_a JOIN posts b ON b.id = id_b
        WHERE id_a != id_b AND sim >= {NEAR_DUPLICATE_THRESHOLD}
    ),
    sources AS (
        SELECT * FROM links WHERE b.created_at < a.created_at OR (b.created_at = a.created_at AND b.id < a.id)
    )"""


def earliest_similar_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repost, find the earliest post with a similar title and flag whether the author is the same."""
    sources = reposts.find_earliest_sources(
        read_titles(spark, data_dir, "created_at", "author_id"),
        NEAR_DUPLICATE_THRESHOLD,
    )
    return sources.toDF("post_id", "original_id", "sim", "same_author")


EARLIEST_SIMILAR_POST_SQL = f"""
    WITH {_LINKS_SQL}
    SELECT a.id AS post_id, b.id AS original_id, sim, a.author_id = b.author_id AS same_author FROM sources
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.created_at, b.id) = 1
"""


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each post's repost chain to its root post, with the hop count and title similarity to the root."""
    return reposts.trace_repost_chains(
        read_titles(spark, data_dir, "created_at"), NEAR_DUPLICATE_THRESHOLD
    ).withColumnRenamed("id", "post_id")


REPOST_CHAINS_SQL = f"""
    WITH RECURSIVE {_LINKS_SQL},
    parents AS (
        SELECT a.id AS id, first(b.id ORDER BY sim DESC, b.created_at, b.id) AS parent_id FROM sources GROUP BY a.id
    ),
    chains(id, parent_id, root_id, hops) AS (
        SELECT id, NULL::VARCHAR, id, 0::BIGINT FROM posts ANTI JOIN parents USING (id) WHERE created_at IS NOT NULL
        UNION ALL SELECT p.id, p.parent_id, root_id, hops + 1 FROM chains c JOIN parents p ON p.parent_id = c.id
    )
    SELECT c.id AS post_id, parent_id, root_id, hops,
           len(list_intersect(p.tokens, r.tokens)) / len(list_distinct(p.tokens || r.tokens)) AS root_sim
    FROM chains c JOIN posts p ON p.id = c.id JOIN posts r ON r.id = root_id
"""


def similar_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of posts with similar full bodies, along with their title similarity."""
    submissions = read_table(spark, data_dir, "submissions")
    return reposts.find_copied_bodies(
        submissions,
        stop_words(spark, data_dir),
        MinHasher.of(NEAR_DUPLICATE_SETTING),
        NEAR_DUPLICATE_THRESHOLD,
    )


def cross_forum_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the similar title pairs within and between forums."""
    return forums.count_pairs_by_forum(
        exact_graph(
            read_titles(spark, data_dir, "forum").where("forum IS NOT NULL"),
            NEAR_DUPLICATE_THRESHOLD,
        )
    )


CROSS_FORUM_PAIRS_SQL = f"""
    WITH {_LINKS_SQL}
    SELECT least(a.forum, b.forum) AS forum_a, greatest(a.forum, b.forum) AS forum_b, count(*) AS pairs,
           count(*) FILTER (sim = 1) AS equal_pairs, avg(sim) AS mean_sim
    FROM links WHERE a.id < b.id AND a.forum IS NOT NULL AND b.forum IS NOT NULL GROUP BY ALL
"""


def similar_forums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the title vocabulary similarity of each pair of forums."""
    submissions = read_table(spark, data_dir, "submissions")
    return forums.vocabulary_similarity(
        tokenize_titles(submissions, stop_words(spark, data_dir), "forum")
    )


def posts_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's post and comment counts. Both input tables remain registered as SQL views."""
    register_views(spark, data_dir, "submissions", "post_comments")
    return threads.summarize_threads(spark, "submissions", "post_comments")


POSTS_WITH_COMMENTS_SQL = f"""
    WITH {TITLES_SQL}, comments AS (SELECT DISTINCT * FROM post_comments WHERE link_id IS NOT NULL)
    SELECT coalesce(id, link_id) AS post_id, id IS NOT NULL AS has_post, title, count(comment_id) AS n_comments,
           count(*) FILTER (body = '[deleted]') AS n_deleted, count(DISTINCT comments.author_id) AS n_commenters
    FROM latest FULL JOIN comments ON id = link_id GROUP BY ALL
"""


def comment_title_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment against its post's title by Jaccard similarity and bag overlap."""
    stop_word_list = stop_words(spark, data_dir)
    posts = tokenize_titles(read_table(spark, data_dir, "submissions"), stop_word_list)
    return threads.score_against_titles(
        read_table(spark, data_dir, "post_comments"), posts, stop_word_list
    )


COMMENT_TITLE_SCORES_SQL = f"""
    WITH {TITLES_SQL},
    paired AS (
        SELECT DISTINCT comment_id, link_id, {tokens_sql("body")} AS a, tokens AS b
        FROM post_comments JOIN latest ON id = link_id, stop WHERE body IS DISTINCT FROM '[deleted]'
    ),
    terms AS (
        SELECT comment_id, least(count(*) FILTER (side = 1), count(*) FILTER (side = 2)) AS shared
        FROM (
            SELECT comment_id, 1 AS side, unnest(a) AS token FROM paired
            UNION ALL SELECT comment_id, 2, unnest(b) FROM paired
        ) GROUP BY comment_id, token
    )
    SELECT comment_id, link_id, count(*) FILTER (shared > 0) / count(*) AS sim,
           coalesce(sum(shared) / any_value(len(a) + len(b)), 0) AS bag_overlap
    FROM paired LEFT JOIN terms USING (comment_id) GROUP BY ALL
"""


def copied_comments_in_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that are near-duplicates of an earlier comment in the same thread, each with its best match."""
    copied_comments = threads.find_copied_comments(
        read_table(spark, data_dir, "post_comments"), NEAR_DUPLICATE_THRESHOLD
    )
    return copied_comments.withColumnRenamed("id", "comment_id")


COPIED_COMMENTS_IN_THREAD_SQL = f"""
    WITH comments AS (
        SELECT DISTINCT comment_id, link_id, created_at, list_sort(list_distinct({words_sql("body")})) AS tokens
        FROM post_comments WHERE link_id IS NOT NULL AND created_at IS NOT NULL AND body != '[deleted]'
    ),
    words AS (SELECT comment_id, link_id, created_at, len(tokens) AS n, unnest(tokens) AS token FROM comments),
    scored AS (
        SELECT a.comment_id, link_id, b.comment_id AS source_id, b.created_at, count(*) / (a.n + b.n - count(*)) AS sim
        FROM words a JOIN words b USING (link_id, token)
        WHERE (b.created_at, b.comment_id) < (a.created_at, a.comment_id)
        GROUP BY a.comment_id, link_id, b.comment_id, b.created_at, a.n, b.n
    )
    SELECT comment_id, link_id, source_id, sim FROM scored WHERE sim >= {NEAR_DUPLICATE_THRESHOLD}
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY sim DESC, created_at, source_id) = 1
"""


def recommend_posts_to_commenters(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend to each commenter the unseen posts whose titles are most similar to those they commented on."""
    comments = read_table(spark, data_dir, "post_comments")
    posts = read_titles(spark, data_dir)
    return threads.recommend_unseen(
        comments, posts, NEAR_DUPLICATE_THRESHOLD, count
    ).withColumnRenamed("id", "post_id")


RECOMMEND_POSTS_TO_COMMENTERS_SQL = f"""
    WITH {TITLES_SQL}, {scored_pairs_sql("posts", "posts")},
    seen AS (SELECT DISTINCT author_id, link_id AS post_id FROM post_comments WHERE author_id IS NOT NULL),
    liked AS (
        SELECT author_id, id_b AS post_id, max(sim) AS sim FROM seen JOIN scored ON post_id = id_a
        WHERE sim >= {NEAR_DUPLICATE_THRESHOLD} GROUP BY ALL
    )
    SELECT author_id, post_id,
           (row_number() OVER (PARTITION BY author_id ORDER BY sim DESC, post_id))::INT AS place, sim
    FROM liked ANTI JOIN seen USING (author_id, post_id) QUALIFY place <= 5
"""
