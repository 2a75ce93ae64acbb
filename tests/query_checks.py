"""Brute-force checks for the named queries whose expected result cannot be expressed in SQL.

Each ``check_<query>`` takes the query's result rows and the :class:`ReferenceSite` holding its input data.
"""

import json
import math
from collections import Counter, defaultdict
from functools import cached_property
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from nearkin.operators.collisions import RANGE_ENTRIES
from nearkin.sources.keyed_table import GROUP_ROWS
from tests import brute_force as brute
from tests.brute_force import (
    TokenSetStore,
    best_match,
    jaccard,
    drop_null_tokens,
    token_sets,
)

# Maximum best-match miss rate for 40 bands of 10 rows, keyed by similarity lower bound.
MAX_MATCH_MISS_RATES = {1.0: 0.0, 0.8: 0.05, 0.7: 0.4, 0.6: 0.9}


class ReferenceSite:
    """Reference data loaded from a folder of Parquet tables and preprocessed without Spark."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table):
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    @cached_property
    def stop_words(self):
        return {row["word"] for row in self.rows("stop_words")}

    def tokenize(self, text):
        return brute.tokenize(text, self.stop_words)

    def latest(self, month=None):
        submissions = sorted(
            self.rows("submissions"), key=lambda row: row["fetched_at"]
        )
        return {
            row["post_id"]: row
            for row in submissions
            if month in (None, get_year_month(row))
        }

    def title_sets(self, posts):
        return token_sets(
            (key, self.tokenize(row["title"])) for key, row in posts.items()
        )

    @cached_property
    def lists(self):
        return {
            row["post_index"]: drop_null_tokens(row["filtered"])
            for row in self.rows("post_tokens")
        }

    @cached_property
    def archive(self):
        return TokenSetStore(token_sets(self.lists.items()))

    @cached_property
    def archive_pairs(self):
        return brute.similar_pairs(self.archive.sets, 1e-9)

    def messages(self, table):
        for seq, row in sorted(
            {row["msg_seq"]: row for row in self.rows(table)}.items()
        ):
            try:
                message = json.loads(row["payload"] or "")
            except ValueError:
                continue
            if isinstance(message, dict):
                yield seq, message | {"sent_at": row["sent_at"]}

    @cached_property
    def arrivals(self):
        def is_valid_post(index, text):
            is_token_list = type(text) is list and {type(token) for token in text} == {
                str
            }
            return is_token_list and type(index) is int and -(2**63) <= index < 2**63

        return {
            seq: post
            for seq, post in self.messages("post_feed")
            if is_valid_post(post.get("index"), post.get("text"))
        }

    @cached_property
    def arrival_scores(self):
        return {
            seq: self.archive.scores(post["text"], post["index"])
            for seq, post in self.arrivals.items()
        }

    @cached_property
    def comments(self):
        return {
            seq: comment
            for seq, comment in self.messages("comment_feed")
            if type(comment.get("link_id")) is type(comment.get("body")) is str
            and comment["body"] != "[deleted]"
        }


def get_year_month(post):
    return post["post_year"], post["post_month"]


def index_by_key(rows, width=1):
    """Index rows by their first ``width`` columns, asserting that the keys are unique."""
    result = {
        row[0] if width == 1 else tuple(row[:width]): tuple(row[width:]) for row in rows
    }
    assert len(result) == len(rows)
    return result


def assert_one_to_one(pairs):
    pairs = set(pairs)
    assert (
        len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs} - {None})
    )


def assert_miss_rate_within(outcomes, max_miss_rates):
    """Check ``(true similarity, missed)`` outcomes against ``max_miss_rates``, keyed by similarity lower bound."""
    for upper, lower in pairwise([2.0, *max_miss_rates]):
        misses = [missed for sim, missed in outcomes if lower <= sim < upper]
        assert sum(misses) <= (
            max_miss_rates[lower] * len(misses) + 5 if max_miss_rates[lower] else 0
        ), lower


def assert_pairs_found(actual, expected, max_miss_rates):
    assert actual.items() <= expected.items()
    assert_miss_rate_within(
        [(sim, pair not in actual) for pair, sim in expected.items()], max_miss_rates
    )


def assert_best_matches(matches, scores):
    assert matches.keys() == scores.keys()
    for key, (match, sim) in matches.items():
        assert sim == (None if match is None else scores[key][match])
    true_matches = {
        key: best_match(candidates) for key, candidates in scores.items() if candidates
    }
    assert_miss_rate_within(
        [(match[1], matches[key] != match) for key, match in true_matches.items()],
        MAX_MATCH_MISS_RATES,
    )


def assert_post_indexes_preserved(rows, site):
    assert all(row.post_index == site.arrivals[row.msg_seq]["index"] for row in rows)


def assert_valid_banding(rows, sets):
    assert sorted(row[:2] for row in rows) == [
        (index, band) for index in sorted(sets) for band in range(40)
    ]
    buckets = defaultdict(list)
    for row in rows:
        buckets[row.band, row.band_hash].append(row.post_index)
    shared_bands = Counter(
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    )
    assert_candidates(shared_bands, brute.similar_pairs(sets, 1e-9))


def assert_candidates(shared_bands, true_sims):
    assert shared_bands.keys() <= true_sims.keys()
    assert all(
        shared_bands.get(pair) == 40 for pair, sim in true_sims.items() if sim == 1
    )
    assert_miss_rate_within(
        [(sim, pair not in shared_bands) for pair, sim in true_sims.items()],
        {1.0: 0.0, 0.8: 0.05},
    )
    false_positive_flags = [
        pair in shared_bands for pair, sim in true_sims.items() if sim <= 0.4
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 10


def check_prepare_month_titles(rows, site):
    assert index_by_key([row[1:] for row in rows]) == {
        key: (site.tokenize(post["title"]),)
        for key, post in site.latest((2015, 1)).items()
    }
    assert min(index_by_key(rows), default=0) >= 0


def check_prepare_all_months(rows, site):
    months = sorted({get_year_month(post) for post in site.rows("submissions")})
    assert index_by_key([(*row[:3], row.filtered) for row in rows], 3) == {
        (*month, key): (site.tokenize(post["title"]),)
        for month in months
        for key, post in site.latest(month).items()
    }
    months_by_index = [
        month
        for _, month in sorted(
            index_by_key([(row.post_index, *row[:2]) for row in rows]).items()
        )
    ]
    assert months_by_index == sorted(months_by_index)


def check_token_range_hashes(rows, site):
    expected = {
        index: tokens
        for index, tokens in site.lists.items()
        if 0 <= index < len(site.lists)
    }
    assert {index: n for index, (n, _) in index_by_key(rows).items()} == {
        index: len(expected[index]) for index in expected
    }
    assert_one_to_one(
        pair
        for row in rows
        for pair in zip(expected[row.post_index], row.token_hashes, strict=True)
    )


def check_lsh_similar_pairs(rows, site):
    expected = {
        pair: sim for pair, sim in site.archive_pairs.items() if sim >= 0.025**0.1
    }
    actual = {pair: sim for pair, (sim,) in index_by_key(rows, 2).items()}
    assert_pairs_found(actual, expected, {1.0: 0.0, 0.8: 0.05, 0.0: 0.4})


def check_similar_documents(rows, site):
    sets = token_sets(
        (row["doc_id"], site.tokenize(row["text"])) for row in site.rows("documents")
    )
    actual = {pair: sim for pair, (sim,) in index_by_key(rows, 2).items()}
    assert_pairs_found(
        actual, brute.similar_pairs(sets, 0.05**0.2), {1.0: 0.0, 0.8: 0.05, 0.0: 0.4}
    )


def check_similar_post_bodies(rows, site):
    posts = {
        key: post
        for key, post in site.latest().items()
        if post["selftext"] != "[deleted]"
    }
    expected = brute.similar_pairs(
        token_sets(
            (key, site.tokenize(post["selftext"])) for key, post in posts.items()
        ),
        0.6,
    )
    assert_pairs_found(
        {pair: sims[0] for pair, sims in index_by_key(rows, 2).items()},
        expected,
        {1.0: 0.0, 0.0: 0.05},
    )
    assert all(
        row.title_sim
        == jaccard(*(site.tokenize(posts[key]["title"]) for key in row[:2]))
        for row in rows
    )


def check_merge_month_into_pairs(rows, site):
    posts = site.latest()
    expected = brute.similar_pairs(site.title_sets(posts), 0.6)
    assert_pairs_found(
        {pair: values[0] for pair, values in index_by_key(rows, 2).items()},
        expected,
        {1.0: 0.0, 0.0: 0.05},
    )
    assert all(
        row[3:] == max(get_year_month(posts[key]) for key in row[:2]) for row in rows
    )


def check_signature_only_pairs(rows, site):
    estimates = index_by_key(rows, 2)
    true_sims = site.archive_pairs
    errors = [abs(row.estimate - true_sims[row[:2]]) for row in rows]
    assert all(row.estimate >= 0.7 for row in rows) and max(errors, default=0) <= 0.2
    assert sum(error > 0.08 for error in errors) <= 0.03 * len(rows) + 10
    assert all(estimates[pair] == (1.0,) for pair, sim in true_sims.items() if sim == 1)
    assert_miss_rate_within(
        [(sim, pair not in estimates) for pair, sim in true_sims.items()],
        {1.0: 0.0, 0.8: 0.05},
    )


def check_widening_search(rows, site):
    thresholds = {1: 0.05**0.05, 2: (8 / 256) ** (1 / 8), 3: (6 / 900) ** (1 / 6)}
    assert index_by_key(rows).keys() == site.archive.sets.keys()
    first_pass_misses = []
    unmatched = []
    suboptimal = []
    for index, pass_no, match, sim in rows:
        scores = site.archive.scores(site.archive.sets[index], index)
        assert (
            (match, sim) == (None, None)
            if pass_no is None
            else scores[match] == sim >= thresholds[pass_no]
        )
        if scores:
            true_match, true_sim = best_match(scores)
            first_pass_misses.append((true_sim, (pass_no, match) != (1, true_match)))
            unmatched.append((true_sim, match is None))
            suboptimal.append((true_sim, sim not in (None, true_sim)))
    assert_miss_rate_within(first_pass_misses, {1.0: 0.0, 0.92: 0.05})
    assert_miss_rate_within(unmatched, {0.55: 0.05})
    assert_miss_rate_within(suboptimal, {0.55: 0.15})


def check_lsh_band_keys(rows, site):
    sets = token_sets(
        (row["post_index"], row["hashes"]) for row in site.rows("hashed_posts")
    )
    hash_family = [
        (row["coef_a"], row["coef_b"])
        for row in sorted(site.rows("hash_family"), key=lambda row: row["fn_no"])
    ]
    assert {
        key: tuple(values) for key, (values, _) in index_by_key(rows, 2).items()
    } == {
        (index, start // 10): values
        for index, hashes in sets.items()
        for start, values in brute.bands(brute.signature(hashes, hash_family[:400]), 10)
    }
    assert_one_to_one(
        ((row.band, tuple(row.band_values)), row.band_hash) for row in rows
    )


def check_lsh_parameter_sweep(rows, site):
    assert len(index_by_key(rows, 2)) == 9
    # Duplicates become candidates or are missed together, so the variance scales with each pair's squared weight.
    sets = site.archive.sets
    weights = Counter(
        (frozenset([sets[a], sets[b]]), sim)
        for (a, b), sim in site.archive_pairs.items()
    )
    histogram = Counter((sim, weight) for (_, sim), weight in weights.items())
    for k, r, threshold, candidates, passing, precision in rows:
        assert threshold == pytest.approx((r / k) ** (1 / r))
        for count, min_sim in ((candidates, 0), (passing, threshold)):
            probs = [
                (1 - (1 - sim**r) ** (k // r), weight, n)
                for (sim, weight), n in histogram.items()
                if sim >= min_sim
            ]
            std_dev = math.sqrt(
                sum(n * weight**2 * prob * (1 - prob) for prob, weight, n in probs)
            )
            expected = sum(n * weight * prob for prob, weight, n in probs)
            assert abs(count - expected) <= 0.1 * expected + 5 * std_dev
        assert (
            sum(n * weight for (sim, weight), n in histogram.items() if sim == 1)
            <= passing
            <= candidates
        )
        assert precision == (passing / candidates if candidates else None)


def check_batch_time_benchmark(rows, site):
    assert len(index_by_key(rows, 2)) == 9
    for row in rows:
        assert (
            row.all_pairs == math.comb(len(site.archive.sets), 2)
            and row.projected_all_pairs_seconds >= 0
        )
        assert row.exact_pairs == sum(
            sim >= row.threshold for sim in site.archive_pairs.values()
        )
        assert row.seconds > 0 and row.speed_up == row.exact_seconds / row.seconds > 0
        assert row.pairs_found <= min(row.exact_pairs, row.pairs_to_score)
        assert row.exact_shuffle_bytes > 0 or not site.archive.sets
        # Each band entry shuffles an 8-byte hash, one per row unless the table is large enough to be packed.
        entries = len(set(site.archive.sets.values())) * row.k // row.r
        assert row.shuffle_bytes >= 8 * entries
        assert row.shuffle_rows >= entries or entries > RANGE_ENTRIES


def check_stream_peak_benchmark(rows, site):
    assert sum(row.messages for row in rows) == len(
        {row["msg_seq"] for row in site.rows("post_feed")}
    )
    assert all(row.seconds > 0 and row.in_time == (row.seconds <= 10) for row in rows)


def check_build_search_index(rows, site):
    assert_valid_banding(rows, site.archive.sets)


def check_compact_growing_index(rows, site):
    current = {index: (None, tokens) for index, tokens in site.archive.sets.items()}
    current |= {
        post["index"]: (seq, frozenset(post["text"]))
        for seq, post in site.arrivals.items()
    }
    assert_valid_banding(
        rows, {index: tokens for index, (_, tokens) in current.items()}
    )
    assert {(row.post_index, *row[3:]) for row in rows} == {
        (i, seq, len(s)) for i, (seq, s) in current.items()
    }


def check_index_probe_candidates(rows, site):
    assert_post_indexes_preserved(rows, site)
    hits = index_by_key(
        [(row.msg_seq, row.candidate_index, row.bands_hit) for row in rows], 2
    )
    true_sims = {
        (seq, index): sim
        for seq, scores in site.arrival_scores.items()
        for index, sim in scores.items()
    }
    assert_candidates({pair: bands for pair, (bands,) in hits.items()}, true_sims)


def check_stream_best_match(rows, site):
    assert_post_indexes_preserved(rows, site)
    assert_best_matches(
        index_by_key([(row.msg_seq, row.match_index, row.sim) for row in rows]),
        site.arrival_scores,
    )


def assert_index_matches(rows, site):
    assert_post_indexes_preserved(rows, site)
    index_matches = [
        (row.msg_seq, *(row[3:] if row.found_by == "index" else (None, None)))
        for row in rows
    ]
    assert_best_matches(index_by_key(index_matches), site.arrival_scores)


def check_match_with_exact_fallback(rows, site):
    assert_index_matches(rows, site)
    for row in rows:
        scores = site.arrival_scores[row.msg_seq]
        assert row.found_by == "index" or row[2:] == (
            "scan" if scores else "none",
            *best_match(scores),
        )


def check_match_with_popular_fallback(rows, site):
    assert_index_matches(rows, site)
    popular = brute.rank_matches(
        Counter(row.match_index for row in rows if row.found_by == "index")
    )
    for row in rows:
        expected = next(
            (index for index, _ in popular if index != row.post_index), None
        )
        assert row.found_by == "index" or row[2:] == ("popular", expected, None)


def check_stream_growing_index(rows, site):
    assert_post_indexes_preserved(rows, site)
    store = TokenSetStore(site.archive.sets)
    scores = {}
    for seq, post in site.arrivals.items():
        scores[seq] = store.scores(post["text"], post["index"])
        store.put(post["index"], post["text"])
    assert_best_matches(
        index_by_key([(row.msg_seq, row.match_index, row.sim) for row in rows]), scores
    )


def check_stream_compact_and_resume(rows, site):
    check_stream_growing_index(rows, site)
    updates = Counter(post["index"] for post in site.arrivals.values())
    assert all(row.updates == updates[row.post_index] for row in rows)


def check_stream_published_search(rows, site):
    check_stream_best_match(rows, site)
    for row in rows:
        sims = list(site.arrival_scores[row.msg_seq].values())
        assert 40 * sims.count(1) <= row.hits <= 40 * len(sims) and (row.hits == 0) == (
            row.match_index is None
        )
    expected = sum(
        40 * sim**10
        for scores in site.arrival_scores.values()
        for sim in scores.values()
    )
    assert abs(sum(row.hits for row in rows) - expected) <= 0.25 * expected + 200


def check_lookup_post_matches(rows, site):
    streamed = {post["index"] for post in site.arrivals.values()}
    assert index_by_key([row[:2] for row in rows]) == {
        index: (index in streamed,) for index in streamed | set(site.lists)
    }
    matches = dict.fromkeys(site.arrivals, (None, None))
    for row in rows:
        assert row.match_seqs == sorted(set(row.match_seqs))
        for seq, match in zip(row.match_seqs, row.matches, strict=True):
            assert site.arrivals[seq]["index"] == row.post_index
            matches[seq] = match, site.arrival_scores[seq][match]
    assert_best_matches(matches, site.arrival_scores)


def check_stream_run_totals(rows, site):
    shards = {row["msg_seq"]: row["shard"] for row in site.rows("post_feed")}
    assert {row.shard: row.deliveries for row in rows} == Counter(
        row["shard"] for row in site.rows("post_feed")
    )
    messages = site.messages("post_feed")
    empty_counts = Counter(
        shards[seq]
        for seq, post in messages
        if post.get("text") == [] and type(post.get("index")) is int
    )
    for row in rows:
        shard_seqs = [seq for seq in site.arrivals if shards[seq] == row.shard]
        assert (
            row.deliveries - row.repeats
            == list(shards.values()).count(row.shard)
            == sum(row[3:6])
        )
        assert (row.n_empty, row.processed) == (
            empty_counts[row.shard],
            len(shard_seqs),
        )
        assert row.n_tokens == sum(
            len(site.arrivals[seq]["text"]) for seq in shard_seqs
        )
        sims = [max(site.arrival_scores[seq].values(), default=0) for seq in shard_seqs]
        assert (
            max(sims.count(1), 0.95 * sum(sim >= 0.8 for sim in sims) - 5)
            <= row.matched
        )
        assert row.matched <= sum(sim > 0.2 for sim in sims)


def check_refresh_recommendations(rows, site):
    store = TokenSetStore(
        site.archive.sets
        | {post["index"]: post["text"] for post in site.arrivals.values()}
    )
    rankings, outcomes = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row.place):
        rankings[row.post_index].append((row.match_index, row.sim))
        assert row.place == len(rankings[row.post_index]) <= 5
    for index, tokens in store.sets.items():
        scores = {
            other: sim
            for other, sim in store.scores(tokens, index).items()
            if sim >= 0.6
        }
        assert (
            rankings[index] == brute.rank_matches(dict(rankings[index]))
            and set(rankings[index]) <= scores.items()
        )
        outcomes += [
            (sim, (other, sim) not in rankings[index])
            for other, sim in brute.rank_matches(scores)[:5]
        ]
    assert rankings.keys() == store.sets.keys()
    assert_miss_rate_within(outcomes, {1.0: 0.0, 0.0: 0.05})


def check_stream_comment_matches(rows, site):
    store, scores = TokenSetStore(), {}
    for seq, tokens in token_sets(
        (seq, brute.words(c["body"])) for seq, c in site.comments.items()
    ).items():
        scores[seq] = store.scores(tokens)
        store.put(seq, tokens)
    assert_best_matches(index_by_key([(row.msg_seq, *row[2:]) for row in rows]), scores)
    assert all(row.link_id == site.comments[row.msg_seq]["link_id"] for row in rows)


def check_stream_match_rate(rows, site):
    windows = defaultdict(list)
    for seq, post in site.arrivals.items():
        if post["sent_at"]:
            windows[post["sent_at"].timestamp() // 10 * 10].append(
                max(site.arrival_scores[seq].values(), default=0)
            )
    assert {start.timestamp() for start in index_by_key(rows)} == windows.keys()
    for start, processed, matched, rate in rows:
        sims = windows[start.timestamp()]
        assert processed == len(sims) and rate == matched / processed
        assert sims.count(1) <= matched <= sum(sim > 0.2 for sim in sims)
    assert (
        sum(row.matched for row in rows)
        >= 0.95 * sum(sim >= 0.8 for sims in windows.values() for sim in sims) - 5
    )


def check_stream_comment_ingest(rows, site):
    words = {
        seq: brute.words(comment["body"]) for seq, comment in site.comments.items()
    }
    assert index_by_key([(*row[:3], row.n_tokens) for row in rows]) == {
        seq: (756888 + seq, comment["link_id"], len(words[seq]))
        for seq, comment in site.comments.items()
    }
    token_hash_pairs = [
        pair
        for row in rows
        for pair in zip(words[row.msg_seq], row.token_hashes, strict=True)
    ]
    assert_one_to_one(token_hash_pairs + [(row.link_id, row.link_hash) for row in rows])


def check_raw_titles_to_matches(rows, site):
    december = TokenSetStore(site.title_sets(site.latest((2014, 12))))
    scores = {
        key: december.scores(tokens, key)
        for key, tokens in site.title_sets(site.latest((2015, 1))).items()
    }
    assert index_by_key(rows).keys() == scores.keys()
    assert all(sim == (match and scores[key][match]) for key, match, sim in rows)
    best_sims = {
        key: max(candidates.values(), default=0) for key, candidates in scores.items()
    }
    assert_miss_rate_within(
        [(best_sims[key], sim != best_sims[key]) for key, _, sim in rows],
        MAX_MATCH_MISS_RATES,
    )


def check_hashed_tf_idf(rows, site):
    feature_by_token = {token: row.feature_no for row in rows for token in row.tokens}
    assert set(feature_by_token.values()) <= set(range(20))
    assert index_by_key(rows, 2).keys() == {
        (index, feature_by_token[token])
        for index in site.lists
        for token in site.lists[index]
    }
    doc_freq = Counter(row.feature_no for row in rows)
    for row in rows:
        assert row.tokens == [
            token
            for token in site.lists[row.post_index]
            if feature_by_token[token] == row.feature_no
        ]
        idf = math.log((len(site.lists) + 1) / (doc_freq[row.feature_no] + 1))
        assert row.tf == len(row.tokens) and math.isclose(row.weight, row.tf * idf)
    if len(feature_by_token) >= 1000:
        assert (
            max(Counter(feature_by_token.values()).values())
            <= len(feature_by_token) / 10
        )


def check_tf_idf_vectors(rows, site):
    assert {row.post_index: sum(row.raw_features) for row in rows} == {
        i: len(tokens) for i, tokens in site.lists.items()
    }
    doc_freq = Counter(
        feature
        for row in rows
        for feature, count in enumerate(row.raw_features)
        if count
    )
    idf = [math.log((len(rows) + 1) / (doc_freq[feature] + 1)) for feature in range(20)]
    for row in rows:
        assert row.features == pytest.approx(
            [tf * weight for tf, weight in zip(row.raw_features, idf, strict=True)]
        )


def check_online_match_quality(rows, site):
    sims = [max(scores.values()) for scores in site.arrival_scores.values() if scores]
    assert {row.sim_bin: row.posts for row in rows} == Counter(
        sum(sim >= n / 10 for n in range(1, 11)) for sim in sims
    )
    for sim_bin, posts, matched, matched_best, mean_loss in rows:
        assert matched_best <= matched <= posts and (mean_loss == 0) == (
            matched_best == posts
        )
        min_prob, max_prob = (
            1 - (1 - min(1, bin_edge / 10) ** 10) ** 40
            for bin_edge in (sim_bin, sim_bin + 1)
        )
        assert (min_prob - 0.1) * posts - 5 <= matched_best and (
            max_prob > 0.01 or matched <= 0.05 * posts + 5
        )


def check_similar_forums(rows, site):
    posts = site.latest()
    vocabularies = defaultdict(set)
    for key, tokens in site.title_sets(posts).items():
        vocabularies[posts[key]["forum"]] |= tokens
    assert index_by_key(rows, 2).keys() == set(
        combinations(sorted(vocabularies.keys() - {None}), 2)
    )
    for a, b, estimate in rows:
        sim = jaccard(vocabularies[a], vocabularies[b])
        assert abs(estimate - sim) <= 0.005 + 5 * math.sqrt(sim * (1 - sim) / 1000)


def get_neighbour_forums(site, k):
    """Return each test post's forum with those of its ``k`` nearest training posts, and training counts per forum."""
    posts = site.latest()
    sets = site.title_sets(posts)
    forums = {key: posts[key]["forum"] for key in sets}
    training = TokenSetStore(
        {
            key: sets[key]
            for key in sets
            if posts[key]["post_year"] <= 2014 and forums[key] is not None
        }
    )
    test_posts = {
        key: (
            forums[key],
            [
                forums[other]
                for other, _ in brute.rank_matches(training.scores(tokens))[:k]
            ],
        )
        for key, tokens in sets.items()
        if posts[key]["post_year"] > 2014
    }
    return test_posts, Counter(forums[key] for key in training.sets)


def check_knn_forum_classifier(rows, site):
    test_posts, forum_counts = get_neighbour_forums(site, 5)
    most_common_forum = best_match(forum_counts)[0]
    assert index_by_key(rows) == {
        key: (max(votes, key=votes.count, default=most_common_forum),)
        for key, (_, votes) in test_posts.items()
    }


def check_tf_idf_forum_classifier(rows, site):
    test_posts, forum_counts = get_neighbour_forums(site, 1)
    assert index_by_key(rows).keys() == test_posts.keys() and all(
        row.predicted_forum in forum_counts for row in rows
    )
    labelled = [
        (predicted, *test_posts[key])
        for key, predicted in rows
        if test_posts[key][0] is not None
    ]
    if forum_counts.total() >= 500:
        baseline_correct = sum([forum] == nearest for _, forum, nearest in labelled)
        assert (
            sum(predicted == forum for predicted, forum, _ in labelled)
            >= baseline_correct
        )


def check_stream_live_republish(rows, site):
    assert_post_indexes_preserved(rows, site)
    messages = list(site.arrivals.items())
    store = TokenSetStore(site.archive.sets)
    batches_by_version = {
        1: messages[: len(messages) // 2],
        2: messages[len(messages) // 2 :],
    }
    assert len(rows) == len(messages)
    for version, batch in batches_by_version.items():
        matches = index_by_key(
            [
                (row.msg_seq, row.match_index, row.sim)
                for row in rows
                if row.index_version == version
            ]
        )
        assert_best_matches(
            matches,
            {seq: store.scores(post["text"], post["index"]) for seq, post in batch},
        )
        for _, post in batch:
            store.put(post["index"], post["text"])


def check_purge_deleted_posts(rows, site):
    posts = site.latest()
    before = site.title_sets(posts)
    after = {
        key: tokens
        for key, tokens in before.items()
        if posts[key]["selftext"] != "[deleted]"
    }
    assert index_by_key(rows).keys() == after.keys()
    assert all(
        row.match_id == row.old_match_id for row in rows if row.old_match_id in after
    )
    assert all(
        row.sim == (row.match_id and jaccard(after[row.post_id], after[row.match_id]))
        for row in rows
    )
    for column, store in (
        ("old_match_id", TokenSetStore(before)),
        ("match_id", TokenSetStore(after)),
    ):
        outcomes = []
        for row in rows:
            scores = {
                key: sim
                for key, sim in store.scores(after[row.post_id], row.post_id).items()
                if sim >= 0.6
            }
            assert row[column] is None or row[column] in scores
            outcomes += [
                (sim, row[column] != match)
                for match, sim in brute.rank_matches(scores)[:1]
            ]
        assert_miss_rate_within(outcomes, {1.0: 0.0, 0.0: 0.05})


def check_audit_index_drift(rows, site):
    indexed = site.archive.sets
    stored = site.lists | {
        post["index"]: post["text"] for post in site.arrivals.values()
    }
    assert index_by_key(rows).keys() == stored.keys()
    sims = {index: jaccard(tokens, stored[index]) for index, tokens in indexed.items()}
    for index, status, stale_bands in rows:
        if index in indexed:
            assert status == ("stale" if stale_bands else "current")
            assert (stale_bands > 0 or sims[index] > 0.9) and (
                stale_bands == 0 or sims[index] < 1
            )
        else:
            assert (status, stale_bands) == (
                "unindexed" if stored[index] else "empty",
                None,
            )
    expected = sum(40 * (1 - sim**10) for sim in sims.values())
    assert (
        abs(sum(row.stale_bands or 0 for row in rows) - expected) <= 0.1 * expected + 40
    )


def check_index_lookup_benchmark(rows, site):
    index_sizes = [-(-len(site.lists) // 10), len(site.lists)]
    batch_sizes = [min(size, len(site.arrivals)) for size in (1, 10, math.inf)]
    assert [(row.arrivals, row.index_posts) for row in rows] == [
        (batch, size) for batch in batch_sizes for size in index_sizes
    ]
    assert all(row.matched <= row.arrivals and row.seconds > 0 for row in rows)
    # A row group on the boundary between two tasks may be read by both.
    assert all(row.rows_read <= 1.05 * row.index_rows for row in rows)
    # Each key lookup reads one row group, or two if its rows span a boundary; each candidate adds one lookup.
    assert all(
        row.rows_read <= 2 * GROUP_ROWS * 40 * row.arrivals + row.index_posts
        for row in rows
    )
    assert rows[-1].matched >= sum(
        1 in scores.values() for scores in site.arrival_scores.values()
    )


def check_stream_arrival_order(rows, site):
    def to_epoch_seconds(dt):
        return dt.timestamp() if dt else -math.inf

    sent_times = defaultdict(lambda: -math.inf)
    for message in site.rows("post_feed"):
        position = message["shard"], message["shard_offset"]
        sent_times[position] = max(
            sent_times[position], to_epoch_seconds(message["sent_at"])
        )
    assert {
        position: to_epoch_seconds(values[0])
        for position, values in index_by_key(rows, 2).items()
    } == sent_times
    max_sent_by_shard = defaultdict(lambda: -math.inf)
    for row in sorted(rows, key=lambda row: row[:2]):
        max_sent_by_shard[row.shard] = max(
            max_sent_by_shard[row.shard], sent_times[row[:2]]
        )
        assert to_epoch_seconds(row.shard_time) == max_sent_by_shard[row.shard]
    ordered = sorted(
        rows, key=lambda row: (row.batch_no, to_epoch_seconds(row.shard_time), *row[:2])
    )
    assert [row.arrival_no for row in ordered] == list(range(len(rows)))
    assert sorted(ordered, key=lambda row: row.shard) == sorted(
        rows, key=lambda row: row[:2]
    )
