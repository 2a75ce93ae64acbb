"""Remove near-duplicate lines using an exact set-similarity join.

Each line is represented as the set of its lowercased words, ordered from rare to common. Similar sets share a word
in their short prefixes, so only prefixes are joined, using the length and positional filters of Xiao et al. (2008)
and the bitmap filter of Sandes et al. (2020). A frequent prefix word is combined with the next shared word into one
join key, which is far more selective (Wang, Li and Feng 2012). Candidate pairs are verified on the actual words.

One earlier match is enough to mark a line as a duplicate, so a cluster of near-duplicates is never expanded into all
its pairs. Each line first probes one of its prefix words and stops at the first match; only the lines that remain
unmatched are compared with all their candidates.

The join uses only built-in DataFrame functions and runs no Python on the executors.
"""

from __future__ import annotations

import math
import operator
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    desc,
    explode_outer,
    expr,
    floor,
    inline_outer,
    lit,
    log2,
    lower,
    pmod,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nearkin.llm.dataflow import (
    join_by_size,
    deduplicate_by_id,
    stored,
    materialize_and_clean_up,
)
from nearkin.operators.skew import find_hot_keys, salted_inner_join

# Number of hash buckets for word frequencies. Word order does not affect the result, but rarest first is faster.
RARITY_BUCKETS = 1 << 20

# Approximate number of lines per salt bucket when a hot prefix token is salted.
STRIPE_LINES = 1 << 10

# Lines of up to SHORT_LINE_WORDS words are keyed on word pairs when a prefix word occurs in at least
# COMMON_WORD_LINES lines. Longer lines would generate too many pairs.
SHORT_LINE_WORDS = 64
COMMON_WORD_LINES = 1 << 10

# Maximum number of words for which a 64-bit bitmap is selective enough.
NARROW_WORDS = 64

_LINE = ["doc_id", "line_no"]
_DIGEST = ["digest_0", "digest_1"]
_BITMAP = ["bits", "bits_1", "bits_2", "bits_3"]
_OTHER_SPACE = "\t\x0b\f\r"
_LEVEL_SHIFT = 56


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``(doc_id, line_no)`` for lines that match an earlier line. Document ids must be unique and non-null."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    level = Fraction(threshold).limit_denominator(10**6)
    # Three passes read the hashes. Caching stores them as they are, and lost blocks can be recomputed.
    hashed_lines = _hash_lines(docs).persist(StorageLevel.DISK_ONLY)
    try:
        flagged_lines = _flag_exact_duplicates(hashed_lines.where("size > 0"))
        lines = stored(
            _with_prefix_and_bitmap(
                flagged_lines,
                _estimate_word_frequencies(flagged_lines, RARITY_BUCKETS),
                level,
            ),
            dictionaries=False,
        )
    finally:
        hashed_lines.unpersist(blocking=True)
    entries = _build_prefix_index(lines.where("NOT is_copy"), level)
    hot_tokens = find_hot_keys(entries, ["token"], STRIPE_LINES)
    candidates = _screened(
        entries,
        hot_tokens,
        _passes_candidate_filters(level)
        & expr("a.doc_id != b.doc_id OR a.line_no != b.line_no"),
    )
    probes = _screened(
        candidates, hot_tokens, _passes_candidate_filters(level) & _is_earlier()
    )
    word_sets = _get_word_sets(docs, candidates)
    first_matches = _find_first_matches(
        _salt_hot_tokens(probes, hot_tokens),
        _salt_hot_tokens(candidates, hot_tokens),
        word_sets,
        level,
    )
    remaining_matches = _find_all_matches(
        stored(join_by_size(probes, first_matches, _LINE, "left_anti")),
        candidates,
        word_sets,
        level,
    )
    return (
        lines.where("is_copy")
        .select(*_LINE)
        .union(first_matches)
        .union(remaining_matches)
    )


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return ``(doc_id, text, n_lines, removed_lines)`` with lines that match an earlier line removed from each text.

    Lines are split on line feeds, numbered from 0, and ordered by document id, then by line number. Two lines
    match if the Jaccard similarity of their word sets is at least ``threshold``. The earlier line counts even
    if it is itself removed. Lines without words are always kept.

    A null text is treated as empty. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by
    ``doc_id``, keeping the maximum text. Other columns are ignored; empty input produces empty output.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), threshold).drop("row")


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate lines as in :func:`remove_repeated_lines`, preserving all input columns.

    Documents with no removed lines are unchanged, even if their text is null. Those that lose all words are dropped.
    """
    rewritten_docs = _rewrite_documents(docs, threshold)
    is_unchanged = F.size("removed_lines") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("text"))
    retained_docs = rewritten_docs.where(is_unchanged | col("text").rlike(r"\S"))
    return retained_docs.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _split_on_spaces(line: str) -> Column:
    """Split a line into lowercased words, with empty strings between consecutive spaces.

    Splitting on a literal space is faster than splitting on a regex.
    """
    # Spark searches binary values much faster than strings.
    line_bytes = col(line).cast("binary")
    has_other_whitespace = reduce(
        operator.or_,
        (contains(line_bytes, lit(char.encode())) for char in _OTHER_SPACE),
    )
    normalized = when(
        has_other_whitespace, regexp_replace(line, f"[{_OTHER_SPACE}]", " ")
    ).otherwise(col(line))
    return split(lower(normalized), " ")


def _rewrite_documents(docs: DataFrame, threshold: float) -> DataFrame:
    docs = deduplicate_by_id(docs)

    def build_removals() -> DataFrame:
        repeated_lines = find_repeated_lines(docs.select("doc_id", "text"), threshold)
        return repeated_lines.groupBy("doc_id").agg(
            sort_array(collect_list("line_no")).alias("removed_lines")
        )

    removals = materialize_and_clean_up(docs.sparkSession, build_removals)
    joined_docs = join_by_size(
        docs.select("doc_id", struct("*").alias("row")), removals, "doc_id", "left"
    )
    split_docs = joined_docs.withColumn("text", col("row.text")).select(
        "doc_id",
        "row",
        _lines().alias("lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
    retained_line_nos = array_except(
        sequence(lit(0), F.size("lines") - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    text = when(F.size("removed_lines") > 0, deduplicated_text).otherwise(
        coalesce("row.text", lit(""))
    )
    return split_docs.select(
        "doc_id",
        text.alias("text"),
        F.size("lines").alias("n_lines"),
        "removed_lines",
        "row",
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with a 128-bit digest, the ``hashes`` of its distinct words and their count."""
    lines = docs.select("doc_id", posexplode_outer(_lines()).alias("line_no", "line"))
    hashes = array_except(
        transform(_split_on_spaces("line"), lambda word: xxhash64(word)),
        array(xxhash64(lit(""))),
    )
    digest_cols = (xxhash64(lit(name), "line").alias(name) for name in _DIGEST)
    return lines.select(*_LINE, *digest_cols, hashes.alias("hashes")).withColumn(
        "size", F.size("hashes")
    )


def _flag_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Add ``is_copy``, true if an earlier document has an identical line, and clear the hashes of those lines."""
    doc_id_ranges = lines.groupBy(*_DIGEST).agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    joined_lines = join_by_size(
        lines,
        stored(doc_id_ranges.where("first_doc < last_doc").drop("last_doc")),
        _DIGEST,
        "left",
    )
    # explode() acts as a projection barrier. Without it, the word frequency array would later be copied into every row.
    return joined_lines.withColumn(
        "is_copy", expr("coalesce(first_doc < doc_id, false)")
    ).selectExpr(
        *_LINE,
        "is_copy",
        "size",
        "explode(array(if(is_copy, array(), hashes))) AS hashes",
    )


def _estimate_word_frequencies(lines: DataFrame, buckets: int) -> Column:
    """Return an array with one byte per word hash bucket: 2 * log2 of the number of lines containing its words."""
    words = lines.select(explode_outer("hashes").alias("hash"))
    counts = words.groupBy(col("hash").bitwiseAND(buckets - 1).alias("id")).count()
    default_counts = lines.sparkSession.range(buckets).withColumn("count", lit(1))
    buckets = (
        counts.union(default_counts)
        .groupBy("id")
        .agg(floor(2 * log2(F.sum("count"))).alias("level"))
    )
    sorted_buckets = sort_array(collect_list(col("id") * 128 + col("level")))
    return stored(
        buckets.agg(
            transform(sorted_buckets, lambda x: (x % 128).cast("tinyint")).alias(
                "levels"
            )
        )
    ).scalar()


def _with_prefix_and_bitmap(
    lines: DataFrame, word_frequencies: Column, level: Fraction
) -> DataFrame:
    """Add each line's ``prefix`` (its rarest words, extended by one word) and a bitmap of all its words."""
    sort_key_sql = f"(bigint(commonness[hash & {RARITY_BUCKETS - 1}]) << {_LEVEL_SHIFT}) | (hash >>> 24)"
    sorted_keys_sql = (
        f"sort_array(transform(hashes, hash -> coalesce({sort_key_sql}, 0L)))"
    )
    prefix_sql = (
        f"slice({sorted_keys_sql}, 1, {_max_missing_words_sql(level)} + 2) AS prefix"
    )
    return _with_bitmap(
        lines.withColumn("commonness", word_frequencies).selectExpr(
            *lines.columns, prefix_sql
        )
    )


def _max_missing_words_sql(level: Fraction) -> str:
    """Return SQL for the maximum number of a line's words that can be missing from a matching line."""
    return f"int(size * {level.denominator - level.numerator}L div {level.denominator})"


def _with_bitmap(lines: DataFrame) -> DataFrame:
    """Replace each line's ``hashes`` with a bitmap.

    Every word flips one of 256 bits, so the Hamming distance is a lower bound on the number of differing words.
    ``bits`` is the XOR of the four 64-bit segments, from which the first segment can be recovered. Lines of up to
    ``NARROW_WORDS`` words keep only that XOR.
    """
    # Sorting sentinels in with the hashes splits them into four ranges, so the slow lambda visits each hash only once.
    sentinels = [lit(n << 62).cast("bigint") for n in (-1, 0, 1)]
    size = F.size("hashes")
    with_sentinels = concat("hashes", array(*sentinels))
    is_wide = size > NARROW_WORDS
    positions = (
        when(is_wide, array_position("marked", sentinel)).otherwise(size + n)
        for n, sentinel in enumerate(sentinels, 1)
    )
    lines = lines.withColumn(
        "marked", when(is_wide, sort_array(with_sentinels)).otherwise(with_sentinels)
    )
    lines = lines.withColumn(
        "cuts", array(lit(0), *positions, size + len(_BITMAP)).cast("array<int>")
    )

    def build_segment(n: int) -> Column:
        hashes_sql = f"slice(marked, cuts[{n}] + 1, cuts[{n + 1}] - cuts[{n}] - 1)"
        return expr(
            f"aggregate({hashes_sql}, 0L, (bits, hash) -> bits ^ (1L << int(hash & 63)))"
        )

    segments = {
        _BITMAP[n]: when(is_wide, build_segment(n)).otherwise(0) for n in (1, 2, 3)
    }
    folded_bits = reduce(
        lambda acc, name: acc.bitwiseXOR(col(name)), segments, build_segment(0)
    )
    return (
        lines.withColumns(segments)
        .withColumn("bits", folded_bits)
        .drop("hashes", "marked", "cuts")
    )


def _build_prefix_index(lines: DataFrame, level: Fraction) -> DataFrame:
    """Return one row per line and ``token``, a join key for the rarest word or word pair shared with a match.

    ``longest_match`` is the maximum word count of such a match: the length filter at the first prefix position and
    the positional filter at later ones. A token also encodes the length class of the longer line, which is either
    this line's class or the next.
    """
    class_bits = max(1, math.ceil(-math.log2(level)))
    length_class_sql = f"int((length(bin(size)) - 1) div {class_bits}) AS class"
    annotated_lines = lines.selectExpr(
        "*", f"{_max_missing_words_sql(level)} AS spare", length_class_sql
    )
    prefix_words = annotated_lines.selectExpr(
        "*", "posexplode_outer(prefix) AS (at, first)"
    ).where("at <= spare")
    is_common_sql = f"first >= {int(2 * math.log2(COMMON_WORD_LINES)) << _LEVEL_SHIFT}L AND size <= {SHORT_LINE_WORDS}"
    word_pairs = prefix_words.selectExpr(
        "*",
        f"posexplode_outer(if({is_common_sql}, prefix, NULL)) AS (paired_at, second)",
    )
    # Also index a common word on its own if one shared word may be enough, or if the match may be a long line.
    needs_single_word_sql = (
        f"size - spare = 1 OR size > {int(SHORT_LINE_WORDS * level)}"
    )
    max_overlap_sql = "if(paired_at > at, size - paired_at + 1, size - at)"
    max_match_size_sql = f"coalesce({max_overlap_sql} * {level.numerator + level.denominator}L div {level.numerator} - size, 0L)"
    entries = word_pairs.where(
        f"paired_at IS NULL OR paired_at > at OR paired_at = at AND ({needs_single_word_sql})"
    )
    class_offsets_sql = f"if(shiftright(longest_match, {class_bits} * (class + 1)) > 0, array(0L, 1L), array(0L))"
    entries_by_class = entries.selectExpr(
        "*", f"{max_match_size_sql} AS longest_match"
    ).selectExpr("*", f"explode_outer({class_offsets_sql}) AS step")
    return entries_by_class.selectExpr(
        # Joins move the join key to the first column. Putting it there lets both sides of the self-join reuse one shuffle.
        "coalesce(if(paired_at > at, xxhash64(first, second), first) ^ ((class + step) << 50), 0L) AS token",
        # Non-nullable columns avoid null checks in the join's inner loop.
        *(f"coalesce({name}, 0) AS {name}" for name in (*_LINE, "size", *_BITMAP)),
        "longest_match",
    )


def _screened(
    entries: DataFrame, crowded: DataFrame | None, is_partner: Column
) -> DataFrame:
    """Materialize the entries ``a`` for which some entry ``b`` satisfies ``is_partner``. Hot tokens skip the check."""
    non_hot_entries = (
        entries if crowded is None else entries.join(crowded, "token", "left_anti")
    )
    candidates = non_hot_entries.alias("a").join(
        non_hot_entries.alias("b").hint("merge"), is_partner, "left_semi"
    )
    if crowded is not None:
        candidates = candidates.unionByName(entries.join(crowded, "token", "left_semi"))
    return stored(candidates, dictionaries=False)


def _salt_hot_tokens(entries: DataFrame, crowded: DataFrame | None) -> DataFrame:
    """Salt each hot token to spread its entries over several join keys."""
    if crowded is None:
        return entries
    salt = coalesce(pmod(F.hash(*_LINE), col("stripes")), lit(0)).cast("bigint")
    joined_entries = entries.join(crowded, "token", "left")
    return joined_entries.withColumn(
        "token", col("token").bitwiseXOR(shiftleft(salt, 40))
    ).drop("stripes")


def _find_first_matches(
    probes: DataFrame, candidates: DataFrame, word_sets: DataFrame, level: Fraction
) -> DataFrame:
    """Return the lines that match an earlier line on their rarest probe token, stopping at the first match."""
    token_rank = row_number().over(
        Window.partitionBy(*_LINE).orderBy(desc("longest_match"), "token")
    )
    probes = stored(
        probes.withColumn("rank", token_rank).where("rank = 1").drop("rank"),
        dictionaries=False,
    )
    earlier_candidates = candidates.alias("b").join(
        probes.alias("a").hint("merge"),
        _passes_candidate_filters(level) & _is_earlier(),
        "left_semi",
    )
    probes = probes.join(word_sets, _LINE).alias("a")
    earlier_candidates = earlier_candidates.join(word_sets, _LINE).alias("b")
    is_match = (
        _passes_candidate_filters(level)
        & _is_earlier()
        & _meets_similarity_threshold(level)
    )
    return stored(
        probes.join(earlier_candidates.hint("merge"), is_match, "left_semi").select(
            *_LINE
        )
    )


def _find_all_matches(
    probes: DataFrame, candidates: DataFrame, word_sets: DataFrame, level: Fraction
) -> DataFrame:
    """Return the probe lines that match an earlier line on any of their tokens."""
    sides = {
        "a": probes,
        "b": stored(
            candidates.join(probes.select("token"), "token", "left_semi"),
            dictionaries=False,
        ),
    }
    pairs = salted_inner_join(
        *(df.select("token", struct("*").alias(alias)) for alias, df in sides.items()),
        ["token"],
    )
    key_exprs = (
        f"{alias}.{column} AS {column}_{alias}" for alias in sides for column in _LINE
    )
    pairs = stored(
        pairs.where(_passes_candidate_filters(level) & _is_earlier())
        .selectExpr(*key_exprs)
        .distinct(),
        dictionaries=False,
    )
    for alias in sides:
        side_words = word_sets.select(
            *(col(column).alias(f"{column}_{alias}") for column in _LINE),
            struct("*").alias(alias),
        )
        pairs = pairs.join(side_words, side_words.columns[:-1])
    return (
        pairs.where(_meets_similarity_threshold(level))
        .select(*(f"a.{column}" for column in _LINE))
        .distinct()
    )


def _passes_candidate_filters(level: Fraction) -> Column:
    """Return a condition for whether entries ``a`` and ``b`` can match, assuming this is their first shared token.

    Nearly all pairs are rejected, but each filter on its own is an unpredictable branch. The first check therefore
    combines them with a bitwise OR and tests the sign once.
    """
    folded_xor, *segment_xors = (f"a.{name} ^ b.{name}" for name in _BITMAP)
    wide_distance_sql = " + ".join(
        f"bit_count({bits})"
        for bits in (" ^ ".join([folded_xor, *segment_xors]), *segment_xors)
    )

    def slack_sql(distance_sql: str) -> str:
        limit_sql = f"{level.denominator - level.numerator}L * (a.size + b.size)"
        return (
            f"({limit_sql} - {level.denominator + level.numerator}L * ({distance_sql}))"
        )

    return expr(
        "a.token = b.token"
        f" AND ((a.longest_match - b.size) | (b.longest_match - a.size) | {slack_sql(f'bit_count({folded_xor})')}) >= 0"
        f" AND (least(a.size, b.size) <= {NARROW_WORDS} OR {slack_sql(wide_distance_sql)} >= 0)"
    )


def _is_earlier() -> Column:
    return expr("b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no")


def _meets_similarity_threshold(level: Fraction) -> Column:
    """Return a condition for whether the ``words`` of ``a`` and ``b`` meet the Jaccard threshold, in integer math."""
    overlap_sql = "size(array_intersect(split(a.words, ' '), split(b.words, ' ')))"
    total_size_sql = "(a.n_words + b.n_words)"
    return expr(
        f"{level.numerator + level.denominator}L * {overlap_sql} >= {level.numerator}L * {total_size_sql}"
    )


def _get_word_sets(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(doc_id, line_no, words, n_words)`` for the given lines.

    The distinct words are concatenated into one string, which is cheaper to shuffle.
    """
    line_nos_by_doc = (
        lines.select(*_LINE)
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("wanted"))
    )
    selected_docs = join_by_size(docs, stored(line_nos_by_doc), "doc_id")
    # Wrapping the split in a generator evaluates it once per text instead of once per selected line.
    split_docs = selected_docs.select(
        "doc_id", "wanted", explode_outer(array(_lines())).alias("lines")
    )
    selected_lines = transform(
        "wanted", lambda n: struct(n.alias("line_no"), col("lines")[n].alias("line"))
    )
    words = explode_outer(
        array(array_except(_split_on_spaces("line"), array(lit(""))))
    ).alias("words")
    word_sets = split_docs.select("doc_id", inline_outer(selected_lines)).select(
        *_LINE, words
    )
    word_sets = word_sets.select(
        *_LINE, concat_ws(" ", "words").alias("words"), F.size("words").alias("n_words")
    )
    return stored(word_sets, dictionaries=False).hint("merge")
