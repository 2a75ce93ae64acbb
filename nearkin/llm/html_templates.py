"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina 2003).

Tokens generated by the same part of a template have equal counts on every page, so they share an *occurrence
vector*. Spark groups a host's tokens by that vector into equivalence classes, keeps the frequent classes that are
consistently ordered and nested across pages, and links them into a template. The gaps between template tokens
are *slots*. The article is in the slots that occur once per page; see :mod:`nearkin.llm.html_articles`.

Vectors are compared by an additive hash that is aggregated across pages, so no single task has to hold a whole host.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nearkin.llm.batches import BATCH_BYTES, split_batches
from nearkin.llm.dataflow import join_by_size, deduplicate_by_id, stored
from nearkin.llm.html_articles import build_containers
from nearkin.llm.html_slots import fill_slots, find_class_placements
from nearkin.llm.html_tokens import TEXT, tokenize

# Minimum fraction of a class's pages that must agree on its token order and parent slot for the class to be valid.
MIN_AGREEMENT = 0.9

_INT64_LIST_TYPE = pa.list_(pa.int64())
_TOKEN_TYPE = pa.struct(
    {"role": pa.int64(), "count": pa.int64(), "is_tag": pa.bool_(), "prose": pa.int64()}
)
_LAYOUT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page_id": pa.int64(),
        "roles": _INT64_LIST_TYPE,
        "tokens": pa.list_(_TOKEN_TYPE),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "roles": _INT64_LIST_TYPE,
        "parent_role": pa.int64(),
    }
)
_SLOT_TYPE = pa.struct(
    {
        "after_role": pa.int64(),
        "tag": pa.string(),
        "text": pa.string(),
        "is_main": pa.bool_(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "slots": pa.list_(_SLOT_TYPE),
        "has_template": pa.bool_(),
    }
)


def infer_templates(
    pages: DataFrame, min_pages: int = 2, min_support: float = 0.1
) -> DataFrame:
    """Return one row per template token: ``(host, role, class_id, position, parent_role, is_tag, prose, repeats)``.

    Each class fills the slot after the ``parent_role`` token of its parent class. A class must include a tag and
    occur on at least ``min_pages`` pages and at least a ``min_support`` fraction of its host's pages. This bounds a
    template at ``1 / min_support`` times the tokens of an average page. ``prose`` is an element's average prose
    length, and ``repeats`` is the average number of occurrences of its class on the pages that contain it.
    """
    if not 0 < min_support <= 1:
        raise ValueError("the support must be in (0, 1]")
    layouts = stored(
        _prepare_pages(pages).mapInArrow(_lay_out, from_arrow_schema(_LAYOUT_SCHEMA))
    )
    host_page_counts = stored(
        layouts.groupBy("host").agg(count("*").alias("host_pages"))
    )
    # With high probability, the sum of page hash times count is equal only for identical occurrence vectors.
    vector_hash = F.sum(
        xxhash64("page_id").cast("decimal(19)") * col("count").cast("decimal(10)")
    )
    token_stats = (
        layouts.select("host", "page_id", inline("tokens"))
        .groupBy("host", "role")
        .agg(
            xxhash64(vector_hash).alias("class_id"),
            count("*").alias("pages"),
            F.max("is_tag").alias("is_tag"),
            (F.sum("prose") / count("*")).alias("prose"),
            avg("count").alias("repeats"),
        )
    )
    frequent_tokens = join_by_size(
        token_stats.where(col("pages") >= min_pages), host_page_counts, "host"
    )
    classes = frequent_tokens.where(
        col("pages") >= min_support * col("host_pages")
    ).groupBy("host", "class_id", "pages")
    candidates = stored(
        classes.agg(
            collect_list(struct("role", "is_tag", "prose", "repeats")).alias("tokens")
        )
        .where(exists("tokens", lambda token: token.is_tag))
        .select("host", "class_id", "pages", inline("tokens"))
    )

    with_classes = join_by_size(
        layouts.select("host", "roles"),
        _group_tokens_by_host(candidates, "role", "class_id", "pages"),
        "host",
    )
    placement_counts = (
        with_classes.mapInArrow(
            _find_placements_in_batches, from_arrow_schema(_PLACEMENT_SCHEMA)
        )
        .groupBy(*_PLACEMENT_SCHEMA.names)
        .count()
    )
    valid_placements = join_by_size(
        placement_counts,
        candidates.select("host", "class_id", "pages").distinct(),
        ["host", "class_id"],
    ).where(col("count") >= MIN_AGREEMENT * col("pages"))
    ordered_roles = valid_placements.select(
        "host", "parent_role", posexplode("roles").alias("position", "role")
    )
    templates = ordered_roles.join(candidates, ["host", "role"])
    return stored(
        templates.select(
            "host",
            "role",
            "class_id",
            "position",
            "parent_role",
            "is_tag",
            "prose",
            "repeats",
        )
    )


def extract_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(page_id, url, slots, has_template)`` with the text blocks that fill the template, in document order.

    Each slot records the preceding template token, its tag, and whether it belongs to the article. Pages without a
    template and elements missing from it are scored by their own prose length instead of the host's average.
    """
    with_template = join_by_size(
        _prepare_pages(pages),
        _group_tokens_by_host(templates, "role", "prose", "repeats"),
        "host",
        "left",
    )
    return with_template.mapInArrow(
        _extract_slots_in_batches, from_arrow_schema(_PAGE_SCHEMA)
    )


def extract_main_text(
    pages: DataFrame, min_pages: int = 2, min_support: float = 0.1
) -> DataFrame:
    """Return ``(page_id, url, text, has_template)`` with each page's article blocks decoded and joined by single spaces.

    The text is empty for null or empty HTML and for pages without an article. A page has no template if it has no host
    or is the only page on its host. Ties between article candidates go to the first element, and an article duplicated
    on every page of a host is still extracted. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest HTML. Other columns are ignored, and empty input gives an empty result.
    """
    slots = extract_slots(pages, infer_templates(pages, min_pages, min_support))
    text = array_join(F.filter("slots", lambda slot: slot.is_main)["text"], " ")
    return slots.select("page_id", "url", text.alias("text"), "has_template")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    return nullif(
        lower(regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)),
        lit(""),
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    typed_pages = pages.select(
        col("page_id").cast("bigint"), "url", coalesce("html", lit("")).alias("html")
    )
    return deduplicate_by_id(typed_pages, "page_id", "html").withColumn(
        "host", extract_host("url")
    )


def _group_tokens_by_host(tokens: DataFrame, *columns: str) -> DataFrame:
    return stored(
        tokens.groupBy("host").agg(collect_list(struct(*columns)).alias("template"))
    )


def _iter_rows_with_templates(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict, dict[int, dict]]]:
    """Yield each row with its host's template tokens keyed by role, deserializing them once per host."""
    template_cache = {}
    for row, tokens in zip(
        batch.drop_columns(["template"]).to_pylist(), batch["template"], strict=True
    ):
        if row["host"] not in template_cache:
            template_cache[row["host"]] = {
                token["role"]: token for token in tokens.as_py() or ()
            }
        yield row, template_cache[row["host"]]


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", BATCH_BYTES // 4):
        rows = batch.to_pylist()
        for row in rows:
            tokens = tokenize(row["html"])
            prose_by_role, stats_by_role = Counter(), {}
            for container in build_containers(tokens, {}):
                prose_by_role[container.token.role] += container.varying
            for token in tokens:
                stats_by_role.setdefault(
                    token.role,
                    [
                        token.role,
                        0,
                        token.kind != TEXT,
                        prose_by_role.get(token.role, 0),
                    ],
                )[1] += 1
            row |= {
                "roles": [token.role for token in tokens],
                "tokens": list(map(tuple, stats_by_role.values())),
            }
        yield pa.RecordBatch.from_pylist(rows, _LAYOUT_SCHEMA)


def _find_placements_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        placements = [
            {"host": row["host"], **placement._asdict()}
            for row, candidates in _iter_rows_with_templates(batch)
            for placement in find_class_placements(row["roles"], candidates)
        ]
        yield pa.RecordBatch.from_pylist(placements, _PLACEMENT_SCHEMA)


def _extract_slots_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", BATCH_BYTES // 4):
        pages = [
            row
            | {
                "slots": fill_slots(tokenize(row["html"]), template),
                "has_template": bool(template),
            }
            for row, template in _iter_rows_with_templates(batch)
        ]
        yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
