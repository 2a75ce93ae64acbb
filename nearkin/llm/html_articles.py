"""Identify which slots of a page belong to its main article.

A page is modeled as a tree of *containers*, the elements that can hold an article. The host's template gives the
average prose length of each container's slots, and whether it is a *record*, meaning that its class repeats within a
page as comments and teasers do. The article is the non-repeating container with the most prose, plus its headline and
the containers that continue it. CSS class names are only a heuristic: they never exclude the container with the
article's prose or any of its ancestors.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from nearkin.llm.html_tokens import CLOSE, HEADING_TAGS, OPEN, TEXT, WHOLLY, Token

# Elements that can hold a whole article. Text in other elements is attributed to the nearest ancestor container.
_CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}

# An element is a record if it averages more than this many occurrences on the pages that contain it.
RECORD_REPEATS = 1.2

# Score multipliers for template text, a boilerplate name, an <article> tag and a headline, respectively.
_WRITTEN = 0.05
_NAMED = 0.2
_TAGGED = 8
_HEADED = 3


@dataclass(eq=False)
class Container:
    token: Token
    parent: Container | None
    start: int
    end: int = 0
    children: list[Container] = field(default_factory=list)
    # Token positions of its direct text blocks, and their prose length in slots (varying) and in template text (written).
    blocks: list[int] = field(default_factory=list)
    varying: float = 0
    written: int = 0
    repeats: float = 1

    @property
    def is_record(self) -> bool:
        return self.repeats > RECORD_REPEATS

    def holds(self, position: int) -> bool:
        return self.start <= position <= self.end


def build_containers(
    tokens: Sequence[Token], template: Mapping[int, dict]
) -> list[Container]:
    """Build the container tree and return its nodes in document order.

    For non-repeating containers in the template, ``varying`` is derived from the host's average prose length.
    """
    containers, container = [], None
    for position, token in enumerate(tokens):
        if token.kind == TEXT:
            container.blocks.append(position)
            if token.role in template:
                container.written += token.prose
            else:
                container.varying += token.prose
        elif token.kind == OPEN and (token.tag in _CONTAINER_TAGS or token.named):
            containers.append(container := Container(token, container, position))
        elif token.kind == CLOSE and token.role == ~container.token.role:
            container.end, container = position, container.parent

    role_counts = Counter(container.token.role for container in containers)
    for container in containers:
        host_stats = template.get(container.token.role)
        container.repeats = (
            host_stats["repeats"] if host_stats else role_counts[container.token.role]
        )
        if host_stats and not container.is_record:
            container.varying = max(0, host_stats["prose"] - container.written)
        if container.parent:
            container.parent.children.append(container)
    return containers


def find_article_blocks(
    tokens: Sequence[Token], template: Mapping[int, dict]
) -> set[int]:
    """Return the token positions of the article's text blocks."""
    containers = build_containers(tokens, template)
    headlines = [
        position
        for position, token in enumerate(tokens)
        if token[1:3] == (TEXT, "h1") and token.role not in template
    ]
    main_container, top_contributor = _find_main_container(containers, headlines)
    headline = max(
        (position for position in headlines if position < main_container.end),
        default=None,
    )
    roots = (
        [main_container]
        if main_container.token.tag == "article"
        else _expand_to_neighbours(main_container, headline, tokens)
    )

    selected, stack = [], list(roots)
    while stack:
        selected.append(container := stack.pop())
        stack += [
            child
            for child in container.children
            if child.holds(top_contributor.start) or not _is_boilerplate(child, tokens)
        ]
    # When pages duplicate each other, most of their article is misclassified as template text.
    is_duplicate = sum(container.written for container in selected) > sum(
        container.varying for container in selected
    )
    article_blocks = {headline} - {None}
    keep_block = False
    for position in sorted(
        (position for container in selected for position in container.blocks),
        reverse=True,
    ):
        token = tokens[position]
        is_text = token.prose or token.tag == "p" or token.tag in HEADING_TAGS
        keep_block = is_text and (
            is_duplicate
            or token.role not in template
            or token.tag in HEADING_TAGS
            and keep_block
        )
        if keep_block:
            article_blocks.add(position)
    return article_blocks


def _find_main_container(
    containers: Sequence[Container], headlines: Sequence[int]
) -> tuple[Container, Container]:
    """Return the highest-scoring article candidate and the container that contributes most to its score.

    Scores roll up to the enclosing ``article`` element. Outside of one, records roll up to the container around them.
    """
    candidate_for = {}
    in_boilerplate = {None: False}
    contributions = defaultdict(dict)
    for container in containers:
        ancestor = candidate_for.get(container.parent)
        in_article = ancestor and ancestor.token.tag == "article"
        candidate_for[container] = (
            ancestor
            if ancestor
            and container.token.tag != "article"
            and (in_article or container.is_record)
            else container
        )
        in_boilerplate[container] = (
            in_boilerplate[container.parent] or container.token.named
        )
        score = (container.varying + _WRITTEN * container.written) * (
            _NAMED if in_boilerplate[container] else 1
        )
        if candidate_for[container].is_record:
            score /= 2 * _TAGGED
        elif container.is_record and not in_article:
            # Single-block records may be paragraphs. Multi-block records, such as an author plus a text, are not.
            is_paragraph_like = (
                len(container.blocks) == 1
                and not container.children
                and not container.parent.is_record
            )
            score /= (
                math.sqrt(container.repeats)
                if is_paragraph_like
                else 2 * container.repeats
            )
        contributions[candidate_for[container]][container] = score

    def score_candidate(container: Container) -> float:
        headline_boost = (
            _HEADED
            if container.parent
            and bisect(headlines, container.start) < bisect(headlines, container.end)
            else 1
        )
        return (
            sum(contributions[container].values())
            * headline_boost
            * (_TAGGED if container.token.tag == "article" else 1)
        )

    main_container = max(contributions, key=score_candidate)
    return main_container, max(
        contributions[main_container], key=contributions[main_container].get
    )


def _expand_to_neighbours(
    main_container: Container, headline: int | None, tokens: Sequence[Token]
) -> list[Container]:
    """Return the container plus any intro siblings after the headline and similarly sized siblings directly after it."""

    def is_prose(container: Container) -> bool:
        return (
            not container.is_record
            and not container.token.named
            and container.varying > container.written
        )

    def is_continuation(container: Container) -> bool:
        return (
            is_prose(container)
            and _has_paragraph(container, tokens)
            and 2 * container.varying >= main_container.varying
        )

    def is_intro(container: Container) -> bool:
        if headline is None:
            return (
                is_prose(container)
                and _has_paragraph(container, tokens)
                and 10 * container.varying >= main_container.varying
            )
        return is_prose(container) and (
            _has_paragraph(container, tokens)
            or 5 * container.varying >= main_container.varying
        )

    siblings = (
        main_container.parent.children if main_container.parent else [main_container]
    )
    index = siblings.index(main_container)
    preceding = siblings[:index][::-1]
    following = siblings[index + 1 :]
    intro = (
        takewhile(is_intro, preceding)
        if headline is None
        else (
            sibling
            for sibling in preceding
            if sibling.end > headline and is_intro(sibling)
        )
    )
    return [
        *intro,
        main_container,
        *takewhile(
            is_continuation,
            (sibling for sibling in following if not sibling.token.named),
        ),
    ]


def _is_boilerplate(container: Container, tokens: Sequence[Token]) -> bool:
    """Return whether a container inside the article is a comment or has a boilerplate name.

    A partial keyword match, such as "related-work", does not exclude a section of prose.
    """
    if (
        container.token.tag == "article"
        and container.is_record
        or container.token.named == WHOLLY
    ):
        return True
    is_titled = container.token.tag == "section" or any(
        tokens[position].tag in HEADING_TAGS for position in container.blocks[:1]
    )
    is_section = (
        is_titled
        and _has_paragraph(container, tokens)
        and not any(child.is_record for child in container.children)
    )
    return bool(container.token.named) and not (
        is_section and container.varying > container.written
    )


def _has_paragraph(container: Container, tokens: Sequence[Token]) -> bool:
    return any(
        tokens[position].tag == "p" and tokens[position].prose
        for position in container.blocks
    )
