"""Match a single page against its host's template to locate equivalence classes and extract slot contents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from nearkin.llm.html_articles import find_article_blocks
from nearkin.llm.html_tokens import TEXT, Token


class ClassPlacement(NamedTuple):
    """The token order of an equivalence class on a page, and the preceding token of its parent class."""

    class_id: int
    roles: list[int]
    parent_role: int | None


class Slot(NamedTuple):
    after_role: int | None
    tag: str
    text: str
    is_main: bool


def find_class_placements(
    roles: Sequence[int], candidates: Mapping[int, dict]
) -> Iterator[ClassPlacement]:
    """Return the placements of the equivalence classes that are ordered and properly nested on a page.

    ``candidates`` maps each role to its ``class_id`` and ``pages``. A class is ordered if its tokens always repeat in
    the same sequence. It is nested if each repetition lies between two adjacent tokens of its parent class. When two
    classes interleave, the one on fewer pages is dropped, or on a tie the one with fewer tokens.
    """
    roles_by_class = defaultdict(list)
    for role in roles:
        if role in candidates:
            roles_by_class[candidates[role]["class_id"]].append(role)
    order_by_role = {}
    for class_id, class_roles in roles_by_class.items():
        order = list(dict.fromkeys(class_roles))
        if class_roles == order * (len(class_roles) // len(order)):
            order_by_role |= dict.fromkeys(order, order)

    while True:
        parents, conflict = _infer_nesting(
            [role for role in roles if role in order_by_role], order_by_role
        )
        if not conflict:
            return (
                ClassPlacement(
                    candidates[first_role]["class_id"],
                    order_by_role[first_role],
                    parent,
                )
                for first_role, parent in parents.items()
            )
        for role in order_by_role[
            min(
                conflict,
                key=lambda role: (candidates[role]["pages"], len(order_by_role[role])),
            )
        ]:
            del order_by_role[role]


def fill_slots(tokens: Sequence[Token], template: Mapping[int, dict]) -> list[Slot]:
    """Return a slot for each text block that is not in the template or that belongs to the article.

    ``template`` maps each of its roles to the average ``prose`` and ``repeats``.
    """
    article_blocks = find_article_blocks(tokens, template)
    slots = []
    after_role = None
    for position, token in enumerate(tokens):
        if token.kind == TEXT and (
            position in article_blocks or token.role not in template
        ):
            slots.append(
                Slot(after_role, token.tag, token.text, position in article_blocks)
            )
        elif token.role in template:
            after_role = token.role
    return slots


def _infer_nesting(
    roles: Sequence[int], order_by_role: Mapping[int, list[int]]
) -> tuple[dict[int, int | None], tuple[int, ...]]:
    """Return ``(parents, conflict)``, where ``parents`` maps each class's first role to the parent token it follows.

    If two classes interleave, ``parents`` is empty and ``conflict`` holds one role from each.
    """
    parents, stack = {}, []
    for role in roles:
        order = order_by_role[role]
        if role == order[0]:
            parents.setdefault(role, stack[-1] if stack else None)
            stack.append(role)
        elif order_by_role[stack[-1]] is not order:
            return {}, (stack[-1], role)
        stack[-1] = role
        if role == order[-1]:
            stack.pop()
    return parents, ()
