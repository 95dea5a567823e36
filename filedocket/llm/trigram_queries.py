"""Derive the trigrams that a text must contain to match a regular expression.

The result is a Boolean query over lowercase ASCII trigrams, following Cox, "Regular Expression Matching
with a Trigram Index" (2012). It may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded to its exact set of matching strings only up to this size.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An OR of ``parts`` if ``any`` is true, otherwise an AND. Each part is a trigram or a subquery."""

    any: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }


MATCH_ALL = Query(False, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required.

    Only syntax that Java and Python interpret identically is analysed. Other patterns return ``MATCH_ALL``.
    """
    if re.search(r"&&|\\v|\[(?:\\.|[^\]\\])*\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _analyze_sequence(syntax.parse(pattern))[1]
    except (re.error, FutureWarning):
        return MATCH_ALL


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part for query in queries for part in ([query] if query.any else query.parts)
    )
    return Query(False, parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else Query(True, parts)


def _contains_any(strings: set[str]) -> Query:
    """Build the query for texts that contain at least one of ``strings``."""
    return _any_of(
        Query(
            False, frozenset(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in strings
    )


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings that a sequence of items matches (None if too many) and its trigram query."""
    run_strings, is_exact, required = {""}, True, []
    for opcode, argument in items:
        exact_strings, query = _analyze_item(opcode, argument)
        if (
            exact_strings is not None
            and len(run_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in exact_strings
            }
        else:
            required += [_contains_any(run_strings), query]
            run_strings, is_exact = exact_strings or {""}, False
    return run_strings if is_exact else None, _all_of(
        [*required, _contains_any(run_strings)]
    )


def _analyze_item(opcode: int, argument: tuple) -> tuple[set[str] | None, Query]:
    """Like :func:`_analyze_sequence`, for a single item of a parsed pattern."""
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode in (syntax.LITERAL, syntax.IN):
        return (
            _expand_character_class(
                argument if opcode is syntax.IN else [(opcode, argument)]
            ),
            MATCH_ALL,
        )
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        exact_strings, queries = zip(*map(_analyze_sequence, argument[1]))
        is_exact = (
            None not in exact_strings
            and sum(map(len, exact_strings)) <= _MAX_EXACT_STRINGS
        )
        return set().union(*exact_strings) if is_exact else None, _any_of(queries)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            exact_strings = _analyze_sequence(body)[0]
            return exact_strings and exact_strings | {""}, MATCH_ALL
        exact_strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return exact_strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    """Return the lowercased characters of a class, or None if there are too many or any is non-ASCII."""
    code_points: set[int] = set()
    for opcode, argument in members:
        first, last = (
            (argument, argument)
            if opcode is syntax.LITERAL
            else argument if opcode is syntax.RANGE else (0, 128)
        )
        if last > 127:
            return None
        code_points.update(range(first, last + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_EXACT_STRINGS else None
