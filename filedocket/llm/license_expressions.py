"""Parse and score SPDX license expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

# Restriction scores: higher values limit reuse more. Unknown licenses get the highest score.
PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.25
WEAK_COPYLEFT = 0.5
COPYLEFT = 0.75
RESTRICTED = 1.0

# Restriction score per license family, keyed by identifier prefix. The longest matching prefix is used.
RESTRICTIONS = {
    "0bsd": PUBLIC_DOMAIN,
    "agpl": COPYLEFT,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "cc-by-nc": RESTRICTED,
    "cc-by-nd": RESTRICTED,
    "cc-by-sa": COPYLEFT,
    "cc0": PUBLIC_DOMAIN,
    "epl": WEAK_COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "isc": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mit": PERMISSIVE,
    "mpl": WEAK_COPYLEFT,
    "proprietary": RESTRICTED,
    "unknown": RESTRICTED,
    "unlicense": PUBLIC_DOMAIN,
    "zlib": PERMISSIVE,
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RESTRICTIONS, key=len, reverse=True))})(?![a-z])"
)


@dataclass(frozen=True)
class LicenseTerms:
    """The license families in an expression and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float


def get_license_terms(identifier: str) -> LicenseTerms:
    """Return the terms for a single lowercase identifier such as ``gpl-3.0-only``."""
    match = _FAMILY_PATTERN.match(identifier)
    family = match[1] if match else "unknown"
    return LicenseTerms(frozenset([family]), RESTRICTIONS[family])


def evaluate_expression(text: str) -> LicenseTerms:
    """Evaluate the license expression at the start of ``text``, returning unknown terms if it is malformed.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive one. ``WITH`` adds an
    exception, which downgrades copyleft to weak copyleft. ``WITH`` has the highest precedence and ``OR``
    the lowest. Parsing is case-insensitive.
    """
    operands: list[LicenseTerms] = []
    try:
        for token in to_postfix(_tokenize(text.lower())):
            if token not in _PRECEDENCE:
                operands.append(get_license_terms(token))
                continue
            right, left = operands.pop(), operands.pop()
            if token == "with":
                restriction = (
                    WEAK_COPYLEFT if left.restriction == COPYLEFT else left.restriction
                )
                operands.append(LicenseTerms(left.families, restriction))
            else:
                combine = min if token == "or" else max
                operands.append(
                    LicenseTerms(
                        left.families | right.families,
                        combine(left.restriction, right.restriction),
                    )
                )
    except ValueError:
        return get_license_terms("unknown")
    return operands[0]


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm, ignoring text after a complete expression."""
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth = True, 0
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")") or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1]


def _tokenize(text: str) -> Iterator[str]:
    pos = 0
    while match := _TOKEN_PATTERN.match(text, pos):
        pos = match.end()
        yield match[1]
