"""What a licence expression such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`` allows."""

import re
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


# Licence families by category, as lowercase SPDX identifiers without versions.
FAMILIES = {
    LicenseCategory.PUBLIC_DOMAIN: ("cc0", "unlicense", "0bsd", "public-domain"),
    LicenseCategory.PERMISSIVE: ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"),
    LicenseCategory.WEAK_COPYLEFT: ("lgpl", "mpl", "epl", "cddl"),
    LicenseCategory.COPYLEFT: ("gpl", "agpl", "gfdl", "eupl", "cc-by-sa"),
    LicenseCategory.RESTRICTED: (
        "cc-by-nc",
        "cc-by-nd",
        "cc-by-nc-sa",
        "cc-by-nc-nd",
        "busl",
        "sspl",
    ),
    LicenseCategory.RESERVED: ("all-rights-reserved",),
}
# Exceptions that allow linking to copyleft code without inheriting its licence.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_CATEGORY_BY_FAMILY = {
    family: category for category, families in FAMILIES.items() for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_IDENTIFIER = r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?"
_TOKEN = re.compile(rf"{_IDENTIFIER}|\S")
_NEXT_IN_LIST = re.compile(rf"[\s,/]*({_IDENTIFIER})")


class LicenseGrant(NamedTuple):
    """An evaluated expression: the least restrictive category it allows, and its licences."""

    terms: LicenseCategory
    labels: frozenset[str]
    is_identifier: bool = False


def _license_family(label: str) -> str:
    return re.split(r"-\d", label, maxsplit=1)[0]


def normalize_identifier(identifier: str) -> str:
    """Normalize an identifier: ``gpl-3.0-or-later`` to ``gpl-3``, ``cc-by-4.0`` to ``cc-by``."""
    label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier, count=1)
    return _license_family(label) if label.startswith("cc") else label


def terms_of(label: str) -> LicenseCategory:
    """Return the category of a single licence."""
    return _CATEGORY_BY_FAMILY.get(_license_family(label), LicenseCategory.UNKNOWN)


def extract_leading_expression(line: str) -> str:
    """Return the expression at the start of an ASCII line, without any trailing prose.

    A known licence that follows without an operator is included. This makes the expression
    malformed, so that ``MIT, GPL-3.0`` is never parsed as just ``MIT``.
    """
    lowered = line.lower()
    end = 0
    expects_operand = True
    for token in _TOKEN.finditer(lowered):
        if not expects_operand and token[0] not in (*_PRECEDENCE, ")"):
            break
        end = token.end()
        expects_operand = token[0] in (*_PRECEDENCE, "(")
    next_match = _NEXT_IN_LIST.match(lowered, end)
    if (
        next_match
        and terms_of(normalize_identifier(next_match[1])) != LicenseCategory.UNKNOWN
    ):
        end = next_match.end()
    return line[:end].strip()


def to_postfix(expression: str) -> list[str]:
    """Convert to postfix with the shunting-yard algorithm; raise ``ValueError`` if malformed."""
    output, operators, expects_operand = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        follows_operand = token in _PRECEDENCE or token == ")"
        if follows_operand == expects_operand:
            raise ValueError(f"misplaced {token!r}")
        if follows_operand:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
        expects_operand = token in _PRECEDENCE or token == "("
        if expects_operand:
            operators.append(token)
        elif token == ")" and operators:
            operators.pop()
        elif re.fullmatch(_IDENTIFIER, token):
            output.append(token)
        else:
            raise ValueError(f"unexpected {token!r}")
    if expects_operand or "(" in operators:
        raise ValueError("the expression is not complete")
    return output + operators[::-1]


def _combine(operator: str, left: LicenseGrant, right: LicenseGrant) -> LicenseGrant:
    if operator != "with":
        choose = min if operator == "or" else max
        return LicenseGrant(choose(left.terms, right.terms), left.labels | right.labels)
    if not (left.is_identifier and right.is_identifier):
        raise ValueError("WITH joins one licence and one exception")
    (exception,) = right.labels
    weakens_copyleft = (
        left.terms == LicenseCategory.COPYLEFT
        and _license_family(exception) in LINKING_EXCEPTIONS
    )
    return LicenseGrant(
        LicenseCategory.WEAK_COPYLEFT if weakens_copyleft else left.terms, left.labels
    )


def evaluate(expression: str) -> LicenseGrant:
    """Evaluate an expression, or raise ``ValueError`` if it is malformed.

    OR takes the less restrictive operand, AND the more restrictive. WITH binds tightest, then AND.
    """
    stack: list[LicenseGrant] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            stack[-2:] = [_combine(token, *stack[-2:])]
        else:
            label = normalize_identifier(token)
            stack.append(
                LicenseGrant(terms_of(label), frozenset([label]), is_identifier=True)
            )
    return stack[0]
