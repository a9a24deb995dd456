"""Column expressions that extract candidate PII mentions and their surrounding context.

All patterns are possessive and start only where a match is possible, so they run in linear time
without stack growth on text of any length. Offsets are in code points, and ends are exclusive.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 48
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Dates, year ranges and decimal amounts have many digits but are not PII.
_NON_PII_PATTERN = (
    r"[0-9]{1,4}([-./])[0-9]{1,2}\1[0-9]{1,4}|[0-9]{4}-[0-9]{2,4}|[0-9]++\.[0-9]++"
)


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: _full_match(octet, _OCTET_PATTERN)
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_identifier(value: Column) -> Column:
    looks_like_id = (F.length(_extract_digits(value)) >= 5) | value.contains("@")
    return (
        (F.length(value) >= 6) & looks_like_id & ~_full_match(value, _NON_PII_PATTERN)
    )


class EntityType(NamedTuple):
    """The regex and validator for an entity type. Matches that fail validation are dropped."""

    pattern: str
    is_valid: Callable[[Column], Column]


# These entity types are recognized as PII by format alone.
SEED_ENTITY_TYPES = {
    "email": EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": EntityType(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": EntityType(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": EntityType(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
# Any other code, number or handle counts as PII only if its contexts indicate it.
IDENTIFIER = "identifier"
ENTITY_TYPES = SEED_ENTITY_TYPES | {
    IDENTIFIER: EntityType(
        r"(?<![\p{L}0-9._%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])[+@]?[A-Za-z0-9]++"
        r"(?:(?:[._%+@/-]|(?<=[0-9])\x20(?=[0-9]))[A-Za-z0-9]++)*+",
        _is_identifier,
    )
}
# A mention's rank is the index of its type in ENTITY_TYPES, and also serves as a sort key.
IDENTIFIER_RANK = len(SEED_ENTITY_TYPES)


def entity_type_name(rank: Column) -> Column:
    """Return the name of the entity type with the given rank."""
    return F.lit(list(ENTITY_TYPES))[rank]


def _extract_mentions_of_type(
    text: Column, rank: int, entity_type: EntityType
) -> Column:
    def build_valid_mentions(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                matches[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        mentions = F.transform(
            prefix_scan(segment_lengths, operator.add), build_mention
        )
        return F.filter(
            mentions, lambda mention: entity_type.is_valid(mention["value"])
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, entity_type.pattern))
        return let(gaps, lambda bound_gaps: build_valid_mentions(matches, bound_gaps))

    return let(
        F.regexp_extract_all(text, F.lit(entity_type.pattern), 0), locate_matches
    )


def _drop_overlapping_identifiers(sorted_mentions: Column) -> Column:
    """Drop identifiers that overlap a seed mention. Identifiers never overlap each other."""

    def filter_overlaps(running_max_end: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps = (F.get(running_max_end, i - 1) > mention["start"]) | (
                F.get(sorted_mentions, i + 1)["start"] < mention["end"]
            )
            return (mention["rank"] < IDENTIFIER_RANK) | ~F.coalesce(
                overlaps, F.lit(False)
            )

        return F.filter(sorted_mentions, should_keep)

    return let(prefix_scan(sorted_mentions["end"], F.greatest), filter_overlaps)


def extract_mentions(text: Column) -> Column:
    """Extract a sorted array of mentions with ``start``, ``rank``, ``end`` and ``value`` fields.

    Each also has ``before`` and ``after`` context. Returns null if the text has no digit or ``@``.
    """
    mentions = F.concat(
        *(
            _extract_mentions_of_type(text, rank, entity_type)
            for rank, entity_type in enumerate(ENTITY_TYPES.values())
        )
    )
    return F.when(
        text.rlike("[0-9@]"), let(F.sort_array(mentions), _drop_overlapping_identifiers)
    )


def context_patterns(before: Column, after: Column) -> Column:
    """Build the lexical patterns around a mention: ``b _``, ``a b _``, ``b _ c`` and ``_ c d``.

    Patterns use the nearest words on the same line, lowercased.
    """

    def tokenize_line(context: Column, line_index: int) -> Column:
        return F.regexp_extract_all(
            F.lower(F.substring_index(context, "\n", line_index)), F.lit(r"\p{L}+"), 0
        )

    def build_patterns(left: Column, right: Column) -> Column:
        a, b = (F.get(left, F.size(left) - offset) for offset in (2, 1))
        c, d = (F.get(right, offset) for offset in (0, 1))
        space, placeholder = F.lit(" "), F.lit("_")
        templates = [
            (b, space, placeholder),
            (a, space, b, space, placeholder),
            (b, space, placeholder, space, c),
            (placeholder, space, c, space, d),
        ]
        return F.filter(
            F.array(*(F.concat(*template) for template in templates)),
            lambda pattern: pattern.isNotNull(),
        )

    return let(
        tokenize_line(before, -1),
        lambda left: let(
            tokenize_line(after, 1), lambda right: build_patterns(left, right)
        ),
    )
