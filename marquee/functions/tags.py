"""Format-tag audit expressions.

A title promises a screen format through its first full-width bracket; a
session's pipe-separated tags should hold exactly that format and a language.
"""

from itertools import chain

from pyspark.sql import Column, functions as F

from marquee.constants import FORMAT_BY_BRACKET, LANGUAGES

FIRST_FULL_WIDTH_GROUP = r"(?s)（(.*?)）"
EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _format_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(FORMAT_BY_BRACKET.items())])


def first_bracket(raw: Column | str) -> Column:
    """Text inside the first full-width group, or null when there is none."""
    raw = _col(raw)
    return F.when(raw.rlike(FIRST_FULL_WIDTH_GROUP),
                  F.regexp_extract(raw, FIRST_FULL_WIDTH_GROUP, 1))


def expected_format(raw: Column | str) -> Column:
    """The format the title's bracket promises, or null for unknown brackets."""
    bracket = first_bracket(raw)
    return F.when(bracket.isNotNull(), F.try_element_at(_format_map(), bracket))


def known_tag_count(tags: Column | str, expected: Column | str) -> Column:
    """Number of recognised tags in a pipe-separated list; 0 for a null list.

    A stripped tag counts when it is a substring of the expected format (the
    empty tag always does), equals any format value, or is a listed language.
    """
    expected = _col(expected)
    format_values = list(FORMAT_BY_BRACKET.values())
    languages = list(LANGUAGES)

    def recognised(tag: Column) -> Column:
        t = F.regexp_replace(tag, EDGE_SPACE, "")
        in_expected = F.coalesce(F.instr(expected, t) > 0, F.lit(False))
        return (t == F.lit("")) | in_expected | t.isin(format_values) | t.isin(languages)

    parts = F.split(_col(tags), r"\|", -1)
    return F.coalesce(F.size(F.filter(parts, recognised)), F.lit(0)).cast("int")
