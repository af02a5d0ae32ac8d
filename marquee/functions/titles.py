"""Title cleaning: raw feed titles carry a bracketed format and stray spacing."""

from pyspark.sql import Column, functions as F

# Shortest full-width （…） or ASCII (…) group, scanned left to right; a group
# closes only with its own kind of bracket. (?s) lets a group span any character.
BRACKET_GROUP = r"(?s)（.*?）|\(.*?\)"
# Every Unicode white space character, U+3000 and U+00A0 included.
UNICODE_SPACE = r"(?U)\s+"


def clean_title(raw: Column | str) -> Column:
    """The report title of a raw feed title; an empty result is null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    no_groups = F.regexp_replace(raw, BRACKET_GROUP, "")
    compact = F.regexp_replace(no_groups, UNICODE_SPACE, "")
    return F.nullif(compact, F.lit(""))
