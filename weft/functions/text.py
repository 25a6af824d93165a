"""Column expressions for message text: cleaning, keyword matching, tagging."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (zero-width space is not one of them).
WHITE_SPACE = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
NOT_WHITE_SPACE = WHITE_SPACE.replace("[", "[^", 1)
# One word character: a Unicode letter, digit or underscore.
WORD = r"[\p{L}\p{N}_]"

# Topic rules, tried in order on the ASCII-only, lower-cased text: the first
# contained substring decides the tag; nothing matching gives "others".
TOPIC_RULES = [("blacklivesmatter", "#blacklivesmatter"), ("covid19", "#covid19"), ("corona", "corona")]
DEFAULT_TOPIC = "others"


def strip_non_ascii(text: Column) -> Column:
    """Delete every character outside 7-bit ASCII."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def clean_text(text: Column) -> Column:
    """Lower-case (full Unicode), strip Unicode white space at both ends, then
    delete mentions, hashtags and links in that order; inner spaces stay."""
    t = F.lower(text)
    t = F.regexp_replace(t, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    t = F.regexp_replace(t, "@[a-z0-9_]+", "")
    t = F.regexp_replace(t, "#[a-z0-9_]+", "")
    return F.regexp_replace(t, f"http{NOT_WHITE_SPACE}+", "")


def mentions_keyword(text: Column, keywords: list[str]) -> Column:
    """True when a maximal run of word characters of the lower-cased text equals
    a lower-cased keyword, so ``#COVID19`` matches ``covid19`` but ``covid19s``
    does not. One regex pass with look-arounds instead of a token array."""
    alts = "|".join(re.escape(k.lower()) for k in sorted(set(keywords)) if k)
    if not alts:
        return F.lit(False)
    pattern = f"(?<!{WORD})(?:{alts})(?!{WORD})"
    return F.coalesce(F.lower(text).rlike(pattern), F.lit(False))


def tags(text: Column) -> Column:
    """Distinct lower-cased hashtags and mentions, with their ``#`` or ``@``."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[#@][a-z0-9_]+"), 0))


def word_terms(text: Column, min_len: int = 2) -> Column:
    """Maximal runs of ``min_len`` or more word characters."""
    return F.regexp_extract_all(text, F.lit(f"{WORD}{{{min_len},}}"), 0)


def topic_tag(text: Column) -> Column:
    """First matching topic rule on the ASCII-only, lower-cased text."""
    t = F.lower(strip_non_ascii(text))
    out = F.lit(DEFAULT_TOPIC)
    for needle, tag in reversed(TOPIC_RULES):
        out = F.when(t.contains(needle), F.lit(tag)).otherwise(out)
    return out


def sentiment_label(score: Column) -> Column:
    """``negative`` below 0, ``positive`` above 0, else ``neutral``."""
    return F.when(score < 0, "negative").when(score > 0, "positive").otherwise("neutral")


def ascii_words(text: Column) -> Column:
    """Lower-cased maximal runs of ASCII letters and digits of the ASCII-only text."""
    return F.regexp_extract_all(F.lower(strip_non_ascii(text)), F.lit("[a-z0-9]+"), 0)
