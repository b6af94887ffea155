"""Text cleaning and dictionary-term matching.

Skill matching reads a lower-cased plain-text form of the HTML description.
Short dictionary terms (at most ``WORD_TERM_MAX_CHARS`` code points, such as
``r``, ``go`` and ``s3``) match only as whole words; longer terms match as a
literal substring anywhere, so ``postgresql`` also yields ``sql`` and
``delta lake`` yields ``elt``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of at most this many code points are matched as whole words.
WORD_TERM_MAX_CHARS = 2

# An HTML tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = "<[^>]+>"

# Word characters for the whole-word rule: Unicode letters, digits and '_'.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def strip_html(html: Column) -> Column:
    """Replace every tag by one space and lower-case the rest.

    NULL gives ``''``.  Entities, script bodies, line breaks and runs of
    spaces are kept, and a ``<`` with no later ``>`` stays.
    """
    return F.lower(F.regexp_replace(F.coalesce(html, F.lit("")), TAG_PATTERN, " "))


def normalize_skill(name: Column) -> Column:
    """Unicode lower-casing only: no trimming and no synonyms."""
    return F.lower(name)


def term_kind(term: Column, word_max_chars: int = WORD_TERM_MAX_CHARS) -> Column:
    """``'word'`` for short terms, ``'substring'`` for the rest."""
    return F.when(F.char_length(term) <= word_max_chars, F.lit("word")).otherwise(F.lit("substring"))


def quote_regex(literal: str) -> str:
    """Quote ``literal`` for a Java regular expression (``\\Q...\\E``)."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def word_pattern(term: str) -> str:
    """Java regex finding ``term`` with a non-word character (or a text edge)
    immediately before and after it."""
    return f"(?<!{WORD_CHAR_CLASS}){quote_regex(term)}(?!{WORD_CHAR_CLASS})"


def has_word(text: Column, term: str) -> Column:
    """Whole-word occurrence of ``term`` in ``text``."""
    return text.rlike(word_pattern(term))


def has_substring(text: Column, term: str) -> Column:
    """Literal occurrence of ``term`` anywhere in ``text``."""
    return text.contains(F.lit(term))


def has_term(text: Column, term: str, kind: str) -> Column:
    """Match ``term`` by its kind (``'word'`` or ``'substring'``)."""
    return has_word(text, term) if kind == "word" else has_substring(text, term)


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1)
