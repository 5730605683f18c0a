"""Character n-grams for language identification.

A text contributes the 1 to 3 character substrings of its words, each word
padded with one space on both sides so that grams can mark a word edge. Only
letters and combining marks form words; case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grams are defined over a text's first 10,000 characters, both when profiles
# are learned and when texts are scored, so scores are comparable.
MAX_CHARS = 10_000
MAX_GRAM = 3
NON_LETTERS = r"[^\p{L}\p{M}]+"


def words(text: Column, max_chars: int | None = MAX_CHARS) -> Column:
    """Non-empty words of the first ``max_chars`` code points of ``text``, or of all of it."""
    head = text if max_chars is None else F.substring(text, 1, max_chars)
    spaced = F.regexp_replace(head, NON_LETTERS, " ")
    return F.filter(F.split(spaced, " ", -1), lambda w: w != "")


def word_grams(word: Column, max_gram: int = MAX_GRAM) -> Column:
    """All 1..max_gram substrings of `` word ``, except the lone space."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    per_length = F.transform(
        F.sequence(F.lit(1), F.lit(max_gram)),
        lambda n: F.transform(
            F.sequence(F.lit(1), F.char_length(padded) - n + 1),
            lambda i: F.substring(padded, i, n),
        ),
    )
    return F.filter(F.flatten(per_length), lambda g: g != " ")


def char_grams(text: Column, max_chars: int | None = MAX_CHARS) -> Column:
    """Every gram occurrence of a text, as an array (empty for no letters)."""
    return F.flatten(F.transform(words(text, max_chars), lambda w: word_grams(w)))


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
