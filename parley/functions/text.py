"""Text cleaning, tokenising and feature hashing as Spark column expressions.

Everything here is a plain ``Column -> Column`` function, so the same
expressions serve batch jobs and streams alike, and stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ukrainian label words deleted from the text before hashing, in this order:
# "good", "badly", "bad". The corpus was labelled by them, so keeping them
# would leak the label into the features.
LABEL_WORDS: tuple[str, ...] = ("добре", "погано", "поганий")

# Width of the hashed term-count vector.
NUM_FEATURES = 2000


def lowercase(text: Column) -> Column:
    """Lower-case every character; no trimming and no punctuation handling."""
    return F.lower(text)


def strip_label_words(text: Column, words: Sequence[str] = LABEL_WORDS) -> Column:
    """Delete every occurrence of each word, one full pass per word, in order.

    The passes are chained on purpose: deleting ``погано`` can join two halves
    of ``добре`` into a new occurrence that a later pass would see, and one
    alternation regex would not reproduce that.
    """
    out = text
    for word in words:
        out = F.replace(out, F.lit(word), F.lit(""))
    return out


def clean_text(text: Column, words: Sequence[str] = LABEL_WORDS) -> Column:
    """Lower-case, then delete the label words."""
    return strip_label_words(lowercase(text), words)


def split_on_space(text: Column) -> Column:
    """Split on the single space character with Java ``String.split`` rules.

    Leading and inner empty tokens stay, trailing ones are dropped; ``""``
    gives ``[""]`` and a text made only of spaces gives ``[]``. Newlines and
    tabs do not split. Spark's ``split`` keeps trailing empties, so trailing
    spaces are removed first.
    """
    trimmed = F.rtrim(text, F.lit(" "))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def tokenize(text: Column, words: Sequence[str] = LABEL_WORDS) -> Column:
    """Tokens of a message exactly as the sentiment features use them."""
    return split_on_space(clean_text(text, words))


def token_bucket(token: Column, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a token.

    Spark's ``hash`` is the 32-bit MurmurHash3 of the UTF-8 bytes with seed 42,
    mixing the trailing ``length % 4`` bytes one at a time, sign-extended; the
    bucket is its non-negative remainder by ``num_features``.
    """
    return F.pmod(F.hash(token), F.lit(num_features)).cast("int")


def token_buckets(tokens: Column, num_features: int = NUM_FEATURES) -> Column:
    """Bucket of every token, in token order."""
    return F.transform(tokens, lambda t: token_bucket(t, num_features))


def run_ends(ordered: Column) -> Column:
    """Where each run of equal elements ends in an ordered array: the place after its last element."""
    places = F.transform(ordered, lambda b, i: F.when(~b.eqNullSafe(F.get(ordered, i + 1)), i + 1))
    return F.filter(places, lambda end: end.isNotNull())


def run_lengths(ends: Column) -> Column:
    """Lengths of the runs that end at ``ends``, as doubles."""
    return F.transform(ends, lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("double"))


def bucket_terms(buckets: Column) -> Column:
    """Buckets as strings, the input of the fixed-vocabulary vectoriser."""
    return F.transform(buckets, lambda b: b.cast("string"))


def join_tokens(tokens: Column) -> Column:
    """Display text rebuilt from tokens, joined by one space."""
    return F.array_join(tokens, " ")
