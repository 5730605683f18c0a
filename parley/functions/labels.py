"""Label predicates of the sentiment corpus.

Class membership is a case-sensitive substring test, while the numeric label
is an exact, case-insensitive comparison. The two disagree on some texts on
purpose ("untrue" joins the positive class but is encoded 0, "true/false"
joins both classes); the corpus was built with these rules.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_MARK = "true"
NEGATIVE_MARK = "false"

# Words that label a message by themselves: "good", and "badly" and "bad".
POSITIVE_WORDS = ("добре",)
NEGATIVE_WORDS = ("погано", "поганий")


def _as_text(label: Column) -> Column:
    return label.cast("string")


def in_positive(label: Column) -> Column:
    """The label text contains ``true``; false for a null label."""
    return F.coalesce(_as_text(label).contains(POSITIVE_MARK), F.lit(False))


def in_negative(label: Column) -> Column:
    """The label text contains ``false``; false for a null label."""
    return F.coalesce(_as_text(label).contains(NEGATIVE_MARK), F.lit(False))


def in_any_class(label: Column) -> Column:
    return in_positive(label) | in_negative(label)


def encode_label(label: Column) -> Column:
    """1 when the lower-cased label equals ``true``, else 0; null stays null."""
    text = F.lower(_as_text(label))
    return F.when(text.isNull(), F.lit(None).cast("int")).when(
        text == POSITIVE_MARK, F.lit(1)
    ).otherwise(F.lit(0))


def numeric_label(label: Column) -> Column:
    """1 for a lower-cased ``true``, else 0, with null counted as 0."""
    return F.when(F.lower(_as_text(label)) == POSITIVE_MARK, F.lit(1)).otherwise(F.lit(0))


def word_label(text: Column) -> Column:
    """True or false by the label words anywhere in the text, in any case; null with words of both kinds or of neither."""
    lowered = F.lower(text)
    positive = reduce(or_, [F.contains(lowered, F.lit(w)) for w in POSITIVE_WORDS])
    negative = reduce(or_, [F.contains(lowered, F.lit(w)) for w in NEGATIVE_WORDS])
    return F.when(positive != negative, positive)
