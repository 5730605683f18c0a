"""Shaping chat updates into topic records and decoding them again.

A topic record's value is a compact JSON object with up to seven fields, in a
fixed order, each left out when absent. The consumer reads it back with a
fixed all-string schema: strings come back unchanged, numbers as their digits
and nested values as JSON text, so nothing is lost in the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of the topic value, in the order they are written.
MESSAGE_FIELDS: tuple[str, ...] = (
    "message",
    "user_full_name",
    "from_username",
    "date",
    "chat_title",
    "chat_name",
    "chat_id",
)

# The same fields as the stream consumer sees them: `message` is renamed `text`.
DECODED_FIELDS: tuple[str, ...] = ("text",) + MESSAGE_FIELDS[1:]


def value_text(value: Column) -> Column:
    """Record bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


# Spark's JSON reader turns 1.50 into 1.5. So every number outside strings is first put in quotes, between two of these
# characters (never used in texts), which keep it as written and tell it apart from a string.
NUMBER_MARK = "\ufdd0"
_NUMBERS = r"""\G((?:[^"\-\d]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,\]}])"""
_FIELDS = f"array<struct<{', '.join(f'{name}: string' for name in MESSAGE_FIELDS)}>>"


def with_fields(records: DataFrame, value: str = "value", out: str = "fields") -> DataFrame:
    """Add the fields of each record's value as a struct; null unless the value is exactly one JSON object.

    The value is parsed once. Read the fields with ``text_field`` and ``number_field``.
    """
    marked = F.regexp_replace(value_text(F.col(value)), _NUMBERS, f'$1"{NUMBER_MARK}$2{NUMBER_MARK}"')
    rows = records.withColumn("_marked", marked)
    # Inside brackets, text after the object makes the whole invalid, and a second object would be another element.
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), F.col("_marked"), F.lit("]")), _FIELDS, options)
    rows = rows.withColumn("_parsed", F.when(F.col("_marked").rlike(r"\}\s*$"), parsed))

    def field(name: str) -> Column:
        # The reader escapes emoji inside objects and arrays. Only such fields are read again, as a variant keeps them.
        found = F.get("_parsed", 0)[name]
        escaped = found.rlike(r"^[\[{]") & found.contains("\\uD")
        return F.when(escaped, F.try_variant_get(F.try_parse_json("_marked"), f"$.{name}", "string")).otherwise(found)

    fields = F.struct(*[field(name).alias(name) for name in MESSAGE_FIELDS])
    single = F.when((F.size("_parsed") == 1) & F.get("_parsed", 0).isNotNull(), F.array(fields))
    # Filters on the fields are not moved below a generator, where they would parse the value again.
    return rows.select(*[F.col(c) for c in records.columns], F.explode_outer(single).alias(out))


def text_field(name: str, fields: str = "fields") -> Column:
    """A field as text: strings unchanged, numbers as written, objects and arrays as JSON."""
    found = F.col(f"{fields}.{name}")
    plain = F.regexp_replace(found, f'"?{NUMBER_MARK}([-+.0-9eE]+){NUMBER_MARK}"?', "$1")
    return F.when(found.contains(NUMBER_MARK), plain).otherwise(found)


def number_field(name: str, fields: str = "fields") -> Column:
    """A whole-number field as ``bigint``; null when absent, not whole or sent as text."""
    found = F.col(f"{fields}.{name}")
    number = F.translate(found, NUMBER_MARK, "").try_cast("decimal(38,9)")
    return F.when(found.startswith(NUMBER_MARK) & (number == F.floor(number)), number.try_cast("bigint"))


def decoded_columns(fields: str = "fields") -> list[Column]:
    """The seven fields as text, with ``message`` renamed ``text``."""
    return [text_field(src, fields).alias(dst) for src, dst in zip(MESSAGE_FIELDS, DECODED_FIELDS)]


def is_json(value: Column) -> Column:
    """Whether a value holds exactly one JSON value of any kind."""
    parsed = F.try_parse_json(F.concat(F.lit("["), value_text(value), F.lit("]")))
    single = F.try_variant_get(parsed, "$[0]", "variant").isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.coalesce(single, F.lit(False))


def valid_seconds(seconds: Column) -> Column:
    """Unix seconds of the years 1 to 9999; null for others, such as a date sent in microseconds."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def message_date(fields: str = "fields") -> Column:
    """When a record's message was sent, in Unix seconds; null without a valid number."""
    return valid_seconds(number_field("date", fields))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, null parts skipped, no trimming."""
    return F.concat_ws(" ", first, last)


def fallback_if_blank(value: Column, fallback: Column) -> Column:
    """``value`` unless it is null or the empty string, else ``fallback``."""
    return F.coalesce(F.nullif(value, F.lit("")), fallback)


def encode_value(
    message: Column,
    user_full_name: Column,
    from_username: Column,
    date: Column,
    chat_title: Column,
    chat_name: Column,
    chat_id: Column,
) -> Column:
    """Compact JSON object of the seven fields, in order, omitting nulls.

    ``to_json`` leaves null fields out and writes numeric columns as JSON
    numbers, so ``date`` and ``chat_id`` should be passed as numbers.
    """
    return F.to_json(
        F.struct(
            message.alias("message"),
            user_full_name.alias("user_full_name"),
            from_username.alias("from_username"),
            date.alias("date"),
            chat_title.alias("chat_title"),
            chat_name.alias("chat_name"),
            chat_id.alias("chat_id"),
        )
    )


def record_key(*id_cols: Column) -> Column:
    """A UUID-shaped key that is stable on replay: name-based on the id columns."""
    digest = F.md5(F.concat_ws("\u0001", F.lit("record"), *[c.cast("string") for c in id_cols]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
