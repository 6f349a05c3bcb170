"""Review messages: encode for publishing, decode, quarantine, audit.

A message carries a JSON object with five string fields: id, order, score
(a class code, not stars), summary and text.  Decoding never fails: a
payload that is not a JSON object yields nulls and is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import (
    binary_label,
    class_name,
    code_to_string,
    int_or_zero,
    text_prefix,
)
from revlens.schemas import MESSAGE_PAYLOAD


def payload_text(value: Column | str = "value") -> Column:
    """The payload as UTF-8 text, whether stored as bytes or as a string."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True only for one complete JSON object in UTF-8, with nothing after it.

    Spark's JSON functions stop at the first value and take single quotes.  The
    variant parser is strict, and inside an array or an object the payload
    can't end early.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(
        F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull()
        & F.try_parse_json(listed).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
        & (F.json_array_length(listed) == 1), F.lit(False))


#: A JSON string, or a number outside of strings.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+\-]*+)'


def quoted_numbers(text: Column) -> Column:
    """JSON text with each number turned into a string of the same characters.

    The marks are control characters, which JSON strings hold only escaped.
    """
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit('"\u0001\u0002'), F.lit('"')), "\u0001\u0002", '""')


def decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus id, score, summary, text and order as strings.

    Numbers become the characters that stand in the payload (``1.50``), booleans,
    objects and arrays their JSON text; a payload that is not a JSON object gives
    five nulls.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    text = payload_text("value")
    # Spark's parser rewrites numbers, so payloads with any are parsed with them in quotes
    # too.  Objects and arrays come from the plain parse: their numbers stay numbers.
    numbers = text.rlike(r":\s*-?[0-9]")
    plain, quoted = (F.when(found, F.from_json(payload, MESSAGE_PAYLOAD, {"mode": "PERMISSIVE"})) for found, payload in
                     ((F.col("whole"), F.col("text")), (F.col("whole") & F.col("numbers"), quoted_numbers(F.col("text")))))
    parsed = (messages.select(*keep, F.struct(text.alias("text"), is_json_object(text).alias("whole"),
                                              numbers.alias("numbers")).alias("m"))
              .select(*keep, "m.*").select(*keep, "numbers", plain.alias("m"), quoted.alias("q")))
    return parsed.select(*keep, *[
        F.when(F.col("numbers") & ~F.col("m")[f.name].rlike(r"\A[\[{]"), F.col("q")[f.name])
        .otherwise(F.col("m")[f.name]).alias(f.name) for f in MESSAGE_PAYLOAD])


def malformed(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a complete JSON object, with the payload."""
    text = payload_text("value")
    return (messages.where(~F.coalesce(is_json_object(text), F.lit(False)))
            .select("partition", "offset", "timestamp", text.alias("payload")))


def binary_flags(decoded: DataFrame) -> DataFrame:
    """(partition, offset, score, flag) of decoded messages."""
    return decoded.select("partition", "offset", "score", binary_label("score").alias("flag"))


def encode_replay(replay: DataFrame) -> DataFrame:
    """(order, value): the JSON message published for each replay row.

    id and order are the ordinal as a string; score is the class code
    truncated to an integer string ("0" when missing); summary is empty;
    text is the stored text ("" when missing).
    """
    order = F.col("order").cast("string")
    body = F.struct(order.alias("id"), order.alias("order"),
                    code_to_string("label").alias("score"),
                    F.lit("").alias("summary"),
                    F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return replay.select("order", F.to_json(body).alias("value"))


def prediction_records(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scored messages -> the stored prediction shape (plus ``keep`` columns).

    ``scored`` has the decoded string fields and a ``prediction`` column.
    """
    return scored.select(
        *(keep or []),
        int_or_zero("order").alias("order"),
        text_prefix("text", 150).alias("text"),
        F.col("score"),
        class_name("prediction").alias("predicted_sentiment"),
        F.col("prediction").cast("int").alias("sentiment_value"))


def prediction_json(log: DataFrame) -> DataFrame:
    """(_id, value): each stored prediction as a JSON message, nulls kept."""
    body = F.struct("order", "text", "score", "predicted_sentiment", "sentiment_value")
    return log.select("_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def resent(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, with copy count and time span."""
    return (messages.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select(payload_text("value").alias("payload"), "copies",
                    "first_timestamp", "last_timestamp"))


def rate_per_minute(messages: DataFrame) -> DataFrame:
    """Messages per UTC minute of producer time (windows are time-zone free)."""
    return (messages.groupBy(F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("minute_start"), "messages"))


def offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, gaps and time span."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count_distinct("offset").alias("_distinct"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .select("topic", "partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct"))
                    .alias("gaps"),
                    "first_timestamp", "last_timestamp"))
