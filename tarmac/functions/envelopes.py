"""Keys, payload encodings and digests for broker messages in the raw lake."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    greatest,
    is_valid_utf8,
    least,
    left,
    length,
    lit,
    lpad,
    replace,
    substring,
    try_to_binary,
    try_validate_utf8,
    unhex,
    when,
)

from tarmac.functions.text import sha256

MILLIS_PER_DAY = 86_400_000
MAX_TIMESTAMP_MS = 253_402_300_799_999
UNKNOWN_DATE = date(1970, 1, 1)

KEY_PREFIX = "raw/date="
KEY_SUFFIX = ".json"
OFFSET_DIGITS = 20
BLOCK_DIGITS = 5


def send_date(timestamp_ms: Column | str) -> Column:
    """Return the UTC date of a broker timestamp, or 1970-01-01 if it is unknown (negative)."""
    clamped_ms = least(greatest(timestamp_ms, lit(0)), lit(MAX_TIMESTAMP_MS))
    return date_from_unix_date(floor(clamped_ms / MILLIS_PER_DAY).cast("int"))


def lake_key(timestamp_ms: Column | str) -> Column:
    """Build a message's lake key from its ``topic``, ``partition_no`` and ``offset_no``.

    The date comes from send time rather than ingestion time, so a redelivery gets the same key.
    """
    return concat(
        lit(KEY_PREFIX),
        send_date(timestamp_ms).cast("string"),
        lit("/topic="),
        col("topic"),
        lit("/partition="),
        col("partition_no").cast("string"),
        lit("/offset="),
        lpad(col("offset_no").cast("string"), OFFSET_DIGITS, "0"),
        lit(KEY_SUFFIX),
    )


def key_date(key: Column | str) -> Column:
    """Extract the date from a lake key, defaulting to 1970-01-01 for a malformed key."""
    date_str = substring(key, len(KEY_PREFIX) + 1, len("yyyy-MM-dd"))
    return coalesce(date_str.try_cast("date"), lit(str(UNKNOWN_DATE)).cast("date"))


def key_block_prefix(key: Column | str) -> Column:
    """Return the key prefix shared by up to 100,000 consecutive offsets in a partition and date."""
    return left(key, length(key) - (BLOCK_DIGITS + len(KEY_SUFFIX)))


def standard_base64(value: Column) -> Column:
    """Encode as padded Base64, removing the line breaks Spark inserts every 76 characters."""
    return replace(base64(value), lit("\r\n"))


def payload_text(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value.cast("string"))


def payload_base64(value: Column) -> Column:
    """Encode message bytes as Base64 if they are not valid UTF-8; otherwise return null."""
    return when(~is_valid_utf8(value.cast("string")), standard_base64(value))


def text_digests() -> Column:
    """Hash a row's ``payload`` and ``payload_base64`` as stored, without decoding them."""
    return array(unhex(sha256("payload")), unhex(sha256("payload_base64")))


def message_digest(value: Column) -> Column:
    """Hash message bytes so they can be compared without shuffling full payloads."""
    return coalesce(sha256(value), lit("tombstone"))


def envelope_digest(payload: Column, encoded: Column) -> Column:
    """Return the ``message_digest`` of the bytes an envelope stores as text or Base64."""
    decoded = try_to_binary(encoded, lit("base64"))
    return (
        when(payload.isNotNull() | encoded.isNull(), message_digest(payload))
        .when(standard_base64(decoded) == encoded, sha256(decoded))
        .otherwise("undecodable")
    )
