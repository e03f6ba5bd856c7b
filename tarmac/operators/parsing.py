"""Parse JSON payloads into typed, validated event fields. Supports batch and streaming input."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnull,
    regexp_replace,
    struct,
    transform,
    when,
)

from tarmac.functions.events import (
    FIELDS,
    PAYLOAD_KEY_BY_FIELD,
    row_validation_rules,
    typed,
)
from tarmac.functions.text import is_true, join_names_where

CORRUPT_RECORD_COLUMN = "_unparsed"
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}

# Matches numeric field values that Spark would reformat: -0 and anything it parses as a double.
_LOSSY_NUMBER_PATTERN = (
    r"(?=-0|-?\d+[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}])"
)
_STRING_PATTERN = r""" "(?:[^"\\]++|\\.)*+" | '(?:[^'\\]++|\\.)*+' """
_NEXT_LOSSY_NUMBER_PATTERN = rf"""(?xs) \G ((?:{_STRING_PATTERN} | [^"':]++ | :(?!\s*{_LOSSY_NUMBER_PATTERN}))*+ :\s*) ({_LOSSY_NUMBER_PATTERN})"""


def with_raw_fields(records: DataFrame, members: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and the given JSON members of ``payload`` as unmodified strings."""
    return records.select("*", _parse_raw_fields(tuple(members))).drop("malformed")


def with_typed_fields(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``malformed`` and the typed fields of ``payload``; badly formatted values become null.

    A payload is malformed if it is null, or is neither blank nor a JSON object.
    """
    return records.select("*", _parse_typed_fields(tuple(fields))).drop("is_object")


def validate_records(records: DataFrame, expected_run_id: str = "run_id") -> DataFrame:
    """Add all typed fields and ``reasons``: the failed row rules joined by ``;``, empty if valid.

    Without an ``expected_run_id`` column, a record only needs to have a run id. A rule that
    evaluates to null fails, so a record with no event type must pass the rules for every type.
    """
    return with_typed_fields(records).withColumn(
        "reasons", _rule_violations(expected_run_id)
    )


@cache
def _rule_violations(expected_run_id: str) -> Column:
    rules = row_validation_rules(expected_run_id)
    return join_names_where(
        {reason: ~is_true(condition) for reason, condition in rules.items()}
    )


@cache
def _parse_raw_fields(members: tuple[str, ...]) -> Column:
    return _parse_payload(
        {member: member for member in members}, lambda _member, text: text
    )


@cache
def _parse_typed_fields(fields: tuple[str, ...]) -> Column:
    return _parse_payload(
        {field: PAYLOAD_KEY_BY_FIELD[field] for field in fields}, typed
    )


def _parse_payload(
    members: Mapping[str, str], convert: Callable[[str, Column], Column]
) -> Column:
    """Build a single-row generator of ``is_object``, ``malformed`` and one column per JSON member.

    Plain columns would be slower for two reasons: Catalyst would inline the parser into every
    filter on a member, and all conversions would end up in one method too large to JIT-compile.
    """

    def extract_fields(document: Column) -> Column:
        # Malformed JSON can be partially parsed, and a blank payload parses to null.
        not_corrupt = document[CORRUPT_RECORD_COLUMN].isNull()
        return struct(
            (document.isNotNull() & not_corrupt).alias("is_object"),
            (isnull("payload") | ~not_corrupt).alias("malformed"),
            *(
                when(not_corrupt, convert(member, document[member])).alias(name)
                for name, member in members.items()
            ),
        )

    schema = ", ".join(
        f"{member} string" for member in (*members.values(), CORRUPT_RECORD_COLUMN)
    )
    document = from_json(_quote_lossy_numbers(), schema, JSON_OPTIONS)
    return inline(transform(array(document), extract_fields))


def _quote_lossy_numbers() -> Column:
    """Quote numbers such as ``1.50`` in the payload so that parsing preserves their exact digits.

    A cheap pre-check lets nearly all payloads skip the full scan, which has to distinguish numeric
    values from digits inside strings.
    """
    payload = col("payload")
    quoted = regexp_replace(payload, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    return when(payload.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}"), quoted).otherwise(
        payload
    )
