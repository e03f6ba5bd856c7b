"""Column helpers for predicates, regex matching, lookups and delimited rule names."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat_ws,
    create_map,
    lit,
    regexp_like,
    sha2,
    split,
    try_element_at,
    when,
)

NAME_SEPARATOR = ";"


def is_true(condition: Column) -> Column:
    """Check whether a condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def map_constants(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a mapping of constants, returning null if it is missing."""
    literals = (lit(item) for entry in mapping.items() for item in entry)
    return try_element_at(create_map(*literals), key)


def join_names_where(conditions: Mapping[str, Column]) -> Column:
    """Join the names of true conditions with ``;``, in order, or return an empty string if none."""
    names = (when(condition, name) for name, condition in conditions.items())
    return concat_ws(NAME_SEPARATOR, *names)


def split_names(delimited_names: Column | str) -> Column:
    """Split ``;``-delimited names into an array, dropping empty strings."""
    return array_remove(split(delimited_names, NAME_SEPARATOR), "")


def sha256(value: Column | str) -> Column:
    """Return the SHA-256 digest of text or bytes as lowercase hex."""
    return sha2(value, 256)
