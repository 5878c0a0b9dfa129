"""Column expressions for tokenizing text and handling whitespace, brackets and quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    explode,
    length,
    like,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

# Only these characters delimit tokens. A non-breaking space is treated as part of a URL.
ASCII_WHITESPACE = " \t\n\v\f\r"


def prevent_inlining(expression: Column) -> Column:
    """Prevent Spark from inlining an expensive ``expression`` into every filter on its result."""
    return explode(array(expression))


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def tokens(text: Column | str) -> Column:
    """Split text into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def first_token(text: Column | str) -> Column:
    """Return the first whitespace-delimited token, or an empty string if there is none."""
    return regexp_extract(text, r"\S+", 0)


def is_bracketed(text: Column | str) -> Column:
    """Check whether the text starts with ``<`` and ends with ``>``."""
    return like(text, lit("<%>"))


def is_quoted(text: Column | str) -> Column:
    """Check whether the text is enclosed in matching single or double quotes."""
    return like(text, lit("'%'")) | like(text, lit('"%"'))


def strip_first_and_last_char(text: Column | str) -> Column:
    """Remove the first and last characters."""
    return substring(text, 2, length(text) - 2)


def strip_brackets(text: Column | str) -> Column:
    """Remove one enclosing pair of angle brackets, if present."""
    return coalesce(when(is_bracketed(text), strip_first_and_last_char(text)), text)


def strip_quotes(text: Column | str) -> Column:
    """Remove one enclosing pair of quotes, if present."""
    return coalesce(when(is_quoted(text), strip_first_and_last_char(text)), text)


def add_brackets(text: Column | str) -> Column:
    """Wrap a URL in angle brackets to match the dump format."""
    return concat(lit("<"), text, lit(">"))
