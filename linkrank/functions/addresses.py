"""Parse and normalize dump URLs, which have the form ``<http://host/path>``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from linkrank.functions.text import strip_first_and_last_char

NO_HOST = "(none)"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(node: Column | str) -> Column:
    """Return the lowercased host of an HTTP(S) URL, or `NO_HOST` for any other node."""
    host = regexp_extract(node, r"^<https?://([^/?#:>]*)", 1)
    return regexp_replace(lower_ascii(host), r"\A\z", NO_HOST)


def normalize_url(node: Column | str) -> Column:
    """Strip the brackets and fragment from a bracketed URL and lowercase its ASCII letters."""
    return lower_ascii(substring_index(strip_first_and_last_char(node), "#", 1))
