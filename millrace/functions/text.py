"""Column expressions for words and human-readable lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries: any run of characters other than ASCII letters, digits and '_'
# (Java's \W), so non-ASCII letters separate words: 'löwe' splits into 'l' and 'we'.
NON_WORD_PATTERN = r"[^A-Za-z0-9_]+"

# Words left out of word counts.
STOP_WORDS = ("the",)


def word_tokens(text: Column, pattern: str = NON_WORD_PATTERN) -> Column:
    """The lower-cased words of a text as an array, empty pieces dropped; NULL stays NULL."""
    return F.filter(F.split(F.lower(text), pattern, -1), lambda token: token != "")


def message_line(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    """``topic [partition] offset=N, key=K, value="V"``; NULL key or value prints as null."""
    return F.format_string('%s [%d] offset=%d, key=%s, value="%s"', topic, partition, offset, key, value)


def joined_fields(columns: Sequence[Column], separator: str) -> Column:
    """The fields joined by ``separator``, each as its text, NULL written as null."""
    template = separator.replace("%", "%%").join(["%s"] * len(columns))
    return F.format_string(template, *columns)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a NULL part is written as null."""
    return F.format_string("%s %s", first, last)
