"""Small text helpers that several operators share.

A word is a longest run of characters other than blank, tab, line feed, vertical tab, form
feed and carriage return, in whatever script.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order, as an array; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds about ``most_bytes`` of the text in ``column``.

    A text longer than that is a part of its own. Keeps the working memory of vectorised
    code bounded whatever the rows per Arrow batch.
    """
    start = held = 0
    for row, value in enumerate(batch.column(column)):
        size = len(value.as_buffer() or b"") if value.is_valid else 0
        if held and held + size > most_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)
