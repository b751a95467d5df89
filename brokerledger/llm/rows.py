"""Naming a row of a text table so that it can be joined back to.

``doc_id`` may be null or repeated, so a row is named by its id together with a hash
of its text. Spark compares structs field by field with null equal to null, which
makes the name a safe join key. Rows equal in both fields are one document: every
decision about one holds for all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_name(id_column: str = "doc_id", text: str = "text") -> Column:
    """Struct that sorts by id (null ids last), then by the hash of the text."""
    return F.struct(
        F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key")
    )
