"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PACKED = "packed"


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words, or 0 if the text is null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def assign_fold(key: str, n_folds: int) -> Column:
    """Hash the key to a deterministic fold in ``[0, n_folds)``, for holdout splits."""
    return F.crc32(F.col(key).cast("string")) % n_folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per reference."""
    return F.transform(F.array(value), func)[0]


def pack(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions, and add ``temp_cols``."""
    return df.select(
        F.struct("*").alias(_PACKED),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack(df: DataFrame, *new_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack`` and append ``new_cols``, replacing same-named ones."""
    fields = (
        name
        for name in df.schema[_PACKED].dataType.names
        if name.lower() not in new_cols
    )
    return df.select(*(F.col(_PACKED)[name].alias(name) for name in fields), *new_cols)
