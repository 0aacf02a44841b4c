"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches a word: a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitized_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to collect."""
    return F.make_valid_utf8(text_or_empty(column))


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def seeded_row_hash(seed: int = 0) -> Column:
    """Hash ``doc_id`` and ``text`` to a 64-bit pseudorandom value that is stable across task retries."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").isNull(), "doc_id", text_or_empty())


def row_identity() -> Column:
    """Return a non-null key shared by rows with equal ``doc_id`` and text. Distinct ids never collide."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(seeded_row_hash()))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs, sent to the JVM as a single string regardless of its length."""
    parts = (
        F.split(F.lit(",".join(map(str, values))), ",") if len(values) else F.array()
    )
    return parts.cast("array<bigint>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
