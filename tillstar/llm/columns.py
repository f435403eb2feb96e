"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On ASCII-only text, lower() gives the same result as translate() and is much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_cols: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key sorts by id, nulls last. Rows share a key only if id, text and ``extra_cols`` all match.
    """
    key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty(), *extra_cols)
    )
    # Match the type read back from Parquet. A cast inside a join would add a shuffle.
    return key.cast("struct<unnamed:boolean,doc_id:long,content:long>").alias("key")


def with_positional_names(docs: DataFrame, *preserved_cols: str) -> DataFrame:
    """Rename all but ``preserved_cols`` by position to avoid collisions with temporary columns."""
    names = (
        name if name in preserved_cols else f"passed_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array literal, passing all values to Spark in a single call."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond a double's 53 bits of precision."""
    return F.call_function("div", dividend, F.lit(divisor))
