"""Address normalization and review comment tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
    when,
)


def normalize_whitespace(column: str) -> Column:
    """Collapse whitespace to single spaces and trim; return null if the result is empty."""
    return nullif(trim(regexp_replace(column, r"[ \t\r\n]+", " ")), lit(""))


def normalize_zip_prefix(text: Column) -> Column:
    """Zero-pad a zip prefix to five digits; return null unless the input is one to five digits."""
    return when(text.rlike(r"\A[0-9]{1,5}\z"), lpad(text, 5, "0"))


def review_text() -> Column:
    """Concatenate a review's title and message; return an empty string if both are null."""
    return concat_ws(" ", "review_comment_title", "review_comment_message")


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, preserving order and accents."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda token: lower(token)
    )
