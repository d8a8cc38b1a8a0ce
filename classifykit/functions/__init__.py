"""Column expressions shared by the operators; all run inside the JVM."""

from classifykit.functions.columns import (
    as_category_text,
    is_missing_number,
    numeric_or_null,
    quote,
    split_fraction,
    split_is_train,
)

__all__ = [
    "as_category_text",
    "is_missing_number",
    "numeric_or_null",
    "quote",
    "split_fraction",
    "split_is_train",
]
