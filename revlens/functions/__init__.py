"""Column expressions shared by batch jobs, streams and reports."""

from revlens.functions.text import (
    CLASS_NAMES,
    NON_LETTER_OR_SPACE,
    binary_label,
    class_name,
    clean_text,
    clean_text_sql,
    code_to_string,
    epoch_seconds_or_null,
    format_percent,
    int_or_zero,
    sentiment_badge,
    star_label,
    text_prefix,
    valid_score,
)

__all__ = [
    "CLASS_NAMES", "NON_LETTER_OR_SPACE", "binary_label", "class_name", "clean_text",
    "clean_text_sql", "code_to_string", "epoch_seconds_or_null", "format_percent",
    "int_or_zero", "sentiment_badge", "star_label", "text_prefix", "valid_score",
]
