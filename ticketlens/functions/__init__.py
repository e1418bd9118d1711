"""Column functions: text, keyword, naming, percentage and generator expressions."""

from ticketlens.functions.text import (
    fold_case,
    iso_timestamp,
    keyword_tokens,
    letters_only,
    percent,
    split_words,
    topic_for_team,
)

__all__ = [
    "fold_case",
    "iso_timestamp",
    "keyword_tokens",
    "letters_only",
    "percent",
    "split_words",
    "topic_for_team",
]
