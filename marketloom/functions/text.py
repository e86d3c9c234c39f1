"""Keyword matching and tokenization. Case folding applies to ASCII letters only; other characters match exactly."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, when

from marketloom.functions.numeric import ColumnOrName, column

# Equivalent to [A-Za-z0-9] in Java regex, but evaluated with a single table lookup.
WORD_CHARACTER = r"\p{Alnum}"


def contains_keyword(
    text: ColumnOrName, keywords: Sequence[str], whole_word: bool = False
) -> Column:
    """Check whether the text contains any of the literal keywords; null for null text.

    With ``whole_word``, a match must not be adjacent to an ASCII letter or digit.
    """
    if isinstance(keywords, str) or not keywords or not all(keywords):
        raise ValueError(
            "Give the keywords as a list of at least one text, none of them empty"
        )
    pattern = "(?:" + "|".join(map(re.escape, keywords)) + ")"
    if whole_word:
        pattern = f"(?<!{WORD_CHARACTER}){pattern}(?!{WORD_CHARACTER})"
    if len(keywords) > 1:
        pattern = _first_char_lookahead(keywords) + pattern
    return column(text).rlike("(?i)" + pattern)


def _first_char_lookahead(keywords: Sequence[str]) -> str:
    """Build a prefix lookahead that rejects most positions before the keyword alternation is tried."""
    prefix_chars = zip(*(keyword[:3] for keyword in keywords))
    return (
        "(?="
        + "".join(
            f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in prefix_chars
        )
        + ")"
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into maximal runs of ASCII letters and digits, preserving order and case.

    Lowercase after tokenizing, not before: some non-ASCII uppercase characters lowercase to ASCII letters.
    """
    return regexp_extract_all(text, lit(WORD_CHARACTER + "+"), 0)


def is_word(text: ColumnOrName) -> Column:
    """Check whether the entire text is a single alphanumeric token."""
    return column(text).rlike(rf"\A{WORD_CHARACTER}+\z")


def signed_sentiment(label: ColumnOrName, confidence: ColumnOrName) -> Column:
    """Return ``confidence`` for 'positive', ``-confidence`` for 'negative', and 0 for any other label."""
    label = column(label)
    confidence = column(confidence)
    return (
        when(label == "positive", confidence)
        .when(label == "negative", -confidence)
        .otherwise(0.0)
    )
