"""Column expressions that turn raw text into token lists.

Tokenising follows the rules of Spark ML's ``Tokenizer``: Unicode lower case,
then a split at every single ASCII white-space character. A trailing run of
separators gives no token, while a leading or doubled separator gives an empty
token. Empty text gives ``[""]``, text of separators only gives ``[]`` and null
stays null (the ML transformer would fail on null instead).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, carriage return, form feed and vertical tab: the
# characters of Java's \s class, which Spark's Tokenizer splits on.
SEPARATOR = r"[ \t\n\r\f\x0B]"


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and split it into tokens, keeping order and repeats."""
    lowered = F.lower(text)
    stripped = F.regexp_replace(lowered, SEPARATOR + r"+\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(F.length(text) == 0, F.array(F.lit("")))
        .when(F.length(stripped) == 0, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )


@lru_cache(maxsize=4)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words from a token list; order, repeats and empty tokens stay.

    Unlike ``array_except`` this keeps duplicates, which the overlap counts need.
    """
    words = list(stop_words if stop_words is not None else english_stop_words())
    return F.filter(tokens, lambda t: ~t.isin(words))


def filtered_tokens(text: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Tokens of ``text`` with stop words removed; null text gives null."""
    return remove_stop_words(tokenize(text), stop_words)
