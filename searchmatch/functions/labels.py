"""Reading graded relevance text into numbers, and the binary cuts on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, then digits with an optional fraction, or a
# fraction alone ("2.33", "+3", ".5"); "2.", "2,33" and "N/A" are not.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"

# Grades of 2 or more are relevant.
RELEVANT_FROM = 2.0

# Query coverage of the title strictly above this predicts relevance.
COVERAGE_CUT = 0.1


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")


def relevance_label(text: Column) -> Column:
    """The grade as a double, or null when the text is not a plain decimal."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def relevance_problem(text: Column) -> Column:
    """'missing' for null text, 'unparseable' for text that is no number, else null."""
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(~trimmed(text).rlike(DECIMAL), F.lit("unparseable"))
    )


def binarize(label: Column, cut: float = RELEVANT_FROM) -> Column:
    """1.0 when ``label >= cut`` (the cut itself is relevant), else 0.0."""
    return F.when(label >= F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))


def threshold_prediction(score: Column, cut: float = COVERAGE_CUT) -> Column:
    """1 when ``score > cut`` (strictly), else 0; NaN and null give 0."""
    return F.when((score > F.lit(cut)) & ~F.isnan(score), F.lit(1)).otherwise(F.lit(0)).cast("int")
