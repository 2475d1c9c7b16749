"""English (Porter2 / Snowball) stemming as staged Spark column expressions.

The rules follow M. F. Porter's published description of the Snowball English
stemmer. Each step is one ``withColumn`` over a table of distinct tokens, so
Catalyst keeps the stages apart instead of inlining an exponentially large
expression, and everything runs JVM-side inside whole-stage code generation.
Vowels are ``a e i o u y``; every other character, punctuation and digits
included, counts as a non-vowel. ``Y`` marks a consonant ``y`` while stemming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"

# Words the algorithm treats as exceptions before any other rule: special
# forms with their stems, and words left exactly as they are.
EXCEPTIONAL_FORMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}

# Words left unchanged once the plural ending of step 1a is gone.
INVARIANT_AFTER_STEP_1A = (
    "inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed",
)

# Prefixes whose end marks the start of region R1 instead of the usual rule.
R1_PREFIXES = ("gener", "commun", "arsen")

# Step 2: suffix in R1 -> replacement (an extra condition applies to "ogi", "li").
STEP2_SUFFIXES = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
# Letters that may precede a removable "li" ending.
VALID_LI_ENDING = "cdeghkmnrt"

# Step 3: suffix in R1 -> replacement ("ative" must also be in R2).
STEP3_SUFFIXES = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}

# Step 4: suffixes deleted when in R2 ("ion" only after "s" or "t").
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)

DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

# A short syllable at the end of a word: non-vowel, vowel, non-vowel other than
# w, x or Y; or a vowel then a non-vowel forming the whole word.
_SHORT_SYLLABLE = r"(?s)(^[aeiouy][^aeiouy]\z)|([^aeiouy][aeiouy][^aeiouywxY]\z)"


def _drop(word: Column, n: int) -> Column:
    """``word`` without its last ``n`` characters."""
    return word.substr(F.lit(1), F.length(word) - n)


def _replace_suffix(word: Column, suffix: str, replacement: str) -> Column:
    return F.concat(_drop(word, len(suffix)), F.lit(replacement))


def _char_before(word: Column, suffix: str) -> Column:
    """The character just before ``suffix`` (empty when there is none)."""
    pos = F.length(word) - len(suffix)
    return F.when(pos >= 1, word.substr(pos, F.lit(1))).otherwise(F.lit(""))


def _in_region(word: Column, suffix: str, start: Column) -> Column:
    return (F.length(word) - len(suffix)) >= start


def _region_start(word: Column) -> Column:
    """Index (0-based) just after the first non-vowel that follows a vowel."""
    prefix = F.regexp_extract(word, r"(?s)^(.*?[aeiouy][^aeiouy])", 1)
    return F.when(F.length(prefix) == 0, F.length(word)).otherwise(F.length(prefix))


def _longest_suffix_rule(word: Column, rules: list[tuple[str, Column]]) -> Column:
    """Apply the action of the longest matching suffix, else keep ``word``.

    ``rules`` pairs a suffix with the column to return when it is the longest
    match; the action itself decides whether its region conditions hold.
    """
    expr = None
    for suffix, action in sorted(rules, key=lambda r: -len(r[0])):
        cond = word.endswith(suffix)
        expr = F.when(cond, action) if expr is None else expr.when(cond, action)
    return expr.otherwise(word)


def _step_1b_tail(stem: Column, p1: Column) -> Column:
    """What step 1b does after deleting -ed, -edly, -ing or -ingly."""
    ends_abz = stem.endswith("at") | stem.endswith("bl") | stem.endswith("iz")
    ends_double = F.lit(False)
    for d in DOUBLES:
        ends_double = ends_double | stem.endswith(d)
    is_short = (F.length(stem) == p1) & stem.rlike(_SHORT_SYLLABLE)
    return (
        F.when(ends_abz, F.concat(stem, F.lit("e")))
        .when(ends_double, _drop(stem, 1))
        .when(is_short, F.concat(stem, F.lit("e")))
        .otherwise(stem)
    )


def add_stem_column(tokens: DataFrame, token_col: str = "token", stem_col: str = "stem") -> DataFrame:
    """Add the Porter2 stem of ``token_col`` as ``stem_col``.

    Meant for a table of distinct tokens (a vocabulary): the stages are plain
    column expressions, so the table stays distributed and is never collected.
    Null tokens give null stems; tokens under three characters are unchanged.
    """
    t = F.col(token_col)
    exceptions = F.create_map(*[F.lit(x) for kv in EXCEPTIONAL_FORMS.items() for x in kv])

    df = tokens.withColumn("_exc", F.element_at(exceptions, t)).withColumn(
        "_early",
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.col("_exc").isNotNull(), F.col("_exc"))
        .when(F.length(t) < 3, t),
    )

    # Prelude: drop one leading apostrophe, mark consonant y as Y.
    w = F.regexp_replace(t, "^'", "")
    w = F.regexp_replace(w, "^y", "Y")
    w = F.regexp_replace(w, "([aeiouy])y", "$1Y")
    df = df.withColumn("_w", w)
    w = F.col("_w")

    # Regions R1 and R2 as 0-based start positions.
    p1 = _region_start(w)
    for prefix in R1_PREFIXES:
        p1 = F.when(w.startswith(prefix), F.lit(len(prefix))).otherwise(p1)
    df = df.withColumn("_p1", p1)
    p1 = F.col("_p1")
    rest = w.substr(p1 + 1, F.length(w) + 1)
    rest_start = F.regexp_extract(rest, r"(?s)^(.*?[aeiouy][^aeiouy])", 1)
    df = df.withColumn(
        "_p2", F.when(F.length(rest_start) == 0, F.length(w)).otherwise(p1 + F.length(rest_start))
    )
    p2 = F.col("_p2")

    # Step 0: apostrophe endings.
    df = df.withColumn(
        "_w", _longest_suffix_rule(w, [("'s'", _drop(w, 3)), ("'s", _drop(w, 2)), ("'", _drop(w, 1))])
    )

    # Step 1a: plural endings.
    vowel_before = _drop(w, 2).rlike(VOWEL)
    df = df.withColumn(
        "_w",
        _longest_suffix_rule(
            w,
            [
                ("sses", _drop(w, 2)),
                ("ied", F.when(F.length(w) > 4, _drop(w, 2)).otherwise(_drop(w, 1))),
                ("ies", F.when(F.length(w) > 4, _drop(w, 2)).otherwise(_drop(w, 1))),
                ("us", w),
                ("ss", w),
                ("s", F.when(vowel_before, _drop(w, 1)).otherwise(w)),
            ],
        ),
    )
    df = df.withColumn("_invariant", w.isin(*INVARIANT_AFTER_STEP_1A)).withColumn("_w1a", w)

    # Step 1b: -eed, -ed, -ing and their -ly forms.
    rules_1b = []
    for suffix in ("eed", "eedly"):
        rules_1b.append(
            (suffix, F.when(_in_region(w, suffix, p1), _replace_suffix(w, suffix, "ee")).otherwise(w))
        )
    for suffix in ("ed", "edly", "ing", "ingly"):
        stem = _drop(w, len(suffix))
        rules_1b.append((suffix, F.when(stem.rlike(VOWEL), _step_1b_tail(stem, p1)).otherwise(w)))
    df = df.withColumn("_w", _longest_suffix_rule(w, rules_1b))

    # Step 1c: final y after a non-initial non-vowel becomes i.
    df = df.withColumn(
        "_w", F.when(w.rlike(r"(?s).[^aeiouy][yY]\z"), F.concat(_drop(w, 1), F.lit("i"))).otherwise(w)
    )

    # Step 2: derivational suffixes in R1.
    rules_2 = []
    for suffix, repl in STEP2_SUFFIXES.items():
        cond = _in_region(w, suffix, p1)
        if suffix == "ogi":
            cond = cond & (_char_before(w, suffix) == "l")
        elif suffix == "li":
            cond = cond & _char_before(w, suffix).isin(*VALID_LI_ENDING)
        rules_2.append((suffix, F.when(cond, _replace_suffix(w, suffix, repl)).otherwise(w)))
    df = df.withColumn("_w", _longest_suffix_rule(w, rules_2))

    # Step 3: more derivational suffixes in R1.
    rules_3 = []
    for suffix, repl in STEP3_SUFFIXES.items():
        cond = _in_region(w, suffix, p1)
        if suffix == "ative":
            cond = cond & _in_region(w, suffix, p2)
        rules_3.append((suffix, F.when(cond, _replace_suffix(w, suffix, repl)).otherwise(w)))
    df = df.withColumn("_w", _longest_suffix_rule(w, rules_3))

    # Step 4: suffixes deleted in R2.
    rules_4 = []
    for suffix in STEP4_SUFFIXES:
        cond = _in_region(w, suffix, p2)
        if suffix == "ion":
            cond = cond & _char_before(w, suffix).isin("s", "t")
        rules_4.append((suffix, F.when(cond, _drop(w, len(suffix))).otherwise(w)))
    df = df.withColumn("_w", _longest_suffix_rule(w, rules_4))

    # Step 5: final e and double l.
    before_e = _drop(w, 1)
    drop_e = _in_region(w, "e", p2) | (_in_region(w, "e", p1) & ~before_e.rlike(_SHORT_SYLLABLE))
    drop_l = _in_region(w, "l", p2) & (_char_before(w, "l") == "l")
    df = df.withColumn(
        "_w5",
        F.when(w.endswith("e") & drop_e, before_e)
        .when(w.endswith("l") & drop_l, _drop(w, 1))
        .otherwise(w),
    )

    stemmed = F.when(F.col("_invariant"), F.col("_w1a")).otherwise(F.col("_w5"))
    return df.withColumn(
        stem_col,
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(F.col("_early").isNotNull(), F.col("_early"))
        .otherwise(F.translate(stemmed, "Y", "y")),
    ).drop("_exc", "_early", "_w", "_p1", "_p2", "_invariant", "_w1a", "_w5")
