"""A plain, single-word Porter2 stemmer used only as a test oracle.

It is written as straightforward imperative code from the published algorithm,
independently of the column-expression version in the library, so that the
two can be compared word by word over real vocabularies.
"""

VOWELS = set("aeiouy")

SPECIAL = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}


def _is_vowel(ch):
    return ch in VOWELS


def _region(word, start):
    i = start
    n = len(word)
    while i < n and not _is_vowel(word[i]):
        i += 1
    while i < n and _is_vowel(word[i]):
        i += 1
    if i >= n:
        return n
    return i + 1


def _short_syllable_end(word):
    n = len(word)
    if n == 2 and _is_vowel(word[0]) and not _is_vowel(word[1]):
        return True
    if n >= 3:
        a, b, c = word[-3], word[-2], word[-1]
        return (not _is_vowel(a)) and _is_vowel(b) and (not _is_vowel(c)) and c not in "wxY"
    return False


def _has_vowel(s):
    return any(_is_vowel(c) for c in s)


def stem(word):
    if word is None:
        return None
    if word in SPECIAL:
        return SPECIAL[word]
    if len(word) < 3:
        return word
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    if chars and chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and _is_vowel(chars[i - 1]):
            chars[i] = "Y"
    word = "".join(chars)

    r1 = None
    for p in ("gener", "commun", "arsen"):
        if word.startswith(p):
            r1 = len(p)
            break
    if r1 is None:
        r1 = _region(word, 0)
    r2 = _region(word, r1)

    # step 0
    for suf in ("'s'", "'s", "'"):
        if word.endswith(suf):
            word = word[: -len(suf)]
            break

    # step 1a
    if word.endswith("sses"):
        word = word[:-2]
    elif word.endswith("ied") or word.endswith("ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif word.endswith("us") or word.endswith("ss"):
        pass
    elif word.endswith("s"):
        if _has_vowel(word[:-2]):
            word = word[:-1]

    if word in AFTER_1A:
        return word.replace("Y", "y")

    # step 1b
    done = False
    for suf in ("eedly", "eed"):
        if word.endswith(suf):
            if len(word) - len(suf) >= r1:
                word = word[: -len(suf)] + "ee"
            done = True
            break
    if not done:
        for suf in ("ingly", "edly", "ing", "ed"):
            if word.endswith(suf):
                base = word[: -len(suf)]
                if _has_vowel(base):
                    word = base
                    if word.endswith(("at", "bl", "iz")):
                        word += "e"
                    elif word.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
                        word = word[:-1]
                    elif len(word) == r1 and _short_syllable_end(word):
                        word += "e"
                break

    # step 1c
    if len(word) >= 3 and word[-1] in "yY" and not _is_vowel(word[-2]):
        word = word[:-1] + "i"

    # step 2
    step2 = [
        ("ational", "ate"), ("ization", "ize"), ("fulness", "ful"), ("ousness", "ous"),
        ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
        ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
        ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
        ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
    ]
    for suf, rep in step2:
        if word.endswith(suf):
            start = len(word) - len(suf)
            if start >= r1:
                if suf == "ogi":
                    if start >= 1 and word[start - 1] == "l":
                        word = word[:start] + rep
                elif suf == "li":
                    if start >= 1 and word[start - 1] in "cdeghkmnrt":
                        word = word[:start]
                else:
                    word = word[:start] + rep
            break

    # step 3
    step3 = [
        ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
        ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
    ]
    for suf, rep in step3:
        if word.endswith(suf):
            start = len(word) - len(suf)
            if start >= r1 and (suf != "ative" or start >= r2):
                word = word[:start] + rep
            break

    # step 4
    step4 = [
        "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
        "ous", "ive", "ize", "ion", "al", "er", "ic",
    ]
    for suf in step4:
        if word.endswith(suf):
            start = len(word) - len(suf)
            if start >= r2:
                if suf == "ion":
                    if start >= 1 and word[start - 1] in "st":
                        word = word[:start]
                else:
                    word = word[:start]
            break

    # step 5
    if word.endswith("e"):
        start = len(word) - 1
        if start >= r2 or (start >= r1 and not _short_syllable_end(word[:-1])):
            word = word[:-1]
    elif word.endswith("l"):
        start = len(word) - 1
        if start >= r2 and start >= 1 and word[start - 1] == "l":
            word = word[:-1]

    return word.replace("Y", "y")
