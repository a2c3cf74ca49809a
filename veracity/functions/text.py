"""Text measures as native Spark expressions (Java regular expressions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab, line feed, vertical tab, form feed, carriage return, next line,
# and every space, line or paragraph separator.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r\x{85}\p{Z}"
# The same, plus the four information separators U+001C to U+001F, which also split words.
WORD_BREAK_CLASS = WHITE_SPACE_CLASS + r"\x{1C}-\x{1F}"

WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
SPLIT_WORD_PATTERN = f"[^{WORD_BREAK_CLASS}]+"
LETTER_RUN_PATTERN = r"\p{L}+"
ASCII_WORD_PATTERN = r"^[a-z]{3,}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def char_length0(col: Column | str) -> Column:
    """Characters (code points); 0 for null."""
    return F.coalesce(F.length(_c(col)), F.lit(0)).cast("int")


def word_count(col: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Maximal runs of non-white-space characters; 0 for null or blank text."""
    return F.coalesce(F.regexp_count(_c(col), F.lit(pattern)), F.lit(0)).cast("int")


def letter_words(col: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters, kept only when three or more ASCII letters."""
    runs = F.regexp_extract_all(F.lower(_c(col)), F.lit(LETTER_RUN_PATTERN), 0)
    return F.filter(runs, lambda w: w.rlike(ASCII_WORD_PATTERN))


# Characters whose share of the text is a feature, in feature order, with the feature names.
RATIO_CHARACTERS = [
    ("!", "exclamation_ratio"),
    ("?", "question_ratio"),
    (".", "dot_ratio"),
    (",", "comma_ratio"),
    (";", "semicolon_ratio"),
    (":", "colon_ratio"),
    ('"', "quote_ratio"),
    ("(", "parenthesis_ratio"),
    ("[", "bracket_ratio"),
    ("\\", "backslash_ratio"),
    ("|", "bar_ratio"),
    ("$", "dollar_ratio"),
    ("%", "percent_ratio"),
    ("&", "ampersand_ratio"),
    ("*", "star_ratio"),
    ("@", "at_ratio"),
    ("#", "hash_ratio"),
    ("^", "caret_ratio"),
    ("~", "tilde_ratio"),
    ("`", "backtick_ratio"),
]

UPPERCASE_PATTERN = r"\p{IsUppercase}"
READABILITY_WORD_PATTERN = r"[\p{L}'-]+"
SENTENCE_END_PATTERN = r"[.!?]+"
VOWEL_GROUP_PATTERN = r"[aeiouy]+"

# Flesch reading ease constants (Flesch 1948).
FLESCH_BASE, FLESCH_PER_SENTENCE, FLESCH_PER_SYLLABLE = 206.835, 1.015, 84.6

SURFACE_FEATURES = ["len_text", "num_words", "avg_word_length", "num_sentences", "num_uppercase"]
HANDCRAFTED_FEATURES = SURFACE_FEATURES + [name for _, name in RATIO_CHARACTERS] + ["readability"]


def char_count(col: Column | str, ch: str) -> Column:
    c = _c(col)
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def surface_features(col: Column | str) -> list[Column]:
    """The 25 exact surface features of a text, named, as native expressions."""
    c = _c(col)
    length = F.length(c)
    words = F.regexp_count(c, F.lit(SPLIT_WORD_PATTERN))
    word_chars = F.length(F.regexp_replace(c, f"[{WORD_BREAK_CLASS}]", ""))
    out = [
        length.cast("int").alias("len_text"),
        words.cast("int").alias("num_words"),
        F.when(words > 0, word_chars / words).otherwise(F.lit(0.0)).alias("avg_word_length"),
        char_count(c, ".").alias("num_sentences"),
        F.regexp_count(c, F.lit(UPPERCASE_PATTERN)).cast("int").alias("num_uppercase"),
    ]
    for ch, name in RATIO_CHARACTERS:
        out.append((char_count(c, ch) / (length + 1)).cast("double").alias(name))
    return out


def syllables(word: Column) -> Column:
    """Vowel groups of a word, a final silent e dropped, at least one."""
    w = F.lower(word)
    groups = F.regexp_count(w, F.lit(VOWEL_GROUP_PATTERN))
    silent = F.when(w.endswith("e") & (groups > 1), F.lit(1)).otherwise(F.lit(0))
    return F.greatest(groups - silent, F.lit(1))


def readability_words(col: Column | str) -> Column:
    """Maximal runs of letters, apostrophes or hyphens."""
    return F.regexp_extract_all(_c(col), F.lit(READABILITY_WORD_PATTERN), 0)


def readability(col: Column | str, words: Column | None = None) -> Column:
    """Flesch reading ease with vowel-group syllables; 0 for text without words.

    Pass ``words`` as a column already holding :func:`readability_words` to avoid re-extracting
    them inside the syllable lambda.
    """
    c = _c(col)
    words = readability_words(c) if words is None else words
    n_words = F.size(words)
    n_sent = F.greatest(F.regexp_count(c, F.lit(SENTENCE_END_PATTERN)), F.lit(1))
    n_syl = F.aggregate(words, F.lit(0), lambda acc, w: acc + syllables(w))
    score = F.lit(FLESCH_BASE) - F.lit(FLESCH_PER_SENTENCE) * (n_words / n_sent) - F.lit(FLESCH_PER_SYLLABLE) * (n_syl / n_words)
    return F.when(n_words > 0, score).otherwise(F.lit(0.0)).alias("readability")
