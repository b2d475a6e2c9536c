"""Text column functions: cleaning, tokens, n-grams, sentences.

All of them run in the JVM, so texts of any number and length need no Python
workers.  Spark SQL has no function for Unicode NFKD normalisation, so ``clean``
calls the one of ICU, the Unicode library that comes with Spark.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or underscores.
# Combining marks are not in the class, so an NFKD-decomposed accent ends a token.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A word (for readability) is a token made of letters only.
WORD_PATTERN = r"^\p{L}+$"
# Syllables are maximal runs of these vowels.
VOWEL_RUN_PATTERN = r"[aeiouy]+"
# Sentence ends.
SENTENCE_SPLIT_PATTERN = r"[.!?]"
# A markup tag.
MARKUP_TAG_PATTERN = r"<[^>]*>"
# Unicode white space as Python's str.isspace() sees it (includes \x1c-\x1f).
UNICODE_SPACE = r"(?U)[\s\x1c-\x1f]"
# About how many bytes of text ``clean_batches`` cleans at a time.
CLEAN_BYTES = 1 << 20


def clean_python(text: str | None) -> str | None:
    """The cleaning of ``clean`` for one Python string, for texts that aren't in a DataFrame."""
    if text is None:
        return None
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKD", text.strip()).lower())


def clean_batch(texts: pa.Array) -> pa.Array:
    """The cleaning of ``clean`` for an Arrow array.

    Only one text at a time is a Python string, and the results wait as UTF-8, so this takes
    little more memory than the array and its result."""
    cleaned = [None if text is None else text.encode() for text in (clean_python(t.as_py()) for t in texts)]
    return pa.array(cleaned, pa.string())


def clean_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The cleaning of ``clean`` for a stream of Arrow arrays.

    The results leave in small parts, so of the arrays only the one at hand takes memory."""
    for texts in batches:
        rows = max(1, len(texts) * CLEAN_BYTES // max(1, texts.nbytes))
        for start in range(0, len(texts), rows):
            yield clean_batch(texts.slice(start, rows))


def clean(col: Column) -> Column:
    """strip Unicode white space at both ends, NFKD-normalise, lower-case,
    then replace each run of Unicode white space by one space.  There is no
    second strip: a leading diaeresis decomposes to a leading space."""
    stripped = F.trim(F.regexp_replace(col, UNICODE_SPACE + "+", " "))
    # ``decompose`` with true is NFKD.  It takes no null, and the only white space it adds is " ".
    normal = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                           F.coalesce(stripped, F.lit("")), F.lit(True))
    return F.when(col.isNotNull(), F.regexp_replace(F.lower(normal), " {2,}", " "))


def strip_unicode(col: Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` strips spaces only)."""
    return F.regexp_replace(
        F.regexp_replace(col, UNICODE_SPACE.replace("[", "^[", 1) + "+", ""),
        UNICODE_SPACE + "+$", "")


def normalize_term(col: Column) -> Column:
    """Lexicon terms are trimmed and lower-cased (not NFKD-normalised)."""
    return F.lower(strip_unicode(col))


def strip_markup(col: Column) -> Column:
    """Replace each markup tag ``<...>`` by one space."""
    return F.regexp_replace(col, MARKUP_TAG_PATTERN, " ")


def tokens(col: Column) -> Column:
    """Array of tokens, in text order."""
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def bigrams(tok: Column) -> Column:
    """Adjacent token pairs joined by one space: the array zipped with itself
    shifted by one, so the work is linear in the number of tokens."""
    n = F.size(tok) - 1
    return F.when(
        F.size(tok) >= 2,
        F.zip_with(F.slice(tok, 1, n), F.slice(tok, 2, n), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def unigrams_and_bigrams(tok: Column) -> Column:
    return F.concat(tok, bigrams(tok))


def sentences(col: Column) -> Column:
    """Pieces between '.', '!' or '?' that hold a token."""
    return F.filter(F.split(col, SENTENCE_SPLIT_PATTERN),
                    lambda piece: piece.rlike(TOKEN_PATTERN))
