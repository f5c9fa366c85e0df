"""Column functions for text: tokenizers, character codes and word edit distance.

All of them are built-in Spark expressions (regular expressions, higher-order
array functions), so they run inside whole-stage code generation with no
Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve punctuation marks that are single source tokens, followed by the Han range U+4E00-U+9FA5.
HAN_MARKS = "。；，：“”（）、？《》"
HAN_CLASS = HAN_MARKS + "一-龥"
# Whitespace as Python's str.isspace sees it: Unicode White_Space plus the separators U+001C-U+001F.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Letters of the acoustic-model alphabet: a-z are 1-26 and space is 27; anything else is 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyz "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_han(text: Column | str) -> Column:
    """Han characters and the listed marks one per token; other runs whole; blank tokens dropped."""
    pattern = f"[{HAN_CLASS}]|[^{HAN_CLASS}]+"
    tokens = F.regexp_extract_all(_col(text), F.lit(pattern), 0)
    return F.filter(tokens, lambda t: t.rlike(f"[^{WHITESPACE_CLASS}]"))


def tokenize_keep_delimiters(text: Column | str) -> Column:
    """Runs of whitespace, runs of '-', and runs of anything else, all kept in order."""
    pattern = f"[{WHITESPACE_CLASS}]+|-+|[^{WHITESPACE_CLASS}\\-]+"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.filter(F.split(_col(text), f"[{WHITESPACE_CLASS}]+"), lambda w: w != "")


def characters(text: Column | str) -> Column:
    """The code points of a string, one string each (a character above U+FFFF is one)."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def encode_characters(text: Column | str) -> Column:
    """Lower-case, then a-z to 1-26, space to 27, any other character to 0."""
    return F.transform(characters(F.lower(_col(text))),
                       lambda ch: F.when(F.length(ch) == 1, F.instr(F.lit(ALPHABET), ch)).otherwise(F.lit(0)))


def decode_characters(ids: Column | str) -> Column:
    """Class ids back to text: 1-26 to a-z, 27 to space; 0 and other ids give nothing."""
    alphabet = F.lit(ALPHABET)
    return F.array_join(F.transform(_col(ids), lambda i: F.when((i >= 1) & (i <= 27), F.substring(alphabet, i, 1))
                                    .otherwise(F.lit(""))), "")


def word_edits(ref_words: Column | str, hyp_words: Column | str, union: Column | str | None = None) -> Column:
    """Word-level Levenshtein distance between two word arrays.

    Each distinct word of the pair becomes one code point above U+FFFF
    (numbered by its position in the union of both arrays), so the built-in
    character Levenshtein distance on the two encoded strings counts word edits.
    Pass ``union`` as a column holding ``array_union(ref, hyp)`` to compute it
    once per row instead of once per word.
    """
    ref, hyp = _col(ref_words), _col(hyp_words)
    union = F.array_union(ref, hyp) if union is None else _col(union)

    def encode(arr: Column) -> Column:
        code = F.transform(arr, lambda w: F.decode(
            F.unhex(F.lpad(F.hex(F.array_position(union, w) + F.lit(65535)), 8, "0")), "UTF-32"))
        return F.array_join(code, "")

    return F.levenshtein(encode(ref), encode(hyp))
