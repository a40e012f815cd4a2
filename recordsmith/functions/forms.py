"""Forms of free text, and patterns that match exactly the texts of a form.

Two kinds: the *form* of a text is the text with every number replaced by
``0``, without the spaces around numbers; a *phrase* is a run of whole words.
As the patterns cannot backtrack into a number, a text matches the pattern of
a form if and only if it has that form. So the effect of a pattern on many texts
is counted by grouping them, without running it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions.values import ascii_lower

SPACE = r"[\s\p{Z}]"
NUMBER = r"[0-9]++(?:\.[0-9]++)?+"
WORD = r"[\p{L}\p{N}]"
NOT_WORD = r"[^\p{L}\p{N}]"
LONGEST_PHRASE = 3


def numbers(text: Column) -> Column:
    """The numbers in a text, in order."""
    return F.regexp_extract_all(text, F.lit(NUMBER), F.lit(0))


def form(text: Column) -> Column:
    """A text with ``0`` for each number, one space for each other run of spaces, and small ASCII letters."""
    zeros = F.regexp_replace(text, f"{SPACE}*+{NUMBER}{SPACE}*+", "0")
    return ascii_lower(F.trim(F.regexp_replace(zeros, f"{SPACE}++", " ")))


def form_pattern(of: Column, first: Column, count: Column) -> Column:
    """The extract pattern of a form that captures ``count`` numbers from number ``first`` (from 0) on."""
    escaped = F.regexp_replace(of, r"([\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r"\\$1")
    parts = F.split(F.replace(escaped, F.lit(" "), F.lit(f"{SPACE}++")), "0")
    any_space = F.lit(f"{SPACE}*+")
    captured = lambda i: (i > first) & (i <= first + count)
    number = lambda i: F.when(i == 0, "").when(captured(i), f"({NUMBER})").otherwise(NUMBER)
    pieces = F.transform(parts, lambda part, i: F.concat(number(i), any_space, part, any_space))
    doubled = F.concat(any_space, any_space)
    return F.replace(F.array_join(pieces, ""), doubled, any_space)


def phrases(text: Column) -> Column:
    """All runs of up to three words in a text, each once, with small ASCII letters and single spaces."""
    words = F.regexp_extract_all(ascii_lower(text), F.lit(f"{WORD}++"), F.lit(0))
    runs = [F.transform(F.filter(F.transform(words, lambda _, i: i), lambda i: i + n <= F.size(words)),
                        lambda i: F.array_join(F.slice(words, i + 1, n), " ")) for n in range(1, LONGEST_PHRASE + 1)]
    return F.array_distinct(F.concat(*runs))


def phrase_pattern(phrase: Column) -> Column:
    """The label pattern that occurs in exactly the texts with this phrase."""
    return F.concat(F.lit(f"(?<!{WORD})"), F.replace(phrase, F.lit(" "), F.lit(f"{NOT_WORD}++")), F.lit(f"(?!{WORD})"))
