"""Text rules as Spark column expressions (Java regular expressions).

Everything here is a chain of built-in ``split`` / ``regexp_replace`` /
``regexp_extract_all`` calls, so tokenisation runs inside the JVM on every
executor; no Python is involved per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closing quotes and brackets that may follow a sentence-final mark.
CLOSERS = "\"')]}”’»"
_CLOSERS_CLASS = "[" + "".join("\\" + c if c in "\"')]}" else c for c in CLOSERS) + "]"

# Stands between sentences while a text is split; Unicode keeps it out of real text.
_BREAK = "\uFDD0"

# Characters that split off as their own token in a word tokenisation.
_SPLIT_PUNCT = r"[;@#$%&?!()\[\]{}<>]"


def _java_escape(text: str) -> str:
    """Escape every non-alphanumeric character for a Java regular expression."""
    return "".join(c if c.isalnum() else "\\" + c for c in text)


def sentence_boundary_pattern(abbreviations: Iterable[str]) -> str:
    """Java regex matching the end of a sentence (group 1) and the white space after it.

    A sentence ends after a run of ``.``, ``?`` or ``!`` plus any directly
    following closing quotes or brackets, when white space follows.  It does
    not end after a period that closes a token whose lower-case form is an
    abbreviation, nor after an initial (one letter and a period).
    """
    abbrevs = sorted({a.lower() for a in abbreviations if a}, key=lambda a: (-len(a), a))
    parts = [r"(?U)([.?!]" + _CLOSERS_CLASS + r"*+)"]
    if abbrevs:
        alternatives = "|".join(_java_escape(a) for a in abbrevs)
        parts.append(r"(?<!(?<!\S)(?i:" + alternatives + r"))")
    parts.append(r"(?<!(?<!\S)\p{L}\.)")
    parts.append(r"\s+")
    return "".join(parts)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def split_sentences(text: Column, pattern: str) -> Column:
    """Array of the sentences of ``text``: trimmed, empty pieces dropped."""
    pieces = F.split(F.regexp_replace(text, pattern, "$1" + _BREAK), _BREAK, -1)
    return F.filter(F.transform(pieces, strip_space), lambda s: s != F.lit(""))


def treebank_padded(s: Column) -> Column:
    """Pad Penn Treebank token boundaries in ``s`` with spaces.

    Applied in order: opening double quotes become ``````, punctuation and
    brackets split off (a comma or colon before a digit stays), only the
    final period splits off, ``...`` and ``--`` split off, other double
    quotes become ``''``, clitics (``'s 'm 'd 'll 're 've n't``, straight or
    curly, any case) and a word-final single quote split off, and ``cannot``
    becomes ``can not``.
    """
    r = F.concat(F.lit(" "), s, F.lit(" "))
    steps = [
        (r'(?U)"(?<=(?:^|[\s(\[{<])")', " `` "),
        (r"([,:])(?![0-9])", " $1 "),
        (r"\.\.\.", " ... "),
        (_SPLIT_PUNCT, " $0 "),
        (r"(?U)\.(?<![.]\.)((?:\s|" + _CLOSERS_CLASS + r")*+)$", " . $1 "),
        (r"--", " -- "),
        (r'"', " '' "),
        (r"(?iU)((?:['’](?<=[^\s'’]['’])(?:s|m|d|ll|re|ve)|n(?<=[^\s'’]n)['’]t)(?=\s))", " $1"),
        (r"(?U)'(?=\s)(?<=[^\s'’]')", " '"),
        (r"(?i)(can)(not)(?<![\p{L}\p{N}_]cannot)(?![\p{L}\p{N}_])", "$1 $2"),
    ]
    # each pattern begins with the mark it looks for, so most of a text is passed over at once
    for pattern, replacement in steps:
        r = F.regexp_replace(r, pattern, replacement)
    return r


def split_on_space(s: Column) -> Column:
    """Array of the non-empty white-space separated pieces of ``s``."""
    return F.regexp_extract_all(s, F.lit(r"(?U)\S+"), 0)


def treebank_tokens(s: Column) -> Column:
    """Penn Treebank tokens of ``s`` treated as one sentence."""
    return split_on_space(treebank_padded(s))


def wordpunct_tokens(s: Column) -> Column:
    """Runs of word characters (letters, digits, ``_``) and runs of other non-space characters."""
    return F.regexp_extract_all(s, F.lit(r"(?U)[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s]+"), 0)


def whitespace_tokens(s: Column) -> Column:
    """Maximal runs of characters that are not Unicode white space."""
    return split_on_space(s)


def only_letters(tokens: Column) -> Column:
    """Keep the tokens made of one or more Unicode letters and nothing else."""
    return F.filter(tokens, lambda t: t.rlike(r"^\p{L}+\z"))


def indexed(arr: Column, index_name: str, value_name: str) -> Column:
    """``inline`` generator of ``(index, value)`` structs for the elements of ``arr``.

    Equivalent to ``posexplode(arr)`` (0-based index, no rows for an empty or
    null array).  ``posexplode`` over an array built by lambda functions makes
    the generated code rebuild the array for each element it reads; zipping
    with an index sequence first builds it once.
    """
    n = F.size(arr)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.inline(F.arrays_zip(idx.alias(index_name), arr.alias(value_name)))
