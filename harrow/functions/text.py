"""Column expressions for splitting lines and extracting terms.

Three split modes are offered, matching three common splitters:

``collapse``  split at U+0020 and drop every empty token.
``escaped``   split at a space not preceded by a backslash; the backslash stays in the
              token; leading and inner empty tokens are kept, trailing ones dropped.
``plain``     split at every space; leading and inner empty tokens kept, trailing ones
              dropped, except that a line with no separator is its own single token.

Only the space character separates tokens: tabs and no-break spaces stay inside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_MODES = ("collapse", "escaped", "plain")

# Stop words removed from mail terms. Terms are lower-cased before this test, so "i"
# is not a stop word and stays a term.
STOP_WORDS = (
    "a", "about", "an", "are", "as", "at", "be", "by", "com", "de", "en", "for", "from",
    "how", "in", "is", "it", "la", "of", "on", "or", "that", "the", "this", "to", "was",
    "what", "when", "where", "who", "will", "with", "and", "www",
)



def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def drop_trailing_empty(tokens) -> Column:
    """Drop the empty strings at the end of an array; an all-empty array becomes empty."""
    tokens = _col(tokens)
    from_end = F.array_position(F.reverse(F.transform(tokens, lambda t: t != F.lit(""))), True)
    return F.when(from_end == 0, _empty_strings()).otherwise(
        F.slice(tokens, F.lit(1), F.size(tokens) - from_end + 1)
    )


def split_tokens(line, mode: str = "collapse", sep: str = " ") -> Column:
    """Split a string column into an array of tokens with one of the three modes."""
    line = _col(line)
    if mode == "collapse":
        return F.filter(F.split(line, _quote(sep), -1), lambda t: t != F.lit(""))
    if mode == "escaped":
        return drop_trailing_empty(F.split(line, r"(?<!\\)" + _quote(sep), -1))
    if mode == "plain":
        return F.when(F.instr(line, sep) == 0, F.array(line)).otherwise(
            drop_trailing_empty(F.split(line, _quote(sep), -1))
        )
    raise ValueError(f"unknown split mode {mode!r}; use one of {SPLIT_MODES}")


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def decode_utf8(binary) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


# A maximal run of ASCII letters, digits and underscore that starts with a letter and
# holds no underscore: the only runs that can become terms.
_TERM_RUN = r"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9]*(?![A-Za-z0-9_])"


def mail_terms(text) -> Column:
    """Array of kept terms of a text: ASCII word runs, lower-cased, letter first, no stop words.

    One regular expression finds exactly the word runs that start with a letter and
    have no underscore, so lower-casing them gives ``[a-z][a-z0-9]*``; the stop-word test
    is an ``IN`` list, which Spark evaluates as a hash-set lookup.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(_TERM_RUN), 0)
    return F.filter(F.transform(runs, lambda w: F.lower(w)), lambda w: ~w.isin(*STOP_WORDS))


def split_lines(text) -> Column:
    """Array of lines of a text ending in LF, CRLF or bare CR; a final terminator adds no line."""
    parts = F.split(_col(text), r"\r\n|\r|\n", -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
