"""Column expressions that read the `Label: value` header fields of a book.

Every extractor searches the whole text, not only the header block: labels are
unanchored, match in any ASCII case and the first match that yields a value
wins.  A body line such as `Title: ...` can therefore supply a field the header
lacks, which is the documented behaviour of the corpus jobs.

White space in the patterns is `\\s` of the Java regex dialect that Spark uses:
space, tab, LF, vertical tab, form feed and CR.  Value runs are spelled
`[^\\r\\n]` so that only CR and LF end a line, and `\\z` is the true end of the
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value after a label: skip white space (line breaks included), then take the
# shortest non-empty run without CR or LF that is followed by LF, CR LF or the end.
TITLE_PATTERN = r"(?i)Title:\s*([^\r\n]+?)(?:\r?\n|\z)"
# As the title, but the run also stops before a `[` that is not its first character.
RELEASE_DATE_PATTERN = r"(?i)Release Date:\s*([^\r\n]+?)(?:\r?\n|\[|\z)"
# The author program's date label also allows white space before the colon.
LENIENT_RELEASE_DATE_PATTERN = r"(?i)Release Date\s*:\s*([^\r\n]+?)(?:\r?\n|\[|\z)"
# One run of ASCII letters, digits and underscores.
LANGUAGE_PATTERN = r"(?i)Language:\s*(\w+)"
# Any of three encoding labels, then a run of word characters and hyphens.
ENCODING_PATTERN = r"(?i)(?:Character set encoding|Charset|Encoding)\s*:\s*([\w-]+)"
# `Author:` or `Authors:`, anywhere, so `Coauthor:` counts as well.
AUTHOR_PATTERN = r"(?i)Authors?\s*:\s*([^\r\n]+?)(?:\r?\n|\z)"
# Author values that name nobody: blank, or exactly one of these words in any case.
PLACEHOLDER_AUTHOR_PATTERN = r"(?i)^(?:anonymous|unknown|various|n/a|none|\s*)\z"
# The first four consecutive ASCII digits of a date value.
YEAR_PATTERN = r"([0-9]{4})"


def _blank_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def _line_value(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, spaces trimmed at both ends, '' turned into NULL."""
    return _blank_to_null(F.trim(F.regexp_extract(text, pattern, 1)))


def title(text: Column) -> Column:
    """The book title: the rest of the line after the first `Title:` label."""
    return _line_value(text, TITLE_PATTERN)


def release_date(text: Column, lenient: bool = False) -> Column:
    """The release date text, up to the line end or an e-book number in brackets.

    The strict label needs `Release Date:`; the lenient one also accepts white
    space before the colon, as in `Release date : 2001`.
    """
    pattern = LENIENT_RELEASE_DATE_PATTERN if lenient else RELEASE_DATE_PATTERN
    return _line_value(text, pattern)


def language(text: Column) -> Column:
    """The declared language: one ASCII word, case kept (`Middle English` gives `Middle`)."""
    return _blank_to_null(F.regexp_extract(text, LANGUAGE_PATTERN, 1))


def encoding(text: Column) -> Column:
    """The declared character encoding, as written; it never changes how text is read."""
    return _blank_to_null(F.regexp_extract(text, ENCODING_PATTERN, 1))


def release_year(date_value: Column) -> Column:
    """First four consecutive digits of a date value as an int, else NULL.

    Years are not validated: `[EBook #1234]` yields 1234.
    """
    digits = F.regexp_extract(date_value, YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def author_raw(text: Column) -> Column:
    """The author line as written, or NULL when there is none."""
    return _line_value(text, AUTHOR_PATTERN)


def known_author(raw: Column) -> Column:
    """The author, or NULL when the value is blank or a placeholder such as `Anonymous`.

    Placeholders must match the whole value, so `Anonymous Monk` is an author.
    Co-authors are not split and spellings are not merged.
    """
    return F.when(~raw.rlike(PLACEHOLDER_AUTHOR_PATTERN), raw)
