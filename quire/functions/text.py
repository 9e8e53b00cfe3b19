"""Column expressions that clean and tokenize text.

Two tokenizers coexist on purpose, because two families of jobs use different
word rules:

* the line word count deletes every character that is not an ASCII letter,
  digit or white space and splits on white space, keeping case and digits
  (`Don't re-run 2x` gives `Dont`, `rerun`, `2x`);
* the book term extraction lower-cases the body, treats everything except `a`
  to `z` as a separator and keeps runs of three or more letters that are not
  English stop words (`Don't re-run naïve` gives `don`, `run`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate markers of a shelf book file; exact and case-sensitive.
START_MARKER = "*** START OF THE OPEN SHELF"
END_MARKER = "*** END OF THE OPEN SHELF"

# The 83 English stop words removed from book terms, in alphabetical order.
STOP_WORDS = tuple(
    """
    a about all also an and are as at be been being but by can could did do does for from had has have he
    her here him his how i if in into is it its may me might more my no not of on one or our out said shall
    she should so than that the their them then there these they this those to two up us was we were what
    when where which who will with would you your
    """.split()
)

MIN_TERM_LENGTH = 3

# Word-count rules: delete everything but ASCII letters, digits and white space
# (space, tab, LF, vertical tab, form feed, CR), then split on space, tab, LF, CR
# and form feed only, so a vertical tab stays inside a word.
WORD_COUNT_DELETE_PATTERN = r"[^0-9A-Za-z \t\n\x0B\f\r]"
WORD_COUNT_SPLIT_PATTERN = r"[ \t\n\r\f]+"


def strip_boilerplate(text: Column) -> Column:
    """The body of a book: front matter and footer removed.

    Everything through the first LF after the first start marker goes, if that
    LF exists; then everything from the first end marker on.  Each marker works
    without the other and text with neither is kept whole.  Plain substring
    search keeps this a linear scan of the text.
    """
    rest = F.lit(2147483647)
    start = F.instr(text, START_MARKER)
    line_end = F.instr(text.substr(start, rest), "\n")
    head_cut = F.when((start > 0) & (line_end > 0), text.substr(start + line_end, rest)).otherwise(text)
    end = F.instr(head_cut, END_MARKER)
    return F.when(end > 0, head_cut.substr(F.lit(1), end - 1)).otherwise(head_cut)


def term_candidates(body: Column) -> Column:
    """Maximal runs of `a`-`z` in the lower-cased body, as an array.

    Splitting on non-letters is one regex pass over the text; the pieces still
    include empty and short runs, which `is_content_word` drops.
    """
    return F.split(F.lower(body), "[^a-z]+")


def is_content_word(word: Column) -> Column:
    """True for a run of at least three letters that is not an English stop word."""
    return (F.length(word) >= MIN_TERM_LENGTH) & ~word.isin(*STOP_WORDS)


def word_count_tokens(line: Column) -> Column:
    """Words of one line under the word-count rules, as an array without empty pieces."""
    kept = F.regexp_replace(line, WORD_COUNT_DELETE_PATTERN, "")
    pieces = F.split(kept, WORD_COUNT_SPLIT_PATTERN)
    return F.filter(pieces, lambda piece: piece != "")


def base_name(path: Column) -> Column:
    """The part of a path after its last `/`, or the whole path when it has none."""
    return F.substring_index(path, "/", -1)
