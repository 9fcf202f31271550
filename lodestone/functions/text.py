"""Column expressions for splitting, cleaning and tokenising text.

All of them are built from Spark SQL string and higher-order functions, so
they run inside whole-stage codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"

# Spark MLlib's default English stop-word list, in its own order (181 words;
# the ones with an apostrophe can never match cleaned text).
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself",
    "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off",
    "over", "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd",
    "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've",
    "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Split on runs of white space the way Java's ``String.split`` does.

    Leading white space gives one leading empty token, trailing white space
    none, an empty string one empty token and an all-blank string none.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, WHITESPACE + r"+\z", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE + "+", -1)))


def ml_tokens(text: Column | str) -> Column:
    """Lower-case and cut at every single white-space character, as MLlib's
    ``Tokenizer`` does: adjacent separators give empty tokens, trailing empty
    tokens are dropped, ``''`` gives ``['']`` and null stays null."""
    t = F.lower(_col(text))
    stripped = F.regexp_replace(t, WHITESPACE + r"+\z", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE, -1)))


def clean_text(text: Column | str) -> Column:
    """Lower-case, delete all but ASCII letters, digits and white space, split
    on white space, drop tokens of one character and stop words, join by
    single spaces. Order and repeats survive; null stays null."""
    kept = F.regexp_replace(F.lower(_col(text)), r"[^a-zA-Z0-9 \t\n\x0B\f\r]", "")
    tokens = F.split(kept, WHITESPACE + "+", -1)
    stop = list(ENGLISH_STOP_WORDS)
    words = F.filter(tokens, lambda w: (F.length(w) > 1) & ~w.isin(stop))
    return F.array_join(words, " ")


def clean_text_sql_body() -> str:
    """The cleaner as a SQL expression of a parameter ``text``, for ``CREATE FUNCTION``."""
    stop = ", ".join("'" + w.replace("'", "\\'") + "'" for w in ENGLISH_STOP_WORDS)
    return ("array_join(filter(split(regexp_replace(lower(text), '[^a-zA-Z0-9 \\\\t\\\\n\\\\x0B\\\\f\\\\r]', ''), "
            "'[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+', -1), w -> length(w) > 1 AND NOT w IN (" + stop + ")), ' ')")
