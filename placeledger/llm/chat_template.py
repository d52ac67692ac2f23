"""A reversible ChatML template built from native column expressions.

A turn is `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. Text is escaped
by inserting a backslash wherever `<` and `|` are adjacent or separated only by backslashes. Escaped
text cannot contain a special token, and all other text is unchanged. Roles are URL-encoded, which
does not affect ordinary names. A null role or text is written as an empty string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape special tokens so the text can be embedded in a turn."""
    return regexp_replace(coalesce(text, lit("")), r"<(\\*+)\|", r"<\\$1|")


def unescape(escaped: Column) -> Column:
    """Reverse `escape` to recover the original text."""
    return regexp_replace(escaped, r"<\\(\\*+)\|", "<$1|")


def format_turn_header(role: Column) -> Column:
    """Build a turn's header: the start token, the URL-encoded role and a newline."""
    return concat(lit(TURN_START), url_encode(coalesce(role, lit(""))), lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (split(turn, "\n", 2)[part] for part in (0, 1))
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    turn_pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return transform(regexp_extract_all(formatted, lit(turn_pattern)), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape each span, given its zero-based `start` and `length` in code points."""
    return transform(
        spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
