"""Formatting and parsing for the chat template, which renders each turn as a line: `<turn role="user">Hello</turn>`.

Only sequences that could be mistaken for a tag or an escape entity are escaped, so ordinary text is unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSING_TAG = "</turn>\n"

_TURN_PATTERN = '(?s)<turn role="([^"]*)">(.*?)</turn>\n'


def opening_tag(role: Column) -> Column:
    return F.concat(
        F.lit('<turn role="'),
        F.replace(escape(role), F.lit('"'), F.lit("&quot;")),
        F.lit('">'),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(text, "&(?=amp;|lt;|quot;)", "&amp;"), "<(?=/?turn)", "&lt;"
    )


def unescape(text: Column) -> Column:
    for entity, character in (("&lt;", "<"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span (`start` and exclusive `end`, in code points)."""
    return F.transform(
        spans,
        lambda span: unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
