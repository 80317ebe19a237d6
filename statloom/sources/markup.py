"""Tokenise HTML and decode its text and attributes. These helpers never raise on malformed input."""

import re
from html import unescape
from html.entities import html5

FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
TAG_BODY = r"""[^>=]*+(?:=(?:\s*+"[^"]*+"|\s*+'[^']*+')?+[^>=]*+)*+"""
# Non-rendered markup that can follow `<`: a comment, script, style or declaration.
HIDDEN = (
    r"!--.*?(?:-->|\Z)"
    rf"|script(?=[\s/>]){TAG_BODY}>.*?(?:</script\s*>|\Z)"
    rf"|style(?=[\s/>]){TAG_BODY}>.*?(?:</style\s*>|\Z)"
    r"|[!?][^>]*+>"
)
UNCLOSED = r"/?[a-z!?].*"
# Splitting on this pattern returns the leading text, then each tag's name, attribute text and trailing text.
MARKUP = re.compile(rf"<(?:{HIDDEN}|(/?[a-z][^\s/>]*+)({TAG_BODY})>|{UNCLOSED})", FLAGS)

_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", FLAGS
)
_ENTITY = re.compile(r"&(#x?[0-9a-f]+;?|[a-z0-9]+[;=]?)", FLAGS)
# Truncate long references to stay within Python's int conversion limit. Eight digits already exceed any code point.
_LONG_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def decode_text(text: str) -> str:
    """Decode character references, replacing out-of-range ones with U+FFFD."""
    return unescape(_LONG_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(text: str) -> dict[str, str]:
    """Map lower-case attribute names to decoded values, keeping the first occurrence of a duplicate attribute."""
    pairs = reversed(_ATTRIBUTE.findall(text))
    return {
        name.lower(): _ENTITY.sub(_decode_entity, "".join(value))
        for name, *value in pairs
    }


def _decode_entity(match: re.Match) -> str:
    """Decode only complete entities in an attribute value, so a query string like `?a=1&copy=2` is preserved."""
    return (
        decode_text(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
    )
