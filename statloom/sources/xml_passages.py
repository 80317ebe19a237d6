"""Split an arbitrary chunk of an SDMX document into fragments and the surrounding XML (the frame).

A fragment is a run of complete `Series` or complete `Code` elements that can be parsed independently. A chunk has no
preceding context, so it may start inside an element, a comment or CDATA. This is safe: everything outside a fragment
stays in the frame unchanged, and only parsing the full frame determines whether a fragment was real markup.
"""

import re
from collections.abc import Iterator

FRAGMENT_BYTES = 1 << 18

_PREFIX = rb"(?:[^\s<>/:!?]++:)?+"
_COMMENT = rb"<!--(?:[^-]++|-[^-])*+-->"
_OPAQUE = rb"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_OPAQUE_ENDS = {b"<!--": b"-->", b"<![CDATA[": b"]]>", b"<?": b"?>"}


def _build_element_pattern(name: bytes) -> bytes:
    """Build a regex that matches a complete element with no nested element of the same name."""
    tag = rb"%b%b(?=[\s/>])" % (_PREFIX, name)
    content = rb"[^<]*+(?:(?:<(?![!?]|/?%b)|%b)[^<]*+)*+" % (tag, _OPAQUE)
    return rb"""<%b(?:[^<>"'/]++|"[^<"]*+"|'[^<']*+')*+(?:/>|>%b</%b\s*+>)""" % (
        tag,
        content,
        tag,
    )


_ELEMENT = rb"(?P<Series>%b)|(?P<Code>%b)" % (
    _build_element_pattern(b"Series"),
    _build_element_pattern(b"Code"),
)
_FIRST_ELEMENT = re.compile(
    rb"%b|(?:<!--|<!\[CDATA\[|<\?).*|%b" % (_OPAQUE, _ELEMENT), re.DOTALL
)
_NEXT_ELEMENT = re.compile(
    rb"(?:[ \t\r\n]++|%b)*+(?:%b)" % (_COMMENT, _ELEMENT), re.DOTALL
)


def split_fragments(chunk: bytes) -> Iterator[tuple[bytes, str | None, list[bytes]]]:
    """Yield (preceding frame text, element name, elements) for each fragment, then the trailing frame text."""
    frame_start = 0
    offset = _skip_unmatched_terminators(chunk)
    is_long_run = False
    while first_match := _FIRST_ELEMENT.search(chunk, offset):
        offset = first_match.end()
        if name := first_match.lastgroup:
            elements = [first_match[0]]
            limit = first_match.start() + FRAGMENT_BYTES
            # This much lookahead is only worthwhile once the run has already filled a fragment.
            if is_long_run:
                elements += _split_matching_elements(
                    first_match[0], chunk[offset:limit], name.encode()
                )
                offset = first_match.start() + sum(map(len, elements))
            while (
                offset < limit
                and (next_match := _NEXT_ELEMENT.match(chunk, offset))
                and next_match.lastgroup == name
            ):
                elements.append(next_match[0])
                offset = next_match.end()
            yield chunk[frame_start : first_match.start()], name, elements
            frame_start, is_long_run = offset, offset >= limit
    yield chunk[frame_start:], None, []


def _split_matching_elements(
    first_element: bytes, lookahead: bytes, name: bytes
) -> list[bytes]:
    """Split elements without a regex. Return [] unless all use the tags of `first_element` and have no comments."""
    end_tag = first_element[first_element.rfind(b"<") :]
    start_tag = b"<" + end_tag[2:]
    *texts, remainder = lookahead.split(end_tag)
    length = len(lookahead) - len(remainder)
    is_uniform = (
        first_element.startswith(start_tag)
        and lookahead.count(name, 0, length) == 2 * len(texts)
        and all(text.lstrip(b" \t\r\n").startswith(start_tag) for text in texts)
        and not any(
            marker in lookahead and b"<" + marker in lookahead
            for marker in (b"!", b"?")
        )
    )
    return [text + end_tag for text in texts] if is_uniform else []


def _skip_unmatched_terminators(chunk: bytes) -> int:
    """Return the latest offset at which a comment, CDATA or processing instruction opened before the chunk can end."""
    end_offsets = (
        (opener, chunk.find(terminator)) for opener, terminator in _OPAQUE_ENDS.items()
    )
    return max(
        (
            offset
            for opener, offset in end_offsets
            if offset > 0 > chunk.find(opener, 0, offset)
        ),
        default=0,
    )
