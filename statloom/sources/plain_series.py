"""Vectorised fast path for plain Series elements, which is much faster than an XML parser.

A Series is plain if its key, attributes and observations are in the standard order, separated only by whitespace,
and its values are double-quoted and need no decoding. A single regex validates the whole element, which also
guarantees that it is well-formed. All other elements fall back to the XML parser.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SERIES_RECORD = pa.struct(
    {
        "series_key": pa.list_(
            pa.struct({"concept": pa.string(), "code": pa.string()})
        ),
        "attrs": pa.list_(pa.struct({"attr_text": pa.string()})),
        "obs": pa.list_(
            pa.struct({"year_text": pa.string(), "value_text": pa.string()})
        ),
    }
)

# Matches the UTF-8 bytes of a valid XML character that needs no escaping in a double-quoted value.
_CHARACTER = (
    r'(?:[^"<&\x00-\x1f\x80-\xff]|[\xc2-\xdf]{0}|\xe0[\xa0-\xbf]{0}|[\xe1-\xec\xee]{0}{0}|\xed[\x80-\x9f]{0}'
    r"|\xef[\x80-\xbe]{0}|\xef\xbf[\x80-\xbd]|\xf0[\x90-\xbf]{0}{0}|[\xf1-\xf3]{0}{0}{0}|\xf4[\x80-\x8f]{0}{0})"
).format(r"[\x80-\xbf]")
_SPACE = r"[ \t\r\n]"
_PREFIX = re.compile(rb"(?:<([A-Za-z_][A-Za-z0-9_-]{0,63}:))?")


def extract_plain_series(fragments: Sequence[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """Return each fragment's plain Series as `SERIES_RECORD`s, and the concatenated XML of its other elements."""
    prefixes = np.array(
        [
            (_PREFIX.match(b"".join(fragment[:1]))[1] or b"").decode()
            for fragment in fragments
        ]
    )
    element_lists = pa.array(fragments, pa.list_(pa.binary()))
    records, fallback_xml = [], []
    for prefix in np.unique(prefixes):
        prefix_group = element_lists.filter(prefixes == prefix)
        is_plain = pc.match_substring_regex(
            prefix_group.flatten(), _build_plain_series_pattern(prefix)
        )
        plain = _filter_list_elements(prefix_group, is_plain)
        records.append(
            pa.ListArray.from_arrays(
                plain.offsets, _records(plain.values.view(pa.string()), prefix)
            )
        )
        fallback_xml.append(
            pc.binary_join(
                _filter_list_elements(prefix_group, pc.invert(is_plain)), b""
            )
        )
    input_order = np.argsort(np.argsort(prefixes, kind="stable"))
    return pa.concat_arrays(records).take(input_order), pa.concat_arrays(
        fallback_xml
    ).take(input_order)


def _build_plain_series_pattern(prefix: str) -> str:
    def wrap_in_tag(name: str, content: str) -> str:
        return f"{_SPACE}*<{prefix}{name}>{content}{_SPACE}*</{prefix}{name}>"

    value = f'{_SPACE}+value="{_CHARACTER}*"{_SPACE}*/>'
    values = f'(?:{_SPACE}*<{prefix}Value{_SPACE}+concept="{_CHARACTER}*"{value})+'
    attributes = f"(?:{wrap_in_tag('Attributes', values)})?"
    time = wrap_in_tag("Time", f"{_SPACE}*[0-9A-Za-z:.+-]+")
    observation = wrap_in_tag(
        "Obs", f"{time}{_SPACE}*<{prefix}ObsValue{value}{attributes}"
    )
    return (
        r"\A"
        + wrap_in_tag(
            "Series",
            f"{wrap_in_tag('SeriesKey', values)}{attributes}(?:{observation})*",
        )
        + r"\z"
    )


def _filter_list_elements(lists: pa.ListArray, mask: pa.Array) -> pa.ListArray:
    offsets = np.searchsorted(np.flatnonzero(mask), lists.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, lists.flatten().filter(mask))


def _records(series: pa.Array, prefix: str) -> pa.StructArray:
    """Parse plain Series into structs. In keys and attributes, quoted strings alternate between concept and value."""
    sections = pc.split_pattern(series, f"<{prefix}Obs>")
    header = pc.split_pattern(
        pc.list_element(sections, 0), f"</{prefix}SeriesKey>", max_splits=1
    )
    key, attributes = (
        pc.split_pattern(pc.list_element(header, index), '"') for index in (0, 1)
    )
    concepts, codes, attr_texts = (
        pc.list_slice(tokens, start, step=4)
        for tokens, start in ((key, 1), (key, 3), (attributes, 3))
    )
    observations = pc.list_slice(sections, 1)
    obs_tokens = pc.split_pattern(observations.values, '"', max_splits=2)
    after_time_tag = pc.list_element(
        pc.split_pattern(pc.list_element(obs_tokens, 0), ">", max_splits=1), 1
    )
    years = pc.ascii_trim_whitespace(
        pc.list_element(pc.split_pattern(after_time_tag, "<", max_splits=1), 0)
    )
    fields = [
        _build_struct_lists(
            concepts.offsets, concept=concepts.values, code=codes.values
        ),
        _build_struct_lists(
            attr_texts.offsets,
            pc.equal(attr_texts.value_lengths(), 0),
            attr_text=attr_texts.values,
        ),
        _build_struct_lists(
            observations.offsets,
            year_text=years,
            value_text=pc.list_element(obs_tokens, 1),
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(SERIES_RECORD))


def _build_struct_lists(
    offsets: pa.Array, is_null: pa.Array | None = None, **fields: pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields)), mask=is_null
    )
