"""Tests for plain Series extraction and its fallback to Spark's XML parser."""

import pytest

from statloom.sources.plain_series import extract_plain_series

KEY = '<SeriesKey><Value concept="s_AREA" value="0100"/><Value concept="" value=" a>b\'😀 "/></SeriesKey>'
ATTRIBUTES = '<Attributes><Value concept="EI" value=""/><Value concept="PERIOD" value="май"/></Attributes>'
OBS = '<Obs><Time>2020</Time><ObsValue value="1 234,5"/></Obs>'
SERIES = f"<Series>{KEY}{ATTRIBUTES}{OBS}</Series>"


# These inputs are synthetic, and some are intentionally malformed.
@pytest.mark.parametrize(
    ("usual", "unusual"),
    [
        *(
            (b"0100", text)
            for text in (
                b"&amp;",
                b"<",
                b"\t",
                b"\x01",
                b"\xff",
                b"\xed\xa0\x80",
                b"\xef\xbf\xbe",
            )
        ),
        *(
            (b"2020", text)
            for text in (b"", b"<![CDATA[2020]]>", b"20<!-- -->20", b"]]>")
        ),
        (b'"0100"', b"'0100'"),
        (b'concept="EI" value=""', b'value="" concept="EI"'),
        (b"</Obs>", b""),
        (b"</Obs>", b"</g:Obs>"),
    ],
)
def test_non_plain_series_fall_back_to_xml_parser(usual, unusual):
    plain_xml = SERIES.encode()
    records, unparsed = extract_plain_series(
        [[plain_xml, plain_xml.replace(usual, unusual), plain_xml], []]
    )
    assert records.value_lengths().to_pylist() == [2, 0]
    assert unparsed.to_pylist() == [plain_xml.replace(usual, unusual), b""]
