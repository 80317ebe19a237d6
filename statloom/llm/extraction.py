"""Extract the main text of web pages using per-host wrapper induction."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.addresses import url_host
from statloom.llm.articles import RECURRING_SHARE, extract_article_text
from statloom.llm.dom import parse_page
from statloom.llm.frames import (
    nest_columns,
    broadcast_if_small,
    row_wise_arrow_udf,
    to_valid_text,
    unnest_columns,
)
from statloom.llm.templates import (
    Alignment,
    Slot,
    align,
    dumps,
    loads,
    merge,
    build_template,
)
from statloom.operators.joins import skew_safe_join
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import materialise, scratch_store

# Number of salt groups for pre-merging a host's partial templates, which spreads a large host across many tasks.
MERGE_GROUPS = 256

_TEMPLATE_SCHEMA = "host string, template string"
# A row with a null key holds the total over all texts in its slot.
_OCCURRENCES_SCHEMA = (
    "array<struct<slot int, pooled boolean, key bigint, chars bigint>>"
)
_SLOT_KEY = ["host", "slot", "pooled"]
_MAX_HOSTS_IN_MEMORY = 256


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace each page's full `html` with its article `text`, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Pass a saved result of
    `induce_wrappers` as `wrappers` to reuse it; by default, wrappers are induced from `pages`. If a page's `url`
    has no host, or it is its host's only page, extraction relies on the page's own markup.

    Null or empty HTML and pages without an article yield an empty string. Duplicate rows are preserved. Other
    columns pass through, but an existing `text` column is overwritten.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    nested = nest_columns(
        pages, url_host("url").alias("host"), "html", without=["html"]
    )
    joined = nested.join(
        broadcast_if_small(wrappers.select("host", "template"), "host", "template"),
        "host",
        "left",
    )
    load = _memoize_loader(loads)

    def extract(html: str, template: str | None) -> str:
        return extract_article_text(html, load(template) if template else None)

    return unnest_columns(
        with_columns_evaluated_once(
            joined,
            text=row_wise_arrow_udf(extract, "string")(
                to_valid_text("html"), "template"
            ),
        ),
        "text",
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Build a JSON `template` for each `host`, including every text frequent enough to be treated as constant.

    Page layouts are merged first. Each page is then aligned with the merged layout and its texts are counted in
    Spark, so no single task holds all of a host's texts. HTML is parsed map-side and never shuffled.
    """
    host_pages = pages.select(
        url_host("url").alias("host"), to_valid_text("html").alias("html")
    )
    host_pages = host_pages.where((F.col("host") != "") & (F.col("html") != ""))
    outline_udf = row_wise_arrow_udf(
        lambda html: dumps(build_template(parse_page(html)[0])), "string"
    )
    with scratch_store(pages.sparkSession, "page-outlines") as store:
        outlines = store(
            host_pages.select("host", outline_udf("html").alias("outline"))
        )
        partial_templates = outlines.mapInArrow(_align_pages, _TEMPLATE_SCHEMA)
        salted = partial_templates.withColumn(
            "group", F.pmod(F.xxhash64("template"), F.lit(MERGE_GROUPS))
        )
        layouts = store(
            _merge_templates_by(_merge_templates_by(salted, "host", "group"), "host")
        )
        counts = store(_count_texts(outlines, layouts))
        totals = counts.where(F.col("key").isNull()).select(
            *_SLOT_KEY, F.col("pages").alias("slot_pages")
        )
        repeated = skew_safe_join(
            counts.where(F.col("key").isNull() | (F.col("pages") > 1)),
            totals,
            _SLOT_KEY,
            "inner",
        )
        recurring = repeated.where(
            F.col("pages") >= RECURRING_SHARE * F.col("slot_pages")
        )
        count_struct = F.struct("slot", "pooled", "key", "pages", "chars")
        with_counts = layouts.join(
            recurring.groupBy("host").agg(F.collect_list(count_struct).alias("counts")),
            "host",
        )
        template = row_wise_arrow_udf(_populate_template, "string")(
            "template", "counts"
        )
        return materialise(
            with_counts.select("host", template.alias("template")), "wrappers"
        )


def _count_texts(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compute the page count (`pages`) and length (`chars`) of each text in each slot of its host's layout."""

    @_memoize_loader
    def load(template: str) -> tuple[Slot, dict[Slot, int]]:
        layout = loads(template)
        return layout, {
            slot: slot_id for slot_id, slot in enumerate(layout.descendants())
        }

    def find_occurrences(outline: str, template: str) -> list[tuple]:
        page, (layout, slot_ids) = loads(outline), load(template)
        return list(
            _iter_text_occurrences(page, layout, align(page, layout)[1], slot_ids)
        )

    joined = outlines.join(broadcast_if_small(layouts, "host", "template"), "host")
    occurrences = with_columns_evaluated_once(
        joined,
        seen=row_wise_arrow_udf(find_occurrences, _OCCURRENCES_SCHEMA)(
            "outline", "template"
        ),
    )
    chars = (
        F.when(F.col("key").isNull(), F.sum("chars"))
        .otherwise(F.max("chars"))
        .alias("chars")
    )
    return (
        occurrences.select("host", F.inline("seen"))
        .groupBy(*_SLOT_KEY, "key")
        .agg(F.count("*").alias("pages"), chars)
    )


def _iter_text_occurrences(
    page: Slot, slot: Slot, alignment: Alignment, slot_ids: dict[Slot, int]
) -> Iterator[tuple]:
    for pooled, stats in ((False, page.own), (True, page.pooled)):
        if stats.texts or not pooled:
            yield slot_ids[slot], pooled, None, stats.plain_chars
        for key, (_, chars) in stats.texts.items():
            yield slot_ids[slot], pooled, key, chars
    for page_index, slot_index, child_alignment in alignment:
        yield from _iter_text_occurrences(
            page.children[page_index],
            slot.children[slot_index],
            child_alignment,
            slot_ids,
        )


def _populate_template(layout: str, counts: list[dict]) -> str:
    slots = list(loads(layout).descendants())
    for count in counts:
        slot = slots[count["slot"]]
        stats = slot.pooled if count["pooled"] else slot.own
        if count["key"] is not None:
            stats.texts[count["key"]] = (count["pages"], count["chars"])
        else:
            stats.plain_chars = count["chars"]
            slot.pages = slot.pages if count["pooled"] else count["pages"]
    return dumps(slots[0])


def _memoize_loader(load: Callable) -> Callable:
    """Cache loaded templates across pages. Unlike `lru_cache`, the result can be pickled and sent to executors."""
    cache = {}

    def load_cached(template: str) -> object:
        if template not in cache:
            if len(cache) >= _MAX_HOSTS_IN_MEMORY:
                cache.clear()
            cache[template] = load(template)
        return cache[template]

    return load_cached


def _merge_templates_by(partial_templates: DataFrame, *keys: str) -> DataFrame:
    sorted_templates = partial_templates.repartition(*keys).sortWithinPartitions(
        "host", "template"
    )
    return sorted_templates.select("host", "template").mapInArrow(
        _merge_adjacent_templates, _TEMPLATE_SCHEMA
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_host: dict[str, Slot] = {}
    for host, outline in _rows(batches):
        page_layout = loads(outline, with_texts=False)
        by_host[host] = (
            merge(by_host[host], page_layout) if host in by_host else page_layout
        )
        if len(by_host) >= _MAX_HOSTS_IN_MEMORY:
            yield from _to_record_batches(by_host.items())
            by_host.clear()
    yield from _to_record_batches(by_host.items())


def _merge_adjacent_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive templates of the same host, keeping only two in memory at a time."""
    host_groups = groupby(_rows(batches), key=itemgetter(0))
    return _to_record_batches(
        (host, reduce(merge, (loads(text) for _, text in rows)))
        for host, rows in host_groups
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for host, value in zip(*batch.columns, strict=True):
            yield host.as_py(), value.as_py()


def _to_record_batches(by_host: Iterable[tuple[str, Slot]]) -> Iterator[pa.RecordBatch]:
    rows = ({"host": host, "template": dumps(template)} for host, template in by_host)
    while chunk := list(islice(rows, _MAX_HOSTS_IN_MEMORY)):
        yield pa.RecordBatch.from_pylist(chunk)
