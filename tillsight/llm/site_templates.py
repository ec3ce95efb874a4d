"""Extracts the main text of web pages by removing each site's repeated boilerplate.

Every element subtree is hashed and counted per host. Subtrees found on a large share of a host's pages, or on many
pages of one section, are removed. Counting cannot detect ads that vary between pages or boilerplate on single-page
hosts, so elements marked up as menus, footers, ads or comments are also removed.
"""

from collections.abc import Iterator
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    every,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    struct,
    xxhash64,
)

from tillsight.llm.article_markup import BOILERPLATE_NAMES, article_blocks
from tillsight.llm.page_outline import Element, Outline, hash_lines
from tillsight.llm.tasks import iter_chunks, scratch_name, text_or_empty
from tillsight.operators.sieve import split_by_bloom_filter
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage

# Articles can share lines by chance, so a single line only counts as a template if it appears on a minimum share
# of its host's pages. Inside a marked-up article, it must also appear on a minimum number of pages.
_LINE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_MIN_SHARE_OF_LINE = 0.6
_MIN_PAGES_IN_ARTICLE = 20
# Sentinel digest added to every page's subtrees, so the same aggregation also gives the page count per host.
_WHOLE_PAGE = 0


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, whitespace-normalized and joined by newlines.

    ``templates`` is the output of ``find_templates``, computed from ``pages`` by default. Template removal never
    strips all of a page's text. Null HTML yields an empty string, and a page whose URL is null or has no host
    matches no template. Ids are ignored, and duplicate rows produce the same text.
    """
    host_col, site_col, section_col = map(
        scratch_name, ("host", "recurring", "sectional")
    )
    templates = find_templates(pages) if templates is None else templates
    subtree_counts = map_from_entries(collect_list(struct("subtree", "count")))
    by_host_df = stage(
        templates.filter("is_site_wide")
        .groupBy("host")
        .agg(subtree_counts.alias("subtrees"))
    )
    keyed_df = _with_section_templates(
        pages, templates.filter("is_sectional"), section_col
    ).withColumn(host_col, extract_host(col("url")))
    joined_df = skew_aware_left_join(
        keyed_df, by_host_df.toDF(host_col, site_col), host_col, struct("url", "html")
    )

    @arrow_udf("string")
    def extract(*columns: pa.Array) -> pa.Array:
        rows = ([cell.as_py() for cell in row] for row in zip(*columns))
        return pa.array(
            [
                _extract_page_text(html, dict(counts or ()), set(digests or ()))
                for html, counts, digests in rows
            ]
        )

    text = extract.asNondeterministic()(text_or_empty("html"), site_col, section_col)
    return joined_df.withColumn("text", text).drop(host_col, site_col, section_col)


def find_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.3,
    min_section_pages: int = 100,
) -> DataFrame:
    """Return one row per ``host`` and template ``subtree`` digest, with the ``count`` of pages containing it.

    A subtree ``is_site_wide`` if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages.
    Regardless of host size, the number of these is bounded by the mean subtrees per page divided by ``min_share``.

    A subtree ``is_sectional``, regardless of share, if it appears on at least ``min_section_pages`` pages and one of
    them has no article markup. These are unbounded per host and are never removed from a marked-up article.

    Pages are deduplicated by article content, so copies of an article are not mistaken for a template.
    """

    def fingerprint_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            outlines = [
                Outline(html, BOILERPLATE_NAMES) for html in chunk["html"].to_pylist()
            ]
            masks, has_markup = zip(*map(article_blocks, outlines))
            hashes = [
                hash_lines(list(compress(outline.blocks, mask)))
                for outline, mask in zip(outlines, masks)
            ]
            subtrees = [
                list({_WHOLE_PAGE, *(element.digest for element in outline.elements)})
                for outline in outlines
            ]
            yield pa.record_batch(
                {
                    "host": chunk["host"],
                    "article": hashes,
                    "subtrees": subtrees,
                    "marked": has_markup,
                }
            )

    valid_df = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host != '' AND html IS NOT NULL"
    )
    hashed_df = valid_df.mapInArrow(
        fingerprint_pages,
        "host string, article long, subtrees array<long>, marked boolean",
    )
    all_marked = every("marked").alias("marked")
    deduplicated_df = hashed_df.groupBy("host", "article").agg(
        F.min("subtrees").alias("subtrees"), all_marked
    )
    subtrees_df = deduplicated_df.select(
        "host", explode("subtrees").alias("subtree"), "marked"
    )
    counts_df = subtrees_df.groupBy("host", "subtree").agg(
        count("*").alias("count"), all_marked
    )
    frequent_df = stage(
        counts_df.filter(col("count") >= min(min_pages, min_section_pages))
    )

    page_counts_df = frequent_df.filter(col("subtree") == _WHOLE_PAGE).selectExpr(
        "host", "count AS pages"
    )
    flags = {
        "is_site_wide": col("count")
        >= greatest(lit(min_pages), min_share * col("pages")),
        "is_sectional": (col("count") >= min_section_pages)
        & ~col("marked")
        & (col("subtree") != _WHOLE_PAGE),
    }
    flagged_df = skew_aware_left_join(
        frequent_df, page_counts_df, "host", spread_by="subtree"
    ).withColumns(flags)
    return stage(
        flagged_df.filter("is_site_wide OR is_sectional").select(
            "host", "subtree", "count", *flags
        )
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _with_section_templates(
    pages: DataFrame, templates: DataFrame, output_col: str
) -> DataFrame:
    """Add each page's subtree digests that match its host's ``templates``. Pages with no match bypass the join."""
    null_array = lit(None).cast("array<long>")
    if templates.isEmpty():
        return pages.withColumn(output_col, null_array)

    @arrow_udf("array<long>")
    def extract_candidates(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_candidate_subtree_digests(html.as_py()) for html in htmls],
            pa.list_(pa.int64()),
        )

    host = extract_host(col("url"))
    key_col = scratch_name("page")
    page_key = xxhash64(host, text_or_empty("html"))
    subtree_key = xxhash64("host", "subtree").alias("key")
    host_pages_df, _ = split_by_bloom_filter(
        pages.select("url", "html"), host, templates.select("host")
    )
    digests = extract_candidates.asNondeterministic()(text_or_empty("html"))
    digests_df = stage(
        host_pages_df.select(
            host.alias("host"), page_key.alias("page"), digests.alias("subtrees")
        )
    )
    keys_df = digests_df.withColumn("subtree", explode("subtrees")).select(
        "page", subtree_key
    )
    matches_df = skew_aware_left_join(
        keys_df, templates.select(subtree_key, "subtree"), "key", spread_by="page"
    ).dropna()
    by_page_df = stage(
        matches_df.groupBy("page").agg(collect_set("subtree")).toDF(key_col, output_col)
    )

    candidates_df, unmatched_df = split_by_bloom_filter(
        pages, page_key, by_page_df.select(key_col)
    )
    joined_df = skew_aware_left_join(
        candidates_df.withColumn(key_col, page_key),
        by_page_df,
        key_col,
        spread_by="url",
    ).drop(key_col)
    return joined_df.union(unmatched_df.withColumn(output_col, null_array))


def _candidate_subtree_digests(html: str) -> list[int]:
    """Return digests of elements with text that passes the markup rules, or none if the page has article markup."""
    outline = Outline(html, BOILERPLATE_NAMES)
    content_mask, has_markup = article_blocks(outline)
    prefix_sums = [
        0,
        *accumulate(is_content and not has_markup for is_content in content_mask),
    ]
    return list(
        {
            element.digest
            for element in outline.elements
            if prefix_sums[element.stop] > prefix_sums[element.first]
        }
    )


def _extract_page_text(
    html: str, site_counts: dict[int, int], section_digests: set[int]
) -> str:
    outline = Outline(html, BOILERPLATE_NAMES)
    content_mask, has_markup = article_blocks(outline)
    line_threshold = max(
        _MIN_SHARE_OF_LINE * site_counts.get(_WHOLE_PAGE, 0),
        _MIN_PAGES_IN_ARTICLE if has_markup else 1,
    )

    def is_site_wide(element: Element) -> bool:
        return site_counts.get(element.digest, 0) >= (
            line_threshold if element.tag in _LINE_TAGS else 1
        )

    site_wide = list(filter(is_site_wide, outline.elements))
    for elements in [
        *site_wide,
        *(elem for elem in outline.elements if elem.digest in section_digests),
    ], site_wide:
        keep_mask = [
            content and not templated
            for content, templated in zip(content_mask, outline.covered(elements))
        ]
        if any(keep_mask):
            return "\n".join(compress(outline.blocks, keep_mask))
    return "\n".join(compress(outline.blocks, content_mask))
