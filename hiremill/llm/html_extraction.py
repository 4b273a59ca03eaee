"""Extract the main text of web pages by removing boilerplate repeated across a host.

Each host's pages are converted to streams of tag and word tokens. A suffix array over these streams finds
long substrings shared by distinct pages. Blocks covered by those substrings are boilerplate, and the article
is the run of unique blocks around the container that holds most of them.

Repetition alone is not enough, for two reasons. An article published twice is still an article, so within it
only text repeated across nearly the whole host is removed. Comments, rotating adverts and the menus of a
single-page host never repeat, so blocks are also removed when their markup identifies them as such.
"""

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from hiremill.llm import host_repeats
from hiremill.llm.columns import pack_rows, unpack_rows
from hiremill.llm.host_repeats import HostTotals, PageTokenStreams
from hiremill.llm.html_blocks import (
    FURNITURE,
    HEADLINE,
    LINK,
    TEXT,
    Block,
    parse_blocks,
)
from hiremill.llm.url_filter import url_host
from hiremill.operators.joins import measured
from hiremill.sources.workspace import materialise

MIN_TOKENS = 8
PAGES_PER_GROUP = 256

_BYTES_PER_GROUP = 16 * 1024 * 1024

# Fraction of a block's words that repeats must cover. Below 1 to tolerate a varying date or name in a notice.
_MIN_COVERED_SHARE = 0.8

# Text belongs to a host's template if it appears on at least this fraction, and this number, of distinct pages.
_MIN_TEMPLATE_SHARE = 0.8
_MIN_TEMPLATE_PAGES = 5

# Blocks shorter than this, such as an author or a date, may appear between a headline and the article body.
_MAX_BYLINE_CHARS = 80


def extract_main_text(
    pages: DataFrame, min_tokens: int = MIN_TOKENS, group_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Return all rows with `html` replaced by `text`: the article's blocks in page order, one per line.

    `repeated_chars` counts characters removed because repeats of at least `min_tokens` cover them.
    `marked_chars` counts the rest, removed because of their markup or for being outside the article. If a
    page's markup leaves only one candidate container, only the host's template counts as repeated.

    To limit skew, a host with more than `group_pages` pages is hash-partitioned into groups of about that size.
    Repeats are still counted across the whole host, so the result does not depend on the grouping.

    A null or empty page yields empty text. Pages without a host are treated as one host, and pages with
    identical html, including duplicate rows, count as one page. Long and malformed pages are parsed in full.
    Other columns pass through unless their names collide with an output column. Empty input gives empty output.
    """

    def find_required_cells(group: pa.Table) -> pa.Table:
        host, num_groups = (group[name][0].as_py() for name in ("host", "groups"))
        distinct_pages = _distinct_pages(group) if num_groups > 1 else {}
        is_counted = _counted_page_mask(group, distinct_pages)
        is_ambiguous = list(
            map(_has_multiple_candidate_containers, distinct_pages.values())
        )
        prefixes, page_counts, ambiguous_counts = PageTokenStreams(
            list(distinct_pages.values()), min_tokens
        ).holders(is_counted, is_ambiguous)
        # A prefix that reaches the template share across a host must reach it in at least one of its groups.
        may_be_template = page_counts >= max(
            1, math.floor(_MIN_TEMPLATE_SHARE * is_counted.sum())
        )
        return host_repeats.build_required_cells(
            host, num_groups, prefixes[may_be_template | (ambiguous_counts > 0)]
        )

    def list_prefixes(
        key: tuple[pa.Scalar, ...], group: pa.Table, required_cells: pa.Table
    ) -> pa.Table:
        # The cogroup also delivers cells to groups that were assigned no pages.
        host = key[0].as_py()
        group_id = key[1].as_py()
        num_groups = group["groups"][0].as_py() if len(group) else 1
        cells = required_cells["cells"].combine_chunks().flatten().to_numpy()
        distinct_pages = _distinct_pages(group) if len(cells) else {}
        prefixes, page_counts = PageTokenStreams(
            list(distinct_pages.values()), min_tokens
        ).holders(_counted_page_mask(group, distinct_pages))
        return host_repeats.build_prefix_lists(
            host, group_id, num_groups, cells, prefixes, page_counts
        )

    def extract_group(group: pa.Table, prefix_counts: pa.Table) -> pa.Table:
        distinct_pages = _distinct_pages(group)
        totals = HostTotals.of(
            group["distinct_pages"][0].as_py() or len(distinct_pages), prefix_counts
        )
        results_by_digest = dict(
            zip(
                distinct_pages,
                extract_page_texts(list(distinct_pages.values()), min_tokens, totals),
                strict=True,
            )
        )
        texts, repeated_chars, marked_chars = zip(
            *map(results_by_digest.get, group["digest"].to_pylist()), strict=True
        )
        return pa.table(
            {
                "row": group["row"],
                "text": texts,
                "repeated_chars": repeated_chars,
                "marked_chars": marked_chars,
            }
        )

    # All passes read the same columns from the same shuffle, so Spark parses and shuffles the pages only once.
    page_groups = (
        _assign_page_groups(pages, group_pages)
        .repartition("host", "group")
        .groupBy("host", "group")
    )
    required_cells = host_repeats.required_cells_by_group(
        page_groups.applyInArrow(
            find_required_cells, host_repeats.REQUIRED_CELLS_SCHEMA
        )
    )
    prefix_lists = page_groups.cogroup(
        required_cells.groupBy("host", "group")
    ).applyInArrow(list_prefixes, host_repeats.PREFIX_LISTS_SCHEMA)
    prefix_counts = host_repeats.merge_prefix_counts(prefix_lists).groupBy(
        "host", "group"
    )
    result_schema = StructType.fromDDL(
        "text string, repeated_chars long, marked_chars long"
    )
    row_field = pack_rows(pages.drop("html")).schema["row"]
    extracted = page_groups.cogroup(prefix_counts).applyInArrow(
        extract_group, StructType([row_field, *result_schema])
    )
    return unpack_rows(extracted, **{name: col(name) for name in result_schema.names})


def extract_page_texts(
    pages: Sequence[Sequence[Block]],
    min_tokens: int = MIN_TOKENS,
    totals: HostTotals | None = None,
) -> list[tuple[str, int, int]]:
    """Return (main text, repeated_chars, marked_chars) for each distinct page.

    If `totals` is omitted, `pages` is assumed to contain all of the host's pages.
    """
    streams = PageTokenStreams(pages, min_tokens)
    totals = totals or HostTotals(len(pages))
    page_counts = streams.sharing(totals)
    template_threshold = max(
        _MIN_TEMPLATE_PAGES, math.ceil(_MIN_TEMPLATE_SHARE * totals.distinct_pages)
    )
    is_repeated, is_template = (
        streams.covered(page_counts >= min_pages, _MIN_COVERED_SHARE)
        for min_pages in (2, template_threshold)
    )
    return [
        _build_main_text(
            page,
            is_repeated[offset : offset + len(page)],
            is_template[offset : offset + len(page)],
        )
        for page, offset in zip(pages, streams.first_blocks[:-1], strict=True)
    ]


def _assign_page_groups(pages: DataFrame, group_pages: int) -> DataFrame:
    """Pack each page, parse it into `blocks` and assign it to one `group` of its host's `groups`.

    Duplicate pages are flagged as `counted` in only one group.
    """

    @arrow_udf("binary")
    def page_blocks(html: pa.Array) -> pa.Array:
        return pa.array(
            [_compress_blocks(parse_blocks(page.as_py())) for page in html], pa.binary()
        )

    rows = pack_rows(
        pages,
        host=url_host(col("url")),
        digest=xxhash64("html"),
        lot=xxhash64("page_id", "url"),
    )
    html_bytes = F.sum(octet_length("row.html")).alias("size")
    distinct_pages = rows.groupBy("host", "digest").agg(
        F.min("lot").alias("first"), count("*").alias("copies"), html_bytes
    )
    distinct_pages = materialise(distinct_pages)
    num_groups = ceil(
        greatest(F.sum("copies") / group_pages, F.sum("size") / _BYTES_PER_GROUP)
    )
    hosts = distinct_pages.groupBy("host").agg(
        num_groups.alias("groups"), count("*").alias("distinct_pages")
    )
    large_hosts = measured(hosts.filter("groups > 1"))
    duplicates = distinct_pages.filter("copies > 1").select("host", "digest", "first")
    duplicates = measured(
        large_hosts.look_up(duplicates, ["host"], ["digest"], "left_semi")
    )

    rows = rows.withColumn("blocks", page_blocks(make_valid_utf8("row.html")))
    rows = large_hosts.look_up(
        rows.withColumn("row", col("row").dropFields("html")), ["host"], ["lot"]
    )
    rows = duplicates.look_up(rows, ["host", "digest"], ["lot"]).withColumn(
        "groups", coalesce("groups", lit(1))
    )
    group_columns = {
        "group": pmod("lot", "groups"),
        "counted": coalesce("first", "lot") == col("lot"),
    }
    return rows.withColumns(group_columns).drop("lot", "first")


def _distinct_pages(group: pa.Table) -> dict[int, tuple[Block, ...]]:
    compressed_pages = dict(
        zip(group["digest"].to_pylist(), group["blocks"].to_pylist(), strict=True)
    )
    return {
        digest: _decompress_blocks(page) for digest, page in compressed_pages.items()
    }


def _counted_page_mask(group: pa.Table, digests: Iterable[int]) -> np.ndarray:
    """Return a mask of the pages counted in this group, excluding duplicates counted in another group."""
    return np.isin(list(digests), group["digest"].filter(group["counted"]).to_numpy())


def _has_multiple_candidate_containers(blocks: Sequence[Block]) -> bool:
    """Return whether the article's container is ambiguous. If not, only template repeats affect the text."""
    return len({block.path for block in blocks if block.role != FURNITURE}) > 1


def _compress_blocks(blocks: Sequence[Block]) -> bytes:
    """Serialise and compress a page's blocks, since the shuffle codec compresses prose poorly."""
    return zlib.compress(json.dumps(blocks, ensure_ascii=False).encode(), level=1)


def _decompress_blocks(compressed: bytes) -> tuple[Block, ...]:
    return tuple(map(Block._make, json.loads(zlib.decompress(compressed))))


def _find_main_container(
    blocks: Sequence[Block], is_repeated: Sequence[bool], prose_indices: Sequence[int]
) -> str:
    """Return the path with the most text, weighted 4x each for being unique, in an <article> or under a headline."""
    scores: Counter[str] = Counter()
    headline_paths, follows_headline = set(), False
    for index in prose_indices:
        block = blocks[index]
        scores[block.path] += len(block.text) * (1 if is_repeated[index] else 4)
        if follows_headline or block.role == HEADLINE:
            headline_paths.add(block.path)
        follows_headline = block.role == HEADLINE or (
            follows_headline and len(block.text) < _MAX_BYLINE_CHARS
        )
    return max(
        scores,
        key=lambda path: scores[path]
        * 4 ** ((path in headline_paths) + ("/article." in path)),
    )


def _select_article_blocks(
    blocks: Sequence[Block], is_repeated: Sequence[bool], is_template: Sequence[bool]
) -> list[int]:
    """Return the indices of the article's blocks."""
    prose_indices = [
        index for index, block in enumerate(blocks) if block.role in (TEXT, HEADLINE)
    ]
    if not prose_indices:
        return []
    main_path = _find_main_container(blocks, is_repeated, prose_indices)
    main_indices = [index for index in prose_indices if blocks[index].path == main_path]
    # If even the main container is mostly template, the host repeats a single article, so keep it intact.
    is_mostly_template = (
        sum(
            len(blocks[index].text) * (1 if is_template[index] else -1)
            for index in main_indices
        )
        >= 0
    )
    article_match = re.match(r".*/article\.[^/]*/", main_path)
    article_path = article_match[0] if article_match else main_path

    def is_content(index: int) -> bool:
        block = blocks[index]
        if block.role == FURNITURE:
            return False
        if block.path.startswith(article_path):
            # A nested <article> is treated as a comment.
            return (
                is_mostly_template or not is_template[index]
            ) and "article." not in block.path[len(article_path) :]
        return block.role != LINK and not is_repeated[index]

    # Sibling containers of the same kind are sections of the article, but other <article> elements are teasers.
    section_indices = main_indices
    if not (article_match and article_path == main_path):
        section_indices = [
            index
            for index in prose_indices
            if blocks[index].path.rpartition("#")[0] == main_path.rpartition("#")[0]
        ]
    content_indices = list(filter(is_content, section_indices))
    start = max(
        (
            index
            for index in prose_indices
            if index <= content_indices[0] and blocks[index].role == HEADLINE
        ),
        default=content_indices[0],
    )
    start = start if is_content(start) else content_indices[0]
    end = content_indices[-1]
    scope_path = (
        article_path
        if article_match
        else commonprefix([blocks[start].path, main_path]).rpartition("/")[0] + "/"
    )
    while start and blocks[start - 1].path.startswith(article_path):
        start -= 1
    while (
        end + 1 < len(blocks)
        and blocks[end + 1].path.startswith(scope_path)
        and is_content(end + 1)
    ):
        end += 1
    return list(filter(is_content, range(start, end + 1)))


def _build_main_text(
    blocks: Sequence[Block], is_repeated: Sequence[bool], is_template: Sequence[bool]
) -> tuple[str, int, int]:
    article_indices = _select_article_blocks(blocks, is_repeated, is_template)
    is_covered = (
        is_repeated if _has_multiple_candidate_containers(blocks) else is_template
    )
    removed_chars: Counter[bool] = Counter()
    for index in set(range(len(blocks))).difference(article_indices):
        removed_chars[is_covered[index]] += len(blocks[index].text)
    return (
        "\n".join(blocks[index].text for index in article_indices),
        removed_chars[True],
        removed_chars[False],
    )
