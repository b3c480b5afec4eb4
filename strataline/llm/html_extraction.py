"""Extract the main text of web pages by inducing one wrapper per host from all its pages and applying it to each."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from strataline.llm.corpus import is_broadcastable
from strataline.llm.dom import parse_page
from strataline.llm.slots import Template, extract_main_blocks
from strataline.llm.text import text_or_empty
from strataline.llm.wrappers import (
    CONSTANT_HOST_RATIO,
    CONSTANT_NODE_RATIO,
    CONSTANT_STORY_RATIO,
    MIN_STORIES_FOR_CONSTANT,
    Wrapper,
    merge_wrappers,
    get_field_label,
    iter_leaves_with_paths,
    hash_texts,
    story_signature,
)
from strataline.operators.joins import join_summary, salted_join
from strataline.sources.storage import materialize

# Approximate number of trees merged per group. Larger hosts are salted (the `lane` column) and merged in rounds.
TREES_PER_SALT = 64
WRAPPERS_PER_BATCH = 256

_BLOCKS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "texts": pa.list_(pa.string())})
)
_FIELDS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "opening": pa.string(), "text": pa.string()})
)
_PAGE_SUMMARY_TYPE = pa.struct(
    {
        "story": pa.string(),
        "wrapper": pa.string(),
        "blocks": _BLOCKS_TYPE,
        "fields": _FIELDS_TYPE,
    }
)


def extract_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _summarize_page(html: str) -> tuple:
    page = parse_page(html)
    hashes_by_path = {}
    fields = set()
    for path, leaf in iter_leaves_with_paths(page):
        hashes_by_path.setdefault(path, set()).update(
            hash_texts(block.text) for block in leaf.blocks
        )
        if label := get_field_label(leaf):
            fields.add((path, hash_texts(label), hash_texts(leaf.blocks[0].text)))
    blocks = [(path, sorted(hashes)) for path, hashes in hashes_by_path.items()]
    return (
        story_signature(page),
        Wrapper.of_page(page).prune().to_json(),
        blocks,
        sorted(fields),
    )


def _summarize_pages(html: pa.Array) -> pa.Array:
    return pa.array(
        [_summarize_page(page.as_py()) for page in html], _PAGE_SUMMARY_TYPE
    )


def _collect_sorted_string(column: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_list(column)), " ")


def _find_frequent_paths(stories: DataFrame, host_sizes: DataFrame) -> DataFrame:
    """Return each `host` and `path` frequent enough to hold template text, with counts `with_path` and `n_pages`."""
    paths = stories.select("host", F.explode("blocks.path").alias("path")).groupBy(
        "host", "path"
    )
    paths = join_summary(
        paths.agg(F.count("*").alias("with_path")), host_sizes, ["host"]
    )
    return materialize(
        paths.where(F.col("with_path") >= CONSTANT_HOST_RATIO * F.col("n_pages"))
    )


def _find_constant_blocks(stories: DataFrame, paths: DataFrame) -> DataFrame:
    """Return per `host` the blocks that most stories (`constants`) or nearly all (`refrains`) repeat at one path."""
    blocks = stories.select("host", F.inline("blocks"))
    count = F.col("count")
    text_counts = (
        blocks.select("host", "path", F.explode("texts").alias("text"))
        .groupBy("host", "path", "text")
        .count()
    )
    frequent = join_summary(
        text_counts.where(count > 1), paths, ["host", "path"]
    ).where(count >= CONSTANT_HOST_RATIO * F.col("n_pages"))
    ratio = count / F.col("with_path")
    block_key = F.concat("path", "text")
    strict_constant = F.when(
        (ratio >= CONSTANT_STORY_RATIO) & (count >= MIN_STORIES_FOR_CONSTANT), block_key
    )
    by_host = frequent.where(ratio >= CONSTANT_NODE_RATIO).groupBy("host")
    return by_host.agg(
        _collect_sorted_string(block_key).alias("constants"),
        _collect_sorted_string(strict_constant).alias("refrains"),
    )


def _find_field_labels(summaries: DataFrame, paths: DataFrame) -> DataFrame:
    """Return per `host` the leading words shared by most distinct texts at a path, including recrawls of a story."""
    fields = (
        summaries.select("host", F.inline("fields"))
        .distinct()
        .groupBy("host", "path", "opening")
        .count()
    )
    most_common = F.max_by("opening", "count").alias("opening"), F.max("count").alias(
        "count"
    )
    labels = fields.groupBy("host", "path").agg(
        *most_common, F.sum("count").alias("n_texts")
    )
    labels = labels.where(
        F.col("count") >= F.greatest(F.lit(2), CONSTANT_NODE_RATIO * F.col("n_texts"))
    )
    by_host = labels.join(paths, ["host", "path"]).groupBy("host")
    return by_host.agg(
        _collect_sorted_string(F.concat("path", "opening")).alias("labels")
    )


def _merge_salted_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the wrappers for each host and salt into one. The input must be sorted by `host` and `lane`."""

    def merge_group(host: str, salt: int, rows: Iterable[dict]) -> dict:
        wrapper = reduce(
            merge_wrappers, (Wrapper.from_json(row["wrapper"]) for row in rows)
        )
        return {"host": host, "lane": salt, "wrapper": wrapper.to_json()}

    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        lambda row: (row["host"], row["lane"]),
    )
    wrappers = (merge_group(*key, rows) for key, rows in groups)
    while chunk := list(islice(wrappers, WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def induce_wrappers(
    pages: DataFrame, trees_per_salt: int = TREES_PER_SALT
) -> DataFrame:
    """Induce the `Template` columns for each `host` from `url` and `html`. The result is reusable for later crawls.

    The wrapper is JSON of bounded size. Constants are counted over all blocks, regardless of page width or size. Only
    page summaries are shuffled: labels, text lengths and text hashes. Pages are deduplicated by title, headline and
    longest block, so recrawls of a story do not make its text look constant. Salts and merge order depend only on the
    summaries, so the wrappers are independent of the input partitioning.
    """
    summary = F.arrow_udf(_summarize_pages, from_arrow_type(_PAGE_SUMMARY_TYPE))(
        text_or_empty("html")
    ).alias("outline")
    summaries = (
        pages.select(extract_host("url"), "html")
        .dropna(subset="host")
        .select("host", summary)
    )
    summaries = materialize(summaries.select("host", "outline.*"))
    stories = summaries.groupBy("host", "story").agg(
        F.min(F.struct("wrapper", "blocks")).alias("first")
    )
    stories = materialize(stories.select("host", "story", "first.*"))
    host_sizes = materialize(stories.groupBy("host").agg(F.count("*").alias("n_pages")))
    paths = _find_frequent_paths(stories, host_sizes)
    template_texts = _find_constant_blocks(stories, paths).join(
        _find_field_labels(summaries, paths), "host", "full"
    )
    salted_hosts = host_sizes.select(
        "host", F.ceil(F.col("n_pages") / trees_per_salt).alias("n")
    ).where("n > 1")
    n_salts = salted_hosts.agg(F.max("n")).first()[0] or 1
    salt = F.pmod("draw", F.coalesce("n", F.lit(1)))
    trees = stories.select("host", "wrapper", F.xxhash64("story").alias("draw"))
    trees = join_summary(trees, salted_hosts, ["host"], "left")
    while True:
        salted = trees.select("host", salt.alias("lane"), "wrapper").repartition(
            "host", "lane"
        )
        ordered = salted.sortWithinPartitions("host", "lane", F.xxhash64("wrapper"))
        trees = materialize(
            ordered.mapInArrow(
                _merge_salted_wrappers, "host string, lane long, wrapper string"
            )
        )
        if n_salts == 1:
            return materialize(trees.drop("lane").join(template_texts, "host", "left"))
        salt = F.floor(F.col("lane") / trees_per_salt)
        n_salts = math.ceil(n_salts / trees_per_salt)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page, where `text` is the article's blocks separated by blank lines.

    Null or empty `html` produces empty text, and malformed markup is parsed on a best-effort basis. A page with no
    host, or the only page of its host, has no template and is extracted from its own markup alone. Pages are never
    truncated, and article candidates that tie on weight are all kept. Null ids and duplicate rows pass through, extra
    columns are ignored, and empty input returns no rows.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_template = lru_cache(WRAPPERS_PER_BATCH)(Template.from_stored)

        def extract_page_text(html: pa.Scalar, *template_fields: pa.Scalar) -> str:
            return "\n\n".join(
                extract_main_blocks(
                    parse_page(html.as_py()),
                    load_template(*(value.as_py() for value in template_fields)),
                )
            )

        for batch in batches:
            texts = list(
                map(
                    extract_page_text,
                    *batch.select(["html", *Template._fields]).columns,
                )
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    url = F.col("url").cast("string")
    rows = pages.select(
        F.col("page_id").cast("long"),
        url,
        extract_host(url),
        text_or_empty("html").alias("html"),
    )
    if is_broadcastable(
        wrappers, F.octet_length(F.concat_ws("", "host", *Template._fields))
    ):
        rows = rows.join(F.broadcast(wrappers), "host", "left")
    else:
        rows = salted_join(rows, wrappers, ["host"], "left", limit=20_000)
    return rows.drop("host").mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
