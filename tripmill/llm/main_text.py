"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation is unreliable: a short article may appear next to a long blurb. Pages on
the same host share templates, so each page votes for the DOM path of its highest-scoring container.
Votes are aggregated per host, and a second pass extracts each page's text at the winning paths.

A number in a CSS class can be page-specific (post-731) or part of the template (col-8). Each vote
is therefore counted with and without numbers, and template numbers win because they recur.
"""

from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.expressions import url_host
from tripmill.llm.page_layout import Element, Page
from tripmill.llm.tasks import Batches, map_batches, slice_text_batches
from tripmill.operators.joins import join_group_figures
from tripmill.sources.workspace import materialize_as_parquet

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2


def _with_host(pages: DataFrame) -> DataFrame:
    string_columns = [F.col(name).cast("string") for name in ("url", "html")]
    return pages.select(
        F.col("page_id").cast("long"), *string_columns, url_host("url").alias("host")
    )


def _best_container(containers: list[Element]) -> Element | None:
    return max(containers, key=attrgetter("score"), default=None)


def _vote_on_paths(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches, "html"):
        best_containers = (
            _best_container(Page(html).containers())
            for html in batch["html"].to_pylist()
        )
        paths = [
            (best.path, best.exact_path) if best else ("", "")
            for best in best_containers
        ]
        yield pa.record_batch({"host": batch["host"], "paths": pa.array(paths)})


def consensus_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return ``n_pages`` and the winning ``paths`` and ``exact_paths`` per ``host`` with consensus.

    A path needs at least ``min_votes`` and ``min_share`` of the host's votes, so a host can have up
    to 1 / ``min_share`` templates. Paths are sorted by descending vote count, then by path. Pages
    without a host are excluded, and pages with no text in any container do not vote.
    """
    voting_pages = _with_host(pages).filter(F.col("host") != "").select("host", "html")
    vote_counts = materialize_as_parquet(
        map_batches(voting_pages, _vote_on_paths, "host string, paths array<string>")
        .select("host", F.posexplode("paths").alias("level", "path"))
        .groupBy("host", "level", "path")
        .agg(F.count("*").alias("votes")),
        "votes",
    )
    has_path = F.col("path") != ""
    is_normalized = F.col("level") == 0
    host_totals = vote_counts.groupBy("host").agg(
        F.sum(F.when(is_normalized, F.col("votes"))).alias("n_pages"),
        F.sum(F.when(is_normalized & has_path, F.col("votes"))).alias("all_votes"),
        F.count("*").alias("n_paths"),
    )
    has_enough_votes = F.col("votes") >= F.greatest(
        F.lit(min_votes), min_share * F.col("all_votes")
    )

    def rank_paths(level_filter: Column) -> Column:
        sort_key = F.struct(-F.col("votes"), "path")
        return F.sort_array(F.collect_list(F.when(level_filter, sort_key)))["path"]

    return (
        join_group_figures(vote_counts, host_totals, ["host"], size="n_paths")
        .filter(has_path & has_enough_votes)
        .groupBy("host", "n_pages")
        .agg(
            rank_paths(is_normalized).alias("paths"),
            rank_paths(~is_normalized).alias("exact_paths"),
        )
    )


def _extract_article(
    html: str | None, paths: Sequence[str] | None, exact_paths: Sequence[str] | None
) -> tuple[str, str | None, bool]:
    page = Page(html)
    containers = page.containers()
    matches = [element for element in containers if element.path in (paths or ())]
    exact_matches = [
        element for element in matches if element.exact_path in (exact_paths or ())
    ]
    # An exact match only overrides containers with the same normalized path, not other templates.
    resolved_paths = {element.path for element in exact_matches}
    other_matches = [
        element for element in matches if element.path not in resolved_paths
    ]
    best = _best_container(exact_matches + other_matches or containers)
    if best is None:
        return "", None, False
    return page.text_of(page.parts_of_article(best)), best.path, bool(matches)


def _extract_article_batches(batches: Batches) -> Batches:
    result_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )
    for batch in slice_text_batches(batches, "html"):
        inputs = (batch[name].to_pylist() for name in ("html", "paths", "exact_paths"))
        articles = list(map(_extract_article, *inputs))
        columns = [
            batch["page_id"],
            batch["url"],
            *pa.array(articles, result_type).flatten(),
        ]
        yield pa.record_batch(columns, ["page_id", "url", *result_type.names])


def extract_main_text(
    pages: DataFrame, consensus: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars``, ``path`` and ``by_consensus`` per page.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts,
    styles, markup and reader comments. Character references are decoded, and whitespace and block
    boundaries are collapsed to a single space.

    ``consensus`` is the output of ``consensus_paths``, computed from ``pages`` by default. A page
    with no host, or no text at any consensus path, falls back to its own highest-scoring container
    (the first on ties). Null or empty HTML yields empty text, and there is no limit on page length
    or nesting depth. Duplicate rows each vote and are all returned, null ids are preserved, and
    empty input gives an empty result.
    """
    consensus = consensus_paths(pages) if consensus is None else consensus
    # Salt empty hosts, which would otherwise all land in one task of a shuffle join.
    salted_host = F.concat(F.lit("/"), F.spark_partition_id().cast("string"))
    keyed_pages = _with_host(pages).withColumn(
        "host", F.coalesce(F.nullif("host", F.lit("")), salted_host)
    )
    pages_with_consensus = join_group_figures(
        keyed_pages, consensus, ["host"], size="n_pages", how="left"
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_batches(pages_with_consensus, _extract_article_batches, schema).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "path",
        "by_consensus",
    )
