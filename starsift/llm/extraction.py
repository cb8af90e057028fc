"""Main-text extraction from web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long, unmarked comment thread can outscore a short
article. Pages from the same host share templates, so each page votes for the path of its
top-scoring container. Spark aggregates the votes per host, and a second pass extracts each page's
text from a winning path.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from starsift.llm.html_page import Page
from starsift.llm.tasks import map_rows
from starsift.operators.balance import skew_join
from starsift.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
MIN_VOTES = 2
# Smoothing term added to the support denominator to down-weight paths seen on only a few pages.
OUTLIER_FACTOR = 5

# One row per page and path. `choice` is the path's 0-based rank, or null if it has no text.
CANDIDATE_PATH_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "digest": pa.binary(),
        "path": pa.string(),
        "choice": pa.int32(),
    }
)
EXTRACTED_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "path": pa.string(),
        "by_consensus": pa.bool_(),
    }
)


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each winning ``path`` per ``host`` with its ``support`` (higher is more reliable).

    A path wins if it ranks first on at least two pages and on at least half of the pages with body
    text at that path, so a host can have a winner for each template. The result can be saved and
    reused for new pages. Pages whose URL has no host are excluded from the vote.
    """
    return _select_winning_paths(_get_candidate_paths(pages))


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None, separator: str = "\n"
) -> DataFrame:
    """Extract each page's article as ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with ``separator``. A page with none of its host's ``consensus_paths`` falls back to its own
    top-scoring path. Each input row produces one output row, including duplicates. The text is
    empty and the path is null if the HTML is null, contains only boilerplate, or has no text at the
    consensus path and no article-like container elsewhere. ``pages`` is scanned twice and must
    return the same rows both times.
    """
    candidates = materialize(_get_candidate_paths(pages), "places")
    outliers = _find_outlier_pages(
        candidates,
        (
            _select_winning_paths(candidates)
            if consensus_paths is None
            else consensus_paths
        ),
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"), "url", "html", _page_digest().alias("digest")
    )
    is_confirmed = col("digest").isNotNull() & col("has_place").isNull()
    pages_with_choice = skew_join(keyed_pages, outliers, "digest", "left").withColumn(
        "choice", when(is_confirmed, 0).otherwise(col("choice"))
    )
    return map_rows(
        pages_with_choice.drop("digest"),
        partial(_extract_page_texts, separator=separator),
        EXTRACTED_TEXT_SCHEMA,
    )


def _extract_host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit(""))


def _page_digest() -> Column:
    """Hash the host and HTML into a join key, since page IDs may repeat. Null if either is null."""
    return unhex(sha2(concat(_extract_host(), lit(" "), "html"), 256))


def _get_candidate_paths(pages: DataFrame) -> DataFrame:
    valid_pages = pages.withColumn("host", _extract_host()).dropna(
        subset=["host", "html"]
    )
    return map_rows(
        valid_pages.select("host", _page_digest().alias("digest"), "html"),
        _iter_candidate_paths,
        CANDIDATE_PATH_SCHEMA,
    )


def _select_winning_paths(candidates: DataFrame) -> DataFrame:
    vote_counts = (
        candidates.dropna(subset="choice")
        .groupBy("host", "path")
        .agg(count_if(col("choice") == 0).alias("votes"), count("*").alias("ballots"))
    )
    votes = col("votes")
    page_count = col("ballots")
    winning_paths = vote_counts.filter((votes >= MIN_VOTES) & (2 * votes >= page_count))
    support = (votes / (page_count + OUTLIER_FACTOR)).alias("support")
    return materialize(winning_paths.select("host", "path", support), "host-paths")


def _find_outlier_pages(candidates: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Return the pages whose top-ranked path is not confirmed by consensus, keyed by ``digest``.

    ``choice`` is the rank of the highest-support consensus path where the page has text, if any.
    ``has_place`` indicates whether the page contains any consensus path. Excluding confirmed pages
    keeps the table small, which avoids shuffling HTML as long as it can be broadcast.
    """
    path_support = consensus_paths.select("host", "path", "support")
    is_consensus_path = col("support").isNotNull()
    sort_key = struct(-col("support"), "path", "choice")
    best_match = F.min(when(is_consensus_path & col("choice").isNotNull(), sort_key))
    page_choices = (
        skew_join(candidates, path_support, ["host", "path"], "left")
        .groupBy("digest")
        .agg(
            best_match["choice"].alias("choice"),
            bool_or(is_consensus_path).alias("has_place"),
        )
    )
    return materialize(page_choices.filter(~col("choice").eqNullSafe(0)), "outliers")


def _iter_candidate_paths(pages: Iterator[dict]) -> Iterator[dict]:
    for row in pages:
        page = Page(row["html"])
        rank_by_path = {path: rank for rank, path in enumerate(page.paths())}
        host, digest = row["host"], row["digest"]
        for path in page.places():
            yield {
                "host": host,
                "digest": digest,
                "path": path,
                "choice": rank_by_path.get(path),
            }


def _extract_page_texts(pages: Iterator[dict], separator: str) -> Iterator[dict]:
    for row in pages:
        page = Page(row["html"] or "")
        has_consensus = row["choice"] is not None
        path = (
            page.paths()[row["choice"]]
            if has_consensus
            else page.stand_in(bool(row["has_place"]))
        )
        yield {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": separator.join(page.blocks(path)) if path else "",
            "path": path,
            "by_consensus": has_consensus,
        }
