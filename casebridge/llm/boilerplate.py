"""Line deduplication based on per-site frequency.

Menus, footers and notices are lines that repeat across many pages of a site. A threshold relative to
each site's page count detects them on small sites too, and keeps lines that are only common elsewhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    named_struct,
    posexplode,
    sequence,
    split,
    transform,
    try_parse_url,
    when,
)

from casebridge.llm.rows import fingerprint, row_key, unpack_doc, join_by_row_key
from casebridge.operators.relational import broadcast_if_small, join_lookup
from casebridge.workspace import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

# DuckDB SQL equivalent of `drop_boilerplate` with default arguments.
TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        place
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place, content <> ''
        AND count(DISTINCT doc_id) OVER same >= {MIN_PAGES}
        AND count(DISTINCT doc_id) OVER same / pages > {BOILERPLATE_RATIO} AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WINDOW same AS (PARTITION BY lines.source, content)
)
SELECT doc_id, source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
    count(line) AS n_lines, count(line) FILTER (dropped) AS n_dropped_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""


def url_host(url: str | Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _site_join_key(host: str | Column) -> Column:
    """Wrap the host in a struct to make the join key null-safe."""
    return named_struct(lit("host"), host)


def _trimmed_lines() -> Column:
    return transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))


def find_boilerplate_lines(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return each ``site`` and ``line`` fingerprint found on more than ``ratio`` of the site's pages.

    A line must also appear on at least ``min_pages`` pages, or small sites would lose all their text.
    Both counts use partial aggregation, so large sites and common lines do not cause skew.
    """
    site = _site_join_key(host).alias("site")
    frequent_lines = (
        docs.select(site, explode(array_distinct(_trimmed_lines())).alias("content"))
        .filter(col("content") != "")
        .groupBy("site", fingerprint("content").alias("line"))
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    site_totals = docs.groupBy(site).agg(count("*").alias("site_pages"))
    return join_lookup(frequent_lines, site_totals, ["site"]).filter(
        col("pages") / col("site_pages") > ratio
    )


def drop_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_dropped_lines``.

    Lines are trimmed for comparison, and blank lines are always kept. Every row counts as a page and
    is returned, including duplicates and rows without an ID. Pages with a null host form one site.
    Null text stays null, and text with all lines removed becomes empty. A line on exactly ``ratio``
    of the pages is kept. The two counts overwrite existing columns of the same name.
    """
    key = row_key(_site_join_key(host), "text")
    boilerplate = materialize(
        find_boilerplate_lines(docs, host, ratio, min_pages).select("site", "line")
    )
    lines = docs.select(key, _site_join_key(host).alias("site"), "text").select(
        "row", "site", posexplode(_trimmed_lines()).alias("place", "content")
    )
    lines = lines.select("row", "site", "place", fingerprint("content").alias("line"))
    matched_lines = join_lookup(
        lines, broadcast_if_small(boilerplate), ["site", "line"], "left_semi"
    )
    dropped_positions = matched_lines.groupBy("row").agg(
        collect_set("place").alias("dropped")
    )

    pages = join_by_row_key(docs, key, dropped_positions).withColumn(
        "lines", split("doc.text", "\n")
    )
    retained_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: get("lines", pos)), "\n"
    )
    return unpack_doc(
        pages,
        text=when(isnull("dropped"), col("doc.text")).otherwise(cleaned_text),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_dropped_lines=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
