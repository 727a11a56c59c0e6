"""Extract the main text of web pages by comparing pages from the same host."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.llm.columns import row_key, encode_utf8
from reelmart.llm.wrappers import extract_main_texts
from reelmart.operators.rows import first_per_key
from reelmart.operators.skew import HotKeys, lookup_join, salted_join

PAGES_PER_COHORT = 32

# Duplicate rows share a cohort. Above roughly this many, deduplicate before grouping to avoid skew.
_MAX_REPEATS = 1000


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL (scheme optional), or an empty string if it has none."""
    pattern = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1))


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    url: str = "url",
    id_column: str = "page_id",
    cohort_pages: int = PAGES_PER_COHORT,
) -> DataFrame:
    """Return each row's id, URL and ``text``, the main content with boilerplate removed.

    A host's pages are hash-partitioned into cohorts of about ``cohort_pages``, and wrapper
    induction runs per cohort. Every page is therefore aligned and shuffled only once, and a host of
    any size is distributed evenly across tasks.

    A page that has no host, or is its host's only page, is extracted from its markup alone. Null or
    empty HTML yields an empty text; malformed or very long HTML is parsed in full. Duplicate rows
    and rows with a null id are all returned, and duplicate pages do not cause their content to be
    treated as template. A heavily duplicated row is parsed only once.
    """
    df = pages.select(
        F.col(id_column).alias("id"),
        F.col(url).alias("url"),
        encode_utf8(html).alias("html"),
        extract_host(F.col(url)).alias("host"),
    )
    if not HotKeys(df, ["id"], _MAX_REPEATS):
        return _extract_by_cohort(df, cohort_pages).toDF(id_column, url, "text")
    keyed_df = df.withColumn("id", row_key(df, "id"))
    texts_df = _extract_by_cohort(
        first_per_key(keyed_df, ["id"], ["id"]), cohort_pages
    ).drop("url")
    joined_df = salted_join(keyed_df.select("id", "url"), texts_df, ["id"])
    return joined_df.select("id.id", "url", "text").toDF(id_column, url, "text")


def _extract_by_cohort(df: DataFrame, cohort_pages: int) -> DataFrame:
    """Group rows of ``id, url, html, host`` into cohorts and extract ``id, url, text``."""
    cohort_counts_df = df.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("n_cohorts")
    )
    joined_df = lookup_join(
        df, cohort_counts_df.filter(F.col("n_cohorts") > 1), ["host"], "left"
    )
    row_hash = F.xxhash64("id", "url", "html")
    cohort = F.when(F.col("host") == "", row_hash).otherwise(
        F.pmod(row_hash, F.col("n_cohorts"))
    )

    schema = StructType([df.schema["id"], df.schema["url"]]).add("text", "string")
    cohorts = joined_df.select(*df.columns, cohort.alias("cohort")).groupBy(
        "host", "cohort"
    )
    return cohorts.applyInArrow(_extract_cohort, schema)


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    # Sort for determinism: the wrapper depends on page order, which a shuffle does not preserve.
    cohort = cohort.sort_by("html")
    texts = extract_main_texts(
        [page.decode(errors="replace") for page in cohort["html"].to_pylist()]
    )
    return cohort.select(["id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
