"""Line dedup by site-relative frequency.

Menus, notices and footers repeat on much of a site, while prose doesn't. For
each site, the pages that contain a line are divided by the site's pages; lines
above ``ratio`` are boilerplate there and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driveline.llm.store import written
from driveline.sources.tables import load

#: A line on a larger share of a site's pages is boilerplate.
RATIO = 0.01
#: Fewer pages than this never make a line boilerplate, so that small sites keep their text.
MIN_PAGES = 8


def line_keys(text: Column) -> Column:
    """A 64-bit key for each line; lines that differ only in outer blanks are equal."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.xxhash64(F.trim(x)))


def boilerplate(docs: DataFrame, site: str, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): for each site that has any, a map from the key of each boilerplate line to the first doc_id with it.

    Pages with the same text count once, so that copies of a page don't turn its
    prose into boilerplate. A site with pages of L lines on average has at most
    L / ratio such lines, so a map stays small however large the site is.
    """
    blank = F.xxhash64(F.lit(""))
    pages = docs.where("text is not null").select(F.col(site).alias("site"), "doc_id", F.xxhash64("text").alias("page"), line_keys(F.col("text")).alias("keys"))
    lines = pages.select("site", "doc_id", "page", F.explode(F.array_distinct("keys")).alias("line")).where(F.col("line") != blank)
    on_page = lines.groupBy("site", "line", "page").agg(F.min("doc_id").alias("first"))
    counts = on_page.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"), F.min("first").alias("first")).where(F.col("pages") >= min_pages)
    copies = docs.where("text is not null").groupBy(F.col(site).alias("_site"), F.xxhash64("text").alias("page")).agg(F.lit(1).alias("one"))
    totals = copies.groupBy("_site").agg(F.count(F.lit(1)).alias("all_pages"))
    common = counts.join(totals, F.col("site").eqNullSafe(F.col("_site"))).where(F.col("pages") > ratio * F.col("all_pages"))
    return common.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("line", "first"))).alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, min_pages: int = MIN_PAGES, keep_first: bool = False) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``dropped_lines`` counted; no row is lost.

    ``keep_first`` leaves each line on the first page that has it, so that no
    passage vanishes from the corpus. Null texts stay null, null sites form one
    site, repeated rows are treated alike, and a page of nothing but boilerplate
    keeps an empty text. An input column named dropped_lines is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "dropped_lines"]
    found = written(boilerplate(docs, site, ratio, min_pages), "boilerplate").withColumnRenamed("site", "_site").withColumnRenamed("lines", "_lines")
    joined = docs.select(*columns).join(found, F.col(site).eqNullSafe(F.col("_site")), "left")

    def stays(line: Column) -> Column:
        key = F.xxhash64(F.trim(line))
        unknown = ~F.map_contains_key("_lines", key)
        return unknown | F.try_element_at("_lines", key).eqNullSafe(F.col("doc_id")) if keep_first else unknown

    kept = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), F.filter(F.split("text", "\n", -1), stays)))
    dropped = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)) - F.size("_kept"))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text")
    return kept.select(*[text if c == "text" else F.col(c) for c in columns], dropped.alias("dropped_lines"))


def site_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a hundredth of its pages."""
    return drop_boilerplate(load(spark, tables_dir, "documents"))
