"""Jobs that learn fallback selectors for parsing detail pages after the site renames its markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import details
from jobledger.operators.crawl import Crawl
from jobledger.settings import DEFAULTS, SITE, SearchDefaults, SiteProfile
from jobledger.sources.scratch import resolve_output_folder
from jobledger.stores.selectors import SelectorStore


def learn_markers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Learn field selectors for pages with missing markers, and report how many pages support each selector.

    Adds to `learned_selectors`, which the main job uses when `learned_markers` is enabled.
    """
    crawl = Crawl.read(spark, data_dir, site, defaults)
    store = SelectorStore(spark, resolve_output_folder(spark, out_dir))
    return store.learn(
        details.get_fetched_pages(crawl.captures, site), crawl.listings, site
    )


def learned_detail_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    site: SiteProfile = SITE,
    defaults: SearchDefaults = DEFAULTS,
) -> DataFrame:
    """Extract the six fields of every detail page, falling back to learned selectors when markers do not match."""
    crawl = Crawl.read(spark, data_dir, site, defaults)
    store = SelectorStore(spark, resolve_output_folder(spark, out_dir))
    return store.learn_and_extract(
        details.get_fetched_pages(crawl.captures, site), crawl.listings, site
    )
