"""Persistent storage for the selectors learned for a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import details, markers
from jobledger.settings import SITE, SiteProfile
from jobledger.sources.tables import Table


class SelectorStore:
    """Manages the `learned_selectors` table in a folder, which also reports where each field was found.

    Learning starts from the stored selectors, so a selector is retained even after no page uses its layout.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._selectors = Table(
            spark, f"{folder}/learned_selectors", markers.SELECTORS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return each field's selectors, with their support on the most recent training pages."""
        return self._selectors.read()

    def profile(self, site: SiteProfile = SITE) -> SiteProfile:
        """Return `site` with the stored selectors applied, if there are any."""
        return (
            markers.with_selectors(site, self.read())
            if self._selectors.exists()
            else site
        )

    def learn(
        self, pages: DataFrame, listings: DataFrame, site: SiteProfile = SITE
    ) -> DataFrame:
        """Add the selectors that `markers.learn_selectors` finds in `pages`, and return all stored selectors."""
        return self._selectors.replace(
            markers.learn_selectors(pages, listings, self.profile(site))
        )

    def learn_and_extract(
        self, pages: DataFrame, listings: DataFrame, site: SiteProfile = SITE
    ) -> DataFrame:
        """Run `learn`, then return each page's `run_id`, `job_id` and six fields using the stored selectors."""
        self.learn(pages, listings, site)
        fields = details.extract_fields("html", self.profile(site)).alias("detail")
        return pages.select("run_id", "job_id", fields).select(
            "run_id", "job_id", "detail.*"
        )
