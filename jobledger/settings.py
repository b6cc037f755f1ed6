"""Job board configuration and default search settings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class LearnedSelector(NamedTuple):
    """A fallback selector for a detail page field. Components set to None act as wildcards."""

    field_name: str
    tag: str | None
    attribute: str | None
    value: str | None


@dataclass(frozen=True)
class SiteProfile:
    """A job board's URL structure and the selectors used to extract data from its pages."""

    base_url: str = "https://jobs.example.com"
    job_path: str = "/id/job/"
    source_label: str = "JobBoard"

    # Variable and keys that locate the results embedded in a search page.
    state_variable: str = "window.SEEK_APOLLO_DATA"
    root_key: str = "ROOT_QUERY"
    search_key_prefix: str = "jobSearchV7("

    # HTML attribute and values that identify the fields on a detail page.
    marker_attribute: str = "data-automation"
    title_marker: str = "job-detail-title"
    company_marker: str = "advertiser-name"
    location_marker: str = "job-detail-location"
    work_type_marker: str = "job-detail-work-type"
    classifications_marker: str = "job-detail-classifications"
    description_marker: str = "jobAdDetails"
    description_tag: str = "div"
    # Fallbacks, tried in order when a field's marker has no match.
    learned_selectors: tuple[LearnedSelector, ...] = ()

    @property
    def job_url_prefix(self) -> str:
        return self.base_url + self.job_path


@dataclass(frozen=True)
class SearchDefaults:
    """Default values for null settings in a saved search."""

    query: str = "machine-learning-jobs"
    daterange: int = 1
    max_pages: int = 10


SITE = SiteProfile()
DEFAULTS = SearchDefaults()
