"""URL helpers for search and detail pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, when

from jobledger.functions.columns import to_column
from jobledger.functions.text import blank_to_null
from jobledger.settings import SITE, SiteProfile

_PAGE_PARAMETER = "?page="


def search_url(
    query: Column | str,
    page: Column | str,
    daterange: Column | str,
    site: SiteProfile = SITE,
) -> Column:
    """Build the URL of a search results page. `query` is a URL path and is not escaped."""
    return concat(
        lit(f"{site.base_url}/"),
        query,
        lit(_PAGE_PARAMETER),
        to_column(page).cast("string"),
        lit("&daterange="),
        to_column(daterange).cast("string"),
    )


def is_search_url(url: Column | str) -> Column:
    """Return true for any URL that `search_url` can produce."""
    return to_column(url).contains(_PAGE_PARAMETER)


def job_url(job_id: Column | str, site: SiteProfile = SITE) -> Column:
    """Build the URL of a job's detail page; null for a null or empty ID."""
    return concat(lit(site.job_url_prefix), blank_to_null(job_id))


def is_job_url(url: Column | str, site: SiteProfile = SITE) -> Column:
    """Return true for any URL that `job_url` can produce."""
    return to_column(url).startswith(site.job_url_prefix) & (
        to_column(url) != site.job_url_prefix
    )


def extract_job_id(url: Column | str, site: SiteProfile = SITE) -> Column:
    """Extract the job ID from a URL that satisfies `is_job_url`."""
    return substr(to_column(url), lit(len(site.job_url_prefix) + 1))


def page_kind(url: Column | str, site: SiteProfile = SITE) -> Column:
    """Classify a URL as 'detail', 'search' or 'other'."""
    return (
        when(to_column(url).startswith(site.job_url_prefix), "detail")
        .when(is_search_url(url), "search")
        .otherwise("other")
    )
