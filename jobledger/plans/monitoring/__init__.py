"""Monitoring for the site, the fetch proxy, the hosted model and pipeline runs."""
