"""Build and parse URLs using templates. Keys are substituted without URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sharesift.settings import PAGE_KINDS, SiteConfig


def build_url(template: str, key: Column) -> Column:
    """Substitute the key for the template's ``{}`` placeholder."""
    prefix, suffix = template.split("{}")
    return F.concat(F.lit(prefix), key, F.lit(suffix))


def matches_template(template: str, url: Column) -> Column:
    """Check whether the URL matches the template. The prefix predicate is pushed down to the Parquet scan."""
    prefix, suffix = template.split("{}")
    if not suffix:
        return url.startswith(prefix)
    return (
        url.startswith(prefix)
        & url.endswith(suffix)
        & (F.length(url) >= len(prefix + suffix))
    )


def extract_url_key(template: str, url: Column) -> Column:
    """Extract the key from a URL that matches the template."""
    prefix, suffix = template.split("{}")
    return F.substring(url, len(prefix) + 1, F.length(url) - len(prefix + suffix))


def classify_page_url(site: SiteConfig, url: Column) -> Column:
    """Classify a URL as ``members``, ``figures``, ``company``, ``ratings`` or ``other``."""
    kinds = (
        F.when(matches_template(site.template(kind), url), kind) for kind in PAGE_KINDS
    )
    return F.coalesce(*kinds, F.lit("other"))
