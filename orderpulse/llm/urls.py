"""Column expressions for parsing, normalizing and resolving URLs, and for extracting URL aliases from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"

# Also matches comments and scripts so that tags inside them are skipped.
_LINK_OR_META_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL so that variants that typically redirect to each other share a key; null if it has no host.

    Strips the scheme, credentials, ``www.``, default ports, a trailing slash or index page, tracking parameters
    and the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.html?)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL and return an absolute URL."""
    scheme = F.regexp_extract(base, r"^(.*?:)//", 1)
    origin = F.concat(scheme, F.lit("//"), _extract_url_part(base, 1))
    path, suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.concat(F.regexp_replace(extract_path(base), "/[^/]*$", ""), F.lit("/"))
    full_path = F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(path == "", base)
        .otherwise(F.concat(origin, _remove_dot_segments(full_path), suffix))
    )


def declared_aliases(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        redirect_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, redirect_url
        )
        return F.nullif(
            F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&")), F.lit("")
        )

    tags = F.array_remove(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG_PATTERN), 1), ""
    )
    return F.array_compact(F.transform(tags, extract_target))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)[\s"']{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return F.regexp_replace(raw_value, r"""^["']|["']$""", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        appended = F.when(segment.isin(".", ""), acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )
        return F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", "")).otherwise(
            appended
        )

    trailing_slash = F.when(path.rlike(r"/\.{0,2}$"), "/").otherwise("")
    return F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), apply_segment), trailing_slash
    )
