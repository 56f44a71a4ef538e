"""Column expressions for parsing URLs and extracting the URL aliases that a page declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from tillwise.llm.documents import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*+)"
)
_CANONICAL_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?\s*canonical\b"""
_REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']*)"""
_REFRESH_URL_PATTERN = r"""(?i)[\s;,]url\s*=\s*["']?([^\s"']*)"""


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased, or empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalise a URL by dropping its scheme, user info, default port and fragment. Return null if it has no host."""
    host = regexp_replace(extract_host(url), r"^.*@|\.?(?::(?:80|443)?)?\z", "")
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(lit("://"), nullif(host, lit("")), path, _extract_url_part(url, 3))


def extract_aliases(url: Column, html: Column) -> Column:
    """Return the absolute targets of a page's canonical links and refresh redirects, ignoring comments and scripts."""

    def extract_target(tag: Column) -> Column:
        canonical = when(
            tag.rlike(_CANONICAL_PATTERN), regexp_extract(tag, _HREF_PATTERN, 1)
        )
        return canonical.when(
            tag.rlike(_REFRESH_PATTERN), regexp_extract(tag, _REFRESH_URL_PATTERN, 1)
        )

    targets = F.filter(
        transform(regexp_extract_all(html, lit(_TAGS_PATTERN), 0), extract_target),
        lambda link: link != "",
    )
    return transform(
        targets, lambda link: resolve_url(url, replace(link, lit("&amp;"), lit("&")))
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``, omitting the scheme. Return null for fragment-only and non-web links."""
    origin, link_path = concat(
        lit("://"), _extract_url_part(base_url, 1)
    ), regexp_extract(link, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    path = when(link.startswith("/"), link_path).otherwise(
        concat(base_dir, lit("/"), link_path)
    )
    return (
        when(
            link.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"),
            regexp_replace(link, r"^[^/]*", ":"),
        )
        .when(link.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#)"), None)
        .when(link.startswith("?"), concat(origin, extract_path(base_url), link))
        .otherwise(
            concat(
                origin, _remove_dot_segments(path), regexp_replace(link, r"^[^?#]*", "")
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
