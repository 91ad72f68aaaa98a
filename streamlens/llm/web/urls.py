"""Column expressions for parsing URLs. Components are empty if the URL is null or lacks ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike, as_column

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[^=&]*|gclid|fbclid)=[^&]*&?"


def extract_host(url: ColumnLike) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: ColumnLike) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_url(url: ColumnLike) -> Column:
    """Normalize a URL by removing its scheme, default port, tracking parameters and fragment.

    Returns null for a URL without a host.
    """
    host = F.regexp_replace(extract_host(url), r":(?:80|443)\z", "")
    path = F.when(extract_path(url) == "", "/").otherwise(extract_path(url))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.when(host != "", F.concat(host, path, query))


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL, following RFC 3986."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    ref_path = F.regexp_extract(reference, r"^[^?#]*", 0)
    query_and_fragment = F.substr(reference, F.length(ref_path) + 1)
    base_dir = F.coalesce(
        F.regexp_substr(extract_path(base), F.lit(r"(?s)^.*/")), F.lit("/")
    )
    path = F.when(ref_path.startswith("/"), ref_path).otherwise(
        F.concat(base_dir, ref_path)
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.regexp_extract(base, "^[^:]*:", 0), reference),
        )
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .when(ref_path == "", base)
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _extract_url_part(url: ColumnLike, group_idx: int) -> Column:
    text = F.coalesce(as_column(url), F.lit(""))
    return F.regexp_extract(text, r"://([^/?#]*)([^?#]*)([^#]*)", group_idx)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
