"""Column expressions that extract text and metadata from HTML. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike

_REFRESH_TARGET_PATTERN = r"""(?i)url\s*=\s*['"]?([^'"]*)"""


def extract_main_text(html: ColumnLike) -> Column:
    """Strip tags, entities, scripts, styles, navigation and footers; sufficient for language ID."""
    content = _strip_elements(html, "script|style|nav|footer")
    return F.regexp_replace(content, r"<[^<>]*+>|&#?\w{1,10};", " ")


def extract_declared_language(html: ColumnLike) -> Column:
    """Return the language from the ``html`` tag or a ``content-language`` meta tag, else null."""

    def extract_language(tag: Column) -> Column:
        return F.when(
            tag.ilike("<html%"), _extract_attribute(tag, "(?:xml:)?lang")
        ).when(
            _extract_attribute(tag, "http-equiv").ilike("content-language"),
            _extract_attribute(tag, "content"),
        )

    languages = F.filter(
        F.transform(_extract_tags(html, "html|meta"), extract_language),
        lambda lang: lang != "",
    )
    return F.get(languages, 0)


def extract_alias_urls(html: ColumnLike) -> Column:
    """Return the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        raw_url = F.when(
            tag.ilike("<link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            tag.ilike("<meta%")
            & _extract_attribute(tag, "http-equiv").ilike("refresh"),
            refresh_url,
        )
        return F.replace(F.trim(raw_url), F.lit("&amp;"), F.lit("&"))

    return F.filter(
        F.transform(_extract_tags(html, "link|meta"), extract_target),
        lambda url: url != "",
    )


def _strip_elements(html: ColumnLike, tag_names: str) -> Column:
    """Strip comments and the named elements. If one is unclosed, strip to the end of the input."""
    pattern = rf"(?is)<(?:!--.*?(?:-->|\z)|({tag_names})\b.*?(?:</\1\s*>|\z))"
    return F.regexp_replace(html, pattern, " ")


def _extract_tags(html: ColumnLike, tag_names: str) -> Column:
    pattern = rf"(?i)<(?:{tag_names})\b[^<>]*+>"
    return F.regexp_extract_all(
        _strip_elements(html, "script|style"), F.lit(pattern), 0
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return F.regexp_extract(tag, rf"(?i)\s{name}\s*+=\s*+{value_pattern}", 1)
