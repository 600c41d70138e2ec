"""Column expressions for parsing and normalizing URLs and extracting a page's aliases from its HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"\A(?:utm_\w*|fbclid|gclid|msclkid)(?:=|\z)"

# Also matches comments and scripts, so that tags inside them are skipped.
_LINK_OR_META = r"""(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"""


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing ASCII only. Empty if absent."""
    return F.translate(
        _extract_or_empty(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`). Empty if absent."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def address(url: Column | str) -> Column:
    """Normalize a URL by stripping the parts that servers commonly redirect away. Return null if it has no host.

    Strips the scheme, `www.`, a default port, a trailing slash or index file, tracking parameters and the fragment.
    """
    host = F.regexp_replace(
        F.nullif(extract_host(url), F.lit("")), r"\Awww\.|:(?:80|443)\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(?:index\.html?)?\z", "")
    parameters = F.split(_extract_or_empty(url, r"://[^?#]*\?([^#]*)"), "&")
    query = F.array_join(
        F.filter(parameters, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)), "&"
    )
    return F.concat(host, path, F.regexp_replace(query, r"(?s)\A(?=.)", "?"))


def extract_aliases(url_col: str, html_col: str) -> Column:
    """Extract the targets of a page's canonical links and meta refresh tags as absolute URLs."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)\Alink") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.rlike(r"(?i)\Ameta") & (
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
            1,
        )
        raw_target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.filter(
        F.regexp_extract_all(html_col, F.lit(_LINK_OR_META), 1), lambda tag: tag != ""
    )
    targets = F.filter(
        F.transform(tags, extract_target), lambda reference: reference != ""
    )
    return F.transform(targets, lambda reference: resolve(F.col(url_col), reference))


def resolve(base: Column, reference: Column) -> Column:
    """Resolve a URL reference against the `base` URL."""
    origin, page_url = _extract_or_empty(
        base, r"(?s)\A(.*?://[^/?#]*)"
    ), _extract_or_empty(base, r"(?s)\A(.*?://[^?#]*)")
    base_dir = F.when(reference.startswith("/"), "").otherwise(
        _extract_or_empty(extract_path(base), r"(?s)\A(.*/)")
    )
    path = _remove_dot_segments(
        F.concat(base_dir, _extract_or_empty(reference, r"\A([^?#]*)"))
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(base, "://", 1), F.lit(":"), reference),
        )
        .when(
            reference.startswith("#"),
            F.concat(F.substring_index(base, "#", 1), reference),
        )
        .when(reference.startswith("?"), F.concat(page_url, reference))
        .otherwise(
            F.concat(origin, path, _extract_or_empty(reference, r"(?s)([?#].*)"))
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"((?:\A|/)\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.regexp_replace(terminated_path, r"\A/", ""), "/"),
        F.lit(""),
        apply_segment,
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))
