"""Column expressions for parsing logged URLs.

Logged URLs are often not valid URIs (relative, badly escaped, with a second '?'), so ``parse_url`` would reject
them. These expressions operate on the raw string and never fail.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL path conventions that identify the shop's page types.
PRODUCT_PATH_MARKER = "/p/"
SEARCH_SUFFIX = "/search"
CART_SUFFIX = "/cart"
CHECKOUT_SUFFIX = "/checkout"
CONFIRMATION_SUFFIX = "/checkout/thanks"

PAGE_TYPES = (
    "asset",
    "api",
    "product",
    "category",
    "search",
    "cart",
    "checkout",
    "account",
    "home",
    "other",
)
ASSET_EXTENSIONS = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "png",
    "svg",
    "webp",
    "woff",
    "woff2",
)

_ORIGIN_PATTERN = r"\Ahttps?://[^/]*"


def strip_query_string(url: Column | str) -> Column:
    """Return the URL without its query string."""
    return F.substring_index(url, "?", 1)


def extract_path(page: Column | str) -> Column:
    """Return the path of a page URL by stripping its origin."""
    return F.regexp_replace(page, _ORIGIN_PATTERN, "")


def extract_section(page: Column | str) -> Column:
    """Truncate a page URL or path after its first path segment."""
    return F.regexp_extract(page, rf"(?:{_ORIGIN_PATTERN})?/*[^/]*", 0)


def path_segments(page: Column | str) -> Column:
    """Return the non-empty path segments of a page URL, without decoding them."""
    return F.array_remove(F.split(extract_path(page), "/"), "")


def query_parameter(url: Column | str, name: str) -> Column:
    """Return the undecoded value of the first ``name=`` query parameter, or null if it is missing or empty."""
    value = F.regexp_extract(
        url, rf"(?s)\A[^?]*+\?(?:.*?&)??{re.escape(name)}=([^&]*)", 1
    )
    return F.when(F.contains(url, F.lit(f"{name}=")), F.nullif(value, F.lit("")))


def form_decode(value: Column) -> Column:
    """Decode a form-encoded value once. Return null for malformed escapes or invalid UTF-8."""
    decoded = F.try_url_decode(value)
    return F.when(
        ~value.rlike("%(?![0-9A-Fa-f]{2})")
        & ~decoded.contains("\N{REPLACEMENT CHARACTER}"),
        decoded,
    )


def normalize_search_term(text: Column) -> Column:
    """Lowercase and trim a search term and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), " +", " ")), F.lit(""))


def extract_product(page: Column | str) -> Column:
    """Return the product identifier from a product page URL, or null for other pages."""
    return F.nullif(F.get(F.split(page, PRODUCT_PATH_MARKER, 2), 1), F.lit(""))


def is_product(page: Column | str) -> Column:
    return F.contains(page, F.lit(PRODUCT_PATH_MARKER))


def is_confirmation(page: Column | str) -> Column:
    return F.endswith(page, F.lit(CONFIRMATION_SUFFIX))


def is_home(page: Column | str) -> Column:
    return F.rlike(page, F.lit(r"\A(?:https?://[^/]+)?/\z"))


def classify_page(page: Column) -> Column:
    """Classify a page URL as one of `PAGE_TYPES`."""
    return (
        F.when(F.substring_index(page, ".", -1).isin(*ASSET_EXTENSIONS), "asset")
        .when(page.contains("/api/"), "api")
        .when(is_product(page), "product")
        .when(page.contains("/c/"), "category")
        .when(page.endswith(SEARCH_SUFFIX), "search")
        .when(page.endswith(CART_SUFFIX), "cart")
        .when(page.contains(CHECKOUT_SUFFIX), "checkout")
        .when(page.contains("/account/"), "account")
        .when(is_home(page), "home")
        .otherwise("other")
    )


def query_parameter_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of `query_parameter` for the ``url`` column."""
    params_sql = "string_split(url[length(split_part(url, '?', 1)) + 2:], '&')"
    return f"nullif(list_filter({params_sql}, lambda item: starts_with(item, '{name}='))[1][{len(name) + 2}:], '')"
