"""Helpers for building URLs, stripping object ids and masking API keys."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring

from perigee.functions.sql import quoted

# Length of the prefix before the object id in the feed's page and API URLs.
PAGE_PREFIX_LENGTH = 55
API_PREFIX_LENGTH = 36

_API_KEY = r"""api_key=[^&'"\s]*"""
_API_KEY_IN_JSON = r"""api_key=(?:[^&'"\s\\]++|\\[/u])*+"""


def build_link_sql(pattern: str, id_col: str) -> str:
    """Build SQL that replaces `{id}` in `pattern` with the value of `id_col`; null for null ids."""
    if "{id}" not in pattern:
        raise ValueError(f"link pattern has no {{id}} placeholder: {pattern}")
    return f"replace({quoted(pattern)}, {quoted('{id}')}, CAST({id_col} AS STRING))"


def page_prefix(url: Column) -> Column:
    """Strip the object id from a page URL."""
    return substring(url, 1, PAGE_PREFIX_LENGTH)


def api_prefix(url: Column) -> Column:
    """Strip the object id and API key from an API URL."""
    return substring(url, 1, API_PREFIX_LENGTH)


def mask_api_keys(text: Column) -> Column:
    """Replace every API key echoed back by a service with `***`."""
    return regexp_replace(text, _API_KEY, "api_key=***")


def mask_api_keys_in_json(text: Column) -> Column:
    """Mask API keys without splitting escape sequences such as `\\"`, keeping the JSON valid."""
    return regexp_replace(text, _API_KEY_IN_JSON, "api_key=***")
