"""Column expressions that split crawled URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlink.functions.text import once

_AUTHORITY = r"^(https?://)([^/?#]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_http(url) -> Column:
    """True if the URL begins with ``http://`` or ``https://`` (case-sensitive)."""
    u = _col(url)
    return u.startswith("http://") | u.startswith("https://")


def url_authority(url) -> Column:
    """Text after ``://`` up to the first ``/``, ``?`` or ``#``; keeps case, port and user info.

    Null for non-HTTP URLs and for an empty authority.
    """
    return once(F.regexp_extract(_col(url), _AUTHORITY, 2), lambda auth: F.when(is_http(url) & (auth != ""), auth))


def base_url(url) -> Column:
    """Scheme, ``://`` and authority; null when the authority is empty or absent."""
    # Null for a null authority.
    return F.concat(F.regexp_extract(_col(url), _AUTHORITY, 1), url_authority(url))
