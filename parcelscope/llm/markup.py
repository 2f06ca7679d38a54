"""Column expressions for parsing HTML pages and URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts, styles, comments, tags and character references. Unclosed markup matches to end of input.
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^>]*+>?)|&#?\w{1,32};"
_LANGUAGE_ATTRIBUTE = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})\b"""
_LANGUAGE_META = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})\b"""
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_visible_text(html: Column | str) -> Column:
    """Return a page's visible text, replacing each markup match with a space."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Return the language code from `<html>`, falling back to `<meta>`, or null if undeclared."""
    codes = [
        F.regexp_extract(html, x, 1) for x in (_LANGUAGE_ATTRIBUTE, _LANGUAGE_META)
    ]
    return F.lower(F.coalesce(*[F.nullif(code, F.lit("")) for code in codes]))


def extract_host(url: Column | str) -> Column:
    """Return the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased, or "" if absent."""
    host = F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Return the URL path without its query or fragment, or "" if the URL has no `://`."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))
