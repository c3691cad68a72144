"""HTML text helpers: element text and character references, as expressions in the JVM.

The names of references come from Python's table of HTML5; no page goes through Python.
"""

from __future__ import annotations

import html as _html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import UNICODE_SPACE, utrim

# A quoted attribute value can contain ">".
TITLE = r"""(?is)<title(?:\s(?:"[^"]*"|'[^']*'|[^>"'])*)?>(.*?)</title\s*>"""
_DROP_BLOCKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_TAG = r"(?s)<[^>]*>"

_REFERENCE = r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
_NAMES = json.dumps({n: html5[n] for n in sorted(html5, key=len)})
# Names that count without a semicolon, even if more letters follow; the longest one is taken.
_OPEN_NAMES = "^(?:" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"
# Numbers, in hexadecimal, that may stand for another character or for none: controls and non-characters.
_NUMBERS = json.dumps({f"{n:X}": _html.unescape(f"&#{n};") for n in (
    *range(0xA0), *range(0xFDD0, 0xFDF0), *(plane << 16 | end for plane in range(17) for end in (0xFFFE, 0xFFFF)))})


def _lookup(table: str, key: Column) -> Column:
    return F.try_element_at(F.from_json(F.lit(table), "map<string,string>"), key)


def _character(reference: Column) -> Column:
    """Text of a numeric reference such as ``#233;`` or ``#xE9``."""
    digits = F.regexp_extract(reference, "^#[xX]?0*([0-9a-fA-F]*)", 1)
    digits = F.when(digits == "", "0").otherwise(digits)
    code = F.when(reference.rlike("^#[xX]"), F.upper(digits)).otherwise(F.conv(digits, 10, 16))
    number = F.conv(code, 16, 10).cast("long")
    unknown = (F.length(digits) > 7) | number.between(0xD800, 0xDFFF) | (number > 0x10FFFF)
    return F.when(unknown, "\ufffd").otherwise(
        F.coalesce(_lookup(_NUMBERS, code), F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")))


def _named(reference: Column) -> Column:
    """Text of a named reference such as ``amp;``; an unknown name stays as it is."""
    known = F.regexp_extract(reference, _OPEN_NAMES, 0)
    begun = F.when(known != "", F.concat(_lookup(_NAMES, known), F.substring(reference, F.length(known) + 1, F.length(reference))))
    return F.coalesce(_lookup(_NAMES, reference), begun, F.concat(F.lit("&"), reference))


def unescape(text: Column) -> Column:
    """Decode named and numeric character references (``&amp;``, ``&#233;``, ...) as ``html.unescape`` does."""
    def decode(t: Column) -> Column:
        found = F.transform(F.regexp_extract_all(t, F.lit(_REFERENCE), 1),
                            lambda r: F.when(r.startswith("#"), _character(r)).otherwise(_named(r)))
        pieces = F.zip_with(F.split(t, _REFERENCE, -1), found, lambda between, character: F.array(between, character))
        return F.when(t.contains("&"), F.array_join(F.flatten(pieces), "")).otherwise(t)
    return F.transform(F.array(text), decode)[0]  # so the text is worked out once


def squash_space(c: Column) -> Column:
    """Runs of Unicode white space become one space; the ends are trimmed."""
    return utrim(F.regexp_replace(c, f"{UNICODE_SPACE}+", " "))


def element_text(html: Column, pattern: str = TITLE) -> Column:
    """Decoded, space-normalised text of the first match of ``pattern``'s group 1;
    NULL when the element is absent or never closed."""
    raw = F.when(html.rlike(pattern), F.regexp_extract(html, pattern, 1))
    return squash_space(unescape(raw))


def visible_text(html: Column) -> Column:
    """Page text without scripts, styles, comments and tags, decoded and space-normalised."""
    body = F.regexp_replace(F.regexp_replace(html, _DROP_BLOCKS, " "), _TAG, " ")
    return squash_space(unescape(body))
