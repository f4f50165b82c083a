"""Extract tags and attributes from raw HTML with regular expressions that run in the JVM.

The patterns follow the HTML standard's tokenizer: comments and script or style bodies contain no
elements, names are case-insensitive, values can use any quoting style and may contain ``>``, and
the first occurrence of a duplicate attribute wins. Quantifiers are possessive, so a page of any
size is scanned in one pass without backtracking.
"""

import re
from collections.abc import Sequence
from html import unescape
from html.entities import html5

from replaylake.functions.sql import literal

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = rf"(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?=</\1[\s/>]|\z)"
_ANY_TAG = rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"

# A name with no semicolon is not an entity if letters, digits or '=' follow, as in a query string.
_ENTITY_OR_TEXT = r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[0-9A-Za-z]*[;=]?|[^&]+"


def find_tags(html: str, names: Sequence[str], closing: bool = False) -> str:
    """Return the opening tags matching ``names`` as an array of strings, in document order.

    If ``closing`` is true, include their closing tags too.
    """
    slash = "/?" if closing else ""
    tag_pattern = (
        rf"{slash}(?:{'|'.join(map(re.escape, names))})(?=[\s/>]){_ATTRIBUTES}>"
    )
    token_pattern = (
        rf"(?is)<(?:{_COMMENT}|{_RAW_TEXT}|({tag_pattern})|{_ANY_TAG}|{_DECLARATION})"
    )
    return f"array_remove(regexp_extract_all({html}, {literal(token_pattern)}, 2), '')"


def tag_name(tag: str) -> str:
    """Return the lowercase name of a tag from :func:`find_tags`. Closing tags keep their slash."""
    name_pattern = literal(r"\A/?[^\s/>]+")
    return f"lower(regexp_extract({tag}, {name_pattern}, 0))"


def get_attribute(tag: str, name: str) -> str:
    """Return an attribute's decoded value: null if it is absent, empty if it has no value."""
    name_pattern = rf"{re.escape(name)}(?=[\s/>=])"
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    pattern = rf"(?i)\A[^\s/>]++(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}{value_pattern}"
    matches = f"regexp_extract_all({tag}, {literal(pattern)}, 1)"
    return f"get(transform({matches}, encoded -> {decode_entities('encoded')}), 0)"


def class_tokens(tag: str) -> str:
    """Split a tag's class attribute into an array of class names."""
    token_pattern = literal(r"\S+")
    return f"regexp_extract_all({get_attribute(tag, 'class')}, {token_pattern}, 0)"


def has_class(tag: str, token: str) -> str:
    """Check whether ``token`` is one of the tag's class names."""
    return f"array_contains({class_tokens(tag)}, {literal(token)})"


def class_equals(tag: str, text: str) -> str:
    """Check whether the whitespace-normalized class attribute equals ``text``."""
    return f"array_join({class_tokens(tag)}, ' ') = {literal(text)}"


def class_matches(tag: str, pattern: str) -> str:
    """Check whether the whitespace-normalized class attribute contains a match for ``pattern``."""
    return f"array_join({class_tokens(tag)}, ' ') RLIKE {literal(pattern)}"


def find_first_with_class(html: str, name: str, css_class: str) -> str:
    """Return the first ``name`` tag with ``css_class``, or null if there is none.

    A single class name can match any of the tag's classes; multiple names must match the whole
    attribute. A cheap prefilter avoids tokenizing pages that cannot contain the class.
    """
    class_names = css_class.split()
    predicate = has_class if len(class_names) == 1 else class_equals
    matching_tags = f"filter({find_tags(html, [name])}, candidate -> {predicate('candidate', css_class)})"
    escaped_class = re.escape(class_names[0])
    prefilter_pattern = literal(rf"""{escaped_class}(?<=[\s"'=;]{escaped_class})""")
    may_match = f"{html} RLIKE {prefilter_pattern} OR contains({html}, '&#')"
    return f"CASE WHEN {may_match} THEN get({matching_tags}, 0) END"


def decode_entities(value: str) -> str:
    """Decode the HTML entities in an attribute value."""
    tokens = f"regexp_extract_all({value}, {literal(_ENTITY_OR_TEXT)}, 0)"
    decoded_token = f"""
        CASE WHEN startswith(piece, '&#') THEN {_decode_numeric_entity("piece")}
             WHEN startswith(piece, '&') THEN coalesce({_NAMED_ENTITIES}[substr(piece, 2)], piece)
             ELSE piece END"""
    return f"""
        CASE WHEN {value} RLIKE '&(?!amp;)'
             THEN array_join(transform({tokens}, piece -> {decoded_token}), '')
             ELSE replace({value}, '&amp;', '&') END"""


def _decode_numeric_entity(entity: str) -> str:
    digits = f"regexp_extract({entity}, '&#[xX]?0*([0-9a-fA-F]+)', 1)"
    base = f"if({entity} ILIKE '&#x%', 16, 10)"
    code_point = f"if(length({digits}) > 8, 0, bigint(conv({digits}, {base}, 10)))"
    return f"""transform(array({code_point}), code ->
        CASE WHEN code = 0 OR code > {0x10FFFF} OR code BETWEEN {0xD800} AND {0xDFFF} THEN '�'
             WHEN code BETWEEN 128 AND 159 THEN substr({_WINDOWS_CHARACTERS}, code - 127, 1)
             ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32') END)[0]"""


def _map_literal(mapping: dict[str, str]) -> str:
    entries = "\x1e".join(f"{key}\x1f{value}" for key, value in mapping.items())
    return f"str_to_map({literal(entries)}, '\x1e', '\x1f')"


_NAMED_ENTITIES = _map_literal(html5)
# HTML interprets codes 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_CHARACTERS = literal(
    "".join(unescape(f"&#{code};") for code in range(128, 160))
)
