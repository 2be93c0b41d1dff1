"""Parsing of whole JSON documents."""

from __future__ import annotations

# stands behind the document in a list; whatever else follows the document changes the list
_END = "end of document"


def whole_json_sql(column: str) -> str:
    """SQL for the VARIANT of a text column; NULL unless the text is exactly one
    JSON document without repeated keys. Spark's own parser ignores what
    follows a document, so it is read as a list that must have two elements.
    The list is parsed once and looked at by name: Spark would parse it again for
    each mention in a filter.
    """
    listed = f"try_parse_json(concat('[', {column}, ',\"{_END}\"]'))"
    whole = f"try_variant_get(d, '$[1]', 'string') = '{_END}' and try_variant_get(d, '$[2]', 'variant') is null"
    return f"transform(array({listed}), d -> if({whole}, try_variant_get(d, '$[0]', 'variant'), null))[0]"
