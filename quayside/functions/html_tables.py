"""Extract rows and cell text from simple HTML tables."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import trimmed

# No pattern scans past the next tag of the same type, so matching stays linear even with unclosed tags.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_ENTITY = r"\A&(#[0-9]{1,7};?|#[xX][0-9a-fA-F]{1,6};?|[A-Za-z0-9]++;?)"
_MAX_CODE_POINT = 0x10FFFF
# Spark map lookups are linear scans, so put the most common entities first.
_NAMED_ENTITIES = json.dumps(
    dict.fromkeys(("amp;", "nbsp;", "lt;", "gt;", "quot;")) | html5
)


def extract_table_rows(page: Column | str) -> Column:
    """Extract the inner HTML of each closed `tr` element in a page."""
    return _extract_tag_contents(F.regexp_replace(page, _COMMENT, ""), "tr")


def cell_texts(row: Column | str) -> Column:
    """Extract the trimmed text of each `td` in a row, stripping nested tags and decoding entities."""
    stripped_cells = F.transform(
        _extract_tag_contents(row, "td"),
        lambda cell: F.regexp_replace(cell, _ANY_TAG, ""),
    )
    return F.transform(stripped_cells, lambda text: trimmed(decode_entities(text)))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown entities unchanged."""
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _extract_tag_contents(markup: Column | str, tag: str) -> Column:
    element_pattern = rf"(?i)<{tag}(?=[\s/>]){_ATTRIBUTES}>((?:[^<]++|<(?!/?{tag}[\s/>]))*+)</{tag}\s*>"
    return F.regexp_extract_all(markup, F.lit(element_pattern))


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 1)
    digits = F.btrim(entity, F.lit("#xX;"))
    code_point = (
        F.when(entity.rlike("^#[xX]"), F.conv(digits, 16, 10))
        .when(entity.startswith("#"), digits)
        .cast("int")
    )
    is_valid_code_point = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
        0xD800, 0xDFFF
    )
    decoded_numeric = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    character = F.when(is_valid_code_point, decoded_numeric).otherwise(
        F.try_element_at(entity_map, entity)
    )
    return F.coalesce(F.concat(character, F.substr(piece, F.length(entity) + 2)), piece)
