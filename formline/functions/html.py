"""Extract elements, attributes and text from HTML, regardless of tag case, attribute order or quote style."""

import re
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.functions.arrays import let
from formline.functions.literals import json_literal

_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_NON_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)[\s>].*?(?:</\1\s*>|\z)"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# The HTML 4 named entities, plus the HTML5 entities that decode to ASCII or whitespace.
_ENTITIES = {
    name: text
    for name, text in html5.items()
    if name.rstrip(";") in name2codepoint or text.isascii() or text.isspace()
}


def strip_non_content(html: Column) -> Column:
    """Remove comments, scripts and styles. The other functions in this module expect stripped input."""
    return F.regexp_replace(html, _NON_CONTENT_PATTERN, "")


def first_with_class(html: Column, tag: str, class_name: str) -> Column:
    """Extract the first ``tag`` element with class ``class_name``, up to its first end tag, or an empty string."""
    return F.regexp_extract(
        html,
        _start_tag_with_class_pattern(tag, class_name)
        + _until_tag_pattern(f"/(?i:{tag})"),
        0,
    )


def first_descendant_html(
    html: Column, tag: str, parent: str, parent_class: str
) -> Column:
    """Return the inner HTML of the first ``tag`` element in the first ``parent`` with ``parent_class``, or null."""

    def extract_descendant(fragment: Column) -> Column:
        prefix = F.regexp_extract(
            fragment,
            rf"\A{_start_tag_pattern(parent)}({_until_tag_pattern(f'(?i:{tag})')})",
            1,
        )
        parent_depth = F.aggregate(
            F.regexp_extract_all(prefix, F.lit(rf"<(/?)(?i:{parent})[\s>]"), 1),
            F.lit(1),
            lambda depth, slash: F.when(depth == 0, 0)
            .when(slash == "/", depth - 1)
            .otherwise(depth + 1),
        )
        return F.when(parent_depth > 0, F.get(all_inner_html(fragment, tag), 0))

    return let(
        F.regexp_extract(
            html,
            _start_tag_with_class_pattern(parent, parent_class)
            + _until_tag_pattern(f"/(?i:{tag})"),
            0,
        ),
        extract_descendant,
    )


def inner_html(html: Column, tag: str, class_name: str) -> Column:
    """Return the inner HTML of the first ``tag`` with ``class_name``, or an empty string. Handles nested ``tag``."""

    def accumulate(acc: Column, piece: Column) -> Column:
        depth_delta = F.when(piece.rlike(rf"\A</(?i:{tag})[\s/>]"), -1).when(
            piece.rlike(rf"\A<(?i:{tag})[\s/>]"), 1
        )
        depth = F.when(
            acc["depth"] > 0, acc["depth"] + depth_delta.otherwise(0)
        ).otherwise(0)
        markup = F.when(depth > 0, F.concat(acc["markup"], piece)).otherwise(
            acc["markup"]
        )
        return F.struct(depth.alias("depth"), markup.alias("markup"))

    remaining_html = F.regexp_extract(
        html, _start_tag_with_class_pattern(tag, class_name) + "((?s).*)", 1
    )
    initial_state = F.struct(F.lit(1).alias("depth"), F.lit("").alias("markup"))
    return F.aggregate(
        F.split(remaining_html, rf"(?=</?(?i:{tag})[\s/>])"), initial_state, accumulate
    )["markup"]


def all_inner_html(html: Column, tag: str) -> Column:
    """Return the inner HTML of every ``tag`` element. For tags that do not nest, such as rows, cells or paragraphs."""
    return F.regexp_extract_all(
        html,
        F.lit(f"{_start_tag_pattern(tag)}({_until_tag_pattern(f'/?(?i:{tag})')})"),
        1,
    )


def first_attribute(html: Column, tag: str, attribute: str) -> Column:
    """Return an attribute of the first ``tag`` element, or null if the element or attribute is missing."""
    start_tag = F.regexp_extract(html, _start_tag_pattern(tag), 0)
    value = F.get(
        F.regexp_extract_all(
            start_tag,
            F.lit(
                rf"\A{_attribute_prefix_pattern(tag, attribute)}({_ATTRIBUTE_VALUE_PATTERN})"
            ),
            1,
        ),
        0,
    )
    return let(F.btrim(value, F.lit("\"'")), _decode_entities)


def text(html: Column) -> Column:
    """Extract the text of a fragment by removing tags, decoding entities and trimming whitespace."""
    decoded = let(
        F.regexp_replace(html, f"</?[A-Za-z]{_TAG_TAIL_PATTERN}", ""), _decode_entities
    )
    return F.regexp_replace(
        decoded,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def _start_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag})(?=[\s/>]){_TAG_TAIL_PATTERN}"


def _start_tag_with_class_pattern(tag: str, class_name: str) -> str:
    token = re.escape(class_name)
    quoted = [
        rf"{quote}(?:[^{quote}]*\s)?{token}(?:\s[^{quote}]*)?{quote}" for quote in "\"'"
    ]
    return rf"{_attribute_prefix_pattern(tag, 'class')}(?:{'|'.join(quoted)}|{token}(?=[\s>])){_TAG_TAIL_PATTERN}"


def _until_tag_pattern(tag_pattern: str) -> str:
    """Build a regex for all markup before the next tag whose name, including any slash, matches ``tag_pattern``."""
    return rf"(?:[^<]++|<(?!{tag_pattern}[\s/>]))*+"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex that matches a start tag up to the value of ``attribute``."""
    other_attribute = rf"[\s/]*+[^\s=/>]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
    return (
        rf"<(?i:{tag})(?=[\s/])(?:{other_attribute})*?[\s/]*+(?i:{attribute})\s*+=\s*+"
    )


def _decode_entities(markup: Column) -> Column:
    tokens = F.regexp_extract_all(
        markup, F.lit("&#[0-9]+;?|&#[xX][0-9A-Fa-f]+;?|&[A-Za-z0-9]*;?|[^&]+"), 0
    )
    return F.when(
        markup.contains("&"), F.array_join(F.transform(tokens, _decode_entity), "")
    ).otherwise(markup)


def _decode_entity(piece: Column) -> Column:
    decimal = F.regexp_extract(piece, r"\A&#([0-9]+)", 1)
    hexadecimal = F.conv(
        F.regexp_extract(piece, r"\A&#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1), 16, 10
    )
    decoded_numeric = let(
        F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int")),
        _code_point_to_char,
    )
    entity_map = json_literal(
        {f"&{name}": text for name, text in _ENTITIES.items()}, "map<string, string>"
    )
    return F.when(
        piece.startswith("&"),
        F.coalesce(decoded_numeric, F.try_element_at(entity_map, piece), piece),
    ).otherwise(piece)


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
