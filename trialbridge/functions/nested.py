"""Nested-cell functions: literal decoding, organisation names, partner labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import strip_ws

ORG_NAME_FIELD = "organization__vr.name__v"

# Schema of a related-object list cell: {"data": [{"name__v": ...}, ...]}.
NAME_LIST_SCHEMA = "struct<data: array<struct<name__v: string>>>"

# A bare Python literal outside any quoted string. \G anchors each match at the
# end of the previous one, so quoted strings are consumed whole and a word
# inside a string is never touched. The possessive loops never backtrack, so a
# cell may be of any length.
_BARE_WORD = r"""\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"{0}]++|{0}(?!{1}\b))*+)\b{0}{1}\b"""
_PY_TO_JSON = (("None", "null"), ("True", "true"), ("False", "false"))

JSON_READ_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}


def literal_to_json(c: Column) -> Column:
    """Python-literal text (single quotes, None/True/False, \\xNN escapes) as JSON text.

    JSON input passes through unchanged; the JSON reader accepts either quote style.
    """
    for word, json_word in _PY_TO_JSON:
        c = F.regexp_replace(c, _BARE_WORD.format(word[0], word[1:]), "$1" + json_word)
    # Behind an even number of backslashes, so that an escaped backslash before an x stays one.
    return F.regexp_replace(c, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")


def decode_name_list(c: Column, schema: str = NAME_LIST_SCHEMA) -> Column:
    """Decode a {'data': [...]} cell into a struct; ``.data`` is null when unreadable.

    Text after the object and null entries in the list make a cell unreadable.
    """
    # Read as the only element of a list, because the reader ignores what follows a single object.
    cells = F.from_json(F.concat(F.lit("["), literal_to_json(c), F.lit("]")), f"array<{schema}>", JSON_READ_OPTIONS)
    cell = F.get(cells, 0)
    return F.when((F.size(cells) == 1) & ~F.exists(cell["data"], lambda x: x.isNull()), cell)


def organization_names(org_cell: Column) -> Column:
    """Non-null organisation names of a nested cell joined with ', '; null when none."""
    names = F.filter(F.transform(org_cell.getField("data"), lambda x: x.getField(ORG_NAME_FIELD)),
                     lambda x: x.isNotNull())
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def partner_label(names: Column, keywords: Iterable[str] = rules.PARTNER_KEYWORDS,
                  blank_when_whitespace: bool = True) -> Column:
    """'' when there are no names, 'IRT study' when a keyword occurs (any case),
    otherwise 'Non IRT study'."""
    lowered = F.lower(names)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | lowered.contains(k.lower())
    empty = names.isNull()
    if blank_when_whitespace:
        empty = empty | (strip_ws(names) == F.lit(""))
    return (F.when(empty, F.lit(""))
            .when(hit, F.lit(rules.IRT_LABEL))
            .otherwise(F.lit(rules.NON_IRT_LABEL)))
