"""Typing nested cells written as Python literals or JSON.

A dataframe export writes nested values with Python's ``repr``: single quotes,
``None`` / ``True`` / ``False`` and ``\\xNN`` escapes; some cells carry JSON or
keys without quotes instead. Spark's JSON reader accepts single quotes, bare
keys and any backslash escape once the three Python words are rewritten outside
of quoted strings, so the whole job stays in the JVM.

Lists are parsed in two steps: first into the raw JSON text of each element,
then each record element on its own. A stray non-record element is thereby
skipped instead of voiding the whole list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENIENT_JSON = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

# Quoted strings (single or double, with escapes), runs of text between them, a lone quote.
# Possessive repeats keep the matcher's stack flat however long a string is.
_TOKEN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]+|['"]"""
# The Python words that JSON spells differently.
_PY_WORDS = {"None": "null", "True": "true", "False": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use).getItem(0)


def _outside_strings(t: Column) -> Column:
    for word, json_word in _PY_WORDS.items():
        t = F.regexp_replace(t, rf"\b{word}\b", json_word)
    return t


def _is_quoted(t: Column) -> Column:
    return t.startswith("'") | t.startswith('"')


def _rewrite_words(text: Column) -> Column:
    """Rewrite the Python words in the text between quoted strings, never inside one."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    mapped = F.transform(tokens, lambda t: F.when(_is_quoted(t), t).otherwise(_outside_strings(t)))
    return F.array_join(mapped, "")


def python_literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal text so that the lenient JSON reader accepts it."""
    has_words = text.rlike(r"\b(None|True|False)\b")
    fixed = F.when(has_words, _rewrite_words(text)).otherwise(text)
    escapes = lambda t: F.regexp_replace(t, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    return once(fixed, lambda t: F.when(t.contains("\\x"), escapes(t)).otherwise(t))


def starts_with(text: Column, char: str) -> Column:
    """Whether the first character that isn't white space (line breaks and tabs included) is ``char``."""
    return text.rlike(rf"^\s*\{char}")


def list_elements(text: Column, lenient: bool = True) -> Column:
    """Raw JSON text of each record element of a list cell; ``[]`` when unreadable.

    A null, empty, cut-short or non-list cell (a lone record included) gives an
    empty array. Elements that are not records are dropped.
    """
    source = python_literal_to_json(text) if lenient else text
    raw = once(source, lambda t: F.when(starts_with(t, "["), F.from_json(t, T.ArrayType(T.StringType()), LENIENT_JSON)))
    records = F.filter(raw, lambda e: e.startswith("{"))
    return F.coalesce(records, F.array().cast("array<string>"))


def list_readable(text: Column, lenient: bool = True) -> Column:
    """True when a non-null list cell parses as a list."""
    source = python_literal_to_json(text) if lenient else text
    raw = F.from_json(source, T.ArrayType(T.StringType()), LENIENT_JSON)
    return text.isNull() | (starts_with(source, "[") & raw.isNotNull())


def record_text(text: Column, lenient: bool = True) -> Column:
    """The cell as JSON text when it is a readable record, else null."""
    source = python_literal_to_json(text) if lenient else text
    check = lambda t: F.from_json(t, T.MapType(T.StringType(), T.StringType()), LENIENT_JSON)
    return once(source, lambda t: F.when(starts_with(t, "{") & check(t).isNotNull(), t))


def parse_elements(elements: Column, schema: str | T.DataType) -> Column:
    """Typed records from an array of element JSON texts, none of them null.

    They are read as one text, as starting a reader costs more than reading an element.
    """
    kind = schema if isinstance(schema, str) else schema.simpleString()
    return F.from_json(F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]")), f"array<{kind}>", LENIENT_JSON)


def element_names(elements: Column, path: tuple[str, ...] = ("name",), fallback: tuple[str, ...] | None = None) -> Column:
    """The text at ``path`` of every element (``fallback`` when absent), skipping missing ones."""

    def schema_for(p: tuple[str, ...]) -> str:
        inner = "string"
        for key in reversed(p[1:]):
            inner = f"struct<`{key}`:{inner}>"
        return inner

    fields = {path[0]: schema_for(path)}
    if fallback:
        fields.setdefault(fallback[0], schema_for(fallback))
    schema = "struct<" + ",".join(f"`{k}`:{v}" for k, v in fields.items()) + ">"

    def pick(rec: Column, p: tuple[str, ...]) -> Column:
        value = rec
        for key in p:
            value = value.getField(key)
        return value

    parsed = parse_elements(elements, schema)
    names = F.transform(
        parsed,
        lambda r: F.coalesce(pick(r, path), pick(r, fallback)) if fallback else pick(r, path),
    )
    return F.filter(names, lambda n: n.isNotNull())
