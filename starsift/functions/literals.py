"""Normalize raw dump lines to JSON.

Records may be serialized as JSON, Python literals or a mix of both. Lines that are already JSON
are detected natively in Spark. The rest go to a Python UDF, which parses but never executes them.
"""

import ast
import json
import math
import re
import string
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    ltrim,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK = "blank"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"

# Unquoted constants accepted in both JSON and Python literal records.
BARE_LITERALS = {"true": True, "false": False, "null": None, "nan": math.nan}

_JSON_STRING_OR_NAN = re.compile(r'("(?:[^"\\]++|\\.)*+"?)|\bnan\b')
_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    RecursionError,
    MemoryError,
)


class _BareLiteralTransformer(ast.NodeTransformer):
    def visit_Name(self, node: ast.Name) -> ast.AST:
        return (
            ast.Constant(BARE_LITERALS[node.id]) if node.id in BARE_LITERALS else node
        )


def _reject_constant(word: str) -> None:
    raise ValueError(f"Unknown bare word {word}")


def _parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except json.JSONDecodeError as error:
        if not text.startswith("nan", error.pos):
            raise
    # Validate with nan replaced by null first, so NaN or Infinity in the input is still rejected.
    json.loads(_replace_nan(text, "null"), parse_constant=_reject_constant)
    return json.loads(_replace_nan(text, "NaN"))


def _replace_nan(text: str, replacement: str) -> str:
    return _JSON_STRING_OR_NAN.sub(lambda match: match.group(1) or replacement, text)


def _parse_python_literal(text: str) -> object:
    node = ast.parse(text, mode="eval").body
    lines = text.encode().splitlines()
    if (node.end_lineno, node.end_col_offset) != (len(lines), len(lines[-1])):
        raise ValueError("Text follows the literal")
    if isinstance(node, ast.Tuple) and not _is_parenthesized(text):
        raise ValueError("Several literals on one line")
    if isinstance(node, ast.Call | ast.BinOp):
        raise ValueError(
            "An expression, although Python would take set() or 1+2j for a literal"
        )
    try:
        return ast.literal_eval(node)
    except ValueError:
        return ast.literal_eval(_BareLiteralTransformer().visit(node))


def _is_parenthesized(text: str) -> bool:
    """Return whether a tuple has enclosing parentheses, unlike ``(a), (b)``."""
    return (
        not text.endswith(",")
        and len(ast.parse(f"[{text}]", mode="eval").body.elts) == 1
    )


def normalize_literal(line: str) -> tuple[str | None, str | None]:
    """Return ``(json, None)`` if the line is a single object literal, else ``(None, reason)``."""
    text = line.strip(string.whitespace)
    if not text:
        return None, BLANK
    try:
        try:
            value = _parse_json(text)
        except ValueError:
            value = _parse_python_literal(text)
            if isinstance(value, dict):
                # Deduplicate keys that collide in JSON, such as 1 and '1', keeping the last value.
                value = json.loads(json.dumps(value))
        return (
            (json.dumps(value), None) if isinstance(value, dict) else (None, NOT_OBJECT)
        )
    except _PARSE_ERRORS:
        return None, MALFORMED


def _normalize_literal_batch(lines: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        results = [
            (None, None) if line is None else normalize_literal(line)
            for line in lines.to_pylist()
        ]
    return pa.array(results, pa.struct({"record": pa.string(), "reason": pa.string()}))


def normalize_literal_column(line: Column) -> Column:
    """Apply ``normalize_literal``, returning a struct of ``record`` and ``reason``.

    Both fields are null if the line is null.
    """
    udf = arrow_udf(_normalize_literal_batch, "record string, reason string")
    # Mark as nondeterministic so the optimizer doesn't copy the UDF into each filter on its result.
    return udf.asNondeterministic()(line)


def is_json_object(line: Column) -> Column:
    """Return true only if the line is exactly one JSON object with no duplicate keys.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is the second element only if
    the line contains exactly one value.
    """
    sentinel = xxhash64(line)
    parsed_array = try_parse_json(concat(lit("["), line, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(parsed_array, "$[1]", "bigint").eqNullSafe(
        sentinel
    )
    return ltrim(line).startswith('{"') & is_single_value
