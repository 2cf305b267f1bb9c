"""JSON records as values: the records of a page body, their identity, and their leaves.

Spark's JSON functions respell numbers, refuse repeated keys and cannot walk objects of unknown depth, so these two
functions read JSON in Python, in Arrow batches. They are built inside a factory, which ships their code with the job:
executors need no copy of this library. Parsed JSON takes many times the space of its text, so an answer leaves in parts of
:data:`PART_CHARS` of text and a worker never holds a whole batch of parsed rows.

Numbers are written as their digits when they have no point or exponent, otherwise as the shortest decimal that reads
back as the same 64-bit float (``1e3`` is ``1000.0``, ``1.50`` is ``1.5``).
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import functions as F

RECORDS = "array<struct<record:string,fp:string>>"
LEAVES = "array<struct<name:string,value:string,kind:string,idx:int>>"
PART_CHARS = 1 << 20  # JSON text answered at once; a longer text is a part of its own


def _in_parts(read: Callable, kind: pa.DataType, chars: int = PART_CHARS) -> Callable:
    """``read`` applied to each row of batches of columns (the first holds the JSON text), as arrays of ``kind``."""
    def parts(batches: Iterable[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        sys.set_int_max_str_digits(0)  # whole numbers of any length
        for columns in batches:
            found, held = [], 0
            for cells in zip(*columns):
                row = [cell.as_py() for cell in cells]
                found.append(read(*row))
                held += len(row[0] or "")
                if held >= chars:
                    yield pa.array(found, kind)
                    found, held = [], 0
            if found:
                yield pa.array(found, kind)

    return parts


@cache
def page_records_udf():
    """``(body, list_key)`` to the records of a page body (:data:`RECORDS`); null when the body is not valid JSON.

    ``fp`` is the SHA-256 of the record with sorted keys and numbers by value, so ``1e2``, ``100.0`` and ``100`` agree.
    """
    def refuse(constant):
        raise ValueError(constant)

    def by_value(text):
        number = float(text)
        return int(number) if number.is_integer() else number

    def items(value, list_key):
        if isinstance(value, dict):
            only = next(iter(value.values())) if len(value) == 1 else None
            listed = value.get(list_key)
            value = listed if isinstance(listed, list) else only if isinstance(only, list) else [value]
        elif value is None:
            value = []
        elif not isinstance(value, list):
            value = [value]
        return [item if isinstance(item, dict) else {"valor": item} for item in value]

    def written(value):
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        try:
            text.encode()
        except UnicodeEncodeError:  # half of a surrogate pair can only be written as an escape
            text = json.dumps(value, separators=(",", ":"))
        return text

    def identity(value):
        return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()

    def records(body, list_key):
        try:
            texts = items(json.loads(body, parse_constant=refuse), list_key)
            values = items(json.loads(body, parse_float=by_value), list_key)
            return [{"record": written(t), "fp": identity(v)} for t, v in zip(texts, values)]
        except (TypeError, ValueError, RecursionError):
            return None

    kind = pa.list_(pa.struct([("record", pa.string()), ("fp", pa.string())]))

    in_parts = _in_parts(records, kind)

    @F.arrow_udf(RECORDS)
    def page_records(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return in_parts(batches)

    return page_records


@cache
def leaves_udf():
    """A JSON record to its leaves (:data:`LEAVES`) in body order, objects walked to any depth.

    ``kind`` is ``null``, ``boolean``, ``number``, ``string`` or ``list``. Of leaves with the same name the last value
    stays, at the place of the first.
    """
    def leaf(value):
        if value is None:
            return None, "null"
        if isinstance(value, str):
            return value.encode("utf-8", "replace").decode(), "string"
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":")).encode("utf-8", "replace").decode()
        return text, "boolean" if isinstance(value, bool) else "list" if isinstance(value, list) else "number"

    def leaves(record):
        if record is None:
            return None
        found = {}
        open_objects = [("", iter(json.loads(record).items()))]
        while open_objects:
            prefix, members = open_objects[-1]
            for key, value in members:
                if isinstance(value, dict):
                    open_objects.append((f"{prefix}{key}.", iter(value.items())))
                    break
                found[prefix + key] = leaf(value)
            else:
                open_objects.pop()
        return [
            {"name": name.encode("utf-8", "replace").decode(), "value": value, "kind": kind, "idx": idx}
            for idx, (name, (value, kind)) in enumerate(found.items())
        ]

    kind = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string()), ("kind", pa.string()), ("idx", pa.int32())]))

    in_parts = _in_parts(leaves, kind)

    @F.arrow_udf(LEAVES)
    def record_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_parts((batch,) for batch in batches)

    return record_leaves
