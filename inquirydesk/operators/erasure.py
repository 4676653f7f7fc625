"""Erasing email addresses from tables: whole rows, and every mention in any text field, however deeply nested.

The list of addresses comes with the call and is small next to the mail (``MAX_ADDRESSES``), so it is handed to
all tasks.  A text is searched at each '@' it holds: what may stand after it is looked up first, then what
may stand before, so the time doesn't grow with the length of the list.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.text import strip_ws

ERASED = "[erased]"
MAX_ADDRESSES = 1_000_000
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
#: Characters that, before or after an address, make it part of a longer one.
_BEFORE, _AFTER = _LETTERS | set("._%+-"), _LETTERS | {"-"}


def folded(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def wanted(addresses: Iterable[str | None]) -> list[str]:
    """The addresses to look for: without outer white space, in lower case, each once; entries without '@' are ignored."""
    found = sorted({folded(a.strip()) for a in addresses if a and "@" in a})
    if len(found) > MAX_ADDRESSES:
        raise ValueError(f"more than {MAX_ADDRESSES} addresses")
    return found


class Eraser:
    """Replaces whole occurrences of addresses in texts."""

    def __init__(self, addresses: list[str]):
        #: What follows the first '@' of an address, with the texts that may stand before it, and the lengths of both.
        self.before: dict[str, set[str]] = defaultdict(set)
        lengths = defaultdict(set)
        for address in addresses:
            name, _, rest = address.partition("@")
            self.before[rest].add(name)
            lengths[rest].add(len(name))
        self.names = {rest: sorted(sizes, reverse=True) for rest, sizes in lengths.items()}
        self.rests = sorted({len(rest) for rest in self.before}, reverse=True)

    def _found(self, text: str, low: str, at: int, start: int) -> tuple[int, int] | None:
        """The longest whole address around the '@' at ``at``, not beginning before ``start``."""
        for size in self.rests:
            end = at + 1 + size
            rest = low[at + 1 : end]
            if len(rest) < size or rest not in self.before or text[end : end + 1] in _AFTER or text[end : end + 1] == "." and text[end + 1 : end + 2] in _AFTER:
                continue
            for length in self.names[rest]:
                begin = at - length
                if begin >= start and low[begin:at] in self.before[rest] and (not begin or text[begin - 1] not in _BEFORE):
                    return begin, end
        return None

    def __call__(self, text: str) -> str:
        low, parts, done, at = folded(text), [], 0, text.find("@")
        while at >= 0:
            if found := self._found(text, low, at, done):
                parts += [text[done : found[0]], ERASED]
                done = found[1]
            at = text.find("@", max(at + 1, done))
        if not parts:
            return text
        # An address that stood right behind an erased one may be whole only now.
        return self("".join([*parts, text[done:]]))

    def array(self, values: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """``values`` of any type without the addresses, and which of them changed."""
        if isinstance(values, pa.StructArray):
            fields = [self.array(f) for f in values.flatten()]
            changed = np.logical_or.reduce([c for _, c in fields])
            return pa.StructArray.from_arrays([f for f, _ in fields], fields=list(values.type), mask=values.is_null()), changed
        if isinstance(values, pa.ListArray):
            inner, changed = self.array(values.flatten())
            sizes = pc.fill_null(pc.list_value_length(values), 0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            total = np.concatenate([[0], np.cumsum(changed)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), inner, type=values.type, mask=values.is_null())
            return lists, total[1:] > total[:-1]
        if not pa.types.is_string(values.type):
            return values, np.zeros(len(values), bool)
        places = np.flatnonzero(pc.fill_null(pc.match_substring(values, "@"), False).to_numpy(zero_copy_only=False))
        given = values.take(pa.array(places)).to_pylist()
        cleaned = [self(text) for text in given]
        changed = np.zeros(len(values), bool)
        changed[places] = [a != b for a, b in zip(given, cleaned)]
        held = np.zeros(len(values), bool)
        held[places] = True
        return pc.replace_with_mask(values, pa.array(held), pa.array(cleaned, values.type)), changed


def without_addresses(table: DataFrame, addresses: list[str]) -> DataFrame:
    """``table`` with every whole occurrence of an address replaced, and ``was_changed_``."""
    eraser = table.sparkSession.sparkContext.broadcast(Eraser(addresses))
    marked = table.withColumn("was_changed_", F.lit(False))
    schema = to_arrow_schema(marked.schema)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [eraser.value.array(column) for column in batch.columns]
            changed = np.logical_or.reduce([c for _, c in columns])
            arrays = [*(column for column, _ in columns), pa.array(changed)]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)

    return table.mapInArrow(cleaned, marked.schema)


def erase_people(tables: dict[str, DataFrame], addresses: Iterable[str | None], target: str) -> DataFrame:
    """Write ``tables`` without the people of these addresses below ``target``, and account for each table.

    ``tables`` are messages, bodies, attachments, call_notes and roster.  Of messages, all rows of an id go if one of
    them was sent from such an address, with the id's bodies and attachments; of the roster, rows with such an email go.
    Elsewhere an address becomes ``[erased]`` where it stands whole.  The written tables are searched again; should
    one still hold an address, the job fails.  Doing the same again changes nothing.

    Result: ``table_name``, ``rows_before``, ``deleted`` and ``changed`` (rows kept but altered).
    """
    names = wanted(addresses)
    session = tables["messages"].sparkSession
    people = session.createDataFrame([(n,) for n in names], "address string")
    address = lambda column: F.lower(strip_ws(F.col(column)))
    sent = tables["messages"].select("id", address("from.emailAddress.address").alias("address")).join(people, "address", "left_semi").select("id").distinct().checkpoint()
    results = []
    for name, table in tables.items():
        if name == "roster":
            kept = table.join(people.withColumnRenamed("address", "address_"), address("email") == F.col("address_"), "left_anti")
        elif name == "call_notes":
            kept = table
        else:
            kept = table.join(sent, "id", "left_anti")
        path = os.path.join(target, name)
        changes = Observation()  # counted by the tasks that write, each once
        cleaned = without_addresses(kept.select(table.columns), names).observe(changes, F.count_if("was_changed_").alias("changed"))
        cleaned.drop("was_changed_").write.parquet(path)
        written = session.read.schema(table.schema).parquet(path)
        if left := without_addresses(written, names).where("was_changed_").count():
            raise RuntimeError(f"{left} rows of {name} still hold an erased address")
        before = table.count()
        results.append((name, before, before - written.count(), changes.get.get("changed", 0)))
    return session.createDataFrame(results, "table_name string, rows_before long, deleted long, changed long")
