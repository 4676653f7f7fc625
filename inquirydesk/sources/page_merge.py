"""Merging raw export pages into the mailbox, record by record.

A page is the JSON text ``{"value": [record, ...]}``.  Pages are read where they lie: a task takes each page
apart, keeps the text of every record, and checks each known field, nested ones included, against its declared
type.  What is wrong goes to quarantine with its text; the newest good record of each id is merged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from json import JSONDecoder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from ..operators.envelope import unique_messages
from ..schemas import MESSAGE_FIELDS, column_names, struct_type

BAD_PAGE, BAD_RECORD = "bad page", "bad record"
INSERTED, UPDATED, STALE = "inserted", "updated", "stale"

PARSED_DDL = f"page_no BIGINT, exported_at TIMESTAMP, record_no BIGINT, id STRING, fault STRING, raw STRING, record STRUCT<{MESSAGE_FIELDS}>"
_BLANKS = re.compile(r"[ \t\r\n]*")
_SURROGATES = re.compile("[\ud800-\udfff]")


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


_DECODER = JSONDecoder(parse_constant=_not_json)


def _items(text: str, at: int, close: str) -> Iterator[int]:
    """Where each item of an object or array begins; send back where it ends.  The last place is after ``close``."""
    at = _BLANKS.match(text, at + 1).end()
    while text[at : at + 1] != close:
        at = _BLANKS.match(text, (yield at)).end()
        if text[at : at + 1] == ",":
            at = _BLANKS.match(text, at + 1).end()
            if text[at : at + 1] == close:
                raise ValueError("nothing after a comma")
        elif text[at : at + 1] != close:
            raise ValueError("no comma between two items")
    yield -at - 1


def _walk(text: str, at: int, close: str, item) -> int:
    """Call ``item`` with the place of each item, which returns its end; returns the place after ``close``."""
    places = _items(text, at, close)
    place = next(places)
    while place >= 0:
        place = places.send(item(place))
    return -place


def page_records(page: str | None) -> list[tuple[str, object]] | None:
    """Text and value of each record of a page; None if it isn't ``{"value": [...]}``."""
    found: list[tuple[str, object]] | None = None

    def record(at: int) -> int:
        value, end = _DECODER.raw_decode(page, at)
        found.append((page[at:end], value))
        return end

    def field(at: int) -> int:
        nonlocal found
        name, end = _DECODER.raw_decode(page, at)
        colon = _BLANKS.match(page, end).end()
        if not isinstance(name, str) or page[colon : colon + 1] != ":":
            raise ValueError("no name and colon")
        at = _BLANKS.match(page, colon + 1).end()
        if name != "value":
            return _DECODER.raw_decode(page, at)[1]
        if page[at : at + 1] != "[":
            found = None
            return _DECODER.raw_decode(page, at)[1]
        found = []
        return _walk(page, at, "]", record)

    try:
        start = _BLANKS.match(page or "").end()
        if not page or page[start : start + 1] != "{":
            return None
        end = _walk(page, start, "}", field)
        return found if _BLANKS.match(page, end).end() == len(page) else None
    except (ValueError, RecursionError):
        return None


def fitted(value: object, kind: DataType) -> object:
    """``value`` with the fields of ``kind`` only; ``TypeError`` if one is neither null nor of its type."""
    if value is None:
        return None
    if isinstance(kind, StructType) and isinstance(value, dict):
        return {f.name: fitted(value.get(f.name), f.dataType) for f in kind.fields}
    if isinstance(kind, ArrayType) and isinstance(value, list):
        return [fitted(v, kind.elementType) for v in value]
    if not isinstance(kind, (StructType, ArrayType)) and isinstance(value, str):
        return _SURROGATES.sub("�", value)  # half a character, which no table can hold
    raise TypeError(f"{type(value).__name__} where {kind.simpleString()} belongs")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """A row for each record of ``pages`` (page_no, exported_at, page), and one for each bad page (see ``PARSED_DDL``)."""
    fields, schema = struct_type(MESSAGE_FIELDS), to_arrow_schema(struct_type(PARSED_DDL))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                records, rows = page_records(page["page"]), []
                if records is None:
                    rows.append({"fault": BAD_PAGE, "raw": page["page"]})
                for number, (raw, value) in enumerate(records or [], 1):
                    row = {"record_no": number, "fault": BAD_RECORD}
                    if isinstance(value, dict) and isinstance(value.get("id"), str):
                        row["id"] = _SURROGATES.sub("�", value["id"])
                    try:
                        if row.get("id"):
                            row |= {"record": fitted(value, fields), "fault": None}
                    except TypeError:
                        pass
                    rows.append(row | {"raw": raw if row["fault"] else None})
                given = {"page_no": page["page_no"], "exported_at": page["exported_at"]}
                if rows:
                    yield pa.RecordBatch.from_pylist([given | row for row in rows], schema)

    return pages.select("page_no", "exported_at", "page").mapInArrow(parsed, PARSED_DDL)


def merge_pages(pages: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Write the merged mailbox and the quarantine below ``target``; returns what became of each record.

    Of the good records of an id, the latest by ``exported_at``, then page and record number wins; it replaces the
    mailbox's rows of that id if it is later than all of them.  The merged mailbox has one row for each id.
    Merging the same pages into it again changes nothing.

    Result: ``page_no``, ``record_no``, ``id`` and ``outcome`` (inserted, updated, stale, bad page or bad record).
    """
    parsed = parsed_pages(pages).checkpoint()
    bad = parsed.where("fault is not null")
    bad.select("page_no", "record_no", F.col("fault").alias("reason"), "raw").write.parquet(os.path.join(target, "quarantine"))

    # Narrow rows decide; a record is found again by its page and number, so an id with many records stays spread.
    version = F.struct("exported_at", "page_no", "record_no")
    newest = parsed.where("fault is null").groupBy("id").agg(F.max(version).alias("newest"))
    held = messages.groupBy("id").agg(F.max("exported_at").alias("held_at"))
    outcome = F.when(F.col("held_at").isNull(), INSERTED).when(F.col("newest.exported_at") > F.col("held_at"), UPDATED).otherwise(STALE)
    winners = newest.join(held, "id", "left").select("newest.page_no", "newest.record_no", outcome.alias("outcome")).checkpoint()

    fresh = parsed.join(winners.where(F.col("outcome") != STALE), ["page_no", "record_no"])
    columns = column_names(MESSAGE_FIELDS)
    fresh = fresh.select(*[F.col(f"record.`{c}`") for c in columns], "exported_at")
    unique_messages(messages.select(*[f"`{c}`" for c in columns], "exported_at").unionByName(fresh)).write.parquet(os.path.join(target, "messages"))
    return parsed.join(winners, ["page_no", "record_no"], "left").select("page_no", "record_no", "id", F.coalesce("fault", "outcome", F.lit(STALE)).alias("outcome"))
