"""Sending documents as JSON arrays of a fixed size, one request at a time per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from murai.sinks.warehouse import append_committed

REQUEST_SCHEMA = "request_no bigint, docs int, body string"
REQUEST_BITS = 31


def _arrays(docs: Iterator[str], batch_size: int) -> Iterator[tuple[int, str]]:
    """(documents, JSON array) per request: full ones, then the remainder."""
    waiting: list[str] = []
    for doc in docs:
        waiting.append(doc)
        if len(waiting) == batch_size:
            yield len(waiting), f"[{','.join(waiting)}]"
            waiting = []
    if waiting:
        yield len(waiting), f"[{','.join(waiting)}]"


def json_requests(docs: DataFrame, doc_json: Column, batch_size: int = 100,
                  sender: Callable[[str], None] | None = None) -> DataFrame:
    """Make each task's documents into requests of ``batch_size``, then the remainder.

    Each task is one sender, so nothing is shuffled. With a ``sender`` every
    request is sent before its row is given out, and a request that fails
    fails the job; without one the rows are what is to be sent.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << REQUEST_BITS
        texts = (doc for batch in batches for doc in batch["doc"])
        for n, (size, body) in enumerate(_arrays(texts, batch_size)):
            if sender is not None:
                sender(body)
            yield pd.DataFrame({"request_no": [first + n], "docs": [size], "body": [body]})

    return docs.select(doc_json.alias("doc")).mapInPandas(run, REQUEST_SCHEMA)


def send_documents(docs: DataFrame, doc_json: Column, outbox: str, batch_id: int, batch_size: int = 100,
                   sender: Callable[[str], None] | None = None) -> None:
    """Send documents in requests and keep every request in the ``outbox`` folder under its batch.

    ``sender`` posts one request body to the receiving service. Without one
    the outbox is the delivery, for a service that collects requests from
    shared storage.
    """
    append_committed(json_requests(docs, doc_json, batch_size, sender), outbox, batch_id, partition_col="write_id")


def add_requests(rows: DataFrame, doc: str, batch_size: int = 100, sender: Callable[[str], None] | None = None) -> DataFrame:
    """``rows`` and, as rows of their own, the requests made of the JSON documents in their column ``doc`` (NULL: none).

    The result has the columns of ``rows`` without ``doc``, and those of a
    request; a row fills one or the other. Sending works as in ``json_requests``.
    """
    kept = T.StructType([f for f in rows.schema.fields if f.name != doc])
    schema = T.StructType([*kept.fields, *T.StructType.fromDDL(REQUEST_SCHEMA).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sent, waiting, names = TaskContext.get().partitionId() << REQUEST_BITS, 0, [], schema.names
        request_types = [pa.int64(), pa.int32(), pa.string()]
        types = {}

        def requests(docs: list[str]) -> pa.RecordBatch:
            nonlocal sent
            made = list(_arrays(iter(docs), batch_size))
            for _, body in made:
                if sender is not None:
                    sender(body)
            values = [[first + sent + i for i in range(len(made))], *map(list, zip(*made))]
            sent += len(made)
            return pa.RecordBatch.from_arrays([*(pa.nulls(len(made), types[n]) for n in kept.names),
                                               *(pa.array(v, t) for v, t in zip(values, request_types))], names)

        for batch in batches:
            types = {f.name: f.type for f in batch.schema}
            waiting += batch.column(doc).drop_null().to_pylist()
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept.names),
                                              *(pa.nulls(batch.num_rows, t) for t in request_types)], names)
            if full := len(waiting) // batch_size * batch_size:
                yield requests(waiting[:full])
                del waiting[:full]
        if waiting:
            yield requests(waiting)

    return rows.mapInArrow(run, schema)
