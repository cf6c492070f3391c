"""Key-value serving stores (Redis hashes and sets) written from the executors.

Rows are written partition by partition with one client per partition and a
pipelined batch of commands, so no row passes through the Spark driver. The
client comes from a factory the caller supplies (for example
``lambda: redis.Redis(host=...)``); it must offer ``pipeline()`` whose result
has ``hset``, ``sadd`` and ``execute``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

PIPELINE_SIZE = 500


def write_hash(df: DataFrame, client_factory: Callable[[], object], pipeline_size: int = PIPELINE_SIZE) -> None:
    """``HSET hash_key field value`` for every row of ``(hash_key, field, value)``; later writes win."""

    def write_partition(rows) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for r in rows:
            pipe.hset(r["hash_key"], r["field"], r["value"])
            pending += 1
            if pending >= pipeline_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    df.select("hash_key", "field", "value").foreachPartition(write_partition)


def add_members(df: DataFrame, set_key: str, client_factory: Callable[[], object], pipeline_size: int = PIPELINE_SIZE) -> None:
    """``SADD set_key member`` for every row of ``(member)``; adding a member twice changes nothing."""

    def write_partition(rows) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for r in rows:
            pipe.sadd(set_key, r["member"])
            pending += 1
            if pending >= pipeline_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        close = getattr(client, "close", None)
        if close:
            close()

    df.select("member").foreachPartition(write_partition)
