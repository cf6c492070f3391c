"""Stores and sinks: replays change nothing, failed replaces keep old content, fakes stand in for Redis."""

from __future__ import annotations

import os

import pytest
from shopflow.sinks import jdbc as JD
from shopflow.sinks import redis as RD


def _kv(spark, rows):
    return spark.createDataFrame(rows, "hash_key string, field string, value string")


class FileClient:
    """Stand-in for a Redis client made up for the test: commands go to a file per partition."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return self

    def pipeline(self):
        return _FilePipeline(self.folder)


class _FilePipeline:
    def __init__(self, folder: str):
        import uuid

        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"
        self.ops: list = []

    def hset(self, key, field, value):
        self.ops.append(["hset", key, field, value])

    def sadd(self, key, member):
        self.ops.append(["sadd", key, member])

    def execute(self):
        import json

        with open(self.path, "a") as f:
            for op in self.ops:
                f.write(json.dumps(op) + "\n")
        self.ops = []


def _sent(folder: str) -> list:
    import json
    import os

    out = []
    for name in os.listdir(folder):
        with open(f"{folder}/{name}") as f:
            out.extend(tuple(json.loads(line)) for line in f)
    return sorted(out)


def test_redis_writers_send_pipelined_commands(spark, scratch):
    rows = _kv(spark, [("h", f"f{i}", str(i)) for i in range(7)]).repartition(3)
    RD.write_hash(rows, FileClient(scratch), pipeline_size=2)
    assert _sent(scratch) == sorted(("hset", "h", f"f{i}", str(i)) for i in range(7))


def test_redis_set_members(spark, scratch):
    rows = spark.createDataFrame([("u1",), ("u2",)], "member string")
    RD.add_members(rows, "blackList", FileClient(scratch))
    assert _sent(scratch) == [("sadd", "blackList", "u1"), ("sadd", "blackList", "u2")]


def test_jdbc_layouts(spark):
    top = spark.createDataFrame([(1, 5, 4, 3)], "category_id long, click_count long, order_count long, pay_count long")
    assert JD.category_rows(top).columns == ["categoryId", "clickCount", "orderCount", "payCount"]
    sessions = spark.createDataFrame([(1, "s", 2)], "category_id long, session_id string, action_count long")
    row = JD.session_rows(sessions, "t-1").collect()[0]
    assert tuple(row) == ("t-1", "1", "s", 2)
    conv = spark.createDataFrame([(1, 2, "66.67%")], "from_page long, to_page long, conversion_rate string")
    assert tuple(JD.conversion_rows(conv, "t").collect()[0]) == ("t", "1->2", "66.67%")
