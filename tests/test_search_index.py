"""Bulk requests to a search index, sent through a transport that keeps them as files."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from gaugeflow.plans import feed
from gaugeflow.sinks.search_index import HttpBulkSender

READINGS = "seq long, sensor_id string, ts long, vc int"
# Made-up readings: a later one of s1, a null level, and an id that needs escaping.
ROWS = [(1, "s1", 10, 5), (2, "s1", 11, 6), (3, "s2", 12, None), (4, 's"3', 13, 7)]


def keeping(folder, reply):
    def transport(url, body, timeout):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            json.dump([url, body.decode()], out)
        return json.dumps(reply).encode()
    return transport


def sent(folder):
    return [json.load(open(f"{folder}/{name}")) for name in os.listdir(folder)]


def test_each_action_is_one_request(spark, scratch):
    sender = HttpBulkSender("http://index.invalid/", transport=keeping(scratch, {"errors": False}))
    feed.index_latest_readings(spark.createDataFrame(ROWS, READINGS), sender, index="levels")
    requests = sent(scratch)
    assert {url for url, _ in requests} == {"http://index.invalid/_bulk"}
    actions = [[json.loads(line) for line in body.splitlines()] for _, body in requests]
    assert sorted(actions, key=str) == sorted((
        [{"index": {"_index": "levels", "_id": id_}}, {"data": {"id": id_, "ts": ts, "vc": vc}}]
        for _, id_, ts, vc in ROWS[1:]), key=str)


def test_actions_are_flushed_in_groups(spark, scratch):
    sender = HttpBulkSender("http://index.invalid", 2, transport=keeping(scratch, {}))
    feed.index_latest_readings(spark.createDataFrame(ROWS, READINGS).coalesce(1), sender)
    assert sum(body.count("\n") for _, body in sent(scratch)) == 6
    assert all(body.count("\n") <= 4 for _, body in sent(scratch))


def test_a_rejected_action_fails_the_job(spark, scratch):
    sender = HttpBulkSender("http://index.invalid", transport=keeping(scratch, {"errors": True}))
    with pytest.raises(Exception, match="bulk request had failures"):
        feed.index_latest_readings(spark.createDataFrame(ROWS, READINGS), sender)
