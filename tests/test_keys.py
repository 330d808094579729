"""Surrogate keys packed for a shuffle."""

from __future__ import annotations

import hashlib
from uuid import UUID

from starloom.functions.keys import own_key, packed_key, surrogate_key, unpacked_key, with_own_key


def test_packed_keys_give_back_the_same_text(spark):
    uuid = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
    keys = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "0" * 16, "\0" * 17, "", "42", "né ‰", None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string").withColumn("p", packed_key("k"))
    got = rows.repartition(3, unpacked_key("p")).select("i", "p", unpacked_key("p").alias("k")).orderBy("i").collect()
    assert [r.k for r in got] == keys
    assert [i for i, r in enumerate(got) if r.p is not None and len(r.p) == 16] == [0]


def test_only_surrogates_of_their_own_are_kept(spark):
    ids = "i long, id string"
    rows = spark.createDataFrame([(1, None), (2, "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"), (3, "old 3"), (4, None)], ids)
    first = rows.withColumn("id", surrogate_key("t", "i")).where("i = 1").unionByName(rows.where("i > 1"))
    got = first.withColumn("own", own_key("id", "t", "i")).withColumn("back", with_own_key("own", "t", "i")).orderBy("i").collect()
    assert [r.own is None for r in got] == [True, False, False, True]
    assert [r.back for r in got[:3]] == [r.id for r in got[:3]]
    assert got[3].back == first.select(surrogate_key("t", "i").alias("k")).where("i = 4").first().k


def test_a_surrogate_computes_its_digest_once_a_row(spark):
    rows = spark.createDataFrame([(1,), (None,)], "i int")
    keys = rows.select(surrogate_key("t", "i").alias("k"))
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1
    digest = hashlib.md5(b"t:1").hexdigest()
    assert [r.k for r in keys.collect()] == [str(UUID(digest)), None]
