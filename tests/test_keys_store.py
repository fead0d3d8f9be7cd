"""Surrogate keys and versioned snapshots."""

import uuid
from chartlab.session import checkpoint_root
from chartlab.sources.store import TableStore


def _store(spark, seeds=None):
    return TableStore(spark, f"{checkpoint_root(spark)}/test-store-{uuid.uuid4().hex[:8]}", seeds)


def test_store_versions(spark):
    store = _store(spark)
    assert store.read("t") is None
    store.write("t", spark.createDataFrame([(1, "a")], "k bigint, v string"))
    store.write("t", spark.createDataFrame([(2, "b")], "k bigint, v string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "b")]
    store.write("t", spark.createDataFrame([(3, "c", 1)], "k bigint, v string, extra int"), mode="replace")
    store.write("t", spark.createDataFrame([(4, "d")], "k bigint, v string"))
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(3, "c", 1), (4, "d", None)]


def test_updates_take_the_place_of_rows_with_their_id(spark):
    store, schema = _store(spark), "k bigint, v string"
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b")], schema))
    for v in "cd":
        store.write("t", spark.createDataFrame([(2, v)], schema), mode="update")
    assert sorted(tuple(r) for r in store.read("t", schema).collect()) == [(1, "a"), (2, "d")]
    store.write("t", store.read("t"), mode="replace")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (2, "d")]


def test_staged_folders_are_committed_one_by_one(spark):
    store = _store(spark)
    folders = store.stage(spark.createDataFrame([(1, 7), (2, 8)], "k bigint, part int"), "part", "parts")
    assert store.read("t") is None
    assert store.publish("t", f"{folders}8") and not store.publish("t", f"{folders}9")
    assert [tuple(r) for r in store.read("t").collect()] == [(2,)]


def test_uncommitted_version_is_ignored(spark):
    store = _store(spark)
    store.write("t", spark.createDataFrame([(1,)], "k bigint"))
    # A folder without Spark's commit marker, as a job killed midway leaves it.
    spark.createDataFrame([(9,)], "k bigint").write.parquet(f"{store.root}/t/00000002.append")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{store.root}/t/00000002.append/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert [r.k for r in store.read("t").collect()] == [1]
    store.write("t", spark.createDataFrame([(2,)], "k bigint"))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]


def test_seed_then_create_if_absent(spark, sf001):
    store = _store(spark, {"artists": f"{sf001}/artists.parquet"})
    assert not store.create_if_absent("artists", "artist_id bigint, name string")
    assert store.create_if_absent("albums", "album_id bigint")
    assert store.read("albums").count() == 0
    assert store.read("artists").count() == spark.read.parquet(f"{sf001}/artists.parquet").count()
