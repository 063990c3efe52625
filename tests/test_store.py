from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from latecast.errors import InvalidSetting, MissingUpstream, UnusableInput
from latecast.session import create_small_dataframe
from latecast.sources import store as store_module
from latecast.sources.files import Location
from latecast.sources.scratch import materialize, releases_scratch, get_scratch_root
from latecast.sources.store import TableStore
from tests.support import to_sorted_tuples


def ids(store: TableStore, name: str) -> list[int]:
    return [
        number
        for (number,) in to_sorted_tuples(
            TableStore(store.spark, store.root.path).read(name), "id"
        )
    ]


def test_a_load_is_appended_once_until_the_table_is_replaced(spark, store):
    store.write("t", spark.range(2))
    for _ in range(2):
        store.write("t", spark.range(5, 6), "append", "monday")
    assert ids(store, "t") == [0, 1, 5]

    store.rewrite("t", store.read("t").withColumn("note", lit("kept")))
    store.write("t", spark.range(5, 6), "append", "monday")
    assert ids(store, "t") == [0, 1, 5]

    store.write("t", spark.range(9, 10))
    store.write("t", spark.range(5, 6), "append", "monday")
    assert ids(store, "t") == [5, 9]


def test_a_failed_write_leaves_the_table_as_it_was_and_can_be_repeated(spark, store):
    store.write("t", spark.range(2))
    failing = spark.range(0, 4, 1, 1).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )
    for name, mode in (
        ("t", "replace"),
        ("t", "append"),
        ("never_finished", "replace"),
    ):
        with pytest.raises(Exception, match="stopped"):
            store.write(name, failing, mode, "monday")
    assert store.names() == ["t"] and ids(store, "t") == [0, 1]
    store.write("t", spark.range(7, 8), "append", "monday")
    assert ids(store, "t") == [0, 1, 7]


def test_upserts_replace_by_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MIN_OPEN_UPSERTS", 2)
    loads = [[("a", 1), (None, 1), ("b", 1)], [("a", 2)], [(None, 3)], [("c", 4)]]
    for number, rows in [*enumerate(loads), (0, loads[0])]:
        store.upsert(
            "t",
            create_small_dataframe(spark, rows, "key string, value int").coalesce(1),
            ["key"],
            f"load{number}",
        )
    assert to_sorted_tuples(store.read("t")) == [
        (None, 3),
        ("a", 2),
        ("b", 1),
        ("c", 4),
    ]
    assert len(store.folders("t")) == 2
    with pytest.raises(InvalidSetting, match="has the key"):
        store.upsert("t", store.read("t"), ["value"])


def test_small_upserts_do_not_rewrite_a_large_table(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MIN_OPEN_UPSERTS", 2)
    for value, rows in enumerate(
        [spark.range(50_000), spark.range(0, 1, 1, 1), spark.range(0, 1, 1, 1)]
    ):
        store.upsert("t", rows.withColumn("value", lit(value)), ["id"])
    assert len(store.folders("t")) == 3 and to_sorted_tuples(
        store.read("t").where("id < 2")
    ) == [(0, 2), (1, 0)]


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_a_late_batch_asks_the_file_system_no_more_than_an_early_one(
    spark, store, monkeypatch, kind
):
    calls = []
    for name in ("exists", "names", "size"):
        real = getattr(Location, name)
        monkeypatch.setattr(
            Location,
            name,
            lambda self, real=real: calls.append(real.__name__) or real(self),
        )

    def calls_for_batch(number: int) -> list[str]:
        table = f"table{number}"
        writer = store.as_sole_writer()
        for earlier in range(1, number - 1):
            (
                folder := Path(
                    store.root.path, table, f"{earlier:08d}-{kind}-batch{earlier}"
                )
            ).mkdir(parents=True)
            pq.write_table(pa.table({"id": [earlier]}), folder / "part.parquet")
            (folder / "_SUCCESS").touch()
        for batch in (number - 1, number):
            calls.clear()
            write, how = (
                (writer.write, "append")
                if kind == "append"
                else (writer.upsert, ["id"])
            )
            write(table, spark.range(batch, batch + 1), how, f"batch{batch}")
        return list(calls)

    assert calls_for_batch(100) == calls_for_batch(10) and "names" not in calls
    assert ids(store, "table100") == list(range(1, 101))


def test_a_job_releases_its_own_scratch_tables_and_no_others(spark):
    earlier, made = materialize(spark.range(3)), []

    @releases_scratch
    def job():
        made.extend((step := materialize(earlier.where("id > 0"))).inputFiles())
        return step

    assert to_sorted_tuples(job()) == [(1,), (2,)] and earlier.count() == 3
    assert made and not any(Location(spark, path).exists() for path in made)


def test_csv_exports_keep_awkward_text(spark, store):
    rows = create_small_dataframe(
        spark,
        enumerate(
            [" padded ", 'a "b", c', "two\nlines", "", None, "back\\slash", "配送"]
        ),
        "id int, text string",
    )
    store.exports("csv").write("t", rows)
    assert to_sorted_tuples(
        store.exports("csv").read("t", rows.schema).fillna("")
    ) == to_sorted_tuples(rows.fillna(""))
    assert store.names() == []


def test_mistakes_are_refused(spark, store):
    store.write("empty", spark.range(0))
    with pytest.raises(InvalidSetting):
        store.write("t", spark.range(1), "merge")
    with pytest.raises(InvalidSetting):
        store.write("../t", spark.range(1))
    with pytest.raises(UnusableInput, match="extra"):
        store.write("empty", spark.range(1).withColumn("extra", lit(1)), "append")
    with pytest.raises(MissingUpstream, match="no table absent"):
        store.require("absent")
    with pytest.raises(MissingUpstream, match="is empty"):
        store.require("empty")


def test_scratch_tables_lie_in_the_sessions_checkpoint_folder(spark):
    shared = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        name.startswith(shared) for name in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_has_to_name_its_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSetting, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
