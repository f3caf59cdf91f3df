"""Tables stay writable after a write that never finished."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.operators.workbooks import sheets_from_pages
from quayside.schemas import EVENT_FEED
from quayside.sources.warehouse import Warehouse
from quayside.streaming.port_activity import PortActivity


def test_a_version_is_written_past_an_unfinished_one(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.commit_version("fact", spark.range(3))
    (tmp_path / "fact" / "version=000002").mkdir()  # what a merge leaves that stopped half-way
    store.commit_version("fact", spark.range(5))
    assert store.versions("fact") == [1, 3]
    assert store.read_version("fact", spark.range(1).schema).count() == 5


def test_port_activity_replays_a_batch_that_stopped_between_its_tables(spark, data_dir, tmp_path, monkeypatch):
    feed = spark.read.schema(EVENT_FEED).parquet(f"{data_dir}/sf0.001/event_feed.parquet")
    whole = PortActivity(Warehouse(spark, str(tmp_path / "whole")))
    whole.merge_batch(feed, 0)

    stopped = PortActivity(Warehouse(spark, str(tmp_path / "stopped")))
    with monkeypatch.context() as patch:
        patch.setattr(stopped.days_table, "replace_months", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stopped.merge_batch(feed, 0)
    assert stopped.days().count() == 0
    stopped.merge_batch(feed, 0)
    assert whole.days().count() > 0
    assert sorted(map(str, stopped.days().collect())) == sorted(map(str, whole.days().collect()))


def test_each_workbook_is_requested_once(spark, tmp_path):
    links = "".join(f"<a href='/{n}.xlsx'>sheet</a>" for n in range(12))
    pages = spark.createDataFrame([(1, "http://host.invalid/a", links), (2, "http://host.invalid/b", links)], "page_id long, url string, html string")
    requests = tmp_path / "requests"
    requests.mkdir()
    folder = str(requests)

    def transport(url: str, timeout: float) -> bytes:
        import tempfile

        from pyspark import TaskContext

        tempfile.mkstemp(prefix=f"{TaskContext.get().partitionId()}-", dir=folder)
        raise OSError("no such file")

    sheets, failures = sheets_from_pages(pages.withColumn("fetched_at", F.current_timestamp()), transport=transport)
    assert (sheets.count(), failures.count()) == (0, 12)
    names = [f.name for f in requests.iterdir()]
    assert len(names) == 12
    assert len({name.split("-")[0] for name in names}) > 1
