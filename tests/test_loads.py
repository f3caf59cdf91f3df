"""The daily event run gives the same fact whether it rewrites a version or merges touched months."""

from __future__ import annotations

from quayside.operators import port_analysis, quality
from quayside.plans import event_loads
from quayside.plans.defaults import LOAD_AS_OF
from quayside.sources.warehouse import Warehouse


def test_monthly_merge_matches_full_rewrite(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    full = event_loads.event_batch_load(spark, folder).collect()
    spark.conf.set("spark.quayside.eventFact", str(tmp_path / "fact"))
    try:
        monthly = event_loads.event_batch_load(spark, folder).collect()
        again = event_loads.event_batch_load(spark, folder).collect()  # a rerun changes nothing
    finally:
        spark.conf.unset("spark.quayside.eventFact")
    assert sorted(map(repr, full)) == sorted(map(repr, monthly)) == sorted(map(repr, again))


def test_reports_and_summaries_read_no_table_again(spark, data_dir, tmp_path, monkeypatch):
    read = {}

    def watch(module, name):
        operator = getattr(module, name)

        def watched(rows, *args):
            read[name] = rows.inputFiles()
            return operator(rows, *args)

        monkeypatch.setattr(module, name, watched)
        return operator

    profiles = {name: watch(quality, name) for name in ("null_profile", "quality_counts", "processing_report")}
    names = ("port_visit_analysis", "vessel_activity_summary", "country_trade_summary")
    summaries = {name: watch(port_analysis, name) for name in names}
    spark.conf.set("spark.quayside.warehouse", str(tmp_path))
    try:
        fact = event_loads.event_batch_load(spark, f"{data_dir}/odd")
    finally:
        spark.conf.unset("spark.quayside.warehouse")
    assert read == dict.fromkeys([*profiles, *summaries], [])

    # What was written equals the summaries and profiles of the whole tables.
    processed = event_loads.ev.processed_events(event_loads._feed(spark, f"{data_dir}/odd"), LOAD_AS_OF)
    expected = {name: summary(fact, LOAD_AS_OF) for name, summary in summaries.items()}
    expected |= {f"reports/{name}": profiles[name](processed) for name in ("null_profile", "quality_counts")}
    for table, rows in expected.items():
        written = Warehouse(spark, str(tmp_path)).read_snapshot(table, LOAD_AS_OF, rows.schema)
        assert sorted(map(repr, written.collect())) == sorted(map(repr, rows.collect())), table
