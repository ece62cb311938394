"""Jobs that write storage: warehouse builds, resume, incremental refresh, landing, streaming."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import normalize
from fixture import ORDERS, raw_log, raw_row
from orderlake.operators import insights, star
from orderlake.plans import latest, warehouse
from orderlake.plans.latest import TABLE as CURRENT_ORDERS, merge_landed_days
from orderlake.sources import warehouse as storage
from orderlake.sources.catalog import register_landing
from orderlake.sources.landing import land_days, read_days, rewrite_days_distinct, stored_by_day
from orderlake.sources.order_log import read_order_log, read_raw_log, type_order_log
from orderlake.streaming import ingest

AS_OF = dt.date(2024, 4, 30)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlake-test-")


def _store_rows(spark):
    """The five orders plus a late row and a customer's new phone, landed over four days."""
    rows = [raw_row(o) for o in ORDERS]
    rows.append(raw_row(ORDERS[0], order_id="o6", log_date=dt.date(2024, 4, 9)))
    rows.append(raw_row(ORDERS[3], order_id="o7", order_date="2024-04-09 08:00:00",
                        phone_number="0911111111", log_date=dt.date(2024, 4, 9)))
    return raw_log(spark, rows)


def _table_rows(spark, root, name):
    return normalize(storage.read_table(spark, root, name, warehouse.TABLE_COLUMNS[name]).collect())


def _expected(spark, log_path):
    typed = read_order_log(spark, log_path)
    s = star.star_schema(typed)
    frames = dict(s)
    frames.update(warehouse.insight_frames(s, AS_OF))
    return {name: normalize(df.select(*warehouse.TABLE_COLUMNS[name]).collect()) for name, df in frames.items()}


def test_build_warehouse_registers_complete_tables(spark):
    log_path = os.path.join(_scratch(), "log")
    _store_rows(spark).write.parquet(log_path)
    root = _scratch()
    counts = {r.table_name: r.row_count for r in
              warehouse.build_warehouse(spark, log_path, root, "store_test", AS_OF).collect()}
    expected = _expected(spark, log_path)
    assert counts == {name: len(rows) for name, rows in expected.items()}
    for name, rows in expected.items():
        assert _table_rows(spark, root, name) == rows
        assert spark.table(f"store_test.{name}").columns == warehouse.TABLE_COLUMNS[name]
    again = {r.table_name: r.row_count for r in
             warehouse.build_warehouse(spark, log_path, root, "store_test", AS_OF).collect()}
    assert again == counts


def test_resume_ignores_a_stopped_runs_partial_version(spark):
    log_path = os.path.join(_scratch(), "log")
    _store_rows(spark).write.parquet(log_path)
    root = _scratch()
    warehouse.load_star_schema(spark, log_path, root)
    fact = storage.read_table(spark, root, "dim_order", warehouse.TABLE_COLUMNS["dim_order"])
    storage.write_version(insights.overview(fact).limit(1), root, "overview")
    # The stopped run never committed an overview, so there is none to read.
    assert storage.committed_version(spark, root, "overview") is None
    warehouse.resume_warehouse_build(spark, log_path, root, "store_resume", AS_OF).collect()
    expected = _expected(spark, log_path)
    for name, rows in expected.items():
        assert _table_rows(spark, root, name) == rows


def test_incremental_refresh_equals_full_rebuild(spark):
    landing = _scratch()
    log = _store_rows(spark)
    cutoff = dt.date(2024, 4, 8)
    land_days(log.filter(F.col("log_date") < F.lit(cutoff)), landing)
    root = _scratch()
    warehouse.build_warehouse(spark, landing, root, "store_incremental", AS_OF)
    land_days(log.filter(F.col("log_date") >= F.lit(cutoff)), landing)
    warehouse.refresh_after_landing(spark, landing, root, "store_incremental", cutoff, AS_OF).collect()
    expected = _expected(spark, landing)
    for name, rows in expected.items():
        assert _table_rows(spark, root, name) == rows, name
        shown = spark.table(f"store_incremental.{name}")
        assert shown.columns == warehouse.TABLE_COLUMNS[name]
        assert normalize(shown.collect()) == rows, name
    # Running the same refresh again changes nothing.
    warehouse.refresh_after_landing(spark, landing, root, "store_incremental", cutoff, AS_OF).collect()
    for name, rows in expected.items():
        assert _table_rows(spark, root, name) == rows, name


def test_overview_is_added_up_from_stored_customer_totals(spark, monkeypatch):
    """Orders without a day, a customer or a readable amount count as they do in the orders themselves."""
    odd = [raw_row(ORDERS[0], order_id="o8", customer_id=None), raw_row(ORDERS[0], order_id="o9", order_date=None),
           raw_row(ORDERS[1], customer_id="c9", order_date="2024-04-01 08:00:00", revenue="n/a"), raw_row(ORDERS[2]), raw_row(ORDERS[2], order_id=None)]
    landing, root, cutoff = _scratch(), _scratch(), dt.date(2024, 4, 8)
    log, read = _store_rows(spark).union(raw_log(spark, odd)), []
    overview = insights.overview
    monkeypatch.setattr(insights, "overview", lambda *args: read.append(overview(*args)) or read[-1])
    land_days(log.filter(F.col("log_date") < F.lit(cutoff)), landing)
    warehouse.build_warehouse(spark, landing, root, "store_totals", AS_OF)
    built = read[-1].inputFiles()
    land_days(log.filter(F.col("log_date") >= F.lit(cutoff)), landing)
    warehouse.refresh_after_landing(spark, landing, root, "store_totals", cutoff, AS_OF)
    for files in (built, read[-1].inputFiles()):
        assert files and all("/profit_customer/" in file for file in files)
    for name, rows in _expected(spark, landing).items():
        assert _table_rows(spark, root, name) == rows, name


def test_refresh_stopped_half_way_changes_nothing(spark, monkeypatch):
    landing, root = _scratch(), _scratch()
    log = _store_rows(spark)
    cutoff = dt.date(2024, 4, 8)
    land_days(log.filter(F.col("log_date") < F.lit(cutoff)), landing)
    warehouse.build_warehouse(spark, landing, root, "store_stopped", AS_OF)
    built, files = {name: _table_rows(spark, root, name) for name in warehouse.WAREHOUSE_TABLES}, _file_digests(root)
    land_days(log.filter(F.col("log_date") >= F.lit(cutoff)), landing)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as stopping:
        stopping.setattr(storage, "commit_tables", stop)
        with pytest.raises(RuntimeError):
            warehouse.refresh_after_landing(spark, landing, root, "store_stopped", cutoff, AS_OF)
    for name, rows in built.items():
        assert _table_rows(spark, root, name) == rows, name
        assert normalize(spark.table(f"store_stopped.{name}").collect()) == rows, name
    warehouse.refresh_after_landing(spark, landing, root, "store_stopped", cutoff, AS_OF)
    for name, rows in _expected(spark, landing).items():
        assert _table_rows(spark, root, name) == rows, name
    # What was built before is still there, byte for byte.
    after = _file_digests(root)
    assert files and all(after.get(path) == digest for path, digest in files.items())


def _file_digests(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".parquet"):
                with open(os.path.join(base, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(base, f), folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_rewrite_days_keeps_other_days_byte_for_byte(spark):
    rows = [raw_row(o) for o in ORDERS] + [raw_row(ORDERS[1]), raw_row(ORDERS[1]), raw_row(ORDERS[0])]
    landing = _scratch()
    land_days(raw_log(spark, rows), landing)
    before = _file_digests(landing)
    out = rewrite_days_distinct(spark, landing, "2024-04-07", "2024-04-07", os.path.join(_scratch(), "s"))
    per_day = {r.log_date: r.n for r in out.groupBy("log_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_day == {dt.date(2024, 4, 6): 2, dt.date(2024, 4, 7): 3, dt.date(2024, 4, 8): 1}
    after = _file_digests(landing)
    untouched = [p for p in before if not p.startswith("log_date=2024-04-07")]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    first = normalize(out.collect())
    again = rewrite_days_distinct(spark, landing, "2024-04-07", "2024-04-07", os.path.join(_scratch(), "s"))
    assert normalize(again.collect()) == first


def test_register_landing_discovers_new_day_folders(spark):
    landing = _scratch()
    log = _store_rows(spark)
    land_days(log.filter(F.col("log_date") < F.lit(dt.date(2024, 4, 8))), landing)
    lookups = _scratch()
    for path in ("address", "product"):
        spark.createDataFrame([("x", "p", "d", "w", None)], "address_id string, province string, district string, "
                              "ward string, price decimal(14,2)").write.parquet(os.path.join(lookups, path + "_t"))
    first = {r.table_name: (r.row_count, r.partitions) for r in register_landing(
        spark, "landing_test", landing, os.path.join(lookups, "address_t"), os.path.join(lookups, "product_t")).collect()}
    assert first["order_log"] == (4, 2)
    land_days(log.filter(F.col("log_date") >= F.lit(dt.date(2024, 4, 8))), landing)
    second = {r.table_name: (r.row_count, r.partitions) for r in register_landing(
        spark, "landing_test", landing, os.path.join(lookups, "address_t"), os.path.join(lookups, "product_t")).collect()}
    assert second["order_log"] == (7, 4)
    assert read_days(spark, landing, start="2024-04-09").count() == 2


def test_streams_survive_a_restart(spark):
    landing, out = _scratch(), _scratch()
    log = _store_rows(spark)
    middle = dt.date(2024, 4, 8)
    land_days(log.filter(F.col("log_date") < F.lit(middle)), landing)
    ingest.ingest_fact_stream(spark, landing, f"{out}/fact", f"{out}/fact-cp", files_per_batch=1)
    ingest.run_profit_customer_stream(spark, landing, f"{out}/pc", f"{out}/pc-cp", files_per_batch=1)
    land_days(log.filter(F.col("log_date") >= F.lit(middle)), landing)
    for _ in range(2):  # the second round finds nothing new and must change nothing
        ingest.ingest_fact_stream(spark, landing, f"{out}/fact", f"{out}/fact-cp", files_per_batch=1)
        ingest.run_profit_customer_stream(spark, landing, f"{out}/pc", f"{out}/pc-cp", files_per_batch=1)
    fact = star.dim_order(type_order_log(read_raw_log(spark, landing)))
    assert normalize(ingest.read_ingested_fact(spark, f"{out}/fact").collect()) == normalize(fact.collect())
    groups = ingest.current_profit_customer(spark, f"{out}/pc")
    assert normalize(groups.collect()) == normalize(insights.profit_customer(fact).collect())
    assert normalize(ingest.overview_from_groups(groups).collect()) == normalize(insights.overview(fact).collect())


def test_totals_stream_keeps_no_state_for_late_rows(spark):
    landing, out = _scratch(), _scratch()
    for day in (dt.date(2024, 4, 8), dt.date(2024, 4, 9)):  # the same order day, landed twice
        land_days(raw_log(spark, [raw_row(ORDERS[0], order_id=f"o{day}", log_date=day)]), landing)
        ingest.run_profit_customer_stream(spark, landing, out, f"{out}/progress")
    assert [row.num_order_id for row in ingest.current_profit_customer(spark, out).collect()] == [2]
    assert "state" not in os.listdir(f"{out}/progress")


def test_quarantine_puts_every_row_in_exactly_one_output(spark):
    from orderlake.plans.quarantine import quarantine_order_log
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "order_log.parquet")
    raw = read_raw_log(spark, odd)
    out = _scratch()
    quarantine_order_log(raw, f"{out}/clean", f"{out}/bad")
    clean, bad = spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/bad")
    assert clean.count() + bad.count() == raw.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert [f.dataType.simpleString() for f in clean.schema.fields if f.name == "revenue"] == ["decimal(20,4)"]


def test_generator_rerun_replaces_only_its_days(spark, small_tables):
    from orderlake.plans import synth
    landing = _scratch()
    address, product = f"{small_tables}/address.parquet", f"{small_tables}/product.parquet"
    synth.generate_order_log(spark, address, product, landing, dt.date(2024, 4, 1), dt.date(2024, 4, 10), seed=1)
    before = _file_digests(landing)
    synth.generate_order_log(spark, address, product, landing, dt.date(2024, 4, 4), dt.date(2024, 4, 5), seed=2)
    after = _file_digests(landing)
    rerun_days = ("log_date=2024-04-04", "log_date=2024-04-05")
    kept = [p for p in before if not p.startswith(rerun_days)]
    assert kept and all(after.get(p) == before[p] for p in kept)
    assert all(p not in before for p in after if p.startswith(rerun_days))
    assert read_raw_log(spark, landing).select("log_date").distinct().count() == 10


def test_history_merge_handles_a_late_row_inside_a_version(spark):
    from orderlake.operators.identity import customer_history
    from orderlake.plans.history import merge_history_days
    rows = [raw_row(o) for o in ORDERS]
    # c1 lands on 04-09 with an order from 04-07 05:00 under another phone, inside its first version.
    late = raw_row(ORDERS[0], order_id="o8", order_date="2024-04-07 05:00:00", phone_number="0922222222",
                   log_date=dt.date(2024, 4, 9))
    landing, table = _scratch(), _scratch()
    land_days(raw_log(spark, rows + [late]), landing)
    merge_history_days(spark, landing, table, end=dt.date(2024, 4, 8))
    merged = merge_history_days(spark, landing, table, start=dt.date(2024, 4, 9))
    expected = customer_history(type_order_log(read_raw_log(spark, landing)))
    assert normalize(merged.collect()) == normalize(expected.collect())
    assert merged.filter(F.col("customer_id") == "c1").count() == 3


def test_a_failed_commit_keeps_the_previous_table(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    storage.write_table(spark.range(3), root, "numbers")
    version = storage.write_version(spark.range(5), root, "numbers")
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            storage.commit_version(spark, root, "numbers", version)
    assert storage.read_table(spark, root, "numbers").count() == 3
    storage.commit_version(spark, root, "numbers", version)
    assert storage.read_table(spark, root, "numbers").count() == 5


def test_a_merge_with_a_start_needs_a_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no committed version"):
        storage.require_table_before(spark, str(tmp_path), "current_orders", "2023-01-05")
    assert storage.require_table_before(spark, str(tmp_path), "current_orders", None) is False


def test_quarantine_does_not_type_texts_again_to_filter_them(spark):
    from orderlake.plans.quarantine import split_order_log
    for rows in split_order_log(_store_rows(spark)):
        assert not re.search("Filter .*RLIKE", rows._jdf.queryExecution().optimizedPlan().toString())


def test_merging_landed_orders_again_writes_nothing(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "tables")
    land_days(raw_log(spark), log)
    merge_landed_days(spark, log, root, end="2024-04-07")
    merged = merge_landed_days(spark, log, root, start="2024-04-08").collect()
    assert sorted(r.order_id for r in merged) == ["o1", "o2", "o3", "o4", "o5"]
    version = storage.committed_version(spark, root, CURRENT_ORDERS)
    assert sorted(merge_landed_days(spark, log, root, start="2024-04-07").collect()) == sorted(merged)
    assert storage.committed_version(spark, root, CURRENT_ORDERS) == version
    # An order landed again on a later day replaces its row.
    land_days(raw_log(spark, [raw_row(ORDERS[0], log_date=dt.date(2024, 4, 9), product_number="7")]), log)
    after = {r.order_id: r.product_number for r in merge_landed_days(spark, log, root, start="2024-04-08").collect()}
    assert after == {r.order_id: r.product_number for r in merged} | {"o1": 7}


def test_days_new_to_the_current_orders_are_merged_without_a_comparison(spark, tmp_path, monkeypatch):
    log, root = str(tmp_path / "log"), str(tmp_path / "tables")
    again = [raw_row(ORDERS[0], log_date=dt.date(2024, 4, day), product_number=str(day)) for day in (8, 9, 9)]
    land_days(raw_log(spark, [raw_row(o) for o in ORDERS] + again + [raw_row(ORDERS[1], order_id=None, log_date=dt.date(2024, 4, 9))]), log)
    merge_landed_days(spark, log, root, end="2024-04-07")
    with monkeypatch.context() as uncompared:
        uncompared.setattr(latest, "_changed_days", lambda *_: 1 / 0)
        merged = merge_landed_days(spark, log, root, start="2024-04-08").collect()
        version = storage.committed_version(spark, root, CURRENT_ORDERS)
        merge_landed_days(spark, log, root, start="2024-05-01")  # nothing landed since
    assert {r.order_id: r.product_number for r in merged} == {"o1": 9, "o2": 1, "o3": 3, "o4": 5, "o5": 1}
    assert normalize(merged) == normalize(merge_landed_days(spark, log, str(tmp_path / "one go")).collect())
    merge_landed_days(spark, log, root, start="2024-04-06")
    assert storage.committed_version(spark, root, CURRENT_ORDERS) == version


def test_a_log_stored_by_day_lands_without_a_shuffle(spark, tmp_path):
    days = [dt.date(2024, 4, day) for day in range(1, 9)]
    rows = [raw_row(ORDERS[0], order_id=f"o{day}-{copy}", log_date=day) for day in days for copy in range(4)]
    ordered, mixed = str(tmp_path / "ordered"), str(tmp_path / "mixed")
    raw_log(spark, rows).coalesce(1).write.parquet(ordered)
    for start in range(4):
        raw_log(spark, rows[start::4]).coalesce(1).write.mode("append").parquet(mixed)
    # One file a task, whatever the number of cores.
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    try:
        assert stored_by_day(read_raw_log(spark, ordered))
        assert not stored_by_day(read_raw_log(spark, mixed))
        landing = str(tmp_path / "landing")
        land_days(read_raw_log(spark, ordered), landing, by_day=True)
        assert normalize(read_raw_log(spark, landing).collect()) == normalize(raw_log(spark, rows).collect())
        assert sum(name.endswith(".parquet") for _, _, names in os.walk(landing) for name in names) == len(days)
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
