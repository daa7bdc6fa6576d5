import os
from portwise.plans import jobs, publishing


def test_unique_and_foreign_keys_on_odd_rows(spark, data_root):
    path = os.path.join(data_root, "odd")
    dups = {(r.table_name, r.key_name) for r in jobs.check_unique(spark, path).collect()}
    assert ("dim_vessel", "imo_number") in dups
    assert ("ops_yard_block", "terminal_key+block_code") in dups
    orphans = jobs.check_foreign_keys(spark, path)
    assert orphans.count() > 0
    assert orphans.count() == orphans.distinct().count()


def test_loads_on_dirty_rows(spark, data_root, tmp_path):
    path = os.path.join(data_root, "odd")
    assert publishing.warehouse_full_load(spark, path, out=str(tmp_path / "full")).count() == 0
    counts = publishing.warehouse_load_with_quarantine(spark, path, out=str(tmp_path / "q")).collect()
    for r in counts:
        assert r.rows_loaded + r.rows_quarantined == spark.read.parquet(f"{path}/{r.table_name}.parquet").count()
    assert sum(r.rows_quarantined for r in counts) > 0
