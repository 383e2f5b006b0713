import os
import tempfile

from quotelake.__main__ import main
from quotelake.schemas import GOLD_SCHEMA
from quotelake.sources.lake import read_lake
from quotelake.sources.store import TableStore


def test_refresh_from_empty_store_and_rerun(spark, sf0001, capsys):
    root = tempfile.mkdtemp(prefix="quotelake-cli-")
    args = [
        "--registry", os.path.join(sf0001, "ticker_registry.parquet"),
        "--landing", os.path.join(sf0001, "vendor_bars.parquet"),
        "--store", os.path.join(root, "store"),
        "--lake", os.path.join(root, "lake"),
        "--run-ts", "2026-07-01T06:00:00",
    ]
    main(args)
    store = TableStore(spark, os.path.join(root, "store"))
    gold_commit = store.current("stock_analytics")
    assert read_lake(spark, os.path.join(root, "lake"), "stock_analytics", schema=GOLD_SCHEMA).count() > 0
    main(args)
    assert store.current("stock_analytics") == gold_commit
    assert "written" in capsys.readouterr().out
