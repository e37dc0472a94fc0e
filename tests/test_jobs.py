"""The command-line launcher, driven in one session."""

from __future__ import annotations

import datetime as dt
import uuid

from strata.jobs import run
from strata.plans.workspace import fresh_folder, shared_root


def test_commands_end_to_end(spark, data_dir):
    landing = fresh_folder(spark, "landing")
    root = f"{shared_root(spark)}/strata-cli-{uuid.uuid4().hex[:8]}"
    suffix = f"_cli{uuid.uuid4().hex[:6]}"
    layered = ["--root", root, "--suffix", suffix]
    status = run(spark, ["ingest", "--source-parquet", f"{data_dir}/sf0.001", "--landing", landing]).collect()
    assert len(status) == 6 and all(r.landed for r in status)
    assert len(run(spark, ["bronze", "--landing", landing, *layered]).collect()) == 6
    assert [r.column_count for r in run(spark, ["silver", *layered]).collect()] == [23, 17, 3, 3, 2, 2]
    assert len(run(spark, ["gold", *layered]).collect()) == 11
    assert len(run(spark, ["gold-copies", *layered]).collect()) == 6
    assert len(run(spark, ["warehouse-build", *layered, "--as-of", "2024-06-01"]).collect()) == 11
    counts = run(spark, ["medallion", "--landing", landing, *layered, "--as-of", "2024-06-01"]).collect()
    assert len(counts) == 34
    parity = run(spark, ["gold-parity", *layered]).collect()
    assert len(parity) == 11 and all(r.matches for r in parity)
    refreshed = run(spark, ["warehouse-refresh", *layered, "--as-of", "2024-06-02"]).collect()
    assert len(refreshed) == 11
    orphans = {(r.table_name, r.reason) for r in run(spark, ["referential-audit", *layered]).collect()}
    assert ("spawnables", "null_parent") in orphans
    assert len(run(spark, ["null-profile", *layered]).collect()) == 71
    assert len(run(spark, ["warehouse-upgrade", *layered]).collect()) == 11
    nights = ["--archive", fresh_folder(spark, "nights"), "--landing", landing, *layered]
    assert len(run(spark, ["nightly", "--source-parquet", f"{data_dir}/sf0.001", *nights]).collect()) == 40
    tonight = dt.date.today().isoformat()
    assert len(run(spark, ["rollback", "--night", tonight, *nights]).collect()) == 40
