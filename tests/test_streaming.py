from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from siteledger.operators import edits as ed
from siteledger.sources.tables import Tables
from siteledger.streaming import attendance_daily as ad
from siteledger.streaming import boq_upload_ingest as bi
from siteledger.streaming import task_edit_state as te
from tests.oracle import assert_same, duck
from tests.test_boq_upload import parse


def _split(src: str, dst: str, order: str, parts: int) -> list[str]:
    """Cut a table into files in arrival order, as a feed would deliver them."""
    t = pq.read_table(src).sort_by(order)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def _run(queries):
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attendance_counts_survive_restart(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    parts = _split(f"{root}/attendance.parquet", scratch_dir, "creation", 6)
    feed = os.path.join(scratch_dir, "feed")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(parts[:3], feed)
    _run([ad.start(ad.read_feed(spark, feed, files_per_batch=1), out, ck)])
    _stage(parts[3:], feed)
    _run([ad.start(ad.read_feed(spark, feed, files_per_batch=1), out, ck)])
    assert_same(ad.current_counts(spark, out), duck(root), ad.ATTENDANCE_STREAM_DAILY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_edit_state_matches_batch(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    tasks = Tables(spark, root).task
    parts = _split(f"{root}/task_edit.parquet", scratch_dir, "received_at", 5)
    feed = os.path.join(scratch_dir, "feed")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(parts[:2], feed)
    _run(te.start(te.read_edits(spark, feed, files_per_batch=1), tasks, out, ck))
    _stage(parts[2:], feed)
    _run(te.start(te.read_edits(spark, feed, files_per_batch=1), tasks, out, ck))
    got = sorted(map(tuple, te.current_tasks(spark, out, tasks).collect()))
    want = sorted(map(tuple, ed.run_task_edit_apply(spark, root).drop("changed").collect()))
    assert got == want and want
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.select("edit_id").distinct().count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_ingest_counts_each_upload_once(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    parts = _split(f"{root}/boq_upload.parquet", scratch_dir, "uploaded_at", 4)
    feed = os.path.join(scratch_dir, "feed")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(parts[:2], feed)
    _run([bi.start(bi.read_uploads(spark, feed, files_per_batch=1), out, ck)])
    _stage(parts[2:], feed)
    _run([bi.start(bi.read_uploads(spark, feed, files_per_batch=1), out, ck)])
    want = {}
    for name, project, content in duck(root).execute("SELECT DISTINCT name, project, content FROM boq_upload").fetchall():
        kept, dropped = parse(content)
        lines = re.split(r"\r?\n", content or "")
        blank = sum(1 for x in lines if not x.strip())
        want[name] = (project, len(kept), len(dropped), sum(1 for k in kept if k[1] == "Section"), blank)
    counts = bi.read_output(spark, out, "counts").collect()
    got = {r.upload: (r.project, r.kept, r.dropped, r.sections, r.blank) for r in counts}
    assert len(counts) == len(got) and got == want
    lines = bi.read_output(spark, out, "lines")
    assert lines.count() == sum(v[1] for v in want.values())


def test_repeated_epoch_counts_once(spark, scratch_dir):
    from siteledger.streaming.epochs import completed_epochs, latest_epoch, write_epoch

    root = os.path.join(scratch_dir, "out")
    df = spark.range(5)
    write_epoch(df, root, 0)
    write_epoch(df, root, 0)  # the same micro-batch run again
    write_epoch(spark.range(5, 8), root, 1)
    os.makedirs(os.path.join(root, "epoch=000000000002-00ff"))  # an attempt that never completed
    paths = completed_epochs(spark, root)
    assert len(paths) == 2
    assert spark.read.parquet(*paths).count() == 8
    assert latest_epoch(spark, root) == paths[-1]
