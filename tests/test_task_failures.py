"""Jobs survive lost tasks: a task that dies on its first attempt is retried
and the written result is exact (no lost or doubled rows)."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import os, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from tidemark.session import build_session
    from tidemark.plans import jobs, posts
    spark = build_session("local[4,3]", shuffle_partitions=4)
    spark.sparkContext.setLogLevel("OFF")
    ps, lf = posts.load_posts(spark, sys.argv[2])
    zone = posts.raw_zone_rows(ps, lf)

    def die_once(batches):
        ctx = TaskContext.get()
        for batch in batches:
            if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
                raise RuntimeError("lost task (injected for the test)")
            yield batch

    flaky = zone.mapInPandas(die_once, zone.schema)
    report = jobs.enrich_raw_zone(spark, flaky, sys.argv[3])
    written = jobs.read_enriched(spark, sys.argv[3]).count()
    expected = zone.count()
    observed = [r.observed for r in report.collect() if r.rule == "RowCount"][0]
    print("RESULT", written, expected, int(observed))
""")


def test_enrichment_write_survives_a_lost_task(data_root, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = os.path.join(scratch, "flaky_job.py")
    with open(script, "w") as fh:
        fh.write(SCRIPT)
    out = subprocess.run([sys.executable, script, root, os.path.join(data_root, "sf0.01"),
                          os.path.join(scratch, "enriched")],
                         capture_output=True, text=True, timeout=600)
    lines = [ln for ln in out.stdout.splitlines() if ln.startswith("RESULT")]
    assert lines, out.stderr[-2000:]
    _, written, expected, observed = lines[0].split()
    assert written == expected
    assert observed == expected
