"""A new process that names an earlier one's table and checkpoint goes on where that one stopped."""

import json
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

RUN = """
import json, sys
from feedlake.session import build_session
from feedlake.streaming import jobs
where, shared, landed_before = sys.argv[1], sys.argv[2], sys.argv[3]
spark = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false",
                                     "spark.sql.warehouse.dir": shared + "/warehouse-" + landed_before})
spark.sparkContext.setCheckpointDir(shared)
done = {
    "new": jobs.stream_append_new(spark, where, "kept_articles"),
    "alerts": jobs.stream_keyword_alerts(spark, where, "kept_alerts"),
    "landed": jobs.stream_land_responses(spark, where, "kept"),
    "hourly": jobs.stream_hourly_articles(spark, where, "kept_hourly"),
    "lines": jobs.stream_load_lines(spark, where, "kept_store"),
}
print(json.dumps({name: sorted(json.dumps(r.asDict(), default=str) for r in df.collect()) for name, df in done.items()}))
"""


def run(folder, shared, turn):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
    out = subprocess.run([sys.executable, "-c", RUN, str(folder), str(shared), str(turn)], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": path}, timeout=400)
    assert out.returncode == 0, out.stderr[-3000:]
    return json.loads(out.stdout.splitlines()[-1])


@pytest.fixture
def halves(data_root, tmp_path):
    """Two deliveries of the same log, in folders ``first`` and ``second``, and all of it in ``whole``."""
    small = f"{data_root}/sf0.001"
    for folder in ("first", "second", "whole"):
        (tmp_path / folder).mkdir()
        for name in ("feed_flags", "stored_articles"):
            pq.write_table(pq.read_table(f"{small}/{name}.parquet"), tmp_path / folder / f"{name}.parquet")
    for name in ("feed_responses", "article_lines"):
        rows = pq.read_table(f"{small}/{name}.parquet")
        half = rows.num_rows // 2
        for at, part in enumerate((rows[:half], rows[half:])):
            for folder in (("first", "second")[at], "whole"):
                target = tmp_path / folder / f"{name}-{at}.parquet"
                pq.write_table(part, target)
                os.utime(target, (1_700_000_000 + at, 1_700_000_000 + at))
    return tmp_path


def test_tables_and_streams_outlive_the_process(halves):
    once = run(halves / "whole", halves / "shared-once", 0)
    run(halves / "first", halves / "shared", 1)
    again = run(halves / "second", halves / "shared", 2)  # the first delivery has been archived
    for name in ("new", "alerts", "landed", "hourly"):
        assert again[name] == once[name], name
    # Ids follow the order of arrival, so only what they number can be compared.
    urls = [sorted(json.loads(r)["url"] for r in result["lines"]) for result in (once, again)]
    assert urls[0] == urls[1]
