"""Templates deduced from made-up sites whose tags and names give nothing away."""

import pickle
import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.llm import templates

FRAME = '<div class="k1">Home Products Prices</div><div class="k2"><div class="k3">{}</div></div><div class="k4">Since 1990 in town</div>'


def test_neutral_sites_lose_what_their_pages_share(spark, monkeypatch):
    bodies = [f"<p>Story {k} tells of thing {k * 7}.</p><p>It ends after {k} days and some more words.</p>" for k in range(12)]
    rows = [(k, f"https://site.example/{k}", FRAME.format(body)) for k, body in enumerate(bodies)]
    rows += [(20, "https://other.example/1", FRAME.format(bodies[0])), (21, None, None), (22, "https://site.example/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in templates.main_texts(pages).collect()}
    story = "Story {0} tells of thing {1}.\nIt ends after {0} days and some more words."
    assert all(found[k] == story.format(k, k * 7) for k in range(12))
    # A page alone on its host has no template, so all of its text stays.
    assert found[20] == "Home Products Prices\n" + story.format(0, 0) + "\nSince 1990 in town"
    assert found[21] == found[22] == ""
    deduced = templates.host_templates
    monkeypatch.setattr(templates, "host_templates", lambda p: deduced(p).withColumn("fixed", F.array().cast("array<long>")))
    assert {r.page_id: r.text for r in templates.main_texts(pages).collect()}[3].startswith("Home Products Prices\n")


def test_tasks_need_no_installed_library(tmp_path):
    """What Spark sends to its workers runs in a process that can't import the package."""
    task = tmp_path / "task"
    task.write_bytes(cloudpickle.dumps(templates._extract))
    code = f"import pickle; print(pickle.load(open({str(task)!r}, 'rb')).__name__)"
    done = subprocess.run([sys.executable, "-I", "-c", code], capture_output=True, text=True, cwd=tmp_path, check=False)
    assert done.stdout.strip() == "_extract", done.stderr
    assert pickle.loads(task.read_bytes())(iter(())) is not None
