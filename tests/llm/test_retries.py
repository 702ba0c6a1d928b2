"""Tests that a multi-step operator returns the same rows when tasks fail and are retried."""

import subprocess
import sys
from pathlib import Path

# A session with task retries needs its own process. In each step, every task fails once after emitting its rows.
SCRIPT = """
from pyspark import TaskContext
from riskloom.llm import phrases
from riskloom.llm.collocations import Candidates, collocations
from riskloom.llm.shuffles import step
from riskloom.session import build_session

def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("the executor is lost")

spark = build_session("local[2,2]", {"spark.sql.shuffle.partitions": "2"})
docs = spark.range(0, 300, 1, 2).selectExpr("'en' AS lang", "concat_ws(' ', id % 2, id % 3, id % 5, id % 7) AS text")
rules = Candidates(min_count=5, max_words=3)
undisturbed = sorted(collocations(docs, candidates=rules).collect())
phrases.step = lambda rows: step(rows.mapInArrow(fail_once, rows.schema))
assert undisturbed and sorted(collocations(docs, candidates=rules).collect()) == undisturbed
"""


def test_collocations_are_unchanged_by_task_retries_in_every_step():
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT],
        cwd=repo_root,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert (
        result.returncode == 0 and "the executor is lost" in result.stderr
    ), result.stderr[-2000:]
