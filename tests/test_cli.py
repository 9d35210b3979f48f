"""The command-line runner writes a job's result as Parquet."""

import os

from conftest import bag

from adrecon.__main__ import main
from adrecon.plans import costing
from adrecon.storage import new_run_dir


def test_runner_writes_the_job_result(spark, sf001):
    out = os.path.join(new_run_dir(spark, "t-cli"), "cost_match")
    main(["costing.cost_match", sf001, out])
    written = spark.read.parquet(out)
    assert bag(tuple(r) for r in written.collect()) == bag(tuple(r) for r in costing.cost_match(spark, sf001).collect())
