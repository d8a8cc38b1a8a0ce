"""Models trained on requests must predict better than the most frequent decision."""

import pytest
from pyspark.sql import functions as F

from classifykit.plans import requests


@pytest.mark.parametrize("job", [requests.classify_requests_logistic, requests.classify_requests_tree])
def test_accuracy_beats_the_majority_share(spark, data_dir, job):
    counts = job(spark, f"{data_dir}/sf0.01").groupBy("actual").agg(F.count("*").alias("n"), F.sum((F.col("actual") == F.col("predicted")).cast("int")).alias("right")).collect()
    total = sum(r.n for r in counts)
    assert sum(r.right for r in counts) / total > max(r.n for r in counts) / total + 0.05
