"""Tasks bring the package's code along: workers that cannot import it still run the operators."""

import os
import subprocess
import sys
from pathlib import Path

import farebox

SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").config(
    "spark.checkpoint.dir", tempfile.mkdtemp(dir=".")).getOrCreate()
assert spark.range(1).mapInPandas(lambda parts: (__import__("pandas").DataFrame({"n": [int(__import__("importlib.util").util.find_spec("farebox") is not None)]}) for _ in parts), "n int").first()[0] == 0
sys.path.insert(0, sys.argv[1])
from farebox.llm.language_id import identify_languages
from farebox.llm.language_model import score_documents
docs = spark.createDataFrame([(k, "some made up words " * (k % 5), "aa") for k in range(40)], "doc_id long, text string, lang string")
assert score_documents(docs).count() == identify_languages(docs, F.col("doc_id") > 30).count() == 40
print("done")
"""


def test_workers_without_the_package(tmp_path):
    root = str(Path(farebox.__file__).parent.parent)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    found = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert found.stdout.strip().endswith("done"), found.stderr[-3000:]
