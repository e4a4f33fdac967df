"""Tests that task closures can be unpickled on executors without the package installed."""

import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from pagemill.llm.queries import infilling_examples, ranked_documents, secret_spans

STANDALONE_UNPICKLE_SCRIPT = """
import pathlib, pickle, sys
sys.modules["pagemill"] = None
for path in sys.argv[1:]:
    pickle.loads(pathlib.Path(path).read_bytes())
"""


@pytest.mark.parametrize("query", [infilling_examples, secret_spans, ranked_documents])
def test_task_closures_unpickle_without_package(
    spark, samples, tmp_path, monkeypatch, query
):
    def dump_and_record(self, command):
        payload = original_dumps(self, command)
        pickle_paths.append(tmp_path / f"{len(pickle_paths)}.pickle")
        pickle_paths[-1].write_bytes(payload)
        return payload

    pickle_paths = []
    original_dumps = CloudPickleSerializer.dumps
    monkeypatch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
    query(spark, f"{samples}/sf0.001")
    command = [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT, *pickle_paths]
    result = subprocess.run(command, capture_output=True, text=True)
    assert pickle_paths and result.returncode == 0, result.stderr
