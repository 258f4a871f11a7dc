"""Functions that run in tasks need no copy of this package on the executors."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from tickbar.llm.filter_audit import failed_filters
from tickbar.llm.licenses import license_notices
from tickbar.llm.line_index import line_key
from tickbar.llm.secrets import redact

KEY = "secret key: " + "3fA9" * 3 + "Zq8LmX2vTn4RbYw7KdPc1HsJ6GuE5oVi0N"   # made up for the test


@pytest.mark.parametrize("function, argument", [(redact, KEY), (license_notices, "Licensed under the Apache License, Version 2.0."),
                                                (failed_filters, b"# few words"), (line_key, b"a line of text")])
def test_task_functions_run_without_the_package(function, argument):
    code = "import pickle, sys; f, x = pickle.load(sys.stdin.buffer); sys.stdout.write(repr(f(x)))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps((function, argument)), capture_output=True,
                          env=env, cwd=tempfile.gettempdir(), check=False)
    assert done.stdout.decode() == repr(function(argument)), done.stderr.decode()[-300:]
