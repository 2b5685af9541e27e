import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import ebbwatch
from tests.builders import (
    make_zip,
)


def test_tasks_run_without_package_on_worker_pythonpath(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.zip").write_bytes(
        make_zip({"a.csv": "Timestamp,User,Route\n1,u,/reached\n"})
    )
    root = str(Path(ebbwatch.__file__).parents[1])
    program = f"import sys; sys.path.insert(0, {root!r}); from ebbwatch.cli import main; main()"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", program, "study-traffic", "in", "out"]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "/reached" in result.stdout, result.stderr
