"""Simulate running jobs on a cluster whose executors can't import the package."""

from __future__ import annotations

import os
import subprocess
import sys
from collections.abc import Sequence
from pathlib import Path

import doorpulse

_SCRIPT = """
import pkgutil, sys
home, data_dir, *jobs = sys.argv[1:]
sys.path.append(home)
from doorpulse.session import build_session
spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
in_tasks = spark.sparkContext.range(1).map(lambda _: home in sys.path).first()
assert not in_tasks, "the tasks can see the package"
for job in jobs:
    assert pkgutil.resolve_name(job)(spark, data_dir).collect()
"""


def run_without_package(jobs: Sequence[str], data_dir: str, working_dir: Path) -> None:
    """Run jobs by fully qualified name in a subprocess, from `working_dir` and with PYTHONPATH unset."""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        _SCRIPT,
        str(Path(doorpulse.__file__).parent.parent),
        data_dir,
        *jobs,
    ]
    result = subprocess.run(
        command,
        cwd=working_dir,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
