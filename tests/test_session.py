"""Tests for the recommended Spark session configuration."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import snapdiff

PROBE_SCRIPT = """
from snapdiff import build_session
conf = build_session("probe", adaptive=False).conf
print(conf.get("spark.app.name"), conf.get("spark.sql.adaptive.enabled"), conf.get("spark.sql.codegen.hugeMethodLimit"))
"""


def test_session_applies_recommended_conf_without_overriding_cluster_defaults(tmp_path):
    (tmp_path / "spark-defaults.conf").write_text(
        "spark.ui.enabled false\nspark.sql.codegen.hugeMethodLimit 9000\n"
    )
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}
    root = Path(snapdiff.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-c", PROBE_SCRIPT],
        cwd=root,
        env=environment,
        text=True,
        timeout=120,
    )
    assert output.split()[-3:] == ["probe", "false", "9000"]
