"""The library in a session that nobody has configured."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
from wakewatch.plans import catalog
from wakewatch.session import build_session, checkpoint_dir
spark = build_session("local[2]")
alerts = catalog.illegal_fishing_gap(spark, sys.argv[1])
before = checkpoint_dir(spark)
catalog.vessel_type_inference(spark, sys.argv[1])
assert alerts.count() >= 0 and checkpoint_dir(spark) == before
print("finished")
"""


def test_readme_example_without_any_spark_settings(data_dir, tmp_path):
    root = str(Path(__file__).resolve().parents[1])
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_")} | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT, f"{data_dir}/sf0.001"], env=env, cwd=tmp_path, capture_output=True, text=True)
    assert "finished" in done.stdout, done.stderr[-2000:]
