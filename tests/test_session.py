"""A local session without any settings of the machine can write tables."""

import os
import subprocess
import sys
import tempfile

JOB = """
from sluice.session import checkpoint_root, local_session
from sluice.sinks.files import materialize
spark = local_session(cores=1, shuffle_partitions=1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(3), "numbers").count() == 3
assert checkpoint_root(spark) == checkpoint_root(spark)
print("written")
"""


def test_tables_are_written_without_a_checkpoint_setting():
    settings = tempfile.mkdtemp(prefix="no-settings-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": settings, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and "written" in done.stdout, done.stderr[-2000:]
