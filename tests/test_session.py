"""Session helpers: where checkpoints go when the session names no folder."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Runs in its own process, so the session there starts without a checkpoint folder.
PROBE = """
import sys
from natalis.session import build_session, checkpoint_dir
spark = build_session("local[1]", extra={"spark.sql.warehouse.dir": sys.argv[1]})
print(checkpoint_dir(spark))
spark.stop()
"""


def test_checkpoints_default_to_the_output_folder():
    warehouse = tempfile.mkdtemp(prefix="natalis-wh-")
    # An empty configuration folder, so no installed defaults name a checkpoint folder.
    env = dict(os.environ, PYTHONPATH=REPO, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="natalis-conf-"))
    out = subprocess.run([sys.executable, "-c", PROBE, warehouse], capture_output=True, text=True,
                         env=env, timeout=300, check=True)
    folder = out.stdout.strip().splitlines()[-1]
    assert f"{warehouse}/natalis/_checkpoints/" in folder
