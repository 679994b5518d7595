"""Where jobs keep the tables they write and the lineage they cut.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so written tables and checkpoints survive the loss
of an executor. Only a local session (as in tests) that names no folder gets
one of its own; on a cluster the setting is required, because a folder on
one machine is not visible to the executors of another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="edgetally-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever reused."""
    return f"{shared_dir(spark).rstrip('/')}/edgetally/{job}-{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions passed to ``mapInPandas`` are normally pickled by reference,
    which needs the package installed on every executor. Registering the
    module makes its task functions self-contained, so jobs run however the
    package reached the driver.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def checkpointed(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
