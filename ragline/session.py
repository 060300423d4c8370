"""Where jobs keep their own files: the shared folder the cluster names.

Run outputs and lineage cuts go under ``spark.checkpoint.dir``, which on a
cluster names storage every executor can reach. When it is unset, a local-mode
session gets a fresh folder of its own; a cluster session must set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (set here only in local mode)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ragline-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_folder(spark)}/ragline/{label}-{uuid.uuid4().hex[:12]}"


def isolated_session(spark: SparkSession, own_schemas: bool = False) -> SparkSession:
    """A session of the same application with the same settings and no temporary views.

    With ``own_schemas`` it also has an empty catalog of its own, whose schemas no other session sees. Applications with a
    Hive metastore can't have one: there, schemas are the metastore's, and nothing is created in it.
    """
    if own_schemas:
        context = spark.sparkContext
        if context.getConf().get("spark.sql.catalogImplementation", "in-memory") == "hive":
            raise ValueError("schemas come from the Hive metastore here; name its tables in rule SQL directly")
        new = SparkSession(context, type(spark)._get_j_spark_session_class(context._jvm)(context._jsc.sc(), {}))
    else:
        new = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            new.conf.set(name, value)
    return new


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions given to ``applyInPandas`` are otherwise pickled by reference
    and need the package installed on every executor; by value they work
    wherever the driver can import them.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and read it back.

    Later steps then read these exact rows from storage every executor can
    reach: a lost executor does not make Spark recompute (and possibly
    re-query) everything before this point, and the rows are computed once.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(*actions) -> list:
    """Run independent Spark actions from driver threads so their jobs share the cluster."""
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
