"""A folder of Parquet tables: control tables with declared schemas, monitored tables as views.

The layout is one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.schemas import CONTROL_SCHEMAS
from ragline.session import isolated_session, new_work_folder


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS or object store)."""
    jpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files, in arrival order.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<table>.parquet`` entries directly inside a folder."""
    jpath, fs = _hadoop_fs(spark, folder)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            names.append(name[: -len(".parquet")])
    return sorted(names)


def read_control(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a control table with its declared schema.

    Columns missing from the files read as NULL and extra ones are dropped, so
    every job sees the same names and types whatever wrote the files.
    """
    schema = CONTROL_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


def quoted(name: str) -> str:
    """A name as SQL takes it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


class TableFolder:
    """The control and monitored tables kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """A table of the folder; control tables come with their declared schema."""
        if name in CONTROL_SCHEMAS:
            return read_control(self.spark, self.path(name), name)
        return self.spark.read.parquet(self.path(name))

    def catalog(self) -> DataFrame:
        """The rule catalog as stored, with a column giving each row's place in file order."""
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        return self.read("rule_definition").select("*", place.alias("catalog_row"))

    @cached_property
    def names(self) -> list[str]:
        return list_tables(self.spark, self.folder)

    def monitored_names(self) -> list[str]:
        return [n for n in self.names if n not in CONTROL_SCHEMAS]

    def rule_session(self, schemas: Mapping[str, Mapping[str, str]] | None = None) -> SparkSession:
        """A session in which rule SQL can read exactly this folder's monitored tables, each by its name.

        ``schemas`` adds tables that rules name with a schema: for each schema, the Parquet path of each
        of its tables. Other sessions don't see any of them, so runs over different folders never mix.
        """
        session = isolated_session(self.spark, own_schemas=bool(schemas))
        # A catalog's queries shuffle much more together than one alone, so none leaves its files behind.
        session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        for name in self.monitored_names():
            TableFolder(session, self.folder).read(name).createOrReplaceTempView(name)
        for schema, tables in (schemas or {}).items():
            session.sql(f"CREATE SCHEMA {quoted(schema)} LOCATION '{new_work_folder(self.spark, 'schema')}'")
            for name, path in tables.items():
                session.catalog.createTable(f"{quoted(schema)}.{quoted(name)}", path=path, source="parquet")
        return session
