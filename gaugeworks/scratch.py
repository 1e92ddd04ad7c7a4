"""Store intermediate data in the cluster's shared folder so it survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if uri is None:
        if not is_local(spark):
            raise JobError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
        uri = sc.getCheckpointDir()
    return Folder(spark, uri)


def _generate_unique_name() -> str:
    return f"gaugeworks_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return get_shared_folder(spark).create_temporary(_generate_unique_name())


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates the lineage and, unlike ``checkpoint()``, gives the planner accurate size
    statistics for choosing a join strategy in the next iteration.
    """
    return materialize_to(df, create_scratch_folder(df.sparkSession))


@contextmanager
def interim_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose files are deleted when the context exits."""
    with get_shared_folder(spark).temporary(_generate_unique_name()) as folder:
        yield lambda df: materialize_to(df, folder / _generate_unique_name())


def materialize_to(df: DataFrame, folder: Folder) -> DataFrame:
    """Materialize a DataFrame in the given folder, which must be empty."""
    df.write.mode("append").parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


class Workspace:
    """A temporary folder and database for one trial run of a job, removed on application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._database = _generate_unique_name()
        self._folder = get_shared_folder(spark).create_temporary(self._database)

    def path(self, name: str) -> str:
        """Return the URI of a folder in the workspace."""
        return (self._folder / name).uri

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table, creating the database if needed."""
        if not self.spark.catalog.databaseExists(self._database):
            self.spark.sql(
                f"CREATE DATABASE {self._database} LOCATION ?", [self.path("tables")]
            )
            if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
                atexit.register(self.drop_tables)
        return f"{self._database}.{name}"

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table so that rows written by streaming queries are included."""
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def drop_tables(self) -> None:
        """Drop the workspace database and its tables from the catalog."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self._database} CASCADE")
