import os
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

from eventsluice.session import settings
from eventsluice.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession whose time zone has a DST change in the archived week, to catch zone-dependent results."""
    return (
        SparkSession.builder.master(os.environ.get("TEST_SPARK_MASTER", "local[*]"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    """Directory of the archived tables. Set ``TEST_DATA_SET`` to override the default medium-sized dataset."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """In-process DuckDB connection with a view over each test table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


@pytest.fixture
def hadoop_only_path(spark, tmp_path):
    """ViewFS URI for ``tmp_path`` that only the Hadoop filesystem client can resolve."""
    mount_table = f"test{uuid.uuid4().hex}"
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/data"
