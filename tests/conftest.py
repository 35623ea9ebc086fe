import os
import shlex

import pytest

from quayside.cli import main
from quayside.session import build_session
from quayside.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        # Skipping checksum sidecar files halves the system calls for the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse, capsys):
    """Provide a helper that runs a CLI command on the warehouse, checks its exit status and returns stdout."""

    def run_command(command_line, status=0):
        assert (
            main(["--warehouse", warehouse.root.path, *shlex.split(command_line)])
            == status
        )
        return capsys.readouterr().out

    return run_command
