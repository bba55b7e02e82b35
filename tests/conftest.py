import os
import tempfile

import pytest

from tallyframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                        "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-test-ck-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tallyframe-test-")


def lines_df(spark, lines, file_name="f.txt"):
    """``(file_name, byte_offset, line)`` rows for the given lines of one file."""
    rows, offset = [], 0
    for line in lines:
        rows.append((file_name, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
