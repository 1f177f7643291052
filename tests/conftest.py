"""Fixtures shared by the tests."""

from functools import partial

import pytest

from callsift.runtime import local_frame
from callsift.session import local_session
from callsift.sources.tables import SCHEMAS
from callsift.sources.workspace import Workspace
from tests.awkward_data import write_edge_case_tables
from tests.support import MANY_PARTITIONS_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    session = local_session(4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def frame(spark):
    """Build a DataFrame from tuples and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def table(spark):
    """Build one of the standard input tables from tuples."""
    return lambda name, rows: local_frame(spark, rows, SCHEMAS[name])


@pytest.fixture
def many_slices(spark):
    """Split even small inputs into many partitions to simulate a large table on a cluster."""
    with session_settings(spark, MANY_PARTITIONS_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir
