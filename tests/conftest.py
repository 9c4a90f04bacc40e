import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of the 60-symbol sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    """Directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def in_dir(tmp_path):
    """Temporary directory for the input tables that a test creates."""
    return str(tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Directory of the handcrafted edge-case dataset."""
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(scope="session", params=["small_data_dir", "odd_dir"])
def each_dir(request):
    """Parametrize a test over the smallest sample dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)
