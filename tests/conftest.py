from __future__ import annotations

import os

import pytest

from kurikat.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="kurikat-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(DATA_DIR, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA_DIR, "sf0.001")
