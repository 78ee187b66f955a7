import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)


@pytest.fixture(scope="session")
def spark():
    from freshtable.session import build_session, shared_dir
    session = build_session("local[4]", app_name="freshtable-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def small_dir():
    from compare import data_dir
    return data_dir("sf0.001")


@pytest.fixture()
def run_dir(spark):
    from freshtable.session import new_run_dir
    return new_run_dir(spark, "tests")
