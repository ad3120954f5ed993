import os
import sys
from pathlib import Path

import pytest
from helpers import SECRET

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
os.environ["PLACEYARD_REVIEW_KEY_SECRET"] = SECRET


def build_session(*args, **kwargs):
    from placeyard.session import build_session as build

    return build(*args, **kwargs)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    # One file a batch, so that small tables make streams of several batches.
    session = build_session("local[4]", spark_sql_shuffle_partitions="8", spark_placeyard_stream_filesPerBatch="1")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
