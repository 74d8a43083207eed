"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.shop import Shop
from tests.support.awkward import MarketplaceGenerator
from tests.support.results import LARGE_INPUT_SETTINGS, settings
from tests.support.running import publish_or_crash
from tests.support.tables import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    """A local Spark session, in a time zone far from UTC to catch jobs that assume UTC."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def crashable_commits():
    """Patch ``Shop.publish`` so that tests can inject a commit failure into their own store."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Shop, "publish", publish_or_crash)
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Directory of a sample dataset with enough rows for estimates and models."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of edge-case tables with ties, nulls, orphaned foreign keys and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **MarketplaceGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store_dir(tmp_path):
    """Temporary output directory for a job to publish to."""
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths for the test's small tables."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
