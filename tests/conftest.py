from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from dockcast.models.forecaster import Forecaster
from dockcast.models.training_data import TrainingData
from dockcast.sources.scratch import materialize
from tests.odd_tables import write_edge_case_tables
from tests.planted import (
    SMALL_TREE_SETTINGS,
    make_synthetic_rides,
    make_synthetic_targets_and_labels,
)


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Disable the optimising JIT compiler, whose overhead outweighs its benefit on thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def out(tmp_path) -> str:
    """An output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def planted(spark) -> SimpleNamespace:
    """Synthetic rides with a known pattern, their training data, and targets and labels for the following week."""
    rides = materialize(make_synthetic_rides(spark).coalesce(1))
    targets, labels = (
        materialize(df.coalesce(1)) for df in make_synthetic_targets_and_labels(spark)
    )
    return SimpleNamespace(
        rides=rides, data=TrainingData.from_rides(rides), targets=targets, labels=labels
    )


@pytest.fixture(scope="session")
def forecaster(planted) -> Forecaster:
    return Forecaster.fit(planted.data, SMALL_TREE_SETTINGS)
