import pytest
from messy_tables import generate_messy_tables
from pyspark.sql import SparkSession
from support import get_data_dir, read_rows, write_tables

from stakeline.plans.project import Project
from stakeline.sources.tables import SNAPSHOT_TABLES

# Tests run thousands of tiny jobs, so JIT-optimizing their generated code is not worth the cost.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def project(spark, tmp_path):
    return Project(spark, str(tmp_path / "project"))


@pytest.fixture(scope="session")
def sample():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def crowded(spark, sample, tmp_path_factory):
    """The sample with a third of all roster rows and of all links under a blank enrollment id."""
    tables = {name: read_rows(sample, name) for name in SNAPSHOT_TABLES.values()}
    for row in tables["owner_snapshots"][::3]:
        row["enrollment_id"] = ""
    enrollments = tables["enrollment_snapshots"]
    enrollments += [
        row | {"row_ord": -1 - row["row_ord"], "enrollment_id": " "}
        for row in enrollments[::2]
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)
