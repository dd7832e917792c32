from __future__ import annotations

import uuid

import pytest

from lmfeed.session import build_session
from lmfeed.vocabulary import Vocabulary
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to expose results that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named()


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture
def jvm_only_folder(spark, tmp_path) -> str:
    """Mount ``tmp_path`` through ViewFs, which the JVM can access but Python workers cannot."""
    name = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./in", tmp_path.as_uri()
    )
    return f"viewfs://{name}/in"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_rows(), [])
    )
