import pytest

from shelfwise import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data folders by dataset name: two provided samples, generated edge cases, and empty tables."""
    return {
        "sample": sample_folder("sf0.01"),
        "large": sample_folder("sf0.1"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
