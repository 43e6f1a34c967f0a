"""Compare each catalog query with its reference SQL on recorded, edge-case and empty datasets."""

import pytest

from milepost.plans.catalog import catalog
from tests.awkward import make_edge_case_tables
from tests.support import (
    to_multiset,
    prefetch_results,
    connect_duckdb,
    create_session_with_settings,
    write_tables,
)

QUERIES = catalog()
DATASETS = ["recorded", "awkward", "empty"]

# Results must not depend on session config, so the edge-case dataset also runs with unusual settings.
SETTINGS = {
    "recorded": {},
    "awkward": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "recorded": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, dataset):
        return (
            QUERIES[name]
            .run(
                create_session_with_settings(spark, SETTINGS[dataset]), folders[dataset]
            )
            .toArrow()
        )

    yield from prefetch_results(request, test_query_matches_its_sql, run_query)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_its_sql(results, folders, dataset, name):
    actual_table = results[dataset, name].result()
    assert dataset == "empty" or actual_table.num_rows > 0
    if QUERIES[name].sql is None:
        return
    with connect_duckdb(folders[dataset]) as conn:
        expected = conn.sql(QUERIES[name].sql)
        actual = conn.from_arrow(actual_table)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


def test_every_query_has_summary():
    assert all(query.summary for query in QUERIES.values())
