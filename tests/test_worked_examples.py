"""Compare catalog queries with hand-computed expected rows, independently of their reference SQL."""

import pytest

from milepost.plans.catalog import catalog
from tests import worked_examples
from tests.support import assert_rows, prefetch_results, write_tables

QUERIES = {
    name: query for name, query in catalog().items() if hasattr(worked_examples, name)
}
EXAMPLES = {name: getattr(worked_examples, name)() for name in QUERIES}


def rounded(rows):
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in QUERIES}

    def run_example(name):
        tables, expected = EXAMPLES[name]
        return (
            QUERIES[name].run(spark, write_tables(data_dirs[name], **tables)).collect(),
            expected,
        )

    yield from prefetch_results(request, test_query_gives_the_worked_rows, run_example)


@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_worked_rows(results, name):
    assert_rows(*map(rounded, results[(name,)].result()))
