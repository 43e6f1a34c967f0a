"""Scalability tests for the text operators: efficient physical plans and recovery from executor loss."""

import re

import pytest

from milepost.llm import queries
from milepost.llm.chat_windows import format_conversations
from milepost.llm.tables import read_table
from tests.support import assert_rows, get_executed_plan


def chat_windows(spark, data_dir):
    return format_conversations(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (queries.quality_verdicts, "Python|Arrow|Exchange"),
        (chat_windows, "Python|Arrow|SinglePartition"),
        (queries.license_labels, "Exchange"),
        (queries.packed_pieces, "Exchange"),
    ],
)
def test_physical_plan_has_no_unnecessary_operators(spark, data_root, query, absent):
    assert not re.search(
        absent, get_executed_plan(query(spark, str(data_root / "sf0.001")))
    )


def test_result_is_recomputed_after_losing_all_shuffle_output(spark, data_root):
    result_df = queries.deduplicated_texts(spark, str(data_root / "sf0.001"))
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result_df, expected)
