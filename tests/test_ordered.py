"""Running aggregates and order statistics match plain Python, with or without hot key splitting."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from foreline.operators import ordered
from foreline.sources.literals import create_local_dataframe
from foreline.sources.schemas import BIGINT, TEXT, schema_of
from tests.support import assert_same_rows

SCHEMA = schema_of(key=TEXT, place=BIGINT, amount=BIGINT)


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_hot_keys")


@pytest.fixture
def records():
    rng = random.Random(3)
    keys = rng.choices(
        ["hot", None, "a", "b", "c"], weights=[12, 12, 2, 1, 1], k=150
    ) + ["single"]
    amounts = rng.choices([None, None, None, -2, 0, 1, 5, 9], k=len(keys))
    return [
        {"key": k, "place": i, "amount": n}
        for i, (k, n) in enumerate(zip(keys, amounts))
    ]


def test_running_aggregates(spark, either_way, records):
    amount = F.col("amount")
    result_df = ordered.with_running_aggregates(
        create_local_dataframe(spark, records, SCHEMA),
        ["key"],
        [F.desc("place")],
        total=ordered.sum_before(amount),
        greatest=ordered.max_before(amount),
        nearest=ordered.last_before(amount),
        recent=ordered.values_before(amount, 20),
    )

    amounts_by_key, expected = defaultdict(list), []
    for record in reversed(records):
        preceding = amounts_by_key[record["key"]]
        non_null = [n for n in preceding if n is not None]
        aggregates = (
            sum(non_null),
            max(non_null, default=None),
            non_null[-1] if non_null else None,
            preceding[-20:],
        )
        expected.append((*record.values(), *aggregates))
        preceding.append(record["amount"])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("value", ["amount", "place"])
def test_order_statistics(spark, either_way, records, value):
    complete_records = [record for record in records if None not in record.values()]
    result_df = ordered.order_statistics(
        create_local_dataframe(spark, complete_records, SCHEMA),
        ["key"],
        value,
        least=lambda n: F.lit(1),
        middle=lambda n: F.ceil(n / 2),
        most=lambda n: n,
        beyond=lambda n: n + 1,
    )

    expected = []
    for key in {record["key"] for record in complete_records}:
        values = sorted(
            record[value] for record in complete_records if record["key"] == key
        )
        lower_median = values[(len(values) - 1) // 2]
        expected.append((key, len(values), values[0], lower_median, values[-1], None))
    assert_same_rows(result_df, expected)


def test_identical_rows_are_numbered_across_partitions(spark, split_hot_keys):
    duplicates_df = spark.range(0, 4000, numPartitions=40).select(
        (F.col("id") >= 0).alias("same")
    )
    numbered_df = ordered.with_running_aggregates(
        duplicates_df, ["same"], ["same"], n=ordered.sum_before(F.lit(1))
    )
    result_pdf = numbered_df.select(
        "n", F.spark_partition_id().alias("task")
    ).toPandas()

    assert sorted(result_pdf.n) == list(range(4000))
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


def test_running_aggregates_on_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert ordered.with_running_aggregates(
        empty_df, ["key"], ["place"], n=ordered.sum_before(F.lit(1))
    ).isEmpty()
