import pytest

from lakestage.llm.sampling import collect_training_sample


@pytest.mark.parametrize("n_rows", [1, 200])
def test_sample_is_independent_of_partitioning(spark, n_rows):
    df = spark.range(20_000)
    sample = collect_training_sample(df, n_rows)
    assert len(sample) == n_rows and sample == collect_training_sample(
        df.repartition(7), n_rows
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_returns_all_rows_when_table_is_smaller_than_sample_size(spark, n_rows):
    sample = collect_training_sample(spark.range(n_rows), 10)
    assert sorted(sample["id"].to_pylist()) == list(range(n_rows))
