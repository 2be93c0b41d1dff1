import pyarrow as pa
import pytest

from lapforge.session import run_concurrently, small_batches


def test_results_come_back_in_submission_order(spark):
    actions = [lambda n=n: spark.range(n).count() for n in (5, 1, 3, 0)]
    assert run_concurrently(actions) == [5, 1, 3, 0]


def test_a_failure_is_raised_after_the_other_actions_finish(spark):
    done = []

    def ok():
        done.append(spark.range(10).count())

    def fail():
        raise ValueError("bad table")

    with pytest.raises(ValueError, match="bad table"):
        run_concurrently([fail, ok, ok])
    assert done == [10, 10]


def test_python_functions_get_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark, rows=30):
        with small_batches(spark, rows=50):  # the smaller number stays
            found = [r["n"] for r in spark.range(0, 100, 1, 1).mapInArrow(sizes, "n bigint").collect()]
    assert sum(found) == 100 and max(found) == 30
    assert spark.conf.get(name) == before
