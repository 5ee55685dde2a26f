"""Written reports can be read back; k-means keeps its laws whatever the partitioning."""

import numpy as np
import pytest

from basketlens.jobs import customers, orders, predictions, profiling
from basketlens.operators.reports import write_report


@pytest.mark.parametrize("job, name", [(predictions.model_comparison, "model_metrics"), (customers.personas, "personas"),
                                       (profiling.validate_order_lines, "contract_failures")])
def test_report_has_the_rows_of_the_job(spark, sf_small, tmp_path, job, name):
    result = job(spark, sf_small, reports=str(tmp_path))
    written = spark.read.option("header", True).csv(f"{tmp_path}/{name}")
    assert written.columns == result.columns and written.count() == result.count() > 0


def test_fitted_scaler_is_kept(spark, sf_small, tmp_path):
    orders.standardize(spark, sf_small, reports=str(tmp_path))
    for name in ("scaling_log", "fitted_scaler"):
        assert spark.read.option("header", True).csv(f"{tmp_path}/{name}").count() == len(orders.SCALED_COLUMNS)


def test_empty_report_has_its_header(spark, tmp_path):
    write_report(spark.createDataFrame([], "a int, b string"), str(tmp_path), "none")
    assert spark.read.option("header", True).csv(f"{tmp_path}/none").columns == ["a", "b"]
