"""Forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt

ERROR_METRICS = ("mae", "rmse", "mape")


def error_metric_aggregates(actual_col: str, forecast_col: str) -> list[Column]:
    """Return aggregate expressions for MAE, RMSE and MAPE.

    The MAPE denominator is clamped to at least 1 to avoid dividing by zero in weeks with no visits.
    """
    abs_error = F.abs(col(actual_col).cast("double") - col(forecast_col))
    mae = avg(abs_error)
    # When all absolute errors are equal, floating-point error can put RMSE slightly below MAE.
    rmse = greatest(sqrt(avg(abs_error * abs_error)), mae)
    mape = 100 * avg(abs_error / greatest(F.abs(actual_col), lit(1)))
    return [mae.alias("mae"), rmse.alias("rmse"), mape.alias("mape")]
