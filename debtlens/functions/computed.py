"""Series computed by user-defined Python functions, for use alongside SQL formulas."""

import contextlib
import hashlib
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Computed:
    """A series computed by calling `function(years, **arguments)` in a pandas UDF.

    `years` is a pandas DataFrame covering one entity's full horizon, indexed by year, with the
    series listed in `uses`. Only those series are sent to Python, and no extra shuffle is needed.
    The function must return one number per year, with NaN for missing values.
    """

    function: Callable[..., Sequence[float]]
    uses: Sequence[str]
    arguments: Mapping[str, object] = field(default_factory=dict)

    def __str__(self) -> str:
        return " ".join(self.uses)

    def column(self, partition_cols: Sequence[str], order_col: str) -> Column:
        """Build the computed column, partitioning by `partition_cols` and ordering by `order_col`."""

        def compute(*columns: pd.Series) -> list:
            annual_df = pd.DataFrame(
                dict(zip(self.uses, columns[1:])), columns[0].index
            )
            annual_df.index = pd.Index(columns[0], name=order_col)
            values = pd.Series(
                self.function(annual_df, **self.arguments), annual_df.index, float
            )
            return [value if abs(value) < float("inf") else None for value in values]

        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        values = F.pandas_udf(compute, "ARRAY<DOUBLE>")(order_col, *self.uses).over(
            full_window
        )
        return F.element_at(values, F.row_number().over(window))

    def digest(self) -> str:
        """Return a hash of the function's own code, its arguments and its input series names."""
        digest = hashlib.sha256(
            cloudpickle.dumps((self.function, dict(self.arguments), str(self)))
        )
        with contextlib.suppress(OSError, TypeError):
            digest.update(inspect.getsource(self.function).encode())
        return digest.hexdigest()
