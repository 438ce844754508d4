"""Public debt analytics over annual panel data, built on PySpark."""

from debtlens.functions.computed import Computed
from debtlens.plans.definitions import Definitions
from debtlens.plans.model import DebtModel
from debtlens.sources.tables import Inputs

__all__ = ["Computed", "DebtModel", "Definitions", "Inputs"]
