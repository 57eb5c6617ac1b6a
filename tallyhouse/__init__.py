"""Bronze, silver and gold layers, reports and fraud analytics for bank transactions on Spark."""

from tallyhouse.lake import Batch, Lake

__all__ = ["Batch", "Lake"]
