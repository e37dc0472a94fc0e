"""Column-level helpers shared by the operators."""

from strata.functions.columns import qcol, resolve_column, resolve_columns, resolve_present
from strata.functions.flags import flag_is_true

__all__ = ["qcol", "resolve_column", "resolve_columns", "resolve_present", "flag_is_true"]
