"""Generic DataFrame -> DataFrame operators; none depends on a particular schema."""

from strata.operators.filters import flag_filter, predicate_filter
from strata.operators.joins import anti_join, inner_join, semi_join
from strata.operators.projection import (
    add_null_flags,
    append_build_date,
    drop_columns,
    keep_columns,
)
from strata.operators.quality import (
    multiset_difference,
    null_profile,
    null_profile_long,
    row_counts,
)
from strata.operators.reports import count_by, share_by

__all__ = [
    "add_null_flags",
    "anti_join",
    "append_build_date",
    "count_by",
    "drop_columns",
    "flag_filter",
    "inner_join",
    "keep_columns",
    "multiset_difference",
    "null_profile",
    "null_profile_long",
    "predicate_filter",
    "row_counts",
    "semi_join",
    "share_by",
]
