"""Column expressions shared by the analyses."""

from statframe.functions.columns import (
    clean_number,
    is_present,
    keyed_fraction,
    row_fraction,
)
from statframe.functions.distributions import (
    chi_square_upper_tail,
    normal_two_sided,
    student_two_sided,
)
from statframe.functions.calendar import (
    epoch_to_timestamp_column,
    time_feature_columns,
)

__all__ = [
    "clean_number",
    "is_present",
    "keyed_fraction",
    "row_fraction",
    "chi_square_upper_tail",
    "normal_two_sided",
    "student_two_sided",
    "epoch_to_timestamp_column",
    "time_feature_columns",
]
