"""Column expressions that differ from a Spark built-in: exact money, title case, accents."""

from feira.functions.numeric import (
    cents,
    div_half_up,
    from_cents,
    guarded_corr,
    mean_cents_half_up,
    ratio_half_up,
)
from feira.functions.text import fold_accents, is_invalid_city, title_case

__all__ = [
    "cents",
    "div_half_up",
    "fold_accents",
    "from_cents",
    "guarded_corr",
    "is_invalid_city",
    "mean_cents_half_up",
    "ratio_half_up",
    "title_case",
]
