"""Column functions: calendar, numeric and text formats."""

from comanda.functions.calendar import (
    block_position, day_block, month_name, month_number, parse_date, weekday_label, weekday_name, weekday_no,
)
from comanda.functions.formats import (
    fmt_brl, fmt_count_dash, fmt_int_br, fmt_money_us, fmt_pct, fmt_pct_whole,
)
from comanda.functions.numeric import (
    as_double, attainment_band, attainment_pct, from_units, guarded_ratio, money, parse_money,
    parse_pct, parse_plain_number, sum0, sum_units, units,
)

__all__ = [
    "as_double", "attainment_band", "attainment_pct", "block_position", "day_block",
    "fmt_brl", "from_units", "fmt_count_dash", "fmt_int_br", "fmt_money_us", "fmt_pct", "fmt_pct_whole",
    "guarded_ratio", "money", "month_name", "month_number", "parse_date", "parse_money",
    "parse_pct", "parse_plain_number", "sum0", "sum_units", "units", "weekday_label", "weekday_name", "weekday_no",
]
