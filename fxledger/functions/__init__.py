"""Column expressions used across operators. All run JVM-side."""

from fxledger.functions.money import round_money, sum_money
from fxledger.functions.values import (
    json_kind,
    json_text,
    lenient_timestamp,
    strict_t_timestamp,
    to_whole_number,
)

__all__ = [
    "json_kind",
    "json_text",
    "lenient_timestamp",
    "round_money",
    "strict_t_timestamp",
    "sum_money",
    "to_whole_number",
]
