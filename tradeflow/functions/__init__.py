"""Column functions: JSON decoding and encoding of trades and frames, and time keys."""

from tradeflow.functions.json import (
    data_entries,
    data_entry_count,
    decode_value,
    encode_trade,
    has_data_key,
    parse_trade,
)
from tradeflow.functions.timekeys import (
    event_time,
    hour_key,
    report_bounds,
    report_bounds_text,
    trailing_bounds,
    trailing_bounds_text,
)

__all__ = [
    "data_entries",
    "data_entry_count",
    "decode_value",
    "encode_trade",
    "event_time",
    "has_data_key",
    "hour_key",
    "parse_trade",
    "report_bounds",
    "report_bounds_text",
    "trailing_bounds",
    "trailing_bounds_text",
]
