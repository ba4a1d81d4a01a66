"""DataFrame -> DataFrame building blocks of the pipeline."""

from tradeflow.operators.audit import key_collisions, late_trades, rollup_gaps
from tradeflow.operators.frames import explode_entries, frame_entry_counts, payload_frames
from tradeflow.operators.joins import join_small
from tradeflow.operators.messages import parse_messages
from tradeflow.operators.rollup import completed_hours, has_rows, hourly_rollup, preview, report_columns, row_count
from tradeflow.operators.subscriptions import config_status, filter_symbols, subscription_symbols, symbols_of
from tradeflow.operators.trades import conform, flatten_trade, latest_per_key, trailing_range, with_reject_reason

__all__ = [
    "completed_hours",
    "config_status",
    "conform",
    "explode_entries",
    "filter_symbols",
    "flatten_trade",
    "frame_entry_counts",
    "has_rows",
    "hourly_rollup",
    "join_small",
    "key_collisions",
    "late_trades",
    "latest_per_key",
    "parse_messages",
    "payload_frames",
    "preview",
    "report_columns",
    "rollup_gaps",
    "row_count",
    "subscription_symbols",
    "symbols_of",
    "trailing_range",
    "with_reject_reason",
]
