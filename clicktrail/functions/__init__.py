"""Column expressions: funnel step, conversion flag, channel rules, epochs, keys, URLs."""

from clicktrail.functions.columns import (
    PAID_CHANNELS,
    SURROGATE_KEY_NULL,
    attribution_bounds,
    channel,
    epoch_micros,
    epoch_seconds,
    funnel_position,
    is_conversion,
    surrogate_key,
    time_bucket,
)

__all__ = [
    "PAID_CHANNELS",
    "SURROGATE_KEY_NULL",
    "attribution_bounds",
    "channel",
    "epoch_micros",
    "epoch_seconds",
    "funnel_position",
    "is_conversion",
    "surrogate_key",
    "time_bucket",
]
