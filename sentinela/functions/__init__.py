"""Native Spark column expressions used by the operators."""

from sentinela.functions.calendar import (
    epoch_day,
    hour_of_day,
    local_hour,
    local_moment,
    strict_date,
    time_band,
    weekday_name,
    weekday_number,
)
from sentinela.functions.labels import canonical_risk, place_name, plain_upper
from sentinela.functions.numeric import percent_half_up, ratio_half_up
from sentinela.functions.payloads import (
    encode_key,
    encode_payload,
    parse_payload,
    payload_object,
)

__all__ = [
    "canonical_risk",
    "encode_key",
    "encode_payload",
    "epoch_day",
    "hour_of_day",
    "local_hour",
    "local_moment",
    "parse_payload",
    "payload_object",
    "percent_half_up",
    "place_name",
    "plain_upper",
    "ratio_half_up",
    "strict_date",
    "time_band",
    "weekday_name",
    "weekday_number",
]
