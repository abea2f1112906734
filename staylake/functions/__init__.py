"""Column-level rules: code maps, business dates, keys and name cleaning."""

from .codes import (channel_code, is_live, market_segment, normalise_unit_group, pricing_route,
                    rate_type, status_code)
from .dates import instant, local_date, month_start
from .text import (is_non_revenue, keyword_label, outlet_account, room_code_name,
                   strip_numeric_suffix, strip_reference_tokens)

__all__ = [
    "channel_code", "is_live", "market_segment", "normalise_unit_group", "pricing_route",
    "rate_type", "status_code", "instant", "local_date", "month_start", "is_non_revenue",
    "keyword_label", "outlet_account", "room_code_name", "strip_numeric_suffix",
    "strip_reference_tokens",
]
