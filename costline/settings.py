"""Run settings shared by every job.

One frozen dataclass keeps the knobs that change results: the base currency,
the default currency of annual extracts, the maximum age of an FX rate, the
annual conversion policy, the configured month window and the identity of the
ledger source.  Rules, rates and thresholds are tables, never settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    base_currency: str = "GBP"
    view_default_currency: str = "XOF"
    max_rate_age_days: int = 400
    annual_policy: str = "ANNUAL_AVERAGE"
    first_period: str = "2018-01"
    last_period: str = "2025-12"
    ledger_source_system: str = "ERP_GL"
    ledger_type: str = "AA"
    manual_fx_provider: str = "MANUAL_CSV"
    strip_text: bool = True
    strict: bool = False
    # Broadcast a lookup side only when its estimated size is within this bound.
    broadcast_max_bytes: int = 64 << 20
    view_measures: tuple = field(
        default=("DIRECT_ALLOCATION", "INDIRECT_ALLOCATION", "COST_CENTRE_COST", "SERVICE_REVENUE")
    )


DEFAULT = Settings()

# Annual policies understood by the extract path.
ANNUAL_POLICIES = ("ANNUAL_AVERAGE", "YEAR_END")
