"""Business rules as configuration.

Every code list, threshold and rate that the analyses use lives here, so that a
team can change a rule without touching the query code. Defaults follow the
conventions of the policy-administration extracts the library reads.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Policy status codes that count as in force.
IN_FORCE = ("1", "2", "3", "5")
# Policy status codes of a policy that has left the book.
EXIT_STATUSES = ("B", "E", "F", "D", "C", "X")
# Policy status codes of a policy that was never issued.
NEVER_ISSUED = ("A", "N", "R", "X")
# Exit status to reason label; any other exit status is OTHER.
EXIT_REASONS = {"B": "LAPSED", "E": "SURRENDERED", "F": "MATURED", "D": "BENEFIT_PAID"}

# Policy distribution-channel code to channel name, used when the writing agent
# has no location.
CHANNEL_CODES = {"01": "AGENCY", "02": "BANCA", "03": "DMTM", "05": "DIGITAL", "07": "BROKER"}

# Product families, as in the catalogue.
PRODUCT_FAMILIES = ("UL", "TRAD", "TERM", "ILP", "HLTH", "CI", "ACC", "DIG")

# Relationship of an insured to the policy owner.
RELATIONS = {"01": "SELF", "02": "SPOUSE", "03": "CHILD", "04": "PARENT"}

# Payment methods that count as online, and as cash.
ONLINE_METHODS = ("EWALLET", "CARD", "BANK_TRANSFER")
CASH_METHODS = ("CASH",)

# VIP tiers: (label, minimum owner APE), best first.
VIP_TIERS = (("PLATINUM", 300000), ("GOLD", 150000), ("SILVER", 65000))

# Transaction codes.
TRXN_PREMIUM = "T0010"
TRXN_REVERSAL = "T0020"
TRXN_TOPUP = "T0045"
TRXN_WITHDRAWAL = "W0300"
TRXN_CONTACT_CHANGE = "P0150"

# House agent that services orphaned policies.
HOUSE_AGENT = "HA000001"

# Agent titles, lowest first.
TITLES = ("AG", "SAG", "UM", "SUM", "BM", "SBM", "RD")

# Survey verbatim topics: the first rule with a phrase in the lower-cased text wins.
VERBATIM_TOPICS = (
    ("CLAIM", ("claim",)),
    ("AGENT", ("agent",)),
    ("DIGITAL", ("app", "logging", "login")),
    ("SPEED", ("slow", "chậm", "fast")),
)

# Acute (minor) diagnosis code prefixes.
ACUTE_CODES = ("J06", "A09", "K35", "S52")

# Canonical city names by folded spelling.
CITY_ALIASES = {"ho chi minh": "HO CHI MINH", "hcm": "HO CHI MINH", "ha noi": "HA NOI", "da nang": "DA NANG"}


@dataclass(frozen=True)
class Config:
    """Rule set passed to every analysis; override fields to change a rule."""

    in_force: tuple = IN_FORCE
    exit_statuses: tuple = EXIT_STATUSES
    exit_reasons: dict = field(default_factory=lambda: dict(EXIT_REASONS))
    channel_codes: dict = field(default_factory=lambda: dict(CHANNEL_CODES))
    relations: dict = field(default_factory=lambda: dict(RELATIONS))
    online_methods: tuple = ONLINE_METHODS
    cash_methods: tuple = CASH_METHODS
    vip_tiers: tuple = VIP_TIERS
    house_agent: str = HOUSE_AGENT
    titles: tuple = TITLES
    single_premium_weight: float = 0.1
    topup_ape_weight: float = 0.1
    topup_fyp_weight: float = 0.06
    confirm_days: int = 20
    new_customer_months: int = 3
    income_growth: float = 0.05
    gap_income_months: int = 120
    gap_income_cap: float = 20000
    dependant_age_gap: int = 18
    same_generation_gap: int = 10
    life_stage_age: int = 46
    verbatim_topics: tuple = VERBATIM_TOPICS
    acute_codes: tuple = ACUTE_CODES
    city_aliases: dict = field(default_factory=lambda: dict(CITY_ALIASES))
    risky_occupation: tuple = ("4",)
    health_families: tuple = ("HLTH", "CI")
    leads_per_agent: int = 10


DEFAULT = Config()

# Default reporting month-end of the extracts.
AS_OF = _dt.date(2024, 12, 31)


def as_date(value) -> _dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
