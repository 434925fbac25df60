"""Business constants of the daily levy reconciliation, gathered in one frozen object.

Every operator takes a ``LevyConfig`` so that another bank (or another levy) can reuse the
same jobs by changing values here instead of code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Interbank settlement accounts: (currency prefix, account-number suffix). An account number
# is a settlement account when it starts with the currency and ends with the suffix.
INTERBANK_PATTERNS: tuple[tuple[str, str], ...] = (
    ("NGN", "2509558"),
    ("NGN", "2528070"),
    ("NGN", "2528071"),
    ("NGN", "2527084"),
    ("NGN", "2508303"),
    ("NGN", "1210001"),
    ("NGN", "2508058"),
    ("NGN", "2508065"),
    ("NGN", "1931114"),
    ("NGN", "1211001"),
    ("NGN", "1614059"),
    ("NGN", "1931151"),
    ("USD", "1220433"),
    ("USD", "1220434"),
    ("GBP", "1220434"),
    ("GBP", "1220432"),
    ("EUR", "1220435"),
    ("EUR", "1220432"),
)


@dataclass(frozen=True)
class LevyConfig:
    """Settings of one levy and one bank's chart of accounts."""

    # Flat levy charged per levied credit.
    levy_amount: int = 50
    # Levy pool accounts: account numbers that start and end with these.
    levy_pool_prefix: str = "NGN"
    levy_pool_suffix: str = "2508080"
    # The reporting entity: warehouse rows with this country and ledger book are in scope.
    country: str = "NG"
    le_book: str = "01"
    # Receiving account types that can be levied.
    eligible_account_types: tuple[str, ...] = ("CAA", "ODA", "SBA")
    # Current and overdraft accounts report code 1, savings accounts code 2.
    current_account_types: tuple[str, ...] = ("CAA", "ODA")
    savings_account_types: tuple[str, ...] = ("SBA",)
    # Customer id of office (general ledger) accounts, whose numbers are masked as senders.
    office_customer_id: str = "D000"
    # Posting user of the electronic channels (web, card, mobile).
    channel_user: str = "CDCI"
    # Narration prefixes (upper-cased) of web and card channel payments.
    channel_prefixes: tuple[str, ...] = ("WEB", "POS")
    local_currency: str = "NGN"
    account_class: int = 3
    # Branch code: 1-based position and length inside vision_ouc.
    branch_code_pos: int = 7
    branch_code_len: int = 4
    interbank_patterns: tuple[tuple[str, str], ...] = field(default=INTERBANK_PATTERNS)
    # Merchant levy pool account, sub-type and the first day of its history.
    merchant_account: str = "1022334931"
    merchant_sub_type: str = "BI"
    merchant_start_date: dt.date = dt.date(2019, 9, 18)
    # Narration prefixes of merchant levy credits (case-sensitive) and their categories.
    merchant_prefixes: tuple[tuple[str, str], ...] = (
        ("STAMP DUTY POS:", "POS_MERCHANT"),
        ("STAMP DUTY WEB", "WEB_MERCHANT"),
    )
    # Most rows a side may hold before it is broadcast instead of shuffled.
    broadcast_row_limit: int = 1_000_000


DEFAULT_CONFIG = LevyConfig()
