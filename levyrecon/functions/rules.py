"""Column expressions for the levy return's codes and labels.

All rules are built-in Spark expressions, so they stay inside whole-stage code generation.
In every ``when`` chain the first matching branch wins and a NULL test falls through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _like_pattern(prefix: str, suffix: str) -> str:
    if not (prefix + suffix).isalnum():
        raise ValueError(f"account patterns must be letters and digits: {prefix!r} {suffix!r}")
    return f"{prefix}%{suffix}"


def prefix_suffix(value: Column | str, prefix: str, suffix: str) -> Column:
    """``value LIKE 'prefix%suffix'``: starts with prefix, ends with suffix, no overlap.

    Catalyst rewrites such a pattern into prefix, suffix and length tests.
    """
    return _col(value).like(_like_pattern(prefix, suffix))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def matches_any_pattern(column: str, patterns: tuple[tuple[str, str], ...]) -> Column:
    """``column LIKE 'p1%s1' OR column LIKE 'p2%s2' ...`` built as one SQL expression."""
    terms = [f"`{column}` LIKE '{_like_pattern(p, s)}'" for p, s in patterns]
    return F.expr(" OR ".join(terms))


def is_levy_pool(foracid: Column | str, cfg: LevyConfig = DEFAULT_CONFIG) -> Column:
    """Account numbers of levy pool accounts, such as NGN00012508080."""
    return prefix_suffix(foracid, cfg.levy_pool_prefix, cfg.levy_pool_suffix)


def is_interbank(foracid: Column | str, cfg: LevyConfig = DEFAULT_CONFIG) -> Column:
    """Account numbers of interbank settlement accounts (any currency pattern)."""
    if isinstance(foracid, str):
        return matches_any_pattern(foracid, cfg.interbank_patterns)
    return any_of([prefix_suffix(foracid, cur, suf) for cur, suf in cfg.interbank_patterns])


def is_channel_payment(
    user: Column | str, narration: Column | str, cfg: LevyConfig = DEFAULT_CONFIG
) -> Column:
    """Channel postings whose upper-cased narration starts with a web or card prefix."""
    upper = F.upper(_col(narration))
    return (_col(user) == cfg.channel_user) & any_of(
        [upper.startswith(p) for p in cfg.channel_prefixes]
    )


def payment_type(
    user: Column | str, narration: Column | str, cfg: LevyConfig = DEFAULT_CONFIG
) -> Column:
    """1 for web/card channel payments, 3 for other channel postings, else 2."""
    return (
        F.when(is_channel_payment(user, narration, cfg), F.lit(1))
        .when(_col(user) == cfg.channel_user, F.lit(3))
        .otherwise(F.lit(2))
        .cast("int")
    )


def account_type_code(
    currency: Column | str, account_type: Column | str, cfg: LevyConfig = DEFAULT_CONFIG
) -> Column:
    """3 for foreign currency; else 1 current/overdraft, 2 savings, NULL otherwise.

    A NULL currency counts as local.
    """
    at = _col(account_type)
    return (
        F.when(_col(currency) != cfg.local_currency, F.lit(3))
        .when(at.isin(*cfg.current_account_types), F.lit(1))
        .when(at.isin(*cfg.savings_account_types), F.lit(2))
        .cast("int")
    )


def mask_sender(
    customer_id: Column | str, value: Column | str, cfg: LevyConfig = DEFAULT_CONFIG
) -> Column:
    """Keeps a sender's value unless the sender is an office account; NULL id also masks."""
    return F.when(_col(customer_id) != cfg.office_customer_id, _col(value))


def channel_category(
    tran_type: Column | str,
    user: Column | str,
    narration: Column | str,
    source: Column | str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> Column:
    """CASH, then WEB (web and card channel payments), then INTERBANK funding, else INTRABANK."""
    return (
        F.when(_col(tran_type) == "C", F.lit("CASH"))
        .when(is_channel_payment(user, narration, cfg), F.lit("WEB"))
        .when(_col(source) == "INTERBANK", F.lit("INTERBANK"))
        .otherwise(F.lit("INTRABANK"))
    )


def branch_code(vision_ouc: Column | str, cfg: LevyConfig = DEFAULT_CONFIG) -> Column:
    """Characters 7-10 of vision_ouc; NULL when it is NULL or too short to reach them.

    Spark's substring gives '' where the source dialect gives NULL, so '' becomes NULL.
    """
    return F.nullif(
        F.substring(_col(vision_ouc), cfg.branch_code_pos, cfg.branch_code_len), F.lit("")
    )


def levy_times(count: Column | str, cfg: LevyConfig = DEFAULT_CONFIG) -> Column:
    """count × levy as bigint."""
    return (_col(count) * F.lit(cfg.levy_amount)).cast("bigint")
