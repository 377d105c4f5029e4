"""Output schemas: every job ends by casting to a declared column list."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"\s*([A-Za-z_][A-Za-z0-9_]*)\s+([^,<(]+(?:\([^)]*\)|<[^>]*>)?)\s*(?:,|$)")


def parse_columns(ddl: str) -> list[tuple[str, str]]:
    """``"a bigint, b decimal(18,2)"`` -> ``[("a", "bigint"), ("b", "decimal(18,2)")]``."""
    out = []
    pos = 0
    ddl = ddl.strip()
    while pos < len(ddl):
        m = _FIELD.match(ddl, pos)
        if not m:
            raise ValueError(f"cannot parse column list at: {ddl[pos:]!r}")
        out.append((m.group(1), m.group(2).strip()))
        pos = m.end()
    return out


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    cols: list[Column] = [F.col(f"`{n}`").cast(t).alias(n) for n, t in parse_columns(ddl)]
    return df.select(*cols)


STORE_COLUMNS = (
    "id bigint, user_id bigint, date timestamp_ntz, description string, amount decimal(18,2), "
    "transaction_type string, category string, subcategory string, balance decimal(28,2), "
    "account_name string, tags string, notes string, is_recurring boolean, merchant string, "
    "location string, sentiment_score double, anomaly_score double, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

LEDGER_COLUMNS = (
    "file_id bigint, seq bigint, user_id bigint, ts timestamp_ntz, description string, "
    "deposit decimal(18,2), withdrawal decimal(18,2), balance decimal(28,2), category string, "
    "amount_flagged boolean"
)
