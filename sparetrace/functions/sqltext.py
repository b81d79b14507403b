"""SQL text fragments shared by the DuckDB reference queries of the jobs."""

from sparetrace.functions.keys import INVALID_KEY_TOKENS, JUNK_SERIALS


def valid_key_sql(c: str) -> str:
    tests = " AND ".join(f"NOT contains({c}, '{t}')" for t in INVALID_KEY_TOKENS)
    return f"({c} IS NOT NULL AND {tests})"


def usable_serial_sql(c: str) -> str:
    junk = ", ".join(f"'{j}'" for j in JUNK_SERIALS)
    return f"(trim({c}) IS NOT NULL AND trim({c}) <> '' AND trim({c}) NOT IN ({junk}))"


CLEAN_LEDGER = """clean AS (
  SELECT DISTINCT * FROM ledger
  WHERE txn_key IS NOT NULL AND txn_day IS NOT NULL AND txn_type IS NOT NULL
    AND qty IS NOT NULL AND org IS NOT NULL AND item IS NOT NULL)"""

CURRENT_REPAIRS = """cur AS (
  SELECT * FROM repairs WHERE repair_key IS NOT NULL AND extract_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repair_key ORDER BY extract_ts DESC) = 1)"""
