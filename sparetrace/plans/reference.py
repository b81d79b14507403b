"""DuckDB reference SQL of the deterministic jobs, keyed by job name.

Each statement reads the raw source tables as views named after them
(``ledger``, ``repairs``, ...) and states what the Spark job returns.  The
tests run both and compare.
"""

from __future__ import annotations

from sparetrace.operators import dimensions, failure_reports, ingest, ledger, repairs
from sparetrace.streaming import ledger_stream


def reference_sql() -> dict[str, str]:
    return {
        "ingest_ledger": ingest.INGEST_LEDGER_SQL,
        "ingest_repairs": ingest.INGEST_REPAIRS_SQL,
        "merge_repair_updates": ingest.MERGE_REPAIR_UPDATES_SQL,
        "ingest_declarations": ingest.INGEST_DECLARATIONS_SQL,
        "ingest_failures": ingest.INGEST_FAILURES_SQL,
        "load_trace_requests": ingest.LOAD_TRACE_REQUESTS_SQL,
        "seed_item_resolution": ingest.SEED_ITEM_RESOLUTION_SQL,
        "valid_keys": ledger.VALID_KEYS_SQL,
        "same_prime_filter": ledger.SAME_PRIME_FILTER_SQL,
        "grouped_shipment_check": ledger.GROUPED_SHIPMENT_CHECK_SQL,
        "field_returns": ledger.FIELD_RETURNS_SQL,
        "movement_cases": ledger.MOVEMENT_CASES_SQL,
        "ledger_content_dedup": ledger.LEDGER_CONTENT_DEDUP_SQL,
        "part_number_profile": ledger.PART_NUMBER_PROFILE_SQL,
        "null_profile": ledger.NULL_PROFILE_SQL,
        "serial_repair_history": repairs.SERIAL_REPAIR_HISTORY_SQL,
        "repairs_by_serial": repairs.REPAIRS_BY_SERIAL_SQL,
        "component_usage": repairs.COMPONENT_USAGE_SQL,
        "po_first_so": repairs.PO_FIRST_SO_SQL,
        "next_repair_receipt": repairs.NEXT_REPAIR_RECEIPT_SQL,
        "asof_last_repair": repairs.ASOF_LAST_REPAIR_SQL,
        "repair_search_window": repairs.REPAIR_SEARCH_WINDOW_SQL,
        "failure_source_reconciliation": failure_reports.FAILURE_SOURCE_RECONCILIATION_SQL,
        "org_coordinates": dimensions.ORG_COORDINATES_SQL,
        "declaration_stream_counts": ledger_stream.DECLARATION_STREAM_COUNTS_SQL,
    }
