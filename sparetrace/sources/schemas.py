"""Declared schemas of the source tables, as Spark DDL strings.

Every source is read with its declared schema: no inference, stable types,
and a clear error when an extract drifts.
"""

LEDGER = (
    "txn_key bigint, txn_day timestamp_ntz, txn_type string, txn_description string, "
    "txn_sub_type string, txn_category string, qty bigint, org string, subinventory string, "
    "item string, item_description string, job string, so string, po string, lpn string, "
    "rma string, sopo string, job_open_date timestamp_ntz, po_type string, engineer_id string, "
    "engineer_org string, system_id string, system_install_date timestamp_ntz, customer_id string, "
    "customer_name string, customer_country string, customer_pole string, pole string, "
    "locator string, transfer_locator string, vendor_name string, vendor_site string, "
    "so_type string, reason string, po_header string, failure_description string, "
    "waybill string, carrier string, sopo_type string, pivot_code string"
)

REPAIRS = (
    "repair_key bigint, item string, item_description string, item_type string, "
    "first_putaway_date timestamp_ntz, item_status string, vendor_id string, vendor_name string, "
    "vendor_site string, po string, need_by_date timestamp_ntz, po_header string, "
    "approved_date timestamp_ntz, created_date timestamp_ntz, shipment_update_date timestamp_ntz, "
    "receipt_date timestamp_ntz, po_type string, po_type_detail string, "
    "authorization_status string, po2 string, shipping_warehouse string, engineer_number string, "
    "engineer_id string, failure_code string, failure_analysis string, engineer_comments string, "
    "supplier_comments string, analyst_comments string, repair_status string, "
    "repair_action string, job string, so string, so_status string, waybill string, "
    "order_date timestamp_ntz, ship_date timestamp_ntz, so2 string, serial string, "
    "arrival_date timestamp_ntz, repaired_date timestamp_ntz, extract_ts timestamp_ntz"
)

SALES_ORDERS = "so string, customer_po string"

COMPONENTS = (
    "txn_reference string, component string, component_description string, "
    "txn_day timestamp_ntz, qty bigint"
)

DECLARATIONS = (
    "declaration_date timestamp_ntz, country_code string, item string, reason_code string, "
    "qty bigint, engineer_id string, declarer_id string, system_id string, "
    "request_number string, rma string, failure_description string, order_number string, "
    "carrier string, waybill string"
)

FAILURES = (
    "rma string, elf_days int, label string, elf_date string, asset_install_date string, "
    "part_no string, part_serial string, part_description string, part_item_type string, "
    "part_classification string, supplier_name string, supplier_site string, "
    "family_name string, product_group string, product_identifier string, region string, "
    "sub_region string, program_flag string, close_month string, close_quarter string, "
    "system_id string, system_location string"
)

TRACE_REQUESTS = (
    "trace_id bigint, key_type string, key_value string, direction string, item string, "
    "requested_at timestamp_ntz"
)

ENGINEERS = "engineer_id string, experience double, home_org string"

SYSTEMS = (
    "system_id string, install_date timestamp_ntz, service_1 string, service_4 string, "
    "customer_id string"
)

ORGS = "org string, country string, city string, latitude double, longitude double"

PLACES = (
    "country_code string, city string, country string, pole string, region string, "
    "latitude double, longitude double"
)

ITEM_MASTER = (
    "item string, item_description string, item_type string, value_usd double, modality string"
)

SCHEMAS = {
    "ledger": LEDGER,
    "repairs": REPAIRS,
    "sales_orders": SALES_ORDERS,
    "components": COMPONENTS,
    "declarations": DECLARATIONS,
    "failures": FAILURES,
    "trace_requests": TRACE_REQUESTS,
    "engineers": ENGINEERS,
    "systems": SYSTEMS,
    "orgs": ORGS,
    "places": PLACES,
    "item_master": ITEM_MASTER,
}


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split(" ", 1)[0] for part in ddl.split(",")]


LEDGER_COLUMNS = column_names(LEDGER)
REPAIRS_COLUMNS = column_names(REPAIRS)
