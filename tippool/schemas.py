"""Table schemas and grouping keys.

A venue is one restaurant, with its own staff and one tip pool per business date. Within a venue,
employees are identified by name only.
"""

VENUE_DAY_KEY = ("venue_id", "shift_date")
EMPLOYEE_KEY = ("venue_id", "employee_name")
EMPLOYEE_DAY_KEY = (*VENUE_DAY_KEY, "employee_name")
SHIFT_KEY = (*EMPLOYEE_DAY_KEY, "clock_in")
RECORD_KEY = ("source", "export_id", "row_no")

Schema = dict[str, str]

VENUES: Schema = {
    "venue_id": "bigint",
    "venue_name": "string",
    "chain_name": "string",
    "data_source": "string",
}
SHIFTS: Schema = {
    "venue_id": "bigint",
    "shift_date": "date",
    "employee_name": "string",
    "clock_in": "timestamp_ntz",
    "clock_out": "timestamp_ntz",
    "hours_worked": "double",
    "is_mid_shift_clockout": "boolean",
    "loaded_at": "timestamp_ntz",
}
DAILY_TIPS: Schema = {
    "venue_id": "bigint",
    "shift_date": "date",
    "gross_sales": "double",
    "cash_tips": "double",
    "credit_tips": "double",
    "loaded_at": "timestamp_ntz",
}
AUDIT_LOG: Schema = {
    "audit_id": "string",
    "venue_id": "bigint",
    "employee_name": "string",
    "shift_date": "date",
    "snapshot_timestamp": "timestamp_ntz",
    "clock_in": "timestamp_ntz",
    "clock_out": "timestamp_ntz",
    "hours_at_snapshot": "double",
    "event_type": "string",
    "loaded_at": "timestamp_ntz",
}
EMPLOYEES: Schema = {
    "venue_id": "bigint",
    "employee_name": "string",
    "role": "string",
    "is_active": "boolean",
}
ROLE_WEIGHTS: Schema = {"role": "string", "weight": "double"}
CSV_FILES: Schema = {
    "file_id": "bigint",
    "venue_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "string",
}
SHEET_TABS: Schema = {
    "fetch_id": "bigint",
    "venue_id": "bigint",
    "tab_name": "string",
    "fetched_at": "timestamp_ntz",
    "grid": "array<array<string>>",
}
CLOCK_PUNCHES: Schema = {
    "punch_id": "bigint",
    "venue_id": "bigint",
    "employee_name": "string",
    "shift_date": "date",
    "punch_type": "string",
    "punched_at": "timestamp_ntz",
    "is_mid_shift_clockout": "boolean",
    "sent_at": "timestamp_ntz",
}

PAYOUTS: Schema = {
    "venue_id": "bigint",
    "shift_date": "date",
    "employee_name": "string",
    "hours_worked": "double",
    "shift_count": "bigint",
    "total_hours_all_staff": "double",
    "hours_share_pct": "double",
    "gross_sales": "double",
    "auto_gratuity_amount": "double",
    "cash_tips": "double",
    "credit_tips": "double",
    "total_tip_pool": "double",
    "auto_gratuity_share": "double",
    "cash_share": "double",
    "credit_share": "double",
    "total_payout": "double",
}
QUARANTINE: Schema = {
    "source": "string",
    "export_id": "bigint",
    "row_no": "int",
    "venue_id": "bigint",
    "dataset": "string",
    "bad_column": "string",
    "bad_value": "string",
}
PAYOUT_SUMMARY: Schema = {
    "level": "string",
    "week_start": "date",
    "chain_name": "string",
    "venue_id": "bigint",
    "employee_count": "bigint",
    "hours_worked": "double",
    "total_payout": "double",
    "tips_per_hour": "double",
}

RAW_TABLES = ("shifts", "daily_tips", "audit_log")
INPUT_TABLES = {
    "venues": VENUES,
    "shifts": SHIFTS,
    "daily_tips": DAILY_TIPS,
    "audit_log": AUDIT_LOG,
    "employees": EMPLOYEES,
    "role_weights": ROLE_WEIGHTS,
    "csv_files": CSV_FILES,
    "sheet_tabs": SHEET_TABS,
    "clock_punches": CLOCK_PUNCHES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
