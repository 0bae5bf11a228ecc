"""Input schemas as DDL strings. All timestamps are in UTC."""

AUDIT_TIMESTAMPS = "created_at timestamp_ntz, updated_at timestamp_ntz"

BUILDINGS = f"building_id bigint, building_name string, {AUDIT_TIMESTAMPS}"

LOCATIONS = f"location_id bigint, building_id bigint, location_name string, floor string, {AUDIT_TIMESTAMPS}"

MEASURE_TYPES = (
    f"measure_type_id bigint, measure_type_name string, unit string, {AUDIT_TIMESTAMPS}"
)

# Bounds are inclusive, and null means unbounded. A tag is active only if `is_active` is true.
TAGS = (
    "tag_id bigint, building_id bigint, location_id bigint, measure_type_id bigint, "
    "tag_code string, min_value decimal(10,3), max_value decimal(10,3), is_active boolean, "
    f"{AUDIT_TIMESTAMPS}"
)

# At most one row per (timestamp, tag_id).
MEASUREMENTS = "timestamp timestamp_ntz, tag_id bigint, value double"

# A delivery is a single arrival of a file. A cell is keyed by its delivery, row and column.
DELIVERY = "path string, modified timestamp_ntz"
CELL = f"{DELIVERY}, row_no int, col_no int"

# Parsed cells that have not been validated yet.
INCOMING_READINGS = f"{CELL}, {MEASUREMENTS}"

LOGGER_FILES = f"{DELIVERY}, content binary"

# The n-th element of `cells` is column n.
SHEET_ROWS = f"{DELIVERY}, row_no int, cells array<struct<kind: string, text: string>>"

MASTER_FILES = "path string, site string, modified timestamp_ntz, content binary"

# One row per data row of a named table, with cells ordered left to right.
TABLE_ROW = (
    "table_name string, row_no int, cells array<struct<header: string, text: string>>"
)
MASTER_ROWS = f"path string, {TABLE_ROW}"
