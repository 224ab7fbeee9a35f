"""The fixed shape of the warehouse and of its two sources.

Everything that is specific to leads and sales lives here as data, so the
operators in ``tidewater.operators`` stay generic.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Source tables, as exported by the operational system.
# ---------------------------------------------------------------------------

SOURCE_LEADS_DDL = (
    "id bigint, user_id bigint, customer_id bigint, compound_id bigint, developer_id bigint, "
    "area_id bigint, lead_type_id bigint, lead_type string, budget double, buyer boolean, "
    "seller boolean, commercial boolean, merged boolean, do_not_call boolean, meeting_flag bigint, "
    "lead_source string, campaign string, method_of_contact string, status_name string, "
    "best_time_to_call string, location string, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz"
)

SOURCE_SALES_DDL = (
    "id bigint, lead_id bigint, date_of_reservation timestamp_ntz, date_of_contraction timestamp_ntz, "
    "property_type_id bigint, unit_location string, unit_value double, expected_value double, "
    "actual_value double, years_of_payment double, sale_category string, property_type string, "
    "area_id bigint, compound_id bigint"
)

# Reference tables behind the dimensions the load does not derive itself.
REFERENCE_DDL = {
    "customer_profiles": "customer_id bigint, name string, address string, phone_number string, customer_type string",
    "agents": "user_id bigint, name string, department string",
    "compounds": "compound_id bigint, name string, area_id bigint, developer_id bigint",
    "areas": "area_id bigint, location string, region string",
    "developers": "developer_id bigint, name string",
    "lead_types": "lead_type_id bigint, lead_type string, description string",
}

# Warehouse exports as they stood before a run (ids are 64-bit on disk).
EXPORTED_FACT_DDL = {
    "dwh_leads": (
        "lead_id bigint, customer_id bigint, user_id bigint, compound_id bigint, lead_type_id bigint, "
        "budget int, is_buyer boolean, is_seller boolean, is_commercial boolean, is_merged boolean, "
        "do_not_call boolean, meeting_flag int, lead_source string, campaign string, "
        "method_of_contact string, status_name string, time_to_call string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz"
    ),
    "dwh_sales": (
        "sale_id bigint, lead_id bigint, date_of_reservation_id int, date_of_contraction_id int, "
        "property_type_id bigint, compound_id bigint, unit_value int, expected_value int, "
        "actual_value int, years_of_payment decimal(4,1), sale_category string"
    ),
}

# Source column -> load column. Columns not listed keep their name.
LEAD_RENAMES = {
    "id": "lead_id",
    "buyer": "is_buyer",
    "seller": "is_seller",
    "commercial": "is_commercial",
    "merged": "is_merged",
    "best_time_to_call": "time_to_call",
}
SALE_RENAMES = {"id": "sale_id"}

# Defaults for missing values. A missing lead type means the generic type 1;
# customer_id is deliberately absent, so a lead without a customer stays null.
LEAD_DEFAULTS = {
    "user_id": 0,
    "compound_id": 0,
    "developer_id": 0,
    "area_id": 0,
    "budget": 0,
    "is_buyer": False,
    "is_seller": False,
    "is_commercial": False,
    "is_merged": False,
    "do_not_call": False,
    "meeting_flag": 0,
    "lead_type_id": 1,
}
# property_type_id is deliberately absent: an unknown type stays null.
SALE_DEFAULTS = {
    "unit_value": 0,
    "expected_value": 0,
    "actual_value": 0,
    "years_of_payment": 0,
    "compound_id": 0,
    "area_id": 0,
}

# Load types. Whole-number columns truncate toward zero; text keeps its value
# but a missing text is written as the word "None", as the warehouse stores it.
NULL_TEXT = "None"
LEAD_INTEGER_COLUMNS = ["user_id", "compound_id", "developer_id", "area_id", "lead_type_id", "budget", "meeting_flag"]
LEAD_TEXT_COLUMNS = ["lead_type", "lead_source", "campaign", "method_of_contact", "status_name", "time_to_call", "location"]
SALE_INTEGER_COLUMNS = ["property_type_id", "unit_value", "expected_value", "actual_value", "area_id", "compound_id"]
SALE_TEXT_COLUMNS = ["unit_location", "sale_category", "property_type"]

# ---------------------------------------------------------------------------
# Warehouse tables.
# ---------------------------------------------------------------------------

WAREHOUSE_DDL = {
    "fct_sales": (
        "sale_id int, lead_id int, date_of_reservation_id int, date_of_contraction_id int, "
        "property_type_id int, compound_id int, unit_value int, expected_value int, actual_value int, "
        "years_of_payment decimal(4,1), sale_category string"
    ),
    "fct_leads": (
        "lead_id int, customer_id int, user_id int, compound_id int, lead_type_id int, budget int, "
        "is_buyer boolean, is_seller boolean, is_commercial boolean, is_merged boolean, "
        "do_not_call boolean, meeting_flag int, lead_source string, campaign string, "
        "method_of_contact string, status_name string, time_to_call string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz"
    ),
    "dim_user": "user_id int, name string, department string",
    "dim_customer": "customer_id int, name string, address string, phone_number string, customer_type string",
    "dim_developer": "developer_id int, name string",
    "dim_compound": "compound_id int, name string, area_id int, developer_id int",
    "dim_area": "area_id int, location string, region string",
    "dim_property_type": "property_type_id int, property_type string",
    "dim_date": "date_id int, full_date date, day int, month int, year int, quarter int, day_of_week int",
    "dim_lead_type": "lead_type_id int, lead_type string, description string",
}

# Staging tables of a run: the cleaned batches and the derived dimension
# labels, each written once and read back by every later step.
CLEANED_LEADS_DDL = (
    "lead_id bigint, user_id bigint, customer_id bigint, compound_id bigint, developer_id bigint, "
    "area_id bigint, lead_type_id bigint, lead_type string, budget bigint, is_buyer boolean, "
    "is_seller boolean, is_commercial boolean, is_merged boolean, do_not_call boolean, meeting_flag bigint, "
    "lead_source string, campaign string, method_of_contact string, status_name string, "
    "time_to_call string, location string, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz"
)
CLEANED_SALES_DDL = (
    "sale_id bigint, lead_id bigint, date_of_reservation timestamp_ntz, date_of_contraction timestamp_ntz, "
    "property_type_id bigint, unit_location string, unit_value bigint, expected_value bigint, "
    "actual_value bigint, years_of_payment double, sale_category string, property_type string, "
    "area_id bigint, compound_id bigint"
)
STAGING_DDL = {
    "stg_leads_clean": CLEANED_LEADS_DDL,
    "stg_leads": (
        "lead_id bigint, customer_id bigint, user_id bigint, compound_id bigint, lead_type_id bigint, "
        "budget bigint, is_buyer boolean, is_seller boolean, is_commercial boolean, is_merged boolean, "
        "do_not_call boolean, meeting_flag bigint, lead_source string, campaign string, "
        "method_of_contact string, status_name string, time_to_call string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, date_of_last_request timestamp_ntz, date_of_last_contact timestamp_ntz"
    ),
    "stg_sales": CLEANED_SALES_DDL,
    "stg_lead_type": "lead_type_id bigint, lead_type string",
    "stg_property_type": "property_type_id bigint, property_type string",
}

# Report order of the ten tables.
WAREHOUSE_TABLES = [
    "fct_leads",
    "fct_sales",
    "dim_user",
    "dim_customer",
    "dim_developer",
    "dim_compound",
    "dim_area",
    "dim_property_type",
    "dim_date",
    "dim_lead_type",
]

PRIMARY_KEYS = {
    "fct_sales": "sale_id",
    "fct_leads": "lead_id",
    "dim_user": "user_id",
    "dim_customer": "customer_id",
    "dim_developer": "developer_id",
    "dim_compound": "compound_id",
    "dim_area": "area_id",
    "dim_property_type": "property_type_id",
    "dim_date": "date_id",
    "dim_lead_type": "lead_type_id",
}

# Columns that must never be null besides the primary keys.
REQUIRED_COLUMNS = {"fct_sales": ["lead_id"]}

# (child table, child column, parent table, parent column), in constraint order.
FOREIGN_KEYS = [
    ("fct_sales", "lead_id", "fct_leads", "lead_id"),
    ("fct_sales", "date_of_reservation_id", "dim_date", "date_id"),
    ("fct_sales", "date_of_contraction_id", "dim_date", "date_id"),
    ("fct_sales", "property_type_id", "dim_property_type", "property_type_id"),
    ("fct_sales", "compound_id", "dim_compound", "compound_id"),
    ("fct_leads", "customer_id", "dim_customer", "customer_id"),
    ("fct_leads", "user_id", "dim_user", "user_id"),
    ("fct_leads", "compound_id", "dim_compound", "compound_id"),
    ("fct_leads", "lead_type_id", "dim_lead_type", "lead_type_id"),
    ("dim_compound", "area_id", "dim_area", "area_id"),
    ("dim_compound", "developer_id", "dim_developer", "developer_id"),
]

LEAD_FACT_COLUMNS = [f.split(" ")[0] for f in WAREHOUSE_DDL["fct_leads"].split(", ")]
SALE_FACT_COLUMNS = [f.split(" ")[0] for f in WAREHOUSE_DDL["fct_sales"].split(", ")]

# The developer seed list the warehouse is created with: (developer_id, name).
DEVELOPER_SEED = [
    (8, "TMG"),
    (33, "El Morshedy"),
    (87, "IGI"),
    (65, "SODIC"),
    (64, "Palm Hills"),
    (16, "Marakez"),
]

# Placeholder rows for the default id 0 that cleaned leads and sales use
# for a missing user or compound.
UNKNOWN_LABEL = "Unknown"

# Lowest possible high-water mark, used when a fact is empty.
FLOOR_TIMESTAMP = "1900-01-01 00:00:00"
FLOOR_DATE = "1900-01-01"

# Calendar range the daily load maintains in dim_date.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2026-12-31"


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _data_type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def schema(ddl: str) -> T.StructType:
    """Turn one of the column lists above into a StructType (all fields nullable)."""
    fields = []
    for item in ddl.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _data_type(type_name), True))
    return T.StructType(fields)


def columns(ddl: str) -> list[str]:
    return [f.split(" ")[0] for f in ddl.split(", ")]


def renamed_lead_columns() -> list[str]:
    return [LEAD_RENAMES.get(c, c) for c in columns(SOURCE_LEADS_DDL)]


def renamed_sale_columns() -> list[str]:
    return [SALE_RENAMES.get(c, c) for c in columns(SOURCE_SALES_DDL)]
