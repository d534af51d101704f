"""Declared schemas of the input tables, and the codes used in them."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Payroll type codes, as defined by the personnel system.
MONTHLY = 0
THIRTEENTH = 1
SUPPLEMENTARY = 2

# Import step for each payroll type, in execution order.
IMPORT_STEPS = {
    MONTHLY: "import_monthly",
    SUPPLEMENTARY: "import_supplementary",
    THIRTEENTH: "import_thirteenth",
}
PAYROLL_TYPES = tuple(IMPORT_STEPS)
BACKUP_STEP = "backup"
SYNC_STEP = "sync_terminations"

EARNING_ID = "earning_id"


def build_schema(**fields: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EARNINGS = build_schema(
    earning_id=LongType(),
    registration=StringType(),
    period=DateType(),
    payroll_type=IntegerType(),
    amount=DecimalType(18, 2),
    entity_code=StringType(),
)
EARNINGS_COLUMNS = tuple(EARNINGS.names)

SCHEMAS = {
    "earnings": EARNINGS,
    "earnings_backup": EARNINGS,
    "payroll_feed": EARNINGS,
    "payroll_feed_acceptance": EARNINGS,
    "employees": build_schema(
        employee_id=LongType(),
        registration=StringType(),
        name=StringType(),
        active=IntegerType(),
        termination_date=DateType(),
        entity_code=StringType(),
        hire_date=DateType(),
        job_title=StringType(),
        contract_kind=StringType(),
        person_code=StringType(),
        previous_registration=StringType(),
    ),
    "employment_status": build_schema(
        registration=StringType(),
        separation_date=DateType(),
        recorded_at=TimestampNTZType(),
    ),
    "staging_columns": build_schema(
        column_name=StringType(), position=IntegerType(), data_type=StringType()
    ),
    "extract_layouts": build_schema(
        extract_id=LongType(),
        entity_code=StringType(),
        environment=StringType(),
        payroll_type=IntegerType(),
        extracted_at=TimestampNTZType(),
        layout=ArrayType(
            build_schema(column_name=StringType(), data_type=StringType())
        ),
    ),
    "extract_lines": build_schema(
        file_id=LongType(), line_no=IntegerType(), value=StringType()
    ),
    "roster_lines": build_schema(
        roster_id=LongType(),
        line_no=IntegerType(),
        issued_on=DateType(),
        value=StringType(),
    ),
    "run_log": build_schema(
        entry_id=LongType(),
        run_id=LongType(),
        entity_code=StringType(),
        period=DateType(),
        step=StringType(),
        logged_at=TimestampNTZType(),
        outcome=StringType(),
        message=StringType(),
    ),
}
