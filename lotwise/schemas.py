"""Schemas for the batch sheet, the manually maintained reference lists and the warehouse tables."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lotwise import plant

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, natural key and optional surrogate key.

    Data files are range-partitioned by `cluster_by`, sorted by `sort_by` and have a Bloom filter on `found_by`.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    id_column: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    found_by: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a row: the surrogate key if there is one, otherwise the natural key."""
        return (self.id_column,) if self.id_column else self.key

    def to_json(self) -> dict:
        """Serialize the definition to a JSON-compatible dict, so that written tables are self-describing."""
        fields = {
            field: value for field, value in vars(self).items() if field != "name"
        }
        return fields | {"schema": self.schema.jsonValue()}

    @staticmethod
    def from_json(name: str, definition: dict) -> "Table":
        """Deserialize a table definition produced by `to_json`."""
        fields = {
            field: tuple(value) if isinstance(value, list) else value
            for field, value in definition.items()
        }
        return Table(
            name, **fields | {"schema": StructType.fromJson(definition["schema"])}
        )


# Maps each batch sheet column name to its workbook header.
SHEET_HEADERS = {
    "jo_number": "JO Number",
    "product_name": "Product Name",
    "generic_name": "Generic",
    "dosage_form": "Dosage Form",
    "batch_size": "Batch Size",
    "lot_number": "Lot No.",
    "granulator": "Compounding Wet",
    "blender": "Compounding Final Mixing",
    "compounding_date": "Compounding Date",
    "compounding_yield": "% Yield_Cmpdg",
    "compounding_status": "Compounding Remarks",
    "compression_machine": "Compression Machine Used",
    "compression_date": "Compression Date",
    "compression_units": "Compression Actual Yield",
    "compression_yield": "% Yield_Cmprsn",
    "compression_status": "Compression Remarks",
    "encapsulation_machine": "Encapsulation Machine Used",
    "encapsulation_date": "Encapsulation Date",
    "encapsulation_units": "Encapsulation Actual Yield",
    "encapsulation_yield": "% Yield_Encap",
    "encapsulation_status": "Encapsulation Remarks",
    "coating_machine": "Coating Machine Used",
    "coating_date": "Coating Date",
    "coating_units": "Coating Actual Yield",
    "coating_yield": "% Yield_Ctng",
    "coating_status": "Coating REMARKS",
}

# Identifies a sheet row. Sorting by these columns gives sheet order, in which later entries take precedence.
LINEAGE = ("source_file", "source_row")
# The two layers of a bilayer batch share a job order but not a product name.
BATCH_KEY = ("jo_number", "product_name")
PRODUCT_KEY = ("product_name", "generic_name", "dosage_form")

_SECTIONS = ("compounding", *plant.FINISHING_STAGES)
DATE_COLUMNS = tuple(f"{section}_date" for section in _SECTIONS)
YIELD_COLUMNS = tuple(f"{section}_yield" for section in _SECTIONS)
STATUS_COLUMNS = tuple(f"{section}_status" for section in _SECTIONS)
UNIT_COLUMNS = tuple(f"{stage}_units" for stage in plant.FINISHING_STAGES)


class MachineRole(NamedTuple):
    """The machine type and stage implied by the sheet column in which a machine name appears."""

    column: str
    machine_type: str
    stage: str


# In sheet order. A machine that appears in several columns is assigned the last matching role.
MACHINE_ROLES = (
    MachineRole("granulator", "granulator", plant.WET_GRANULATION),
    MachineRole("blender", "blender", plant.DRY_BLENDING),
    MachineRole("compression_machine", "tabletting", plant.COMPRESSION),
    MachineRole("encapsulation_machine", "encapsulation", plant.ENCAPSULATION),
    MachineRole("coating_machine", "coater", plant.COATING),
)
MACHINE_COLUMNS = tuple(role.column for role in MACHINE_ROLES)

_CELLS = dict.fromkeys(SHEET_HEADERS, TEXT)

RAW_ROWS = Table(
    "raw_rows", schema_of(source_file=TEXT, source_row=LONG, **_CELLS), key=LINEAGE
)
# Raw rows tagged with their input file. A file without rows gets a placeholder row with null lineage and any `problem`.
DECODED_ROWS = Table(
    "decoded_rows",
    schema_of(
        source_file=TEXT,
        source_row=LONG,
        **_CELLS,
        delivered_file=TEXT,
        file_format=TEXT,
        problem=TEXT,
    ),
)
FILE_STATUSES = Table(
    "file_verdicts",
    schema_of(
        file_format=TEXT,
        file_name=TEXT,
        status=TEXT,
        row_count=LONG,
        filled_cells=LONG,
        reason=TEXT,
        file_size=LONG,
        modified_ns=LONG,
    ),
    key=("file_name",),
)
BATCH_SHEET = Table(
    "batch_sheet",
    schema_of(source_file=TEXT, source_row=LONG, received_at=TIMESTAMP_NTZ, **_CELLS),
)
BATCH_WORKBOOKS = Table(
    "batch_workbooks",
    schema_of(source_file=TEXT, received_at=TIMESTAMP_NTZ, file_bytes=BinaryType()),
)
GENERIC_CORRECTIONS = Table(
    "generic_corrections", schema_of(raw_name=TEXT, corrected_name=TEXT)
)
COATING_EXEMPTIONS = Table(
    "coating_exemptions", schema_of(product_name=TEXT, notes=TEXT)
)
MACHINE_RETIREMENTS = Table(
    "machine_retirements", schema_of(machine_name=TEXT, requested_on=DATE, notes=TEXT)
)

# In the warehouse, `source_file` and `source_row` identify the source record from which a row was last loaded.
PRODUCTS = Table(
    "dim_product",
    schema_of(
        product_id=LONG,
        product_name=TEXT,
        generic_name=TEXT,
        dosage_form=TEXT,
        created_at=TIMESTAMP_NTZ,
    ),
    key=PRODUCT_KEY,
    id_column="product_id",
)
MACHINES = Table(
    "dim_machine",
    schema_of(
        machine_id=LONG,
        machine_name=TEXT,
        machine_type=TEXT,
        stage=TEXT,
        is_active=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
        source_file=TEXT,
    ),
    key=("machine_name",),
    id_column="machine_id",
)
CALENDAR = Table(
    "dim_date",
    schema_of(
        date_id=INT,
        full_date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=TEXT,
        week_number=INT,
        day_of_week=INT,
        day_name=TEXT,
        is_weekend=BOOLEAN,
    ),
    key=("date_id",),
)
JOB_ORDERS = Table(
    "dim_job_order",
    schema_of(
        jo_id=LONG,
        jo_number=TEXT,
        batch_size=LONG,
        lot_number=TEXT,
        product_id=LONG,
        created_at=TIMESTAMP_NTZ,
        source_file=TEXT,
        source_row=LONG,
    ),
    key=("jo_number",),
    id_column="jo_id",
    sort_by=("jo_id",),
    cluster_by="jo_id",
    found_by="jo_number",
)
TARGETS = Table(
    "dim_stage_target",
    schema_of(
        target_id=LONG,
        stage=TEXT,
        dosage_form=TEXT,
        target_yield_pct=DecimalType(5, 2),
        effective_date=DATE,
        notes=TEXT,
    ),
    key=("stage", "dosage_form", "effective_date"),
    id_column="target_id",
)
FACT = Table(
    "fact_batch_production",
    schema_of(
        fact_id=LONG,
        jo_id=LONG,
        product_id=LONG,
        machine_id=LONG,
        date_id=INT,
        stage=TEXT,
        actual_output_units=LONG,
        yield_pct=DecimalType(6, 4),
        batch_size=LONG,
        created_at=TIMESTAMP_NTZ,
        source_file=TEXT,
        yield_source=TEXT,
        is_overage=BOOLEAN,
    ),
    key=("jo_id", "stage"),
    id_column="fact_id",
    partition_by=("stage",),
    sort_by=("date_id", "jo_id"),
    cluster_by="jo_id",
)

STAR_TABLES = (PRODUCTS, MACHINES, CALENDAR, JOB_ORDERS, TARGETS, FACT)
# The tables that grow with the number of batches.
BATCH_TABLES = (JOB_ORDERS, FACT)
# The tables that a load writes. Targets are maintained manually.
LOADED_TABLES = (PRODUCTS, MACHINES, CALENDAR, JOB_ORDERS, FACT)

# The result of the latest load attempt per sheet and input file. Size and modification time identify the file version.
LOAD_LOG = Table(
    "load_log",
    schema_of(
        source_file=TEXT,
        rows_read=LONG,
        rows_kept=LONG,
        missing_required=LONG,
        done_without_yield=LONG,
        breaking_rules=LONG,
        passed=BOOLEAN,
        reason=TEXT,
        file_size=LONG,
        modified_ns=LONG,
    ),
    key=("source_file",),
)
