"""Reading raw releases, landing CSV files as Parquet and publishing tables."""

from panelmart.sources.raw import (
    DISEASE,
    DISEASE_SCHEMA,
    FACILITIES,
    FACILITIES_SCHEMA,
    MORTALITY,
    MORTALITY_SCHEMA,
    RAW_SCHEMAS,
    RawTables,
    read_raw,
)

__all__ = [
    "DISEASE",
    "DISEASE_SCHEMA",
    "FACILITIES",
    "FACILITIES_SCHEMA",
    "MORTALITY",
    "MORTALITY_SCHEMA",
    "RAW_SCHEMAS",
    "RawTables",
    "read_raw",
]
