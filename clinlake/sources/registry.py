"""Registered source datasets: where each lives, its key and required columns.

A spec is a plain argument to the ingest jobs. Paths in a spec are relative
to a source root (for the source) or a data root (for the Bronze target);
absolute paths and paths containing ``..`` are refused so a spec can never
reach outside its roots.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


class SpecError(ValueError):
    """A dataset spec that must not be used."""


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    source: str
    bronze: str
    keys: tuple[str, ...]
    required: tuple[str, ...]
    source_format: str = "parquet"
    partition_columns: tuple[str, ...] = field(default_factory=tuple)
    fixed_schema: T.StructType | None = None

    def __post_init__(self) -> None:
        for label, path in (("source", self.source), ("bronze", self.bronze)):
            check_relative(path, f"{self.name} {label}")
        if self.source_format not in ("parquet", "csv"):
            raise SpecError(f"{self.name}: unsupported format {self.source_format!r}")


def check_relative(path: str, label: str = "path") -> str:
    """Refuse absolute paths and any ``..`` component."""
    if not path or path.startswith("/") or path.startswith("\\") or "://" in path:
        raise SpecError(f"{label} must be a relative path: {path!r}")
    parts = path.replace("\\", "/").split("/")
    if any(p == ".." for p in parts):
        raise SpecError(f"{label} must not contain '..': {path!r}")
    if len(path) > 1 and path[1] == ":":
        raise SpecError(f"{label} must be a relative path: {path!r}")
    return path


# Fixed schemas of the two extracts the cleaning jobs depend on.
PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("anchor_age", T.IntegerType()),
        T.StructField("anchor_year", T.IntegerType()),
        T.StructField("anchor_year_group", T.StringType()),
        T.StructField("dod", T.StringType()),
    ]
)

ADMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.LongType()),
        T.StructField("hadm_id", T.LongType()),
        T.StructField("admittime", T.StringType()),
        T.StructField("dischtime", T.StringType()),
        T.StructField("deathtime", T.StringType()),
        T.StructField("admission_type", T.StringType()),
        T.StructField("admit_provider_id", T.StringType()),
        T.StructField("admission_location", T.StringType()),
        T.StructField("discharge_location", T.StringType()),
        T.StructField("insurance", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("edregtime", T.StringType()),
        T.StructField("edouttime", T.StringType()),
        T.StructField("hospital_expire_flag", T.IntegerType()),
    ]
)


def registered_datasets(source_format: str = "parquet") -> dict[str, DatasetSpec]:
    """The six registered hospital datasets, in registry order.

    Keys and required columns are those the quality rules and ingest checks
    use. The prescriptions key (subject_id, hadm_id) is not unique by nature;
    it is checked, never used to deduplicate.
    """
    ext = "parquet" if source_format == "parquet" else "csv.gz"

    def spec(name, keys, required, schema=None):
        return DatasetSpec(
            name=name,
            source=f"{name}.{ext}",
            bronze=f"bronze/{name}",
            keys=tuple(keys),
            required=tuple(required),
            source_format=source_format,
            fixed_schema=schema,
        )

    specs = [
        spec("patients", ["subject_id"], ["subject_id", "gender", "anchor_age", "anchor_year"], PATIENTS_SCHEMA),
        spec(
            "admissions",
            ["hadm_id"],
            ["subject_id", "hadm_id", "admittime", "dischtime", "admission_type"],
            ADMISSIONS_SCHEMA,
        ),
        spec(
            "diagnoses_icd",
            ["subject_id", "hadm_id", "seq_num"],
            ["subject_id", "hadm_id", "icd_code", "icd_version"],
        ),
        spec("procedures_icd", ["subject_id", "hadm_id", "seq_num"], ["subject_id", "hadm_id", "icd_code"]),
        spec("labevents", ["labevent_id"], ["subject_id", "labevent_id", "itemid", "charttime"]),
        spec("prescriptions", ["subject_id", "hadm_id"], ["subject_id", "hadm_id", "starttime", "drug"]),
    ]
    return {s.name: s for s in specs}


def source_path(source_root: str, spec: DatasetSpec) -> str:
    return f"{source_root.rstrip('/')}/{spec.source}"
