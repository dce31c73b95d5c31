"""Declared schemas of the raw exports and a reader for a folder of tables.

The registry, genotype and biobank exports are stored raw: every date, flag
and free-text field is a string and only keys and line numbers are typed.
Reading them with a declared schema (rather than inferring one) keeps the
scan cheap and makes a drifting export fail loudly instead of silently
retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_DSS_LEVELS = (1, 2, 3, 4, 6, 8)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "patient_registry": _schema(
        ("patient_id", _L),
        ("local_identifier", _L),
        ("other_identifier", _S),
        ("gender", _S),
        ("wait_and_see", _S),
        ("date_of_birth", _S),
        ("ms_onset", _S),
        ("first_exam", _S),
        ("date_consent_form", _S),
        ("last_clinical_follow_up", _S),
        *[
            f
            for k in _DSS_LEVELS
            for f in ((f"irreversible_dss_{k}", _S), (f"irreversible_dss_{k}_unknown_date", _S))
        ],
        ("decease_date", _S),
        ("unknown_decease_date", _S),
        ("export_line", _L),
    ),
    "diagnosis_registry": _schema(
        ("patient_id", _L),
        ("ms_onset", _S),
        ("progression_onset", _S),
        ("disease_course", _S),
        ("export_line", _L),
    ),
    "clinical_visits": _schema(
        ("patient_id", _L),
        ("date", _S),
        ("dss_entered", _D),
        ("edss_entered", _D),
        ("examiner_code", _L),
        ("comments", _S),
        ("export_line", _L),
    ),
    "relapse_episodes": _schema(
        ("patient_id", _L),
        ("date", _S),
        ("severity", _S),
        ("export_line", _L),
    ),
    "drug_courses": _schema(
        ("patient_id", _L),
        ("inn", _S),
        ("status", _S),
        ("onset_date", _S),
        ("end_date", _S),
        ("latest_date", _S),
        ("export_line", _L),
    ),
    "hla_typing": _schema(
        ("row_no", _L),
        ("codi_edm", _L),
        ("nombre_paciente", _S),
        ("_5", _S),
        ("tipatge_hla_drb1_1", _S),
        ("tipatge_hla_drb1_2", _S),
    ),
    "biobank_samples": _schema(
        ("fc_nhc", _S),
        ("fc_sap", _S),
        ("n_edmus", _L),
        ("fc_sample_type", _S),
        ("fc_extraction_date", _S),
        ("sheet_row", _L),
    ),
    "severity_norms": _schema(
        ("scale", _S),
        ("bucket", _I),
        ("edss", _D),
        ("score", _D),
    ),
}

REGISTRY_EXPORTS = (
    "patient_registry",
    "diagnosis_registry",
    "clinical_visits",
    "relapse_episodes",
    "drug_courses",
)

ALL_EXPORTS = REGISTRY_EXPORTS + ("hla_typing", "biobank_samples")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export of ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of raw files, one per row: ``file_no``, ``file_name`` and ``content``."""
    return spark.read.schema("file_no long, file_name string, content binary").parquet(table_path(folder, name))


def raw_header(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Column headers exactly as stored in the export (no schema applied)."""
    return spark.read.parquet(table_path(folder, name)).columns


class RegistryTables:
    """Lazy access to the raw exports of one folder.

    Each property is a fresh, un-executed DataFrame; nothing is read until a
    job runs, and Spark prunes every column a job does not use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def patient_registry(self) -> DataFrame:
        return self.raw("patient_registry")

    @property
    def diagnosis_registry(self) -> DataFrame:
        return self.raw("diagnosis_registry")

    @property
    def clinical_visits(self) -> DataFrame:
        return self.raw("clinical_visits")

    @property
    def relapse_episodes(self) -> DataFrame:
        return self.raw("relapse_episodes")

    @property
    def drug_courses(self) -> DataFrame:
        return self.raw("drug_courses")

    @property
    def hla_typing(self) -> DataFrame:
        return self.raw("hla_typing")

    @property
    def biobank_samples(self) -> DataFrame:
        return self.raw("biobank_samples")

    @property
    def severity_norms(self) -> DataFrame:
        return self.raw("severity_norms")
