"""Lists for the registry's data managers: dates that contradict each other, and typings to settle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.labels import unordered_pair
from cohortscan.operators.relational import first_by

#: Dates that say nothing about the patient's course: birth is a bound itself, and the last one dates the export.
NOT_COMPARED = ("date_of_birth", "latest_date")

#: Tables, and columns of others, whose dates must lie between disease onset and the last follow-up.
WITHIN_FOLLOW_UP = ("clinical_visits", "relapse_episodes")


def _in_course(table: str, column: str) -> bool:
    return table in WITHIN_FOLLOW_UP or column == "progression_onset" or column.startswith("irreversible_dss_")


def date_conflicts(personal: DataFrame, diagnosis: DataFrame, visits: DataFrame, episodes: DataFrame, courses: DataFrame) -> DataFrame:
    """One row for each date and the way in which it contradicts its patient's birth, onset, follow-up or death.

    Takes the typed exports. Onset is that of the patient's first diagnosis line.
    Equal dates agree, and nothing contradicts a date that is missing.
    """
    tables = {"patient_registry": personal, "diagnosis_registry": diagnosis, "clinical_visits": visits, "relapse_episodes": episodes, "drug_courses": courses}
    values = []
    for name, table in tables.items():
        columns = [c for c, kind in table.dtypes if kind == "date" and c not in NOT_COMPARED]
        dates = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(_in_course(name, c)).alias("in_course")) for c in columns]
        values.append(table.select(F.lit(name).alias("table_name"), "patient_id", "export_line", F.inline(F.array(*dates))).where("value is not null"))
    onset = first_by(diagnosis, ["patient_id"], ["export_line"], ["ms_onset"])
    people = personal.select("patient_id", "date_of_birth", "decease_date", "last_clinical_follow_up").join(onset, "patient_id", "left")
    value, in_course = F.col("value"), F.col("in_course")
    conflicts = {
        "before_birth": value < F.col("date_of_birth"),
        "after_death": value > F.col("decease_date"),
        "before_onset": in_course & (value < F.col("ms_onset")),
        "after_follow_up": in_course & (value > F.col("last_clinical_follow_up")),
    }
    found = F.filter(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in conflicts.items()]), lambda c: c.isNotNull())
    every = reduce(DataFrame.unionByName, values).join(people, "patient_id")
    return every.select("table_name", "patient_id", "export_line", "column_name", F.explode(found).alias("conflict"), "value")


def typing_worklist(personal: DataFrame, genotypes: DataFrame, biobank: DataFrame) -> DataFrame:
    """Patients without a clear DRB1 typing, each with the stored DNA samples that could settle it.

    A typing is complete with both alleles. ``reason`` is ``not_typed``,
    ``incomplete`` (no complete typing) or ``contradictory`` (complete ones that
    differ, whatever the order of their alleles). A patient without a sample has
    one row.
    """
    pair = unordered_pair("drb1_allele_1", "drb1_allele_2")
    typings = genotypes.where("codi_edm is not null").groupBy(F.col("codi_edm").alias("local_identifier")).agg(F.min(pair).alias("least"), F.max(pair).alias("most"), F.lit(True).alias("typed"))
    reason = F.when(F.col("typed").isNull(), "not_typed").when(F.col("least").isNull(), "incomplete").when(F.col("least") != F.col("most"), "contradictory")
    people = personal.where(~F.col("wait_and_see") & F.col("local_identifier").isNotNull()).select("patient_id", "local_identifier")
    listed = people.join(typings, "local_identifier", "left").withColumn("reason", reason).where("reason is not null")
    samples = biobank.where(F.upper("sample_type") == "DNA").select(F.col("n_edmus").alias("local_identifier"), "sheet_row", "sap", "extraction_date")
    return listed.join(samples, "local_identifier", "left").select("patient_id", "local_identifier", "reason", "sheet_row", "sap", "extraction_date")
