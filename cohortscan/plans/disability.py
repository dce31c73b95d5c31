"""Disability milestones, irreversible EDSS and severity scores.

Per-patient histories are irregular time series, and one patient (the
registry's test patient) can own a large share of all visits.  None of the
jobs below sorts a patient's whole history in one task:

* milestones come from a table of a patient's days and scores, whose size per
  patient is bounded by the calendar, as conditional aggregates (``min`` of a
  number that orders the visits at or above each level);
* the irreversible EDSS ("lowest score from this visit onwards") is split into
  a per-day table, whose size per patient is bounded by the calendar, and a
  same-day part ordered by export line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.dates import days_between, years_between
from cohortscan.operators.relational import first_by, sorting_tasks

DSS_LEVELS = tuple(range(1, 11))

# Visits closer than this many days to a patient's last scored visit cannot
# confirm a score (six months of 365.25/12 days, rounded up to whole days).
CONFIRMATION_DAYS = 183


# Days and export lines as one decimal number: a day has room for every line number, twice.
_DAY = "100000000000000000000"
_FIRST_DAY = 10_000_000


def _visit_order() -> Column:
    """An even number that orders visits by date and export line, lines that are null first."""
    line = F.coalesce(F.col("export_line").cast("decimal(20,0)") + F.expr("9223372036854775809BD"), F.lit(0))
    day = (F.unix_date("date") + _FIRST_DAY).cast("decimal(8,0)")
    return ((day * F.expr(f"{_DAY}BD") + line) * 2).cast("decimal(34,0)")


def _date_of(order: str) -> Column:
    """The date in a number of :func:`_visit_order`, odd ones included."""
    return F.date_from_unix_date(F.expr(f"{order} div (2 * {_DAY}BD)").cast("int") - _FIRST_DAY)


def milestone_dates(
    visits: DataFrame,
    levels: Sequence[int] = DSS_LEVELS,
    match: str = "exact",
) -> DataFrame:
    """Per patient with scored visits: ``date_of_first_dss_K`` for each level K.

    ``match='exact'``: the first date the running maximum of the DSS equals
    the level; a level that is skipped takes the date of the next level that
    is matched.  The running maximum first reaches ``k`` exactly at the first
    visit scoring ``>= k`` when that visit scores exactly ``k``, so each
    level is one conditional ``min`` over the visits ordered by (date,
    export_line).  The order is a number, since Spark sorts all visits of a
    task to find the least struct.  ``match='at_least'``: the first date with
    a DSS ``>= k``.
    """
    if match not in ("exact", "at_least"):
        raise ValueError("match must be 'exact' or 'at_least'")
    dss = F.col("dss_entered")
    scored = visits.filter(F.col("date").isNotNull() & dss.isNotNull())
    # Ten milestones a patient are wide. A task that reads raw visits would hold them for every
    # patient it meets, so visits are dealt out and reduced to days first, then gathered by patient.
    tasks = sorting_tasks(visits)
    dealt = scored.select("patient_id", "date", "dss_entered", _visit_order().alias("_at")).repartition(*tasks, "patient_id", "date")
    days = dealt.groupBy("patient_id", "date", "dss_entered").agg(F.min("_at").alias("_at")).repartition(*tasks, "patient_id")
    if match == "exact":
        # An even number is a visit that scores the level itself, an odd one a visit above it.
        aggs = [F.min(F.when(dss == k, F.col("_at")).when(dss > k, F.col("_above"))).alias(f"m{k}") for k in levels]
        days = days.withColumn("_above", (F.col("_at") + 1).cast("decimal(34,0)"))
    else:
        aggs = [F.min(F.when(dss >= k, F.col("date"))).alias(f"m{k}") for k in levels]
    firsts = days.groupBy("patient_id").agg(*aggs)
    if match == "exact":
        exact = {k: F.when(F.col(f"m{k}") % 2 == 0, _date_of(f"m{k}")) for k in levels}
        ordered = sorted(levels)
        dates = {k: F.coalesce(*[exact[j] for j in ordered if j >= k]) for k in levels}
    else:
        dates = {k: F.col(f"m{k}") for k in levels}
    return firsts.select("patient_id", *[dates[k].alias(f"date_of_first_dss_{k}") for k in levels])


def dss_milestones(
    cohort: DataFrame,
    visits: DataFrame,
    levels: Sequence[int] = DSS_LEVELS,
    match: str = "exact",
) -> DataFrame:
    """Ten rows per cohort patient: (patient_id, level, date_of_first_dss).

    See :func:`milestone_dates` for the two matching rules; patients without
    scored visits get null dates.
    """
    wide = milestone_dates(visits, levels, match)
    per_patient = cohort.select("patient_id").join(wide, "patient_id", "left")
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("level"), F.col(f"date_of_first_dss_{k}").alias("date_of_first_dss"))
            for k in levels
        ]
    )
    return per_patient.select("patient_id", F.inline(entries))


def irreversible_edss(
    cohort: DataFrame,
    visits: DataFrame,
    *,
    trim_first: bool = True,
    min_days: int = CONFIRMATION_DAYS,
) -> DataFrame:
    """Per-visit irreversible EDSS: the lowest EDSS from the visit onwards.

    Visits less than ``min_days`` before the patient's last scored visit are
    removed.  With ``trim_first=True`` they are removed before the minimum is
    taken, so they confirm nothing; with ``False`` they confirm earlier
    scores and are removed afterwards.  "Onwards" means later dates, plus
    same-day visits with an export line no greater than the visit's own.
    """
    valid = visits.filter(F.col("date").isNotNull() & F.col("edss_entered").isNotNull())
    # One shuffle by patient and day serves the day table, the same-day minimum and their
    # join. The cohort meets the day table only: a join of visits by patient would bring a
    # patient's whole history into one task.
    tasks = sorting_tasks(visits)
    dealt = valid.select("export_line", "patient_id", "date", "edss_entered").repartition(*tasks, "patient_id", "date")
    # Same-day visits confirm in export order; copies of a line count together.
    same_day = (
        Window.partitionBy("patient_id", "date")
        .orderBy("export_line")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scored = dealt.withColumn("same_day_min", F.min("edss_entered").over(same_day))
    # The lowest same-day minimum is the day's; taken from it, both readers share the shuffle.
    days = scored.groupBy("patient_id", "date").agg(F.min("same_day_min").alias("day_min"))
    # The cohort is dealt out alike; Spark would else bring the days to the fewer tasks of its distinct patients.
    members = cohort.select("patient_id").repartition(*tasks, "patient_id").distinct()
    days = days.repartition(*tasks, "patient_id").join(members, "patient_id")
    by_patient = Window.partitionBy("patient_id")
    # Later days first, so the frame grows row by row (an unbounded-following frame is
    # re-aggregated for every row, which is quadratic in the days of a patient).
    later = by_patient.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("last_date", F.max("date").over(by_patient))
    keep = days_between("date", "last_date") >= min_days
    if trim_first:
        days = days.filter(keep).withColumn("later_min", F.min("day_min").over(later))
    else:
        days = days.withColumn("later_min", F.min("day_min").over(later)).filter(keep)
    rows = scored.join(days.select("patient_id", "date", "later_min"), ["patient_id", "date"])
    return rows.select(
        "export_line", "patient_id", "date", "edss_entered", F.least("later_min", "same_day_min").alias("iedss")
    )


def latest_irreversible_edss(cohort: DataFrame, iedss: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Last irreversible EDSS overall and within the relapsing phase, with duration and age.

    The pick is the latest date, lowest export line on ties.  Visits are
    first reduced to one row per (patient, day), a table bounded by the
    calendar, before they meet the per-patient cohort attributes.  ``tasks``
    is what :func:`sorting_tasks` gives for the visits.
    """
    daily = first_by(iedss, ["patient_id", "date"], ["export_line"], ["iedss"]).repartition(*tasks, "patient_id")
    people = cohort.select("patient_id", "disease_course", "progression_onset", "ms_onset", "date_of_birth")
    joined = daily.join(people, "patient_id", "inner")
    in_rr = (F.col("disease_course") == "RR") | (F.col("date") <= F.col("progression_onset"))
    rr_date = F.when(in_rr, F.col("date"))
    # A day is one row, so its date alone picks it. Spark would sort all days of a task to find the greatest struct.
    picks = joined.groupBy("patient_id").agg(
        F.max("date").alias("g_date"),
        F.max_by("iedss", "date").alias("g_iedss"),
        F.max(rr_date).alias("r_date"),
        F.max_by("iedss", rr_date).alias("r_iedss"),
        F.max("ms_onset").alias("ms_onset"),
        F.max("date_of_birth").alias("date_of_birth"),
    )
    return picks.select(
        "patient_id",
        F.col("g_iedss").alias("iedss_global"),
        years_between("ms_onset", "g_date").alias("dd_global"),
        years_between("date_of_birth", "g_date").alias("age_global"),
        F.col("r_iedss").alias("iedss_rr_phase"),
        years_between("ms_onset", "r_date").alias("dd_rr_phase"),
        years_between("date_of_birth", "r_date").alias("age_rr_phase"),
    )


def _norm_lookup(norms: DataFrame, scale: str) -> DataFrame:
    return (
        norms.filter(F.col("scale") == scale)
        .groupBy("bucket", "edss")
        .agg(F.max("score").alias("score"))
    )


def with_severity(latest: DataFrame, norms: DataFrame, min_duration_years: float = 1.0) -> DataFrame:
    """``latest`` with age- and duration-related severity scores, by lookup in a norms table.

    ``armss_P`` looks up scale 'age' at ``floor(age_P)`` and ``msss_P`` scale
    'duration' at ``floor(dd_P)`` (only where ``dd_P >= 1``), each bucket
    clamped to the table's range, at EDSS ``iedss_P``.  The norms table is a
    small fixed lookup; Spark broadcasts it after checking its size.
    """
    out = latest
    for name, scale, years, least in (("armss", "age", "age", None), ("msss", "duration", "dd", min_duration_years)):
        lookup = _norm_lookup(norms, scale)
        limits = lookup.agg(F.struct(F.min("bucket").alias("low"), F.max("bucket").alias("high"))).scalar()
        for phase in ("global", "rr_phase"):
            value = F.col(f"{years}_{phase}")
            # least and greatest skip nulls, but an unknown value has no bucket.
            known = value.isNotNull() if least is None else value >= least
            bucket = F.when(known, F.least(F.greatest(F.floor(value).cast("int"), limits["low"]), limits["high"]))
            named = lookup.withColumnsRenamed({"bucket": "_b", "edss": "_e", "score": f"{name}_{phase}"})
            same = (F.col("_bk") == F.col("_b")) & (F.col(f"iedss_{phase}") == F.col("_e"))
            out = out.withColumn("_bk", bucket).join(named, same, "left").drop("_bk", "_b", "_e")
    return out


def severity_scores(latest: DataFrame, norms: DataFrame, min_duration_years: float = 1.0) -> DataFrame:
    """The severity scores of :func:`with_severity` alone, one row per patient."""
    scored = with_severity(latest, norms, min_duration_years)
    return scored.select("patient_id", "armss_global", "armss_rr_phase", "msss_global", "msss_rr_phase")
