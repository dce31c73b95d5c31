"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each constant is one self-contained query over the raw exports registered as
views under their table names.  The statements follow the definitions
directly (for example milestones through an explicit running maximum and
the irreversible EDSS through a window over following rows), so they check
the Spark jobs' rewrites rather than repeat them.  Tests compare the jobs
with these queries.
"""

from __future__ import annotations

# Day-first date text: day, month, year separated by runs of non-digits.
_DMY = r"'^([0-9]{1,2})[^0-9]+([0-9]{1,2})[^0-9]+([0-9]{4}|[0-9]{2})$'"


def _clean(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('', '?') THEN NULL ELSE {t} END)"


def _date(c: str) -> str:
    t = _clean(c)
    y = f"regexp_extract({t}, {_DMY}, 3)"
    year = f"(CASE WHEN length({y}) = 4 THEN CAST({y} AS INT) WHEN CAST({y} AS INT) >= 69 THEN 1900 + CAST({y} AS INT) ELSE 2000 + CAST({y} AS INT) END)"
    m = f"CAST(regexp_extract({t}, {_DMY}, 2) AS INT)"
    d = f"CAST(regexp_extract({t}, {_DMY}, 1) AS INT)"
    return f"(CASE WHEN regexp_matches({t}, {_DMY}) THEN TRY_CAST(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE) END)"


_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _flag(c: str) -> str:
    t = _clean(c)
    return (
        f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) <> 0 "
        f"WHEN {t} IN ('TRUE', 'True', 'true', 'T') THEN true "
        f"WHEN {t} IN ('FALSE', 'False', 'false', 'F') THEN false END)"
    )


def _digits(c: str) -> str:
    t = _clean(c)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN regexp_replace({t}, '^0+([0-9])', '\\1') END)"


def _trunc_int(c: str) -> str:
    t = _clean(c)
    return f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST(trunc(CAST({t} AS DECIMAL(38, 10))) AS INT) END)"


def _course(c: str) -> str:
    t = _clean(c)
    x = f"(CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END)"
    return (
        f"(CASE WHEN {x} IN (1, 2) THEN 'RR' WHEN {x} = 3 THEN 'SP-NR' WHEN {x} = 4 THEN 'SP-R' "
        f"WHEN {x} = 5 THEN 'PP-NR' WHEN {x} IN (6, 7) THEN 'PP-R' END)"
    )


_K = (1, 2, 3, 4, 6, 8)

_PERSONAL = (
    "SELECT patient_id, local_identifier, "
    + _digits("other_identifier") + " AS other_identifier, "
    + _clean("gender") + " AS gender, "
    + _flag("wait_and_see") + " AS wait_and_see, "
    + ", ".join(f"{_date(c)} AS {c}" for c in ("date_of_birth", "first_exam", "date_consent_form", "last_clinical_follow_up"))
    + ", "
    + ", ".join(
        f"{_date(f'irreversible_dss_{k}')} AS irreversible_dss_{k}, "
        f"{_clean(f'irreversible_dss_{k}_unknown_date')} AS irreversible_dss_{k}_unknown_date"
        for k in _K
    )
    + ", " + _date("decease_date") + " AS decease_date, "
    + _clean("unknown_decease_date") + " AS unknown_decease_date, export_line "
    "FROM patient_registry WHERE patient_id IS NOT NULL"
)

_DIAGNOSIS = (
    "SELECT export_line, patient_id, " + _date("ms_onset") + " AS ms_onset, "
    + _date("progression_onset") + " AS progression_onset, " + _course("disease_course")
    + " AS disease_course FROM diagnosis_registry WHERE patient_id IS NOT NULL"
)

_VISITS = (
    "SELECT export_line, patient_id, " + _date("date") + " AS date, dss_entered, edss_entered, examiner_code, "
    + _clean("comments") + " AS comments FROM clinical_visits"
)

_EPISODES = (
    "SELECT export_line, patient_id, " + _date("date") + " AS date, " + _clean("severity")
    + " AS severity FROM relapse_episodes"
)

_COURSES = (
    "SELECT *, CAST(CASE status WHEN 'Stopped' THEN end_date - onset_date WHEN 'Ongoing' THEN latest_date - onset_date END AS INT) "
    "AS course_days FROM (SELECT export_line, patient_id, " + _clean("inn") + " AS inn, " + _clean("status")
    + " AS status, " + _date("onset_date") + " AS onset_date, " + _date("end_date") + " AS end_date, "
    + _date("latest_date") + " AS latest_date FROM drug_courses)"
)

_GENOTYPES = (
    "SELECT row_no, codi_edm, " + _clean("nombre_paciente") + " AS apellidos, " + _clean("_5") + " AS nombre, "
    + _trunc_int("tipatge_hla_drb1_1") + " AS drb1_allele_1, " + _trunc_int("tipatge_hla_drb1_2")
    + " AS drb1_allele_2 FROM hla_typing"
)

_BIOBANK = (
    "SELECT sheet_row, " + _clean("fc_nhc") + " AS nhc, " + _clean("fc_sap") + " AS sap, n_edmus, "
    + _clean("fc_sample_type") + " AS sample_type, " + _date("fc_extraction_date")
    + " AS extraction_date FROM biobank_samples"
)

# Drug names of high- and moderate-efficacy treatments, as typed in the export.
_HIGH = "('CLADRIBINE', 'NATALIZUMAB', 'OCRELIZUMAB', 'ALEMTUZUMAB', 'OFATUMUMAB', 'RITUXIMAB')"
_MODERATE = (
    "('INTERFERON BETA 1B', 'INTERFERON BETA 1A', 'PEGINTERFERON BETA-1A', 'INF BETA 1A, IM', 'AVONEX', "
    "'INF BETA 1A,SC', 'BETAFERON', 'INF BETA 1B', 'REBIF', 'INF BETA IA, IM', 'TERIFLUNOMIDE', "
    "'GLATIRAMER_ACETATE', 'FINGOLIMOD', 'DIMETHYL FUMARATE', 'SIPONIMOD', 'TERIFULONOMIDA', "
    "'DIROXIMEL FUMARATE', 'PONESIMOD')"
)

_COHORT = (
    "SELECT p.patient_id, p.local_identifier AS edmus_local_id, p.other_identifier AS nhc, p.gender, "
    "p.last_clinical_follow_up, p.date_of_birth, "
    + ", ".join(f"p.irreversible_dss_{k} AS date_of_iedss_{k}" for k in _K)
    + ", d.ms_onset, CASE d.disease_course WHEN 'RR' THEN 'RR' WHEN 'SP-R' THEN 'SP' WHEN 'SP-NR' THEN 'SP' "
    "WHEN 'PP-R' THEN 'PP' WHEN 'PP-NR' THEN 'PP' END AS disease_course, d.progression_onset, "
    "(d.ms_onset - p.date_of_birth) / 365.25 AS age_at_onset, "
    "(p.last_clinical_follow_up - d.ms_onset) / 365.25 AS disease_duration, "
    "g.drb1_allele_1, g.drb1_allele_2, "
    "CASE WHEN g.drb1_allele_1 IS NOT NULL AND g.drb1_allele_2 IS NOT NULL THEN "
    "CAST(least(g.drb1_allele_1, g.drb1_allele_2) AS VARCHAR) || '/' || CAST(greatest(g.drb1_allele_1, g.drb1_allele_2) AS VARCHAR) END "
    "AS drb1_haplotype "
    "FROM personal p "
    "LEFT JOIN (SELECT * FROM diagnosis QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY export_line) = 1) d "
    "ON d.patient_id = p.patient_id "
    "JOIN (SELECT * FROM genotypes WHERE codi_edm IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY codi_edm ORDER BY row_no) = 1) g ON g.codi_edm = p.local_identifier "
    "WHERE p.wait_and_see = false"
)

_ALLELES = (
    "SELECT DISTINCT a AS allele FROM (SELECT drb1_allele_1 AS a FROM cohort UNION ALL "
    "SELECT drb1_allele_2 FROM cohort) WHERE a IS NOT NULL"
)

_PRELUDE = (
    f"WITH personal AS ({_PERSONAL}), diagnosis AS ({_DIAGNOSIS}), visits AS ({_VISITS}), "
    f"episodes AS ({_EPISODES}), courses AS ({_COURSES}), genotypes AS ({_GENOTYPES}), biobank AS ({_BIOBANK}), "
    f"cohort AS ({_COHORT}), alleles AS ({_ALLELES})"
)


def _with(*ctes: str) -> str:
    extra = "".join(f", {c}" for c in ctes)
    return _PRELUDE + extra + " "


CLEAN_PERSONAL_SQL = _with() + "SELECT * FROM personal"
CLEAN_DIAGNOSIS_SQL = _with() + "SELECT * FROM diagnosis"
CLEAN_VISITS_SQL = _with() + "SELECT * FROM visits"
CLEAN_EPISODES_SQL = _with() + "SELECT * FROM episodes"
CLEAN_DRUG_COURSES_SQL = _with() + "SELECT * FROM courses"
CLEAN_GENOTYPES_SQL = _with() + "SELECT * FROM genotypes"
CLEAN_BIOBANK_SQL = _with() + "SELECT * FROM biobank"
BASE_COHORT_SQL = _with() + "SELECT * FROM cohort"

OBSERVED_ALLELES_SQL = _with() + (
    "SELECT allele, printf('%02d', allele) AS tag, 'drb1_' || printf('%02d', allele) || '_count' AS column_name, "
    "'hla-drb1*' || printf('%02d', allele) AS label FROM alleles"
)

HAPLOTYPE_COUNTS_SQL = _with() + (
    "SELECT drb1_haplotype, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share "
    "FROM cohort GROUP BY drb1_haplotype"
)

_RUNNING_MAX = (
    "scored AS (SELECT patient_id, date, max(dss_entered) OVER (PARTITION BY patient_id ORDER BY date, export_line "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max FROM visits "
    "WHERE date IS NOT NULL AND dss_entered IS NOT NULL AND patient_id IN (SELECT patient_id FROM cohort)), "
    "exact AS (SELECT patient_id, CAST(running_max AS INT) AS level, min(date) AS reached FROM scored "
    "WHERE running_max IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) GROUP BY ALL), "
    "grid AS (SELECT patient_id, CAST(level AS INT) AS level FROM cohort, range(1, 11) t(level))"
)

DSS_MILESTONES_SQL = _with(_RUNNING_MAX) + (
    "SELECT g.patient_id, g.level, (SELECT e.reached FROM exact e WHERE e.patient_id = g.patient_id "
    "AND e.level >= g.level ORDER BY e.level LIMIT 1) AS date_of_first_dss FROM grid g"
)

DSS_MILESTONES_AT_LEAST_SQL = _with(
    "grid AS (SELECT patient_id, CAST(level AS INT) AS level FROM cohort, range(1, 11) t(level))"
) + (
    "SELECT g.patient_id, g.level, (SELECT min(v.date) FROM visits v WHERE v.patient_id = g.patient_id "
    "AND v.date IS NOT NULL AND v.dss_entered >= g.level) AS date_of_first_dss FROM grid g"
)


def _relapse_ctes(unmatched: int, name: str) -> tuple[str, ...]:
    """CTEs ending in ``name``: relapse count, phase length and rate per cohort patient."""
    return (
        "pairs AS (SELECT c.patient_id, c.progression_onset, e.date, e.export_line FROM cohort c "
        "LEFT JOIN episodes e ON e.patient_id = c.patient_id)",
        "counted AS (SELECT patient_id, sum(CASE WHEN (progression_onset IS NULL OR date < progression_onset) "
        f"THEN (CASE WHEN export_line IS NULL THEN {unmatched} ELSE 1 END) ELSE 0 END) AS n FROM pairs GROUP BY patient_id)",
        "phase AS (SELECT patient_id, CASE disease_course WHEN 'RR' THEN last_clinical_follow_up - ms_onset "
        "WHEN 'SP' THEN progression_onset - ms_onset WHEN 'PP' THEN 0 END AS days FROM cohort)",
        f"{name} AS (SELECT c.patient_id, CAST(c.n AS BIGINT) AS relapse_count_until_progression, "
        "CAST(p.days AS BIGINT) * 86400 AS duration_of_rr_phase, "
        "CASE WHEN p.days / 365.25 >= 1 THEN c.n / (p.days / 365.25) END AS arr_during_rr_phase "
        "FROM counted c JOIN phase p USING (patient_id))",
    )


RELAPSE_RATE_SQL = _with(*_relapse_ctes(1, "rates")) + "SELECT * FROM rates"
RELAPSE_RATE_MATCHED_ONLY_SQL = _with(*_relapse_ctes(0, "rates")) + "SELECT * FROM rates"

COHORT_PROFILE_SQL = _with(*_relapse_ctes(1, "rates")) + (
    "SELECT c.disease_course, c.gender, count(*) AS patients, avg(c.age_at_onset) AS mean_age_at_onset, "
    "avg(c.disease_duration) AS mean_disease_duration, avg(r.arr_during_rr_phase) AS mean_arr, "
    "count(r.arr_during_rr_phase) AS with_arr FROM cohort c LEFT JOIN rates r USING (patient_id) "
    "GROUP BY c.disease_course, c.gender"
)

_CLASS = (
    f"CASE WHEN inn IN {_HIGH} THEN 'high' WHEN inn IN {_MODERATE} THEN 'moderate' ELSE 'other' END"
)


def _exposure(cls: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE cls = '{cls}' AND course_days IS NULL) > 0 THEN NULL "
        f"ELSE CAST(coalesce(sum(course_days) FILTER (WHERE cls = '{cls}'), 0) AS BIGINT) * 86400 END"
    )


TREATMENT_EXPOSURE_SQL = _with(f"classed AS (SELECT *, {_CLASS} AS cls FROM courses)") + (
    f"SELECT patient_id, {_exposure('high')} AS time_on_high_efficacy_treatment, "
    f"{_exposure('moderate')} AS time_on_moderate_efficacy_treatment, "
    f"{_exposure('other')} AS time_on_other_treatments FROM classed GROUP BY patient_id"
)

FIRST_HIGH_EFFICACY_START_SQL = _with() + (
    f"SELECT patient_id, min(onset_date) AS date_of_high_efficacy_trt_start FROM courses "
    f"WHERE inn IN {_HIGH} AND patient_id IN (SELECT patient_id FROM cohort) GROUP BY patient_id"
)


_VALID_EDSS = (
    "valid AS (SELECT export_line, patient_id, date, edss_entered, max(date) OVER (PARTITION BY patient_id) AS last_date "
    "FROM visits WHERE date IS NOT NULL AND edss_entered IS NOT NULL AND patient_id IN (SELECT patient_id FROM cohort))"
)

# Lowest EDSS over later dates and same-day rows with an export line no greater.
_ONWARDS = (
    "min(edss_entered) OVER (PARTITION BY patient_id ORDER BY date DESC, export_line ASC "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

_IEDSS_TRIMMED = (
    _VALID_EDSS,
    "kept AS (SELECT * FROM valid WHERE last_date - date >= 183)",
    f"iedss AS (SELECT export_line, patient_id, date, edss_entered, {_ONWARDS} AS iedss FROM kept)",
)

IRREVERSIBLE_EDSS_VISITS_SQL = _with(*_IEDSS_TRIMMED) + "SELECT * FROM iedss"

IRREVERSIBLE_EDSS_CONFIRMED_SQL = _with(
    _VALID_EDSS, f"confirmed AS (SELECT *, {_ONWARDS} AS iedss FROM valid)"
) + "SELECT export_line, patient_id, date, edss_entered, iedss FROM confirmed WHERE last_date - date >= 183"

_LATEST_CTES = (
    *_IEDSS_TRIMMED,
    "g AS (SELECT * FROM iedss QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY date DESC, export_line) = 1)",
    "r AS (SELECT i.* FROM iedss i JOIN cohort c USING (patient_id) WHERE c.disease_course = 'RR' OR i.date <= c.progression_onset "
    "QUALIFY row_number() OVER (PARTITION BY i.patient_id ORDER BY i.date DESC, i.export_line) = 1)",
    "latest AS (SELECT c.patient_id, g.iedss AS iedss_global, (g.date - c.ms_onset) / 365.25 AS dd_global, "
    "(g.date - c.date_of_birth) / 365.25 AS age_global, r.iedss AS iedss_rr_phase, "
    "(r.date - c.ms_onset) / 365.25 AS dd_rr_phase, (r.date - c.date_of_birth) / 365.25 AS age_rr_phase "
    "FROM cohort c JOIN g USING (patient_id) LEFT JOIN r USING (patient_id))",
)

LATEST_IRREVERSIBLE_EDSS_SQL = _with(*_LATEST_CTES) + "SELECT * FROM latest"


def _norm(phase: str, scale: str, value: str, guard: str = "") -> str:
    return (
        f"(SELECT n.score FROM norm n, bounds b WHERE {guard}l.{value}_{phase} IS NOT NULL AND n.scale = '{scale}' AND b.scale = '{scale}' "
        f"AND n.edss = l.iedss_{phase} AND n.bucket = least(greatest(CAST(floor(l.{value}_{phase}) AS INT), b.lo), b.hi))"
    )


SEVERITY_SCORES_SQL = _with(
    *_LATEST_CTES,
    "norm AS (SELECT scale, bucket, edss, max(score) AS score FROM severity_norms GROUP BY ALL)",
    "bounds AS (SELECT scale, min(bucket) AS lo, max(bucket) AS hi FROM severity_norms GROUP BY scale)",
) + (
    f"SELECT l.patient_id, {_norm('global', 'age', 'age')} AS armss_global, "
    f"{_norm('rr_phase', 'age', 'age')} AS armss_rr_phase, "
    f"{_norm('global', 'duration', 'dd', 'l.dd_global >= 1 AND ')} AS msss_global, "
    f"{_norm('rr_phase', 'duration', 'dd', 'l.dd_rr_phase >= 1 AND ')} AS msss_rr_phase FROM latest l"
)

_DOSAGE = (
    "dosage AS (SELECT c.patient_id, a.allele, CAST((c.drb1_allele_1 = a.allele) AS INT) "
    "+ CAST((c.drb1_allele_2 = a.allele) AS INT) AS allele_count FROM cohort c, alleles a "
    "WHERE c.drb1_allele_1 IS NOT NULL AND c.drb1_allele_2 IS NOT NULL)"
)

ALLELE_DOSAGE_SQL = _with(_DOSAGE) + "SELECT * FROM dosage"

GENETIC_ENCODINGS_SQL = _with(_DOSAGE) + (
    "SELECT patient_id, allele, 'has_allele' AS encoding, CAST(allele_count > 0 AS INT) AS level FROM dosage "
    "UNION ALL SELECT patient_id, allele, 'is_homozigous', CAST(allele_count = 2 AS INT) FROM dosage "
    "UNION ALL SELECT patient_id, allele, 'allele_count', allele_count FROM dosage"
)

ALLELE_FREQUENCIES_SQL = _with(_DOSAGE) + (
    "SELECT allele, count(*) AS patients, count(*) FILTER (WHERE allele_count > 0) AS carriers, "
    "count(*) FILTER (WHERE allele_count = 2) AS homozygotes, CAST(sum(allele_count) AS BIGINT) AS copies, "
    "sum(allele_count) / (2.0 * count(*)) AS allele_frequency, "
    "count(*) FILTER (WHERE allele_count > 0) / count(*) AS carrier_frequency FROM dosage GROUP BY allele"
)

_TIME_TO_EVENT_CTES = (
    _RUNNING_MAX,
    "firsts AS (SELECT g.patient_id, g.level, (SELECT e.reached FROM exact e WHERE e.patient_id = g.patient_id "
    "AND e.level >= g.level ORDER BY e.level LIMIT 1) AS reached FROM grid g WHERE g.level IN (3, 6))",
    f"high AS (SELECT patient_id, min(onset_date) AS started FROM courses WHERE inn IN {_HIGH} GROUP BY patient_id)",
    "ends AS (SELECT c.patient_id, c.ms_onset, c.last_clinical_follow_up, "
    "(SELECT reached FROM firsts f WHERE f.patient_id = c.patient_id AND f.level = 3) AS date_of_first_dss_3, "
    "(SELECT reached FROM firsts f WHERE f.patient_id = c.patient_id AND f.level = 6) AS date_of_first_dss_6, "
    "c.date_of_iedss_3, c.date_of_iedss_6, c.progression_onset, h.started AS date_of_high_efficacy_trt_start "
    "FROM cohort c LEFT JOIN high h USING (patient_id))",
    "long AS (" + " UNION ALL ".join(
        f"SELECT patient_id, ms_onset, last_clinical_follow_up, '{e}' AS endpoint, {e} AS end_date FROM ends"
        for e in ("date_of_first_dss_3", "date_of_first_dss_6", "date_of_iedss_3", "date_of_iedss_6",
                  "progression_onset", "date_of_high_efficacy_trt_start")
    ) + ")",
)

TIME_TO_EVENT_SQL = _with(*_TIME_TO_EVENT_CTES) + (
    "SELECT patient_id, endpoint, end_date IS NOT NULL AS event, "
    "CAST(coalesce(end_date, last_clinical_follow_up) - ms_onset AS INT) AS duration_days, "
    "(coalesce(end_date, last_clinical_follow_up) - ms_onset) / 365.25 AS duration_years FROM long"
)

# Encoding levels of every fully typed cohort patient, and the encodings with two or more levels.
_ENCODED = (
    "encoded AS (SELECT patient_id, allele, 'has_allele' AS encoding, CAST(allele_count > 0 AS INT) AS level "
    "FROM dosage UNION ALL SELECT patient_id, allele, 'is_homozigous', CAST(allele_count = 2 AS INT) FROM dosage "
    "UNION ALL SELECT patient_id, allele, 'allele_count', allele_count FROM dosage), "
    "scan_encodings AS (SELECT allele, encoding FROM encoded GROUP BY allele, encoding "
    "HAVING count(DISTINCT level) >= 2)"
)

CONTINGENCY_COUNTS_SQL = _with(
    _DOSAGE,
    _ENCODED,
    "vals AS (SELECT e.allele, e.encoding, o.outcome, e.level, o.category FROM encoded e "
    "JOIN scan_encodings USING (allele, encoding) JOIN (SELECT patient_id, 'gender' AS outcome, gender AS category "
    "FROM cohort UNION ALL SELECT patient_id, 'disease_course', disease_course FROM cohort) o USING (patient_id) "
    "WHERE o.category IS NOT NULL)",
    "counts AS (SELECT allele, encoding, outcome, level, category, count(*) AS n FROM vals GROUP BY ALL)",
    "cell_levels AS (SELECT DISTINCT allele, encoding, outcome, level FROM vals)",
    "cell_categories AS (SELECT DISTINCT allele, encoding, outcome, category FROM vals)",
) + (
    "SELECT l.allele, l.encoding, l.outcome, l.level, c.category, CAST(coalesce(k.n, 0) AS BIGINT) AS n "
    "FROM cell_levels l JOIN cell_categories c USING (allele, encoding, outcome) "
    "LEFT JOIN counts k USING (allele, encoding, outcome, level, category)"
)

# Kaplan-Meier: events and censorings per whole day, at-risk counts from the longest duration down,
# and the running product of (1 - events / at risk) from the shortest up.
_KM_CTES = (
    *_TIME_TO_EVENT_CTES,
    _DOSAGE,
    _ENCODED,
    "surv AS (SELECT e.allele, e.encoding, l.endpoint AS outcome, e.level, "
    "CAST(coalesce(l.end_date, l.last_clinical_follow_up) - l.ms_onset AS INT) AS days, "
    "l.end_date IS NOT NULL AS event FROM encoded e JOIN scan_encodings USING (allele, encoding) "
    "JOIN long l USING (patient_id))",
    "tab AS (SELECT allele, encoding, outcome, level, days, count(*) FILTER (WHERE event) AS events, "
    "count(*) FILTER (WHERE NOT event) AS censored FROM surv WHERE days IS NOT NULL GROUP BY ALL)",
    "risk AS (SELECT *, sum(events + censored) OVER (PARTITION BY allele, encoding, outcome, level ORDER BY days DESC "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM tab)",
    "curves AS (SELECT allele, encoding, outcome, level, days / 365.25 AS time, CAST(at_risk AS BIGINT) AS at_risk, "
    "CAST(events AS BIGINT) AS events, CAST(censored AS BIGINT) AS censored, "
    "product(1 - events / at_risk) OVER (PARTITION BY allele, encoding, outcome, level ORDER BY days "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival FROM risk)",
)

KAPLAN_MEIER_CURVES_SQL = _with(*_KM_CTES) + "SELECT * FROM curves"

CARRIER_DSS6_SURVIVAL_SQL = _with(*_KM_CTES) + (
    "SELECT level, time, at_risk, events, censored, survival FROM curves "
    "WHERE allele = 15 AND encoding = 'has_allele' AND outcome = 'date_of_first_dss_6'"
)

# Scan outcomes per cohort patient, one row per (patient, outcome) with a non-null value:
# numbers, category text, and whole days from onset for the survival endpoints.
_SCAN_OUTCOME_CTES = (
    *_TIME_TO_EVENT_CTES,
    *_relapse_ctes(1, "rates"),
    f"classed AS (SELECT *, {_CLASS} AS cls FROM courses)",
    f"exposure AS (SELECT patient_id, {_exposure('high')} AS time_on_high_efficacy_treatment, "
    f"{_exposure('moderate')} AS time_on_moderate_efficacy_treatment FROM classed GROUP BY patient_id)",
    *_LATEST_CTES,
    "norm AS (SELECT scale, bucket, edss, max(score) AS score FROM severity_norms GROUP BY ALL)",
    "bounds AS (SELECT scale, min(bucket) AS lo, max(bucket) AS hi FROM severity_norms GROUP BY scale)",
    f"sev AS (SELECT l.patient_id, {_norm('global', 'age', 'age')} AS armss_global, "
    f"{_norm('rr_phase', 'age', 'age')} AS armss_rr_phase, "
    f"{_norm('global', 'duration', 'dd', 'l.dd_global >= 1 AND ')} AS msss_global, "
    f"{_norm('rr_phase', 'duration', 'dd', 'l.dd_rr_phase >= 1 AND ')} AS msss_rr_phase FROM latest l)",
    "wide AS (SELECT c.patient_id, c.disease_duration, c.age_at_onset, c.gender, c.disease_course, "
    "x.time_on_high_efficacy_treatment, x.time_on_moderate_efficacy_treatment, r.arr_during_rr_phase, "
    "s.msss_global, s.armss_global, s.msss_rr_phase, s.armss_rr_phase FROM cohort c "
    "LEFT JOIN exposure x USING (patient_id) LEFT JOIN rates r USING (patient_id) LEFT JOIN sev s USING (patient_id))",
    "outcome_values AS ("
    + " UNION ALL ".join(
        f"SELECT patient_id, '{o}' AS outcome, '{fam}' AS family, CAST(CAST({o} AS DOUBLE) AS VARCHAR) AS value "
        f"FROM wide WHERE {o} IS NOT NULL"
        for fam, outs in (
            ("means", ("disease_duration", "time_on_high_efficacy_treatment", "time_on_moderate_efficacy_treatment")),
            ("lreg", ("age_at_onset", "arr_during_rr_phase", "msss_global", "armss_global", "msss_rr_phase",
                      "armss_rr_phase")),
        )
        for o in outs
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"SELECT patient_id, '{o}', 'props', {o} FROM wide WHERE {o} IS NOT NULL" for o in ("gender", "disease_course")
    )
    + " UNION ALL SELECT patient_id, endpoint, 'cox', CAST(CAST(coalesce(end_date, last_clinical_follow_up) - ms_onset "
    "AS INT) AS VARCHAR) FROM long WHERE coalesce(end_date, last_clinical_follow_up) - ms_onset IS NOT NULL)",
)

SAMPLE_VALIDITY_SQL = _with(
    *_SCAN_OUTCOME_CTES,
    _DOSAGE,
    _ENCODED,
    "cell_levels AS (SELECT DISTINCT e.allele, e.encoding, o.outcome, o.family, e.level FROM encoded e "
    "JOIN scan_encodings USING (allele, encoding), (SELECT DISTINCT outcome, family FROM outcome_values) o)",
    "stats AS (SELECT e.allele, e.encoding, v.outcome, e.level, count(*) AS n, count(DISTINCT v.value) AS d "
    "FROM encoded e JOIN outcome_values v USING (patient_id) GROUP BY ALL)",
    "checked AS (SELECT l.allele, l.encoding, l.outcome, l.family, l.level, CAST(coalesce(s.n, 0) AS BIGINT) AS n, "
    "CAST(coalesce(s.d, 0) AS BIGINT) AS distinct_values FROM cell_levels l "
    "LEFT JOIN stats s USING (allele, encoding, outcome, level))",
) + (
    "SELECT *, n >= 3 AND distinct_values >= 2 AS level_ok, "
    "bool_and(n >= 3 AND distinct_values >= 2) OVER (PARTITION BY allele, encoding, outcome) AS cell_ok FROM checked"
)

# Raw columns the typing step parses as dates, per registry export.
_DATE_COLUMNS = (
    ("patient_registry", ("date_of_birth", "first_exam", "date_consent_form", "last_clinical_follow_up",
                          *[f"irreversible_dss_{k}" for k in _K], "decease_date")),
    ("diagnosis_registry", ("ms_onset", "progression_onset")),
    ("clinical_visits", ("date",)),
    ("relapse_episodes", ("date",)),
    ("drug_courses", ("onset_date", "end_date", "latest_date")),
)

DATE_PARSE_AUDIT_SQL = (
    "SELECT table_name, column_name, rows, missing, parsed, rows - missing - parsed AS rejected FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {_clean(c)} IS NULL) AS missing, "
        f"count(*) FILTER (WHERE {_date(c)} IS NOT NULL) AS parsed FROM {t}"
        for t, cols in _DATE_COLUMNS
        for c in cols
    )
    + ")"
)

_HEADER_TABLES = (
    "('patient_registry', 'diagnosis_registry', 'clinical_visits', 'relapse_episodes', 'drug_courses', "
    "'hla_typing', 'biobank_samples')"
)

NORMALIZE_HEADER_NAMES_SQL = (
    "WITH cols AS (SELECT table_name, CAST(ordinal_position AS INT) AS position, column_name AS name_in, "
    "lower(column_name) AS low FROM information_schema.columns WHERE table_name IN " + _HEADER_TABLES + "), "
    "named AS (SELECT *, regexp_replace(regexp_replace(CASE WHEN low = '' OR regexp_matches(low, '^[a-z]') THEN low "
    "ELSE '_' || low END, '[^a-z0-9]+', '_', 'g'), '_+$', '') AS name_out FROM cols) "
    "SELECT table_name, position, name_in, name_out, "
    "name_out <> '' AND count(*) OVER (PARTITION BY table_name, name_out) = 1 AS valid FROM named"
)

LOOKUP_SAP_BY_NHC_SQL = _with(
    "firsts AS (SELECT nhc, sap FROM biobank QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY sheet_row) = 1)"
) + (
    "SELECT p.patient_id, p.other_identifier AS nhc, f.sap FROM personal p "
    "LEFT JOIN firsts f ON f.nhc IS NOT DISTINCT FROM p.other_identifier"
)

LOOKUP_SAP_BY_LOCAL_ID_SQL = _with(
    "firsts AS (SELECT n_edmus, sap FROM biobank QUALIFY row_number() OVER (PARTITION BY n_edmus ORDER BY sheet_row) = 1)"
) + (
    "SELECT p.patient_id, p.local_identifier, f.sap FROM personal p "
    "LEFT JOIN firsts f ON f.n_edmus IS NOT DISTINCT FROM p.local_identifier"
)

COHORT_SEVERITY_NORMS_SQL = _with(
    *_LATEST_CTES,
    "years AS (SELECT 'duration' AS scale, least(greatest(CAST(floor(dd_global) AS INT), 1), 30) AS year, iedss_global AS edss "
    "FROM latest WHERE dd_global >= 1 UNION ALL SELECT 'age', least(greatest(CAST(floor(age_global) AS INT), 16), 80), iedss_global "
    "FROM latest WHERE age_global IS NOT NULL)",
    "buckets AS (SELECT 'duration' AS scale, CAST(y AS INT) AS bucket FROM range(1, 31) t(y) UNION ALL SELECT 'age', CAST(y AS INT) FROM range(16, 81) t(y))",
    "grouped AS (SELECT b.scale, b.bucket, y.edss, count(*) OVER (PARTITION BY b.scale, b.bucket) AS n, "
    "rank() OVER (PARTITION BY b.scale, b.bucket ORDER BY y.edss) AS low, count(*) OVER (PARTITION BY b.scale, b.bucket, y.edss) AS ties "
    "FROM buckets b JOIN years y ON y.scale = b.scale AND abs(y.year - b.bucket) <= 2)",
) + "SELECT DISTINCT scale, bucket, edss, 10 * (low + (ties - 1) / 2) / (n + 1) AS score FROM grouped"


def _dates_of(table: str, source: str, columns: tuple[str, ...], in_course: tuple[str, ...] = ()) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, patient_id, export_line, '{c}' AS column_name, {c} AS value, {c in in_course} AS in_course FROM {source}"
        for c in columns
    )


_REACHED = tuple(f"irreversible_dss_{k}" for k in _K)

DATE_CONFLICTS_SQL = _with(
    "dates AS ("
    + " UNION ALL ".join(
        (
            _dates_of("patient_registry", "personal", ("first_exam", "date_consent_form", "last_clinical_follow_up", "decease_date", *_REACHED), _REACHED),
            _dates_of("diagnosis_registry", "diagnosis", ("ms_onset", "progression_onset"), ("progression_onset",)),
            _dates_of("clinical_visits", "visits", ("date",), ("date",)),
            _dates_of("relapse_episodes", "episodes", ("date",), ("date",)),
            _dates_of("drug_courses", "courses", ("onset_date", "end_date")),
        )
    )
    + ")",
    "onsets AS (SELECT patient_id, ms_onset FROM diagnosis QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY export_line) = 1)",
    "compared AS (SELECT d.*, p.date_of_birth, p.decease_date, p.last_clinical_follow_up, o.ms_onset FROM dates d "
    "JOIN personal p USING (patient_id) LEFT JOIN onsets o USING (patient_id))",
) + " UNION ALL ".join(
    f"SELECT table_name, patient_id, export_line, column_name, '{name}' AS conflict, value FROM compared WHERE {wrong}"
    for name, wrong in (
        ("before_birth", "value < date_of_birth"),
        ("after_death", "value > decease_date"),
        ("before_onset", "in_course AND value < ms_onset"),
        ("after_follow_up", "in_course AND value > last_clinical_follow_up"),
    )
)

TYPING_WORKLIST_SQL = _with(
    "typings AS (SELECT codi_edm, count(*) FILTER (WHERE drb1_allele_1 + drb1_allele_2 IS NOT NULL) AS complete, "
    "count(DISTINCT CASE WHEN drb1_allele_1 + drb1_allele_2 IS NOT NULL THEN "
    "[least(drb1_allele_1, drb1_allele_2), greatest(drb1_allele_1, drb1_allele_2)] END) AS results FROM genotypes GROUP BY codi_edm)",
    "judged AS (SELECT p.patient_id, p.local_identifier, CASE WHEN t.codi_edm IS NULL THEN 'not_typed' WHEN t.complete = 0 THEN 'incomplete' "
    "WHEN t.results > 1 THEN 'contradictory' END AS reason FROM personal p LEFT JOIN typings t ON t.codi_edm = p.local_identifier "
    "WHERE p.wait_and_see = false AND p.local_identifier IS NOT NULL)",
) + (
    "SELECT j.patient_id, j.local_identifier, j.reason, b.sheet_row, b.sap, b.extraction_date FROM judged j "
    "LEFT JOIN biobank b ON b.n_edmus = j.local_identifier AND upper(b.sample_type) = 'DNA' WHERE j.reason IS NOT NULL"
)

BY_QUERY: dict[str, str] = {
    "cohort_severity_norms": COHORT_SEVERITY_NORMS_SQL,
    "date_conflicts": DATE_CONFLICTS_SQL,
    "typing_worklist": TYPING_WORKLIST_SQL,
    "clean_personal": CLEAN_PERSONAL_SQL,
    "clean_diagnosis": CLEAN_DIAGNOSIS_SQL,
    "clean_visits": CLEAN_VISITS_SQL,
    "clean_episodes": CLEAN_EPISODES_SQL,
    "clean_drug_courses": CLEAN_DRUG_COURSES_SQL,
    "clean_genotypes": CLEAN_GENOTYPES_SQL,
    "clean_biobank": CLEAN_BIOBANK_SQL,
    "base_cohort": BASE_COHORT_SQL,
    "observed_alleles": OBSERVED_ALLELES_SQL,
    "haplotype_counts": HAPLOTYPE_COUNTS_SQL,
    "dss_milestones": DSS_MILESTONES_SQL,
    "dss_milestones_at_least": DSS_MILESTONES_AT_LEAST_SQL,
    "relapse_rate": RELAPSE_RATE_SQL,
    "relapse_rate_matched_only": RELAPSE_RATE_MATCHED_ONLY_SQL,
    "treatment_exposure": TREATMENT_EXPOSURE_SQL,
    "first_high_efficacy_start": FIRST_HIGH_EFFICACY_START_SQL,
    "irreversible_edss_visits": IRREVERSIBLE_EDSS_VISITS_SQL,
    "irreversible_edss_confirmed": IRREVERSIBLE_EDSS_CONFIRMED_SQL,
    "latest_irreversible_edss": LATEST_IRREVERSIBLE_EDSS_SQL,
    "severity_scores": SEVERITY_SCORES_SQL,
    "allele_dosage": ALLELE_DOSAGE_SQL,
    "allele_frequencies": ALLELE_FREQUENCIES_SQL,
    "genetic_encodings": GENETIC_ENCODINGS_SQL,
    "cohort_profile": COHORT_PROFILE_SQL,
    "time_to_event": TIME_TO_EVENT_SQL,
    "contingency_counts": CONTINGENCY_COUNTS_SQL,
    "sample_validity": SAMPLE_VALIDITY_SQL,
    "date_parse_audit": DATE_PARSE_AUDIT_SQL,
    "normalize_header_names": NORMALIZE_HEADER_NAMES_SQL,
    "kaplan_meier_curves": KAPLAN_MEIER_CURVES_SQL,
    "carrier_dss6_survival": CARRIER_DSS6_SURVIVAL_SQL,
    "lookup_sap_by_nhc": LOOKUP_SAP_BY_NHC_SQL,
    "lookup_sap_by_local_id": LOOKUP_SAP_BY_LOCAL_ID_SQL,
}
