"""cohortscan: longitudinal patient cohorts and genotype association scans on Spark.

The library types raw registry exports, derives one row of features per
patient (disability milestones, relapse rates, treatment exposure, severity
scores, allele dosage) and tests every allele against every outcome with
group comparisons, contingency tests, regression and survival analysis.
Every step is a DataFrame job; see ``cohortscan.jobs`` for the entry points.
"""

__version__ = "0.1.0"
