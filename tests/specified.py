"""All jobs that have a reference SQL query, keyed by query name."""

from wardlake.identity import documents
from wardlake.plans import gold, marts, patient_history, quarantine, silver
from wardlake.reports import (
    costs,
    kpis,
    observations,
    patients,
    population,
    quality,
    stays,
)

RANKINGS = {
    "encounters_by_type": kpis.encounters_by_type,
    "cost_by_type": kpis.cost_by_type,
    "most_frequent_conditions": kpis.top_conditions,
    "most_frequent_medications": kpis.top_medications,
    "most_frequent_procedures": kpis.top_procedures,
    "top_patients_by_expenses": kpis.top_patients_by_expenses,
    "top_patients_by_encounters": kpis.top_patients_by_encounters,
    "encounters_per_month": kpis.monthly_encounters,
    "encounters_per_year": kpis.yearly_encounters,
    "patient_demographics": kpis.patient_demographics,
}

REPORTS = {
    **RANKINGS,
    "headline_totals": kpis.headline_totals,
    "duplicate_ids": quality.duplicate_ids,
    "orphan_counts": quality.orphan_counts,
    "early_rows": quality.early_rows,
    "column_completeness": quality.column_completeness,
    "encounter_links": quality.encounter_links,
    "date_coverage": quality.date_coverage,
    "implausible_encounters": quality.implausible_encounters,
    "relationship_preview": quality.relationship_preview,
    "patient_changes": patient_history.detect_changes,
    "cost_breakdown": costs.cost_breakdown,
    "cost_cube": costs.cost_cube,
    "payer_coverage": costs.payer_coverage,
    "readmissions": stays.readmissions,
    "daily_census": stays.daily_census,
    "patient_summary": patients.patient_summary,
    "medication_episodes": patients.medication_episodes,
    "condition_prevalence": population.condition_prevalence,
    "condition_pairs": population.condition_pairs,
    "immunization_coverage": population.immunization_coverage,
    "value_statistics": observations.value_statistics,
    "latest_results": observations.latest_results,
    "identity_groups": documents.identity_groups,
}

MARTS = {
    "monthly_encounters": marts.monthly_encounters_mart,
    "top_conditions": marts.top_conditions_mart,
    "top_medications": marts.top_medications_mart,
}

# Queries whose row order is part of their contract.
ORDERED_QUERIES = {*RANKINGS, *MARTS}
