"""Declared schemas of the trial tables. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_I, _L, _D, _S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_TS, _DT = T.TimestampNTZType(), T.DateType()

# Main antibody panel: assay names and visit prefixes of the wide participant columns.
MAIN_ASSAYS = ["bind_spike", "bind_rbd", "bind_n", "pseudoneutid50", "pseudoneutid80"]
VISIT_PREFIX = {"B": "b", "Day29": "day29", "Day57": "day57"}
VISITS = list(VISIT_PREFIX)

RACE_FLAGS = [
    "race_black", "race_asian", "race_natamer", "race_pacisl", "race_multiracial",
    "race_other", "race_not_reported", "race_unknown",
]
ETHNICITY_FLAGS = ["ethnicity_hispanic", "ethnicity_not_reported", "ethnicity_unknown"]
LINEAGE_SPLITS = ["known_lineage_omicron", "known_lineage_non_omicron", "missing_lineage"]


def marker_column(visit: str, assay: str) -> str:
    return f"{VISIT_PREFIX[visit]}_{assay}"


def main_marker_columns(visits=("B", "Day29", "Day57")) -> list[str]:
    return [marker_column(v, a) for v in visits for a in MAIN_ASSAYS]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARTICIPANTS = _struct(
    [
        ("ptid", _S), ("data_cut", _I), ("extracted_at", _TS), ("trial_stage", _I), ("site_id", _L),
        ("region", _I), ("country", _I), ("trt", _I), ("bserostatus", _I), ("perprotocol", _I),
        ("subcohort_ind", _I), ("age", _I), ("sex", _I), ("bmi", _D), ("high_risk_ind", _I),
        ("urm_for_subcohort_sampling", _I),
    ]
    + [(c, _I) for c in ETHNICITY_FLAGS + RACE_FLAGS]
    + [
        ("hiv_infection", _I), ("enrollment_date", _DT),
        ("event_ind_primary_d1", _I), ("event_time_primary_d1", _I),
        ("numberdays_d1_to_d29", _I), ("event_ind_primary_d29", _I), ("event_time_primary_d29", _I),
        ("earlyinfection_d29", _I),
        ("numberdays_d1_to_d57", _I), ("event_ind_primary_d57", _I), ("event_time_primary_d57", _I),
        ("earlyinfection_d57", _I),
    ]
    + [
        (f"event_{kind}_{split}_{o}", _I)
        for o in ("d1", "d29")
        for split in LINEAGE_SPLITS
        for kind in ("ind", "time")
    ]
    + [("first_infection_date", _DT)]
    + [(c, _D) for c in main_marker_columns()]
)

LAB_READOUTS = _struct(
    [
        ("result_id", _L), ("ptid", _S), ("visit", _S), ("assay", _S), ("specimen", _S),
        ("batch", _I), ("plate_id", _S), ("readout", _S), ("unit", _S), ("resp_call", _I),
        ("qc_status", _S), ("run_at", _TS), ("received_at", _TS), ("lab_comment", _S),
    ]
)

CASE_MARKS = _struct(
    [
        ("usubjid", _S), ("sample_date", _DT), ("seq1_who_label", _S), ("seq1_variant", _S),
        ("seq1_log10vl", _D), ("seq1_hamming_spike", _D), ("seq1_hamming_rbd", _D),
        ("seq1_hamming_ntd", _D), ("seq1_hamming_s2", _D), ("seq1_hamming_epitope_a", _D),
        ("seq1_hamming_epitope_b", _D), ("sequenced_at", _TS),
    ]
)

PARTICIPANT_FIXES = _struct(
    [
        ("ptid", _S), ("fix_type", _S), ("target_column", _S), ("new_value", _S), ("reason", _S),
        ("listed_by", _S), ("listed_at", _TS),
    ]
)

ASSAY_LIMITS = _struct(
    [
        ("assay", _S), ("assay_label", _S), ("assay_label_short", _S), ("panel", _S), ("lod", _D),
        ("lloq", _D), ("uloq", _S), ("pos_cutoff", _D), ("conversion_factor", _D), ("unit", _S),
    ]
)

TRIAL_SITES = _struct(
    [
        ("site_id", _L), ("site_code", _S), ("country", _I), ("country_name", _S), ("region", _I),
        ("region_name", _S), ("continent", _S), ("domestic", _I),
    ]
)

SCHEMAS = {
    "participants": PARTICIPANTS,
    "lab_readouts": LAB_READOUTS,
    "case_marks": CASE_MARKS,
    "participant_fixes": PARTICIPANT_FIXES,
    "assay_limits": ASSAY_LIMITS,
    "trial_sites": TRIAL_SITES,
}
