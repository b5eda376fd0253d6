"""Three synthetic test cases that together populate every CDM table."""

from tests.support import make_records


def build_example_inputs(prefix: str = "") -> dict[str, list[dict]]:
    """Return records for all twelve input tables, with ``prefix`` prepended to every report and case ID."""
    tables = {
        "demo": make_records(
            "primaryid caseid event_dt age age_cod sex wt wt_cod occr_country",
            ("1001", "100", "20140101", "44", "YR", "F", "60", "KG", "GB"),
            ("1002", "100", "20150310", "45", "YR", "F", "69", "KG", "US"),
            ("1002", "100", "20150310", "45", "YR", "F", "70.", "KG", "US"),
            ("2001", "200", None, None, "MON", "M", "abc", "LBS", "CA"),
            ("3001", "300"),
        ),
        "unique_all_case": make_records(
            "primaryid caseid", ("1002", "100"), ("2001", "200"), ("3001", "300")
        ),
        "unique_all_casedemo": make_records(
            "primaryid event_dt age sex reporter_country",
            ("2001", "201402", "6", None, "CA"),
        ),
        "drug": make_records(
            "primaryid caseid drug_seq drugname route",
            ("1001", "100", "1", "OLD", "Oral"),
            ("1002", "100", "1", "A", "Oral"),
            ("1002", "100", "2", "B", "oral"),
            ("2001", "200", "1", "C", "Intravenous drip"),
            ("3001", "300", "1", "A"),
        ),
        "standard_combined_drug_mapping": make_records(
            "primaryid drug_seq standard_concept_id",
            ("1002", "1", 901),
            ("2001", "1", 903),
            ("3001", "1", 901),
        ),
        "ther": make_records(
            "primaryid caseid dsg_drug_seq start_dt end_dt dur dur_cod",
            ("1002", "100", "1", "20150301", "20150310"),
            ("1002", "100", "1", "20150401", "20150420"),
            ("1002", "100", "2", None, None, "1-2", "WEEKS"),
            ("2001", "200", "1", "2014", None, "10", "DAY"),
        ),
        "standard_case_outcome": make_records(
            "primaryid pt outcome_concept_id snomed_outcome_concept_id",
            ("1002", "Nausea", 801, 701),
            ("1002", "Rash", 802),
            ("2001", "Pyrexia", 803, 703),
        ),
        "reac": make_records(
            "primaryid caseid", ("1002", "100"), ("1002", "100"), ("2001", "200")
        ),
        "standard_case_outcome_category": make_records(
            "primaryid outc_code", ("1002", "DE"), ("2001", "HO"), ("3001", "DE")
        ),
        "standard_case_indication": make_records(
            "primaryid indi_drug_seq indi_pt indication_concept_id snomed_indication_concept_id",
            ("1002", "1", "Pain", 601, 501),
            ("1002", "2", "Cough", 602),
        ),
        "indi": make_records("primaryid caseid", ("1002", "100"), ("1002", "100")),
        "rpsr": make_records(
            "primaryid caseid rpsr_cod", ("1001", "100", "HP"), ("1002", "100", "HP")
        ),
    }
    for records in tables.values():
        for record in records:
            record.update(
                {
                    key: prefix + record[key]
                    for key in ("primaryid", "caseid")
                    if key in record
                }
            )
    return tables
