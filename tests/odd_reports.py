"""Synthetic test reports with deliberately corrupted values in every column.

IDs are drawn from a small range and concepts from a tiny vocabulary, which produces duplicate and
colliding keys and ensures that every screening check has matching records.
"""

import random

CASE_IDS = [*map(str, range(100, 220)), "0100", "1001", "abc", "", " 7", "9" * 20, "١٢"]
SEQUENCES = ["1", "1", "2", "3", "4", "11", "01", "7A", "", None]
VERSIONS = ["1", "1", "2", "10", "02", "x", "1234567890", None]
DATES = [
    *[
        "20150310",
        "20150310",
        "20150301",
        "20150309",
        "20141231",
        "20160229",
        "20210704",
    ],
    *[
        "2015",
        "201503",
        "10150301",
        "02150301",
        "21150301",
        ",0150301",
        "032015",
        "102015",
    ],
    *[
        "18990101",
        "20150230",
        "20151301",
        "00000101",
        "00010101",
        "15821010",
        "99991231",
    ],
    *["2015031", "20150310\n", " 2015", "２０１５", "", None, None],
]
RECEIPT_DATES = [
    "20150310",
    "20171231",
    "20190101",
    "20200615",
    "20220103",
    "2018",
    "x",
    "",
    None,
]
AGES = [
    *[
        "45",
        "45",
        "45",
        "7",
        "0",
        "1.5",
        ".5",
        "45.",
        "-3",
        "045",
        "007",
        " 45",
        "\t45",
        "\x0b45",
    ],
    *[
        "45 ",
        "45Y",
        "05Y",
        "4,5",
        "130",
        "999999",
        "1000000",
        "45\n",
        "٤٥",
        "",
        None,
        None,
    ],
]
AGE_UNITS = ["YR", "YR", "YR", "DEC", "MON", "WK", "DY", "HR", "yr", "MIN", None]
WEIGHTS = [
    *[
        "70",
        "70.5",
        "154",
        ".5",
        "070",
        " 70",
        "  70 ",
        "70.",
        "70.5 2",
        "70..5 2",
        "7 0",
        "+70",
    ],
    *[
        "-70",
        " -70",
        "70kg",
        "070kg",
        "70,5",
        "70-80",
        "~70",
        "7`0",
        "70/80",
        "1e3",
        "01e3",
        ".",
    ],
    *[
        "0.2",
        "650",
        "650.000001",
        "0.0000005",
        "999999999999.9999995",
        "70\n",
        "",
        None,
    ],
]
DURATIONS = [
    *[
        "2",
        "36",
        "60",
        "30",
        "0",
        "1.5",
        "0.1",
        "11.99",
        "43200",
        ">5",
        "<5",
        ">>5",
        "<>5",
        "5<",
    ],
    *[
        "5\t",
        "\t5\t",
        " 5 ",
        "0-0",
        "0-1",
        "1-2",
        "7-10",
        "10-14",
        "1.5-2",
        "1-1.5",
        ">2-3",
    ],
    *[
        "10-5",
        " 1-2",
        ".5",
        "5.",
        "5\n",
        "5883516",
        "5883517",
        "9" * 40,
        "0" * 40 + "3",
        "",
        None,
    ],
]
DURATION_UNITS = [
    *[
        "Y",
        "YEARS",
        "YRS",
        "MONTHS",
        " WEEKS",
        "WKS",
        "D",
        "DAYS",
        "HRS",
        "HOURS",
        "MINUTES",
    ],
    *["SECONDS", "DY", "days", "\tYR", "Y\n", "", None],
]
COUNTRIES = [
    "US",
    "US",
    "US",
    "CA",
    "us",
    "US ",
    "NA",
    "Ü",
    "\U0001d518",
    "Ｕ",
    "",
    None,
]
SEXES = ["F", "F", "M", "M", "UNK", "NS", "f", "", None]
ROUTES = [
    "Oral",
    "ORAL",
    "oral",
    "Oral ",
    "Sunconjunctival",
    "Subconjunctival",
    "naſal",
    None,
]
DRUG_NAMES = [
    *[
        "ALPHAZOLE",
        " alphazole ",
        "ALPHAZOL",
        "ALFAZOLE",
        "XALPHAZOLEX",
        "BÉTAMYCIN",
        "bétamycin",
    ],
    *[
        "BETAMYCIN",
        "A",
        "AB",
        'GAMMA "B" $5',
        "DELTA " * 90,
        "DELTA " * 89 + "DELT",
        "  ",
        None,
    ],
]
LOTS = ["A1", " a1 ", "A1,B2,A1", "B2, UNKNOWN", "UNKNOWN", ",", "C3," * 60, None]
OUTCOME_CODES = [
    "DE",
    "DE",
    "LT",
    "HO",
    "DS",
    "CA",
    "RI",
    "OT",
    "de",
    "DE ",
    "XX",
    None,
]
DRUGS = [901, 901, 902, 902, 903, 904, 905, 1000, None]
EVENTS = [801, 801, 802, 803, 804, None]


def generate_edge_case_reports(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    report_keys = [
        (case_id + version, case_id)
        for case_id in CASE_IDS
        for version in "12"[: rng.randint(1, 2)]
    ]
    reference_numbers = [f"us-{number}" for number in range(300)] + [
        " US-1 ",
        "UNKNOWN",
        "0",
        None,
    ] * 40

    def generate_rows(
        row_count_choices: list[int], is_raw: bool, **value_pools: list
    ) -> list[dict]:
        records = []
        for primaryid, caseid in report_keys + (
            [] if is_raw else [(None, "100"), ("404", "40")]
        ):
            for _ in range(rng.choice(row_count_choices)):
                row = {column: rng.choice(pool) for column, pool in value_pools.items()}
                random_caseid = rng.choice(
                    CASE_IDS if is_raw else [*CASE_IDS[-7:], None]
                )
                row["primaryid"] = primaryid
                row["caseid"] = random_caseid if rng.random() < 0.05 else caseid
                row["filename"] = rng.choice(["ODD15Q1.txt", "ODD20Q2.txt"])
                records += [row] * rng.choice([1, 1, 1, 2])
        rng.shuffle(records)
        return [
            row | {"ingest_order": -position} for position, row in enumerate(records, 1)
        ]

    demographics = {
        "event_dt": DATES + DATES[:1] * 30,
        "age": AGES,
        "sex": SEXES,
        "reporter_country": COUNTRIES,
    }
    return {
        "demo": generate_rows(
            [0, 1, 1, 1, 1, 2, 3],
            True,
            **demographics,
            caseversion=VERSIONS,
            fda_dt=RECEIPT_DATES,
            rept_cod=["EXP", "PER", "exp", None],
            mfr_num=reference_numbers,
            auth_num=reference_numbers + [None] * 2000,
            age_cod=AGE_UNITS,
            wt=WEIGHTS,
            wt_cod=["KG", "KG", "LBS", "GMS", "kg", None],
            occr_country=COUNTRIES,
        ),
        "drug": generate_rows(
            [0, 1, 3, 5, 9],
            True,
            drug_seq=SEQUENCES,
            role_cod=["PS", "SS", "C", "ps", None],
            drugname=DRUG_NAMES,
            route=ROUTES,
            dechal=["Y", "N", "U", None],
            rechal=["Y", "N", None],
            lot_num=LOTS,
            dose_unit=["MG", None],
        ),
        "ther": generate_rows(
            [0, 2, 8],
            True,
            dsg_drug_seq=SEQUENCES,
            start_dt=DATES + DATES[:7] * 8,
            end_dt=DATES,
            dur=DURATIONS,
            dur_cod=DURATION_UNITS,
        ),
        "reac": generate_rows(
            [0, 1, 1, 2, 3],
            True,
            pt=["Rash", " rash", "", None],
            drug_rec_act=["R", None],
        ),
        "indi": generate_rows(
            [0, 1, 2, 2], True, indi_drug_seq=SEQUENCES, indi_pt=["Pain", None]
        ),
        "rpsr": generate_rows(
            [0, 1, 3], True, rpsr_cod=["HP", " hp ", "CSM", "all", "none", " ", None]
        ),
        "unique_all_case": generate_rows([0, 1, 1, 1, 1, 2], False),
        "unique_all_casedemo": generate_rows([0, 0, 1, 3], False, **demographics),
        "standard_combined_drug_mapping": generate_rows(
            [0, 5, 12, 12], False, drug_seq=SEQUENCES, standard_concept_id=DRUGS
        ),
        "standard_case_outcome": generate_rows(
            [0, 1, 2, 4],
            False,
            pt=["Rash", "Nausea " * 30, None],
            outcome_concept_id=EVENTS,
            snomed_outcome_concept_id=[701, -1, None],
        ),
        "standard_case_outcome_category": generate_rows(
            [0, 1, 3], False, outc_code=OUTCOME_CODES, snomed_concept_id=[401, 0, None]
        ),
        "standard_case_indication": generate_rows(
            [0, 3, 6],
            False,
            indi_drug_seq=SEQUENCES,
            indi_pt=["Pain", "Cough " * 30, None],
            indication_concept_id=[601, 602, 603, 604, 605, None],
            snomed_indication_concept_id=[501, None, None],
        ),
    }
