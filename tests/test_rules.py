"""Tests for the cleaning rules on synthetic values, many of them deliberately malformed."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from casebridge.concepts import ROUTE_SPELLINGS, ROUTES
from casebridge.functions import codes, dates, demographics, durations, keys, text
from casebridge.operators import cleaning, imputation
from tests.support import make_df, rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, cases: dict, schema: str = "value string") -> None:
        input_rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = make_df(spark, schema, input_rows)
        results = (
            df.select(column_fn(*map(col, df.columns))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_age_cleaning_applies_at_most_one_repair(check):
    repaired = {
        "45": "45",
        ".5": "0.5",
        "045": "45",
        "007": "07",
        " 45": "45",
        "05Y": "5Y",
    }
    check(
        demographics.cleaned_age, repaired | dict.fromkeys(["-3", "45Y", "4,5", None])
    )


def test_truncates_ages_to_integers(check):
    truncated = {"07": 7, "0.5": 0, "45.": 45, "1.9": 1, " 45 ": 45, "999999": 999999}
    check(
        demographics.age_number,
        truncated | dict.fromkeys(["5Y", "1000000", "45\n", "", None]),
    )


def test_repairs_event_date_typos(check):
    check(
        dates.repaired_event_date,
        dict.fromkeys(["10150301", "02150301", "21150301", ",0150301"], "20150301")
        | {"032015": "201503", "20230301": "20130301", "19991231": "19991231"}
        | {"022015": "202015", "102015": "202015", "18990101": None, "112015": None},
    )


def test_keep_2020s_preserves_dates_in_2020s(check):
    check(
        lambda value: dates.repaired_event_date(value, keep_2020s=True),
        {"20230301": "20230301", "10230301": "20230301"},
    )


def test_partial_dates_default_to_first_day_of_period(check):
    invalid_dates = [
        "20150230",
        "202015",
        "2015031",
        "0000",
        "20150300",
        "2015\n",
        " 2015",
        "",
        None,
    ]
    check(
        dates.partial_date,
        {
            "20150310": date(2015, 3, 10),
            "201503": date(2015, 3, 1),
            "2015": date(2015, 1, 1),
        }
        | {"0001": date(1, 1, 1), "15821010": date(1582, 10, 10)}
        | dict.fromkeys(invalid_dates),
    )


def test_birth_year_for_each_age_unit(check):
    reference_date = lit("2015-01-01").cast("date")
    check(
        lambda age, unit: demographics.birth_year(reference_date, age, unit),
        {
            (4, "DEC"): 1975,
            (45, "YR"): 1970,
            (13, "MON"): 2013,
            (1, "WK"): 2014,
            (0, "DY"): 2015,
        }
        | {(1, "HR"): 2014, (2014, "YR"): 1}
        | dict.fromkeys(
            [(2015, "YR"), (999999, "DEC"), (999999, "WK"), (5, "MIN"), (None, "YR")]
        ),
        "age int, unit string",
    )


def test_cleans_and_parses_weights(check):
    invalid_weights = [
        "-70",
        "70kg",
        "70,5",
        "70-80",
        "~70",
        "7`0",
        "70/80",
        "7 0",
        "070kg",
        "9" * 13,
    ]
    check(
        lambda value: demographics.parse_weight(demographics.clean_weight_text(value)),
        dict.fromkeys(["070", " 70", "70."], 70)
        | dict.fromkeys(["70.5", "70.5 2"], Decimal("70.5"))
        | {".5": Decimal("0.5"), ".0000005": Decimal("0.000001")}
        | dict.fromkeys(invalid_weights),
    )


def test_converts_pounds_to_kilograms_exactly(check):
    check(
        demographics.kilograms,
        {
            (Decimal("154.000001"), 8739): Decimal("69.85322543359237"),
            (Decimal(1), 0): None,
        },
        "value decimal(18,6), unit int",
    )


def test_normalizes_duration_units(check):
    spellings = {
        "YR": ["Y", "YEARS", "YRS"],
        "MON": ["MONTHS"],
        "WK": [" WEEKS", "WKS"],
        "DAY": ["D", "DAYS"],
        "HR": ["HRS", "HOURS"],
        "MIN": ["MINUTES"],
        "SEC": ["SECONDS"],
        "DY": ["DY"],
        "days": ["days "],
    }
    check(
        durations.duration_unit,
        {s: unit for unit, variants in spellings.items() for s in variants},
    )


def test_strips_at_most_one_comparison_sign_and_one_tab(check):
    check(
        durations.without_marks,
        {">5": "5", "<5": "5", "5\t": "5", ">>5": ">5", "<>5": "<5", "\t5\t": "5\t"},
    )


def test_replaces_short_ranges_with_midpoint(check):
    check(
        durations.range_midpoint,
        {
            "1-2": "1.50",
            "7-10": "8.50",
            "10-14": "12.00",
            "1.5-2": "1.75",
            "1-1.5": "1.25",
        }
        | {"0-1": ".50", "10-5": "10-5", "100-200": "100-200", " 1-2": " 1-2"},
    )


def test_rounds_durations_to_nearest_day(check):
    check(
        durations.whole_days,
        {
            ("2", "YR"): 730,
            ("3", "MON"): 90,
            ("1.50", "WK"): 11,
            ("36", "HR"): 2,
            ("60", "HR"): 3,
        }
        | {
            ("30", "MIN"): 0,
            ("86400", "SEC"): 1,
            ("4.1", "YR"): 1497,
            ("0.4" + "9" * 40, "WK"): 3,
        }
        | {("185542587143999", "SEC"): 2**31 - 1, ("185542587144000", "SEC"): None}
        | dict.fromkeys([("10", "DAY"), (".5", "YR"), ("9" * 40, "HR"), ("5", None)]),
        "value string, unit string",
    )


def test_duration_rounding_uses_full_decimal_precision(check):
    cases = {}
    for unit, days in durations.DAYS_PER_UNIT.items():
        for half_days in (1, 3, 2 * days - 1):
            for scale in (5, 25, 90):
                boundary = half_days * 10**scale // (2 * days)
                for value in (
                    f"2.{digits:0{scale}}"
                    for digits in range(boundary - 1, boundary + 2)
                ):
                    cases[value, unit] = math.floor(
                        Fraction(value) * days + Fraction(1, 2)
                    )
    check(durations.whole_days, cases, "value string, unit string")


# Routes that match both as written here and in upper case.
CASE_INSENSITIVE_ROUTES = """
    Buccal 4181897; Cutaneous 4263689; Dental 4163765; Endocervical 4186831; Endotracheal 4186832;
    Epidural 4225555; Hemodialysis 4228125; Intra-amniotic 4163767; Intra-arterial 4240824;
    Intra-articular 4006860; Intracardiac 4156705; Intracoronary 4186836; Intradermal 4156706;
    Intralymphatic 4157759; Intramuscular 4302612; Intraocular 4157760; Intraperitoneal 4243022;
    Intrapleural 4156707; Intrathecal 4217202; Intravenous bolus 4112421; Intravenous drip 4112421;
    Intravesical 4186838; Iontophoresis 4302956; Nasal 4128792; Oral 4128794; Parenteral 40491411;
    Periarticular 4156708; Perineural 4157761; Rectal 4115462; Subcutaneous 4139962;
    Sublingual 4292110; Topical 4231622; Transdermal 4262099; Urethral 4233974; Vaginal 4057765"""

# Routes that match only as written here.
CASE_SENSITIVE_ROUTES = """
    Auricular (otic) 4023156; EXTRA-AMNIOTIC 4186833; GASTROSTOMY TUBE 4186834; INHALATION 4011083;
    INTRA-AURAL 4023156; INTRA-BURSAL 4163768; INTRA-CERVICAL 4186835; Intra-uterine 4269621;
    INTRACAVERNOSA 4157757; Intracavernous 4157757; Intracervical 4186835; INTRADISCAL 4163769;
    Intradiscal (intraspinal) 4163769; Intralesional 4157758; INTRAUTERINE 4269621;
    INTRAVENOUS 4112421; Intravenous (not otherwise specified) 4112421; INTRAVENTRICULAR 4222259;
    Respiratory (inhalation) 4011083; SUBCONJUNCTIVAL 4163770; Sunconjunctival 4163770"""


def test_route_mapping_requires_exact_match(check):
    def parse_routes(routes_text: str) -> dict[str, int]:
        entries = [entry.strip().rsplit(" ", 1) for entry in routes_text.split(";")]
        return {spelling: int(concept_id) for spelling, concept_id in entries}

    expected = parse_routes(CASE_INSENSITIVE_ROUTES) | parse_routes(
        CASE_INSENSITIVE_ROUTES.upper()
    )
    expected |= parse_routes(CASE_SENSITIVE_ROUTES)
    assert (len(expected), len(ROUTES), len(ROUTE_SPELLINGS)) == (91, 91, 46)
    check(
        codes.route_concept,
        expected | dict.fromkeys(["oral", "Oral ", "Subconjunctival", None]),
    )


def test_line_key_concatenates_without_separator(check):
    check(
        keys.line_key,
        dict.fromkeys([("1001", "11"), ("10011", "1")], 100111)
        | dict.fromkeys([("1001", None), ("1001", "1 "), ("-1", "1"), ("9" * 18, "9")]),
        "report string, line string",
    )


def test_name_normalization_uppercases_only_ascii_letters(check):
    cases = {" aspirin ": "ASPIRIN", "straße é": "STRAßE é", "\ta": "\tA", " ": None}
    check(text.normal_name, cases)


def test_duration_is_trimmed_after_midpoint_conversion(spark):
    episodes_df = make_df(
        spark, "dur string, dur_cod string", [(">1-2", "WEEKS"), (" 1-2", "WEEKS")]
    )
    assert rows(cleaning.duration_to_days(episodes_df), "duration_days") == [
        (11,),
        (None,),
    ]


def test_builds_exposure_periods(spark):
    schema = ", ".join(
        f"{c} string" for c in "primaryid dsg_drug_seq start_dt end_dt".split()
    )
    episodes = [
        ("1", "1", None, "20150105"),
        ("1", "1", "20150301", None),
        ("1", "1", "20150401", "20150420"),
        ("1", "2", "20150310", "20150319"),
        ("1", "3", "20150310", "20150309"),
        ("1", "4", "20150310", "20150305"),
        ("1", "5", "2015000", "20150305"),
        ("1", "5", "20150301", "20150305"),
    ]
    ther_df = make_df(spark, schema, episodes).withColumns(
        {"dur": lit("2"), "dur_cod": lit("WK")}
    )
    assert rows(imputation.build_exposure_periods(ther_df)) == [
        (11, date(2015, 3, 1), None, 14),
        (12, date(2015, 3, 10), date(2015, 3, 19), 10),
        (13, date(2015, 3, 10), date(2015, 3, 9), 1),
        (14, date(2015, 3, 10), date(2015, 3, 5), -4),
        (15, None, date(2015, 3, 5), 14),
    ]
