"""Schema definitions for the twelve input tables and the eight CDM tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from casebridge import concepts

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
NUMERIC = DecimalType(18, 6)


def _string_columns(names: str) -> dict[str, DataType]:
    return dict.fromkeys(names.split(), TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "demo": _build_schema(
        ingest_order=LONG,
        **_string_columns(
            "primaryid caseid caseversion fda_dt rept_cod mfr_sndr mfr_num auth_num"
        ),
        **_string_columns(
            "event_dt age age_cod sex wt wt_cod occr_country reporter_country filename"
        ),
    ),
    "drug": _build_schema(
        ingest_order=LONG,
        **_string_columns(
            "primaryid caseid drug_seq role_cod drugname route dechal rechal"
        ),
        **_string_columns("lot_num dose_unit filename"),
    ),
    "ther": _build_schema(
        **_string_columns(
            "primaryid caseid dsg_drug_seq start_dt end_dt dur dur_cod filename"
        )
    ),
    "reac": _build_schema(
        **_string_columns("primaryid caseid pt drug_rec_act filename")
    ),
    "indi": _build_schema(
        **_string_columns("primaryid caseid indi_drug_seq indi_pt filename")
    ),
    "rpsr": _build_schema(**_string_columns("primaryid caseid rpsr_cod filename")),
}

CURATED_SCHEMAS = {
    "unique_all_case": _build_schema(**_string_columns("primaryid caseid")),
    "unique_all_casedemo": _build_schema(
        **_string_columns("primaryid event_dt age sex reporter_country")
    ),
    "standard_combined_drug_mapping": _build_schema(
        **_string_columns("primaryid drug_seq"), standard_concept_id=INT
    ),
    # Despite its name, this table holds reactions; patient outcomes are in standard_case_outcome_category.
    "standard_case_outcome": _build_schema(
        **_string_columns("primaryid pt"),
        outcome_concept_id=INT,
        snomed_outcome_concept_id=INT,
    ),
    "standard_case_outcome_category": _build_schema(
        **_string_columns("primaryid outc_code"), snomed_concept_id=INT
    ),
    "standard_case_indication": _build_schema(
        **_string_columns("primaryid indi_drug_seq indi_pt"),
        indication_concept_id=INT,
        snomed_indication_concept_id=INT,
    ),
}

INPUT_SCHEMAS = RAW_SCHEMAS | CURATED_SCHEMAS

# Tables that some jobs read in addition to the conversion inputs.
AUXILIARY_SCHEMAS = {
    "deleted_cases": _build_schema(**_string_columns("caseid filename")),
    "drug_hierarchy": _build_schema(concept_id=INT, parent_concept_id=INT),
    "term_hierarchy": _build_schema(concept_id=INT, parent_concept_id=INT),
}


@dataclass(frozen=True)
class CdmTable:
    """Metadata used to stage and load a CDM table.

    Attributes:
        schema: Schema of the loaded table. String columns have no length limit because source
            values exceed the widths in the CDM specification.
        id_column: Surrogate key column, whose sequence continues across loads.
        concept_column: Column holding the row's primary concept ID.
        date_column: Start date column, or the table's only date column.
        required_codes: Columns whose nulls are replaced with 0 on load.
        domain: Domain concept ID that edges use to reference this table.
        staging_only: Columns that are staged but not loaded.
    """

    schema: StructType
    id_column: str | None = None
    concept_column: str | None = None
    date_column: str | None = None
    required_codes: tuple[str, ...] = ()
    domain: int | None = None
    staging_only: tuple[StructField, ...] = ()

    @property
    def staging_schema(self) -> StructType:
        return StructType([*self.schema, *self.staging_only])

    @property
    def date_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == DATE]

    @property
    def has_person(self) -> bool:
        return "person_id" in self.schema.names


CDM_TABLES = {
    "location": CdmTable(
        _build_schema(location_id=LONG, location_source_value=TEXT),
        id_column="location_id",
    ),
    "person": CdmTable(
        _build_schema(
            person_id=LONG,
            gender_concept_id=INT,
            year_of_birth=INT,
            race_concept_id=INT,
            ethnicity_concept_id=INT,
            location_id=LONG,
            person_source_value=TEXT,
            gender_source_value=TEXT,
        ),
        concept_column="gender_concept_id",
        required_codes=(
            "gender_concept_id",
            "year_of_birth",
            "race_concept_id",
            "ethnicity_concept_id",
        ),
    ),
    "condition_occurrence": CdmTable(
        _build_schema(
            condition_occurrence_id=LONG,
            person_id=LONG,
            condition_concept_id=INT,
            condition_start_date=DATE,
            condition_type_concept_id=INT,
            condition_source_value=TEXT,
            condition_occurrence_source_id=LONG,
        ),
        id_column="condition_occurrence_id",
        concept_column="condition_concept_id",
        date_column="condition_start_date",
        required_codes=("condition_concept_id",),
        domain=concepts.CONDITION_DOMAIN,
    ),
    "death": CdmTable(
        _build_schema(person_id=LONG, death_date=DATE, death_type_concept_id=INT),
        concept_column="death_type_concept_id",
        date_column="death_date",
    ),
    "drug_exposure": CdmTable(
        _build_schema(
            drug_exposure_id=LONG,
            person_id=LONG,
            drug_concept_id=INT,
            drug_exposure_start_date=DATE,
            drug_exposure_end_date=DATE,
            drug_type_concept_id=INT,
            days_supply=INT,
            route_concept_id=INT,
            **_string_columns(
                "lot_number drug_source_value route_source_value dose_unit_source_value"
            ),
        ),
        id_column="drug_exposure_id",
        concept_column="drug_concept_id",
        date_column="drug_exposure_start_date",
        required_codes=("drug_concept_id",),
        domain=concepts.DRUG_DOMAIN,
        staging_only=(StructField("drug_exposure_source_id", LONG),),
    ),
    "observation": CdmTable(
        _build_schema(
            observation_id=LONG,
            person_id=LONG,
            observation_concept_id=INT,
            observation_date=DATE,
            observation_type_concept_id=INT,
            qualifier_concept_id=INT,
            observation_source_value=TEXT,
        ),
        id_column="observation_id",
        concept_column="observation_concept_id",
        date_column="observation_date",
        required_codes=("observation_concept_id",),
        domain=concepts.OBSERVATION_DOMAIN,
    ),
    "measurement": CdmTable(
        _build_schema(
            measurement_id=LONG,
            person_id=LONG,
            measurement_concept_id=INT,
            measurement_date=DATE,
            measurement_type_concept_id=INT,
            value_as_number=NUMERIC,
            unit_concept_id=INT,
            **_string_columns(
                "measurement_source_value unit_source_value value_source_value"
            ),
        ),
        id_column="measurement_id",
        concept_column="measurement_concept_id",
        date_column="measurement_date",
    ),
    "fact_relationship": CdmTable(
        _build_schema(
            domain_concept_id_1=INT,
            fact_id_1=LONG,
            domain_concept_id_2=INT,
            fact_id_2=LONG,
            relationship_concept_id=INT,
        ),
        concept_column="relationship_concept_id",
    ),
}

EDGE_TABLE = "fact_relationship"
PERSON_TABLES = tuple(name for name, table in CDM_TABLES.items() if table.has_person)
LINKED_TABLES = tuple(name for name, table in CDM_TABLES.items() if table.domain)
