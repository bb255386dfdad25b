"""Declared schemas of the input tables, and the column groups used by jobs."""

from __future__ import annotations

from placekit.functions.places import LEVELS

PRIMARY_GRADES = tuple(f"p{grade}" for grade in range(1, 8))
SECONDARY_GRADES = tuple(f"s{grade}" for grade in range(1, 7))
GRADES = PRIMARY_GRADES + SECONDARY_GRADES
DIVISIONS = tuple(f"division_{division}" for division in range(1, 5))
EXAM_COUNTS = (*DIVISIONS, "ungraded", "absent", "total")
OWNER_COUNTS = ("government", "private", "community", "total")
SCHOOL_COLUMNS = (
    "district",
    "county",
    "subcounty",
    "parish",
    "school_name",
    "ownership",
)
REGISTER_COLUMNS = (
    "district",
    "county",
    "subcounty",
    "parish",
    "village",
    "school_name",
    "ownership",
    "institution_type",
    "thematic_area",
    "latitude",
    "longitude",
    "location_code",
    "facility_id",
)

SERVICE_COLUMNS = tuple(
    f"{service}_yn"
    for service in (
        "immunization_services",
        "maternal_and_child_health_services",
        "hivaids_and_tb_care",
        "basic_diagnostic_services",
        "counselling",
        "health_education",
        "family_planning_services",
        "advanced_surgical_procedures",
        "outpatient_services",
        "monthly_report_forms",
        "sick_patient_register_for_chws",
        "patient_referral_forms_for_chws",
        "functional_backup_power",
        "laboratory",
        "treatment_room",
        "consulting_room",
        "staff_accommodation",
        "reception",
        "waste_disposal_incinerator",
        "gate",
        "delivery_room",
        "inpatient_ward",
    )
)
STAFF_COLUMNS = (
    "laboratory_assistants",
    "laboratory_technicians",
    "medical_officers",
    "nursing_assistants",
    "clinical_officers",
    "enrolled_midwives",
    "nursing_officers",
    "vhtschws",
    "comprehensive_enrolled_nurse",
    "enrolled_nurses",
    "health_information_assistants",
)
FACILITY_DETAILS = (
    "health_facility_name",
    "health_center_level",
    "ownership",
    "officer_in_charge",
    "oic_phone_number",
    "oic_email",
)
STOCK_COLUMNS = (
    "digital_respiratory_timers_yn",
    "oral_rehydration_salts_yn",
    "zinc_tablets",
    "rapid_diagnostic_test_kits_for_malaria",
    "act_tablets_for_treatment_of_malaria",
    "amoxicillin_tablets_for_treatment_of_pneumonia",
    "digital_clinical_thermometers_for_measuring_fever",
)
_SUPPLIES_AND_SANITATION = (
    *STOCK_COLUMNS,
    "main_water_supply_location",
    "main_water_supply",
    "type_of_toilets",
    "toilet_for_females_yn",
    "toilet_for_people_with_reduced_mobility_yn",
    "toilet_for_staff_yn",
    "hand_washing_facilities_yn",
)
# Yes/no columns of the school questionnaire.
SCHOOL_AMENITIES = (
    "separate_gender_toilets",
    "teacher_toilets_available",
    "disability_accessible_toilets",
    "water_available",
    "handwashing_available",
    "electricity_available",
    "ict_lab_available",
)

# Questionnaire columns that describe the form rather than the school.
FORM_METADATA = ("submitted_at", "submitted_by", "photo_url", "notes")

# District-submitted tables that contain place names.
DATASETS = (
    "health_facilities",
    "school_surveys",
    "enrolment",
    "exam_results",
    "institution_counts",
    "area_statistics",
)


def _build_columns_ddl(data_type: str, *names: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_schema_ddl(*parts: str) -> str:
    return ", ".join(parts)


_ROW_METADATA_SCHEMA = "row_id bigint, source_file string, received_at timestamp"
_NODE_SCHEMA = "id string, name string, code string"
DISTRICT_SCHEMA = (
    f"{_NODE_SCHEMA}, subcounties array<struct<{_NODE_SCHEMA}, parishes array<struct<{_NODE_SCHEMA}, "
    f"villages array<struct<{_NODE_SCHEMA}>>>>>>"
)

SCHEMAS = {
    "enrolment": _build_schema_ddl(
        _ROW_METADATA_SCHEMA,
        _build_columns_ddl("string", *SCHOOL_COLUMNS),
        "year int, gender string",
        _build_columns_ddl("int", *GRADES, "subtotal"),
    ),
    "exam_results": _build_schema_ddl(
        _ROW_METADATA_SCHEMA,
        _build_columns_ddl("string", *SCHOOL_COLUMNS),
        _build_columns_ddl("int", "year", *EXAM_COUNTS),
    ),
    "institution_counts": _build_schema_ddl(
        _ROW_METADATA_SCHEMA,
        "district string, subcounty string, year int, level string",
        _build_columns_ddl("int", *OWNER_COUNTS),
    ),
    "area_statistics": _build_schema_ddl(
        _ROW_METADATA_SCHEMA,
        _build_columns_ddl("string", *LEVELS[:3]),
        _build_columns_ddl(
            "int", "year", "population_male", "population_female", "population_total"
        ),
        _build_columns_ddl(
            "int", "households_rural", "households_urban", "households_total"
        ),
        "water_access_percent string",
        _build_columns_ddl("double", "literacy_rate", "electricity_share", "area_km2"),
    ),
    "health_facilities": _build_schema_ddl(
        _ROW_METADATA_SCHEMA,
        _build_columns_ddl(
            "string", *LEVELS, *FACILITY_DETAILS, *SERVICE_COLUMNS, *STAFF_COLUMNS
        ),
        _build_columns_ddl(
            "string", *_SUPPLIES_AND_SANITATION, "health_facility_photo"
        ),
        _build_columns_ddl(
            "string", "geo_points", "geo_points_latitude", "geo_points_longitude"
        ),
        _build_columns_ddl("double", "geo_points_altitude", "geo_points_precision"),
    ),
    "school_surveys": _build_schema_ddl(
        "submission_id bigint, source_file string, submitted_at timestamp, submitted_by string",
        _build_columns_ddl(
            "string", *LEVELS, "school_name", "ownership", "latitude", "longitude"
        ),
        _build_columns_ddl(
            "int", "total_learners", "boys_count", "girls_count", "disabled_learners"
        ),
        _build_columns_ddl("int", "total_teachers", "male_teachers", "female_teachers"),
        _build_columns_ddl(
            "int", "govt_payroll_teachers", "diploma_teachers", "degree_teachers"
        ),
        _build_columns_ddl(
            "int", "certificate_teachers", "classroom_blocks", "permanent_classrooms"
        ),
        _build_columns_ddl(
            "int", "semi_permanent_classrooms", "temporary_classrooms", "total_toilets"
        ),
        "separate_gender_toilets string, boys_toilets int, girls_toilets int",
        "teacher_toilets_available string, teacher_toilets_count int",
        _build_columns_ddl(
            "string", "disability_accessible_toilets", "water_available"
        ),
        _build_columns_ddl(
            "string",
            "handwashing_available",
            "electricity_available",
            "ict_lab_available",
        ),
        _build_columns_ddl(
            "string",
            "pupil_classroom_ratio",
            "pupil_teacher_ratio",
            "pupil_textbook_ratio",
        ),
        _build_columns_ddl("string", "pupil_toilet_ratio", "photo_url", "notes"),
    ),
    "raw_files": "file_id bigint, path string, modified_at timestamp, content string",
    "duplicate_labels": _build_schema_ddl(
        _build_columns_ddl("bigint", "pair_id", "left_row_id", "right_row_id"),
        "same_facility boolean",
    ),
    "education_facilities": _build_schema_ddl(
        "row_id bigint", _build_columns_ddl("string", *REGISTER_COLUMNS)
    ),
    "location_hierarchy": _build_schema_ddl("district_no bigint", DISTRICT_SCHEMA),
    "location_master": _build_schema_ddl(
        "record_id bigint", _build_columns_ddl("string", *LEVELS)
    ),
    "mapping_rules": _build_schema_ddl(
        "rule_no bigint",
        _build_columns_ddl(
            "string", "rule_kind", "selector", "source_text", "target_text"
        ),
    ),
}
