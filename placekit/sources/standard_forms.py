"""Default header mappings for the standard data collection forms. Settings can override them."""

# Place and coordinate headers that all facility forms share.
COMMON_HEADERS = {
    "District": "district",
    "Subcounty/Towncouncil": "subcounty",
    "Parish Name/ Ward": "parish",
    "Village name/ cell": "village",
    "_Geo points_latitude": "latitude",
    "_Geo points_longitude": "longitude",
    "_Geo points_altitude": "altitude",
    "_Geo points_precision": "precision",
    "Geo points": "coordinates",
}

# Primary school questionnaire headers exactly as exported, including trailing spaces.
QUESTIONNAIRE_HEADERS = {
    "District name": "district",
    "Sub county": "subcounty",
    "Parish": "parish",
    "Village": "village",
    "Name of the school": "school_name",
    "School type": "ownership",
    "_Geo location of the school_latitude": "latitude",
    "_Geo location of the school_longitude": "longitude",
    "Total number of learners": "total_learners",
    "Number of boys": "boys_count",
    "Number of girls": "girls_count",
    "Number of learners with disabilities (boys/girls)": "disabled_learners",
    "Total number of teachers": "total_teachers",
    "Number of male teachers": "male_teachers",
    "Number of Female teachers": "female_teachers",
    "Number of teachers on government payroll ": "govt_payroll_teachers",
    "Number of teachers qualified by Diploma": "diploma_teachers",
    "Number of teachers qualified degree and above": "degree_teachers",
    "Number of teachers qualified by certificate": "certificate_teachers",
    "Number of classroom blocks": "classroom_blocks",
    "Of these, how many are permanent classrooms": "permanent_classrooms",
    "How many are semi-permanent classrooms": "semi_permanent_classrooms",
    "How many are temporary classrooms": "temporary_classrooms",
    "Number of Toilets": "total_toilets",
    "Are there separate toilets for boys and girls? ": "separate_gender_toilets",
    "if yes, Number of toilets available for boys": "boys_toilets",
    "if yes, Number of toilets available for girls": "girls_toilets",
    "Are there separate toilets for teachers": "teacher_toilets_available",
    "if yes, Number of toilets available for teachers": "teacher_toilets_count",
    "Are toilets accommodative for people with Disabilities e.g walking": (
        "disability_accessible_toilets"
    ),
    "Is water available at the school? ": "water_available",
    "Is there a handwashing point available at school": "handwashing_available",
    "Does the school have electricity? ": "electricity_available",
    "Does the school have an ICT/computer lab? ": "ict_lab_available",
    "On average, how many pupils does one classroom accommodate /how many learners sit in one classroom (Pupil-classroom ratio)": (
        "pupil_classroom_ratio"
    ),
    "On average, how pupils does on teacher attend to /teach in this school (Average pupil–teacher ratio)": (
        "pupil_teacher_ratio"
    ),
    "Pupil-text book ratio-on average one book is used by how many pupils?": "pupil_textbook_ratio",
    "Pupil–toilet ratio( On average, how many pupils use one toilet ?": "pupil_toilet_ratio",
}

# Patterns of questionnaire columns that hold photos, form metadata or unused answers.
QUESTIONNAIRE_DROP_PATTERNS = (
    "photo",
    "image",
    "_url",
    "take a photo",
    "_id",
    "_uuid",
    "_submission_time",
    "_validation_status",
    "_notes",
    "_status",
    "_submitted_by",
    "__version__",
    "_tags",
    "_index",
    "pre-primary education",
    "Geo location of the school",
)
