"""Generate small tables of edge-case test data. All names, numbers and contacts are synthetic.

Values are sampled from small pools, so collisions, ties and hot keys are common. Rows from
different files are interleaved, and IDs are sparse and include negative and very large values.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MISSING_VALUES = [None, None, "", " ", "NA", " n/a\t", "NaN", f"None{NBSP}", "null"]
LONG_REMARK = 'Lek "see\r\nbelow", ' + " ".join(f"word{i % 170}" for i in range(900))
LONG_PLACE = "Upper Middle Lower Riverside Crossing"

DISTRICTS = [
    "Abo",
    "Abo",
    "Abo",
    "ABO",
    " abo ",
    "Abó",
    "Abo District",
    "abo  city",
    "Aboo",
    "Kel Hills",
    "Kel-Hills",
    "Kel",
    "???",
    "ÑU",
    "Zo\U0001f600",
    "Zo\N{FULLWIDTH LATIN SMALL LETTER A}",
]
SUBCOUNTIES = [
    "Lek",
    "Lek",
    "Lek",
    "lek subcounty",
    "SC Lek",
    "Lek SC",
    "SC Lek SC",
    "LEK SUB COUNTY",
    "Lek TC",
    "lek tc",
    "TC Lek",
    "Lek Towncouncil",
    f"Lek{NBSP}Town\tCouncil",
    "Kitchen",
    "Old Tchad",
    "SC",
    "NA SC",
    "Hills Mir",
    "Mir",
    "Le\N{COMBINING ACUTE ACCENT}k",
    "County Council",
    "Leek",
    LONG_REMARK,
]
PARISHES = [
    "Dorvan",
    "Dorvan",
    "dorvan parish",
    "Dorven",
    "Dorvens",
    "Dorvenst",
    "Borvenst",
    "Dorv",
    "Parish",
    "Mir Ward",
    "MIR",
    "Mir",
    "Parish Parish",
    LONG_PLACE,
    LONG_PLACE + "s",
    "X" + LONG_PLACE,
    "Dörvan",
]
VILLAGES = [
    "Tuk",
    "TUK",
    "tuk",
    "Tuk Village",
    "Tuk Cell",
    "Tük",
    "Tuk-A",
    "Tuk A",
    "Village",
    "n'go II",
]
SCHOOLS = [
    "Abo P/S",
    "Abo P/S",
    "abo ps",
    "Abo Primary School",
    "ABO N/PS",
    "Abo P.S.",
    "Abo Prim School",
    "St. Abo's Sec School",
    "St Abo’s Sec. School",
    f"Abo Sec{NBSP}School",
    "Abo & Mir (Jr ) NPS",
    "...",
    "Kel C/U sch",
    "Kel RC_",
    "éPS cu",
    "nursery",
    "Mirandola Primary",
    "Mirandolla School",
    "N.A.",
    LONG_REMARK,
]
FACILITIES = [
    "Health Centre",
    "health  centre",
    "Clinic",
    "Tuk Health Centre",
    "Tuk Health Centre",
    "Centre Health",
    "TUK HEALTH CENTRE III",
    "Tuk HC II",
    "Tuk Tuk Clinic",
    "Tuk Clinic",
    "Mir Clinic",
    "Mir Tuk Clinic",
    *(f"St. {name} Mission Health Post" for name in "Ann Bea Col Dee".split()),
    "a b c d e f g h i j",
    "a b c d e f g h x y z",
    "a b c d e f g x y w",
    LONG_REMARK,
    LONG_REMARK + " more",
]
LATITUDES = [
    "0.5",
    "0.5",
    "0.51",
    "0.52",
    "0.49",
    f" .5{NBSP}",
    "5e-1",
    "-1.5",
    "4.0",
    "4.000001",
    "3",
    "0",
    "0,57",
    "1e999",
    "0.5°",
    "Infinity",
    "1d",
]
LONGITUDES = [
    "32.5",
    "32.5",
    "32.51",
    "32.47",
    "+32.53",
    "32.",
    "29.5",
    "35",
    "35.1",
    "0",
    "32.1 E",
]
COUNTS = [
    "2",
    "2.0",
    "2.9",
    "-1.9",
    " 3 ",
    "two",
    "3-4",
    "1e3",
    "1,200",
    "007",
    "1e19",
    "1e-999",
    "1e999",
    "9007199254740993",
    "9223372036854775808",
]
VALUE_POOLS = {
    "district": DISTRICTS,
    "county": ["Vel", "Vel", "Vel", "vel "],
    "subcounty": SUBCOUNTIES,
    "parish": PARISHES,
    "village": VILLAGES,
    "school_name": SCHOOLS,
    "health_facility_name": FACILITIES,
    "health_center_level": ["HCII", "HC II", "hciii", "Clinic", "Hospital", "other"],
    "ownership": ["Government", "Government", "government ", "Private"],
    "officer_in_charge": ["Dr Ann Example", "DR ANN  EXAMPLE", "bo example"],
    "oic_phone_number": ["0000000001", "000 000 0002"],
    "oic_email": ["someone@example.org"],
    "gender": ["Boys", "Girls", "boys", " GIRLS ", "Mixed"],
    "level": ["Primary", "primary ", "Secondary", "Tertiary"],
    "institution_type": ["Primary", "Secondary", "Unknown"],
    "location_code": ["D01", "UG.UNK.UNK", ' a,"b"\\\r\n\rc\\ ', "#007"],
    "facility_id": [
        "abo-primary-school_lek",
        "abo-primary-school_lek",
        "abo-p-s_lek",
        "abo-ps_lek",
        "unknown_lek",
        "st-abos-secondary-school_lek",
        "abo-p-s_abo",
        "unknown_unknown",
    ],
    "latitude": LATITUDES,
    "longitude": LONGITUDES,
    "geo_points_latitude": LATITUDES,
    "geo_points_longitude": LONGITUDES,
    "water_access_percent": ["45", "45%", "about 45", "100", "100.1", "-0", "1e2"],
}
YEARS = [2019, 2020, 2020, 2021, 2021, 2023, 21, 2**31 - 1, None]
INTEGERS = [
    None,
    None,
    None,
    0,
    0,
    1,
    50,
    50,
    99,
    100,
    101,
    200,
    1600,
    -50,
    2**31 - 1,
    -(2**31),
]
DOUBLES = [None, float("nan"), float("inf"), -0.1, 100.1, 0.0, 100.0, *[55.5] * 9]
TIMES = [
    datetime(2024, 1, 31, 23, 30, tzinfo=UTC) + timedelta(hours=h)
    for h in (0, 1, 24, 900, -9000)
]
FILE_NAMES = {
    "enrolment": [
        "a/x_primary_enrolment.csv",
        "b/x_primary_enrolment.csv",
        "Secondary Enrollment é.csv",
        "primary_and_secondary_enrolment.csv",
        "primary_enrolment/returns.csv",
        "pupils.csv",
    ],
    "exam_results": [
        "a/ple_analysis.csv",
        "b/People Analysis.CSV",
        "ple_analysis.csv.csv",
        "other.csv",
    ],
    "institution_counts": [
        "a/Institutions_Count.csv",
        "number_of_institutions",
        "other.csv",
    ],
}
ROW_COUNTS = {
    "enrolment": 900,
    "exam_results": 400,
    "institution_counts": 120,
    "area_statistics": 400,
    "health_facilities": 500,
    "school_surveys": 250,
    "education_facilities": 150,
    "location_master": 25,
}

# Headers that have special meaning in Spark SQL or collide when compared case-insensitively.
ADVERSARIAL_HEADER = "|*|.|`| |${env:HOME}|old|new|I|\N{LATIN SMALL LETTER DOTLESS I}|\N{KELVIN SIGN}|k|a--b"
HEADERS = {
    "raw/facilities/health/{}_health_facilities.csv": (
        "District|Subcounty/Towncouncil|Parish Name/ Ward|Village name/ cell|"
        "Name of the health facility/Clinic|Gate| Gate|Medical officers|_Geo points_latitude|"
        "_Geo points_longitude"
    ),
    "raw/facilities/{}/sheet.csv": (
        "District name|sub_county|Inpatient ward|Population|lng|row_id|a.b`c|??|status|facility_id|"
        "Number of Total number of Beds available (Yes/No)|Functional Café²|${x} 'y' \\"
    ),
    "raw/facilities/water/{}_school_water.csv": "District|Name|Type|Well|lat|lon",
    "raw/facilities/education/{}/primary_school_dataset.csv": (
        "District name|Sub county|Parish|Name of the school|Name of the school|School type|"
        "School photo|_Geo location of the school_latitude|_Geo location of the school_altitude|"
        "Total number of learners|Pupils per stall\n(average)|Odd.one|odd.ONE|_batch|Latitude|"
        "Facility_ID|LOCATION_CODE|status|action|County|position" + ADVERSARIAL_HEADER
    ),
    "raw/trends/{}_primary_enrolment.csv": (
        "district|county|subcounty|parish|school_name|ownership|year|P1|p1|subtotal|total|"
        "job|Year||cells" + ADVERSARIAL_HEADER
    ),
    "raw/trends/{}_primary_secondary_enrollment_ple_analysis.csv": (
        "district|county|Subcounty|subcounty|School_name|school_name|ownership|year|s1"
    ),
    "raw/trends/{}/PLE Analysis.csv": (
        "district|county|Subcounty|Parish|School_name|Ownership|year|total"
    ),
    "raw/trends/{}_returns.csv": "district|county|subcounty|school_name|ownership|S4| p1",
    "raw/trends/{}_institutions_count.csv": "district|subcounty|year|level|total",
    "raw/demographics/{}_census.csv": (
        "District|Subcounty|people_male|people_female|people_total|Urban (%)"
    ),
    "processed/ple_analysis/{}_ple_analysis_cleaned.csv": (
        "district|District|subcounty|school_name|year|year|division_1|total|"
        "source_file|file_records" + ADVERSARIAL_HEADER
    ),
}
CELL_POOLS = {
    "district": DISTRICTS,
    "sub": SUBCOUNTIES,
    "parish": PARISHES,
    "village": VILLAGES,
    "lat": LATITUDES,
    "lon": LONGITUDES,
    "lng": LONGITUDES,
    "school": SCHOOLS,
    "name": FACILITIES,
    "%": VALUE_POOLS["water_access_percent"],
    "people": ["1", "2", "3"],
}
MALFORMED_CONTENTS = [
    "",
    BOM,
    "\n\r\n",
    "district",
    BOM + "\n\ndistrict,name\r\n\r\n",
    'a,b\n"open,1\n2,3\n',
    'a\n"x""',
    "a,b\n1,2,3\n",
    "a,b\n1,2,\n",
    'a,b\n1"2,"3"4"5\n""\n \n,\n"\n\n","\r\n"\nx\ry,z\r',
    BOM + BOM + '"a,b"\n',
]
ALIASES = [("Abo District", "ABO"), ("Abo City", "abo  district"), ("ABO", "Abo")]


def write_tables(output_dir, template_dir, seed=0, empty=()):
    """Write all tables to ``output_dir``, using the schemas and rules from ``template_dir``."""
    rng = random.Random(seed)
    schemas = {
        name: pq.read_schema(f"{template_dir}/{name}.parquet")
        for name in (
            *ROW_COUNTS,
            "duplicate_labels",
            "location_hierarchy",
            "raw_files",
            "mapping_rules",
        )
    }
    tables = {
        name: _rows(rng, name, schemas[name], count)
        for name, count in ROW_COUNTS.items()
    }
    tables["school_surveys"] += rng.choices(tables["school_surveys"], k=40)
    row_ids = [row["row_id"] for row in tables["health_facilities"]][:25] + [12345]
    tables["duplicate_labels"] = [
        {
            "pair_id": pair_id,
            "left_row_id": rng.choice(row_ids),
            "right_row_id": rng.choice(row_ids),
            "same_facility": rng.choice([True, False, None]),
        }
        for pair_id in range(150)
    ]
    tables["location_hierarchy"] = [
        {"district_no": district_no, **_generate_node(rng, [], "")}
        for district_no in _ids(rng, 14)
    ]
    tables["raw_files"] = _generate_raw_files(rng)
    tables["mapping_rules"] = pq.read_table(
        f"{template_dir}/mapping_rules.parquet"
    ).to_pylist() + [
        dict(zip(schemas["mapping_rules"].names, (1000 + i, "district", "", *alias)))
        for i, alias in enumerate(ALIASES)
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist([] if name in empty else rows, schemas[name])
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def _ids(rng, count):
    return [i * 10**12 + rng.randrange(1000) for i in range(-5, count - 5)]


def _sample_text(rng, pool):
    if rng.random() < 0.08:
        return rng.choice(MISSING_VALUES)
    return pool[0] if rng.random() < 0.35 else rng.choice(pool)


def _rows(rng, table_name, schema, count):
    def sample_value(field):
        if field.name == "source_file":
            return rng.choice(
                FILE_NAMES.get(table_name, [f"{n}/x é.csv" for n in (1, 1, 2, 3, 4)])
            )
        if pa.types.is_string(field.type):
            default_pool = ["Yes", "no"] if field.name.endswith("_yn") else COUNTS
            return _sample_text(rng, VALUE_POOLS.get(field.name, default_pool))
        if pa.types.is_timestamp(field.type):
            return rng.choice(TIMES)
        if pa.types.is_floating(field.type):
            return rng.choice(DOUBLES)
        return rng.choice(YEARS if field.name == "year" else INTEGERS)

    rows = []
    for row_id in _ids(rng, count):
        is_duplicate = rows and rng.random() < 0.1
        row = (
            dict(rng.choice(rows))
            if is_duplicate
            else {field.name: sample_value(field) for field in schema}
        )
        null_grade_prefixes = rng.choice([(), (), (), ("p", "s"), ("p",), ("s",)])
        row.update({name: None for name in row if name[:-1] in null_grade_prefixes})
        if row.get("source_file", "").startswith("b/") and "parish" in row:
            row["parish"] = rng.choice(MISSING_VALUES)
        if table_name == "area_statistics":
            row.update(
                dict.fromkeys(rng.choice([(), ("parish",), ("subcounty", "parish")]))
            )
        rows.append(row | {schema.names[0]: row_id})
    return rows


def _generate_node(rng, slugs, parent_code):
    depth = len(slugs)
    common_slug = ["abo", "lek", "dorvan", "tuk"][depth]
    pool = [DISTRICTS, SUBCOUNTIES + [" Lek  sc "], PARISHES, VILLAGES][depth]
    slugs = [
        *slugs,
        rng.choice(
            [common_slug, common_slug, "mir", "kel-hills", "kel", "hills-mir", ""]
        ),
    ]
    code = (
        parent_code
        + "DSPV"[depth]
        + rng.choice(["01", "02", "03", "07", "99", "104", "5"])
    )
    node = {
        "id": rng.choice([None, common_slug, *["-".join(["dspv"[depth], *slugs])] * 8]),
        "name": _sample_text(rng, pool),
        "code": rng.choice([None, "", "X", *[code] * 12]),
    }
    if depth < 3:
        children = [
            None if rng.random() < 0.05 else _generate_node(rng, slugs, code)
            for _ in range(rng.randrange(6))
        ]
        node[["subcounties", "parishes", "villages"][depth]] = children or rng.choice(
            [None, []]
        )
    return node


def _generate_raw_files(rng):
    files = []
    for path, header in HEADERS.items():
        for _ in range(6):
            column_names = [name for name in header.split("|") if rng.random() < 0.93]
            pools = [
                next(
                    (
                        pool
                        for keyword, pool in CELL_POOLS.items()
                        if keyword in name.lower()
                    ),
                    COUNTS,
                )
                for name in column_names
            ]
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
            writer.writerow(column_names)
            for _ in range(rng.randrange(9)):
                writer.writerow(
                    [_sample_text(rng, pool) for pool in pools][
                        : rng.choice([3, *[99] * 9])
                    ]
                )
            files.append((path, rng.choice(["", BOM]) + buffer.getvalue()))
        files += [(path, content) for content in rng.sample(MALFORMED_CONTENTS, 4)]
        files += [(path + ".bak", "a\n1"), (path.replace(".csv", ".CSV"), "a\n1")]
    rng.shuffle(files)
    return [
        {
            "file_id": file_id,
            "path": path.format(i),
            "modified_at": rng.choice(TIMES),
            "content": content,
        }
        for i, (file_id, (path, content)) in enumerate(
            zip(_ids(rng, len(files)), files)
        )
    ]
