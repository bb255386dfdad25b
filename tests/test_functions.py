"""Test scalar column functions against fixed examples and randomly generated text."""

import random

import pytest
from pyspark.sql.functions import explode, lit

from placekit.functions import checks, facilities, headers, places, text
from tests.awkward import NBSP
from tests.brute_force import text as t
from tests.support import assert_same_rows

EXAMPLES = {
    "camel_case": (
        text.camel_case,
        {
            "ABO-EAST hc II": "Abo-east Hc II",
            "HCIII": "Hciii",
            f" ñu{NBSP}\tA1 ": "Ñu A1",
            "N/A": None,
        },
    ),
    "number": (
        text.number,
        {" 5. ": 5.0, "-.5e1": -5.0, "1,200": None, "45%": None, "NaN": None},
    ),
    "whole_number": (text.whole_number, {"30.0": 30, "30.5": None, "2147483648": None}),
    "head_count": (
        text.head_count,
        {"2.5": 2, "-1.9": -1, "two": 0, None: 0, "1e19": 0},
    ),
    "slug": (
        text.slug,
        {"Café (St. Abo)": "cafe-st-abo", "İß": "i", "?": "", None: None},
    ),
    "place_name": (places.place_name, {"lek TOWNCOUNCIL": "Lek Town Council"}),
    "base_subcounty": (
        lambda name: places.base_name(name, "subcounty"),
        {
            "Abo Subcounty": "Abo",
            "SC Abo": "Abo",
            "Abo TC": "Abo Town Council",
            "SC Abo SC": "SC Abo",
        },
    ),
    "strip_qualifiers": (
        lambda name: places.strip_qualifiers(name, "subcounty"),
        {"abo sub county": "Abo", "Abo TC": "Abo", "Kitchen": "Kihen", None: ""},
    ),
    "fold_variants": (places.fold_variants, {"n'go-east TC": "N'Go-East Towncouncil"}),
    "expand_school_name": (
        facilities.expand_school_name,
        {
            "abo c/u ps": "Abo Church of Uganda Primary School",
            "abo N/PS": "Abo N/Primary School",
        },
    ),
    "facility_id": (
        lambda name: facilities.facility_id(name, lit("Lek TC")),
        {
            "St. Abo's Sec School": "st-abos-secondary-school_lek-tc",
            "nan": "unknown_lek-tc",
        },
    ),
    "fallback_name": (
        headers.fallback_name,
        {"Is there Functional power (Yes/No)": "func_power", " ? ": "unknown_column"},
    ),
    "coordinate_status": (
        lambda latitude: checks.coordinate_status(latitude, lit("35")),
        {"4.0": "valid", "4.01": "outside", "0,57": "bad_format", " ": "missing"},
    ),
}


@pytest.mark.parametrize("rule", EXAMPLES)
def test_function_returns_expected_values(spark, rule):
    function, expected = EXAMPLES[rule]
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("given"))
    assert dict(input_df.select("given", function("given")).collect()) == expected


def test_clean_value_fast_paths_match_reference_implementation(spark):
    # Generate edge cases at the boundary between clean and dirty text.
    tokens = "Abo abo ABO A a II 7 é É Sec Jr TC tc SC Na NA None Parish ps P/S".split()
    tokens += [*"&.'’-/_\t\n", NBSP, *[" "] * 12]
    rng = random.Random(9)
    inputs = {"".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(6000)}
    input_df = spark.createDataFrame([(value,) for value in inputs], "given string")
    actual_df = input_df.select(
        "given",
        text.camel_case("given"),
        text.slug("given"),
        facilities.facility_id("given", "given"),
        facilities.expand_school_name("given"),
        places.strip_qualifiers("given", "subcounty"),
        *(
            places.base_name(text.trim("given"), level)
            for level in places.QUALIFIED_LEVELS
        ),
    )
    reference_funcs = (
        str,
        t.camel,
        t.slug,
        lambda value: t.facility_id(value, value),
        t.expand_school,
        lambda value: t.strip_qualifiers(value, "subcounty"),
        t.base_subcounty,
        t.base_parish,
    )
    assert_same_rows(
        actual_df, [[func(value) for func in reference_funcs] for value in inputs]
    )


def test_score_of_exactly_eighty_is_not_below_threshold(spark):
    scale = 10**15
    rows = [
        (2, 3, 14, 15),
        (4, 5, 0, 0),
        (3, 4, 0, 0),
        (4 * scale - 1, 5 * scale, 4 * scale, 5 * scale),
    ]
    counts_df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint, d bigint")
    results = counts_df.select(checks.below_threshold(("a", "b"), ("c", "d"))).collect()
    assert [row[0] for row in results] == [False, False, True, True]
