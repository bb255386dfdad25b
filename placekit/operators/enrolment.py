"""Current enrolment per school and year, and the statistics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    lower,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
)

from placekit.functions.checks import sum_matches_total, has_any_value, row_sum
from placekit.functions.facilities import facility_id
from placekit.functions.text import blank_if_missing, blank_if_null, camel_case, trim
from placekit.operators.frames import (
    checkpoint,
    compute_once,
    run_concurrently,
    latest_per_key,
    union_all,
)
from placekit.operators.location_codes import LocationCoder
from placekit.operators.lookup import GROUP_ROWS, GroupSummary
from placekit.operators.ordering import with_window_measures, sum_before
from placekit.operators.places import to_base_places, clean_places
from placekit.sources.rules import Rules
from placekit.sources.schemas import DIVISIONS, GRADES, PRIMARY_GRADES, SECONDARY_GRADES

SCHOOL_KEY = ["district", "school_id"]
SCHOOL_YEAR_KEY = [*SCHOOL_KEY, "year"]
QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}

# Accuracy for percentile_approx. The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Relative standard deviation for approx_count_distinct.
_DISTINCT_COUNT_RSD = 0.01


def subtotal_fails() -> Column:
    """Return whether ``subtotal`` does not match the sum of the grades, or null if it is null."""
    return ~sum_matches_total(col("subtotal").cast("bigint"), row_sum(GRADES))


def with_school_year_keys(
    rows: DataFrame, rules: Rules, *value_cols: Column
) -> DataFrame:
    """Add school keys that ignore qualifiers and case, dropping rows without a school or year.

    School and place names repeat across years, so each distinct spelling is cleaned only once.
    """
    raw_cols = {
        name: f"{name}_as_written" for name in ("district", "subcounty", "school_name")
    }
    join_keys = list(raw_cols.values())
    records = rows.select("row_id", "received_at", *raw_cols, "year", *value_cols)
    records = records.where("year IS NOT NULL").withColumnsRenamed(raw_cols)
    spellings = records.groupBy(*join_keys).agg(count("*").alias(GROUP_ROWS))
    spellings = spellings.withColumns(
        {name: col(key) for name, key in raw_cols.items()}
    )
    cleaned_names = compute_once(
        clean_places(spellings, rules), {"school_name": camel_case("school_name")}
    )
    with_base_places = to_base_places(cleaned_names.dropna(subset=list(raw_cols)))
    school_lookup = compute_once(
        with_base_places, {"school_id": facility_id("school_name", "subcounty")}
    )
    joined = GroupSummary(school_lookup.drop("school_name"), join_keys).onto(records)
    return joined.where("school_id IS NOT NULL").drop(*join_keys)


def current_figures(enrolment: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest record per school, year and gender, with its number of ``versions``."""
    learners = coalesce("subtotal", when(has_any_value(GRADES), row_sum(GRADES)))
    stage = (
        when(has_any_value(PRIMARY_GRADES), "primary")
        .when(has_any_value(SECONDARY_GRADES), "secondary")
        .otherwise("unknown")
    )
    normalized = enrolment.withColumn("gender", lower(trim("gender")))
    records = with_school_year_keys(
        normalized.where("gender IN ('boys', 'girls')"),
        rules,
        col("gender"),
        stage.alias("stage"),
        learners.alias("learners"),
    )
    return latest_per_key(
        records, [*SCHOOL_YEAR_KEY, "gender"], count("*").alias("versions")
    ).select(
        *SCHOOL_YEAR_KEY,
        "gender",
        "row_id",
        "subcounty",
        "stage",
        "learners",
        "versions",
    )


def roll_up(current: DataFrame, coder: LocationCoder) -> DataFrame:
    """Aggregate school and learner counts per year at subcounty, district and country level."""
    # A school has at most two records per year. Carrying the first record's subcounty to the
    # second with lag() lets conditional counts replace distinct counts.
    school_year_window = Window.partitionBy("school_id", "year", "district").orderBy(
        "gender"
    )
    with_prev_subcounty = current.withColumn(
        "other", lag("subcounty").over(school_year_window)
    )
    grouping_sets = [["year", "district", "subcounty"], ["year", "district"], ["year"]]
    totals = with_prev_subcounty.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr(
            "array('subcounty', 'district', 'country')[bit_count(grouping_id())] AS level"
        ),
        expr(
            "count_if(other IS NULL) + if(grouping_id() = 0, count_if(other != subcounty), 0)"
        ).alias("schools"),
        expr("sum(if(gender = 'boys', coalesce(learners, 0), 0)) AS boys"),
        expr("sum(if(gender = 'girls', coalesce(learners, 0), 0)) AS girls"),
    )
    return coder.assign(totals, are_base_names=True, are_distinct=True).select(
        "level",
        blank_if_null("district").alias("district"),
        blank_if_null("subcounty").alias("subcounty"),
        "year",
        expr("if(level = 'country', NULL, location_code) AS location_code"),
        "schools",
        "boys",
        "girls",
        try_divide("girls", "boys").alias("girls_per_boy"),
    )


def trends(current: DataFrame) -> DataFrame:
    """Compute year-over-year enrolment growth per school.

    Only years with counts for both genders are included, and only consecutive years are compared.
    """
    yearly_totals = (
        current.groupBy(*SCHOOL_YEAR_KEY)
        .agg(F.sum("learners").alias("learners"), count("learners").alias("genders"))
        .where("genders = 2")
    )
    # After aggregation each school has one row per year, so window partitions stay small.
    previous = lag(struct("year", "learners")).over(
        Window.partitionBy(*SCHOOL_KEY).orderBy("year")
    )
    with_previous = yearly_totals.withColumn("earlier", previous).selectExpr(
        *SCHOOL_YEAR_KEY,
        "learners",
        "if(earlier.year + 1 = year, earlier.learners, NULL) AS previous_learners",
    )
    return with_previous.selectExpr(
        "*",
        """if(previous_learners > 0, (learners - previous_learners) / previous_learners, NULL)
            AS growth""",
        """coalesce(previous_learners > 0
            AND (learners > 2 * previous_learners OR 2 * learners < previous_learners), false)
            AS sudden""",
    )


def school_year_profiles(
    current: DataFrame, exams: DataFrame, rules: Rules
) -> DataFrame:
    """Join learner totals to exam results and district pass rate ranks, per school and year."""
    learner_totals = current.groupBy(*SCHOOL_YEAR_KEY).agg(
        F.sum("learners").alias("learners")
    )
    learner_totals, ranked = run_concurrently(
        current.sparkSession,
        lambda: checkpoint(learner_totals),
        lambda: rank_exam_results(exams, rules),
    )
    return learner_totals.join(ranked, SCHOOL_YEAR_KEY, "full")


def rank_exam_results(exams: DataFrame, rules: Rules) -> DataFrame:
    """Rank the latest exam result per school and year by pass rate within the district."""
    exam_records = with_school_year_keys(
        exams,
        rules,
        row_sum([*DIVISIONS, "ungraded"]).alias("candidates"),
        row_sum(DIVISIONS).alias("passed"),
    )
    results = checkpoint(
        latest_per_key(exam_records.drop("subcounty"), SCHOOL_YEAR_KEY).selectExpr(
            *SCHOOL_YEAR_KEY,
            "candidates",
            "passed",
            "if(candidates > 0, passed / candidates, NULL) AS pass_rate",
        )
    )
    # Pre-aggregate by pass rate so that any number of ties is ranked as a single row.
    rate_counts = results.groupBy("district", "year", "pass_rate").agg(
        count("*").alias(GROUP_ROWS), count("pass_rate").alias("rated")
    )
    ranks = with_window_measures(
        rate_counts.withColumn("downward", -col("pass_rate")),
        ["district", "year"],
        ["downward"],
        better=sum_before("rated"),
    ).selectExpr(
        "district",
        "year",
        "pass_rate",
        GROUP_ROWS,
        "if(rated > 0, better + 1, NULL) district_rank",
    )
    return GroupSummary(ranks, ["district", "year", "pass_rate"]).onto(results)


def reconcile_counts(counts: DataFrame, current: DataFrame, rules: Rules) -> DataFrame:
    """Reconcile school counts reported by subcounties with those observed in enrolment files."""
    keys = ["district", "subcounty", "year", "stage"]
    records = counts.withColumn("stage", lower(trim("level"))).where(
        "year IS NOT NULL AND stage IN ('primary', 'secondary')"
    )
    with_base_places = to_base_places(
        clean_places(records.select("row_id", "received_at", *keys, "total"), rules)
    )
    reported = latest_per_key(with_base_places.dropna(subset=keys), keys).selectExpr(
        *keys, "bigint(total) reported"
    )
    observed = (
        current.where("stage != 'unknown'")
        .groupBy(*keys)
        .agg(count_distinct("school_id").alias("observed"))
    )
    joined = reported.join(observed, keys, "full").fillna(0, ["observed"])
    return joined.selectExpr(
        "*",
        "reported - observed AS difference",
        """CASE WHEN reported IS NULL THEN 'not_reported' WHEN reported = observed THEN 'equal'
            WHEN reported > observed THEN 'more_reported' ELSE 'fewer_reported' END AS status""",
    )


def estimate_distinct_counts(enrolment: DataFrame, rules: Rules) -> DataFrame:
    """Estimate distinct schools, subcounties and parishes per year and overall (HyperLogLog++)."""
    rows = clean_places(
        enrolment.select("year", "district", "subcounty", "parish", "school_name"),
        rules,
    )
    entity_hashes = array(
        xxhash64(facility_id("school_name", "subcounty")),
        *(
            when(isnotnull(concat(*path)), xxhash64(*path))
            for path in (("district", "subcounty"), ("district", "subcounty", "parish"))
        ),
    )
    # Query planning is much faster with one sketch column over unpivoted rows than with three.
    unpivoted = rows.select(
        "year", posexplode(entity_hashes).alias("kind", "thing")
    ).withColumn("period", explode(array(col("year").cast("string"), lit("all"))))
    estimates = (
        unpivoted.where(isnotnull("period"))
        .groupBy("period", "kind")
        .agg(
            count("*").alias("records"),
            approx_count_distinct("thing", _DISTINCT_COUNT_RSD).alias("n"),
        )
    )
    default_total = enrolment.sparkSession.sql("SELECT 'all' AS period, 0L AS records")
    return (
        union_all([estimates, default_total])
        .groupBy("period")
        .agg(
            F.max("records").alias("records"),
            *(
                expr(f"max(if(kind = {kind}, n, 0)) AS {name}")
                for kind, name in enumerate(("schools", "subcounties", "parishes"))
            ),
        )
    )


def subtotal_quantiles(enrolment: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of ``subtotal`` per year and ownership."""
    quantiles = percentile_approx(
        "subtotal", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        enrolment.dropna(subset=["year", "subtotal"])
        .groupBy("year", lower(trim(blank_if_missing("ownership"))).alias("ownership"))
        .agg(
            count("*").alias("records"),
            F.min("subtotal").alias("lowest"),
            F.max("subtotal").alias("highest"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
