"""Reference SQL for the place hierarchy queries."""

from placekit.queries.sql import fragments as f

_POSITION_COLUMNS = """pos[1] AS district_no, coalesce(pos[2], 0)::INT AS subcounty_pos,
    coalesce(pos[3], 0)::INT AS parish_pos, coalesce(pos[4], 0)::INT AS village_pos"""
_LEVEL_EXPR = f"{f.LEVEL_LIST}[len(pos)] AS level"

FLATTEN_HIERARCHY = f"""
    SELECT {_POSITION_COLUMNS}, {_LEVEL_EXPR}, ids[-1] AS id, names[-1] AS name, codes[-1] AS code,
        ids[-2] AS parent_id, names[1] AS district, names[2] AS subcounty, names[3] AS parish,
        names[4] AS village, children::INT AS children
    FROM {f.NODES}"""

BUILD_HIERARCHY = f"""
    WITH mentions AS (
        SELECT row_id, names[1:depth] AS names
        FROM (SELECT row_id, [district, subcounty, parish, village] AS names,
                unnest([1, 2, 3, 4]) AS depth
            FROM {f.with_base_names("health_facilities", 4)})),
    places AS (
        SELECT list_transform(names, lambda name: {f.slug("name")}) AS slugs,
            first(names[-1] ORDER BY if(len(names) = 4, -row_id, row_id)) AS name,
            min(row_id) AS first_row
        FROM mentions WHERE list_count(names) = len(names) GROUP BY 1),
    steps AS (
        SELECT *, 'DSPV'[len(slugs)] || printf('%02d',
            row_number() OVER (PARTITION BY slugs[:-2] ORDER BY first_row)) AS step
        FROM places),
    codes AS (
        SELECT own.slugs, own.name, list(above.step ORDER BY len(above.slugs)) AS steps
        FROM (SELECT *, unnest(range(1, len(slugs) + 1)) AS depth FROM steps) own
        JOIN steps above ON above.slugs = own.slugs[1:depth]
        GROUP BY ALL)
    SELECT array_to_string(steps, '') AS code,
        nullif(array_to_string(steps[:-2], ''), '') AS parent_code,
        {f.LEVEL_LIST}[len(slugs)] AS level,
        'dspv'[len(slugs)] || '-' || array_to_string(slugs, '-') AS id, name
    FROM codes"""

VALIDATE_HIERARCHY = f"""
    WITH names AS (
        SELECT len(pos) AS depth, count(*) AS holders
        FROM {f.NODES} GROUP BY len(pos), pos[:-2], coalesce(names[-1], ''))
    SELECT *, sum(duplicate_names) OVER () = 0 AS validation_passed
    FROM (
        SELECT {f.LEVEL_LIST}[depth] AS level, coalesce(sum(holders), 0)::BIGINT AS nodes,
            count(*) FILTER (depth > 1 AND holders > 1) AS duplicate_names,
            coalesce(sum(holders - 1) FILTER (depth > 1), 0)::BIGINT AS surplus_nodes
        FROM range(1, 5) levels(depth) LEFT JOIN names USING (depth) GROUP BY depth)"""

AUDIT_HIERARCHY_CODES = f"""
    SELECT {_POSITION_COLUMNS}, unnest(list_distinct([
            if(own IS NULL, 'no_code', NULL),
            if(own IS NOT NULL AND holders > 1, 'code_reused', NULL),
            if(NOT (starts_with(own, stem) AND own[length(stem) + 1:] SIMILAR TO '[0-9][0-9]+'),
                'code_outside_parent', NULL),
            if(ids[-1] IS DISTINCT FROM 'dspv'[len(pos)] || '-' || array_to_string(slugs, '-'),
                'id_not_standard', NULL)])) AS issue,
        {_LEVEL_EXPR}, ids[-1] AS id, codes[-1] AS code
    FROM (
        SELECT *, nullif(codes[-1], '') AS own, nullif(codes[-2], '') || 'DSPV'[len(pos)] AS stem,
            count(*) OVER (PARTITION BY codes[-1]) AS holders,
            list_transform(names, lambda name: coalesce({f.slug("name")}, '')) AS slugs
        FROM {f.NODES})"""
