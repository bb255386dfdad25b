"""Tests for whole-file and block CSV parsing against a character-by-character reference parser."""

import random
from datetime import UTC, datetime

import pytest

from placekit.plans.exchange import read_csv_table
from placekit.sources import raw_csv
from placekit.sources.folder import read_csv_folder
from placekit.sources.schemas import SCHEMAS
from tests.awkward import BOM, MALFORMED_CONTENTS
from tests.brute_force.files import parse_csv
from tests.support import assert_same_rows, collect_sorted_rows


def generate_malformed_csvs(count):
    """Generate fuzzed CSV contents from quotes, delimiters and other significant tokens."""
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "NA",
        '"x\ny"',
        '\n"',
    ]
    prefixes = ["", BOM, "\n", *["a,b,c,d,e\n"] * 5]
    return [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(30)))
        for _ in range(count)
    ]


def assert_parsed_like_brute_force(chunks, contents):
    expected = {path: parse_csv(content) for path, content in contents.items()}
    metadata_df = raw_csv.get_file_metadata(chunks).selectExpr(
        "path", "error IS NULL", "header", "records"
    )
    assert_same_rows(
        metadata_df,
        [
            (path, True, parsed[0], len(parsed[1])) if parsed else (path, False, [], 0)
            for path, parsed in expected.items()
        ],
    )
    assert_same_rows(
        raw_csv.explode_records(chunks, "path"),
        [
            (path, *record)
            for path, parsed in expected.items()
            if parsed
            for record in enumerate(parsed[1], 1)
        ],
    )


def write(folder, contents):
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content.encode())


def test_parses_malformed_and_large_contents(spark):
    large_csvs = [
        'a,b\n"' + 'x""\n,' * 100_000 + '",1\n',
        "a,b\n" + '1,"2"\n' * 24_500,
        "a," * 20_000,
    ]
    contents = {
        f"{i}.csv": text
        for i, text in enumerate([*generate_malformed_csvs(3000), *large_csvs])
    }
    rows = [(0, path, datetime.now(UTC), content) for path, content in contents.items()]
    parsed = raw_csv.parse_files(spark.createDataFrame(rows, SCHEMAS["raw_files"]))
    assert_parsed_like_brute_force(
        raw_csv.stage_chunks(raw_csv.split_into_chunks(parsed)), contents
    )


@pytest.mark.parametrize("block_lines", [None, 1, 3])
def test_reads_files_from_disk_whole_or_in_blocks(spark, tmp_path, block_lines):
    texts = [
        *generate_malformed_csvs(120),
        *MALFORMED_CONTENTS,
        "a,b\n" + '1,"2\n\n3"\r\n' * 600,
    ]
    contents = {f"in {i % 3}/deep/a+b%20{i}.csv": text for i, text in enumerate(texts)}
    write(tmp_path, contents | {"skipped.CSV": "a\n1", "skipped.csv.bak": "a\n1"})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    limits = {"whole_file_bytes": 10, "block_lines": block_lines} if block_lines else {}
    chunks = read_csv_folder(session, tmp_path, **limits).checkpoint()

    assert_parsed_like_brute_force(chunks, contents)
    file_ids = raw_csv.get_file_metadata(chunks).select("file_id", "path")
    assert sorted(collect_sorted_rows(file_ids)) == list(enumerate(sorted(contents), 1))


def test_location_accepts_file_glob_or_folder_without_csvs(spark, tmp_path):
    write(
        tmp_path,
        {"x/one.csv": "a\n1", "x/two.csv": "a\n2", "y/one.csv": "a\n3", "z/a.txt": "a"},
    )

    def read_paths(location, relative_to=None):
        chunks = read_csv_folder(spark, tmp_path / location, relative_to)
        return [row[0] for row in collect_sorted_rows(chunks.select("path"))]

    with pytest.raises(ValueError, match="does not lie in"):
        read_paths("x", relative_to=tmp_path / "y")
    assert read_paths("x/two.csv", relative_to=tmp_path) == ["x/two.csv"]
    assert read_paths("x/two.csv") == ["two.csv"]
    assert read_paths("*/one.csv") == ["x/one.csv", "y/one.csv"]
    assert read_paths("z") == []


def test_merges_schemas_and_infers_types_across_files(spark, tmp_path):
    write(
        tmp_path,
        {"1.csv": "n,x.y,t\n007, 1 ,5\nNA,2,6\n", "2.csv": "t,x.y,N\nsix,2.5,up\n"},
    )
    df = read_csv_table(spark, tmp_path)
    assert df.dtypes[2:] == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("t", "string"),
        ("N_2", "string"),
    ]
    assert collect_sorted_rows(df) == [
        (1, "1.csv", 7, 1.0, "5", None),
        (2, "1.csv", None, 2.0, "6", None),
        (3, "2.csv", None, 2.5, "six", "up"),
    ]


def test_header_does_not_expand_environment_variables(spark, tmp_path):
    write(tmp_path, {"1.csv": "${env:PATH}\nx\n"})
    assert read_csv_table(spark, tmp_path).first()["$ {env:PATH}"] == "x"


def test_wide_header_keeps_all_columns(spark, tmp_path):
    wide_header = [f"extra{i}" for i in range(650)]
    write(
        tmp_path,
        {"1.csv": f"{','.join(wide_header)}\n{'x,' * 649}last\n", "2.csv": "a\n2\n"},
    )
    df = read_csv_table(spark, tmp_path, infer_types=False)
    assert df.columns[2:] == [*wide_header, "a"]
    assert collect_sorted_rows(df.select("extra649", "a")) == [
        ("last", None),
        (None, "2"),
    ]


def test_fingerprint_depends_on_records_not_read_mode(spark, tmp_path):
    lines = [f'{i},"two\nlines"\n' for i in range(10, 30)]
    texts = {"same": lines, "copy": lines, "edited": ["99" + lines[0][2:], *lines[1:]]}
    texts["swapped"] = [*lines[:-2], lines[-1], lines[-2]]
    write(
        tmp_path,
        {f"{name}.csv": "a,b\n" + "".join(text) for name, text in texts.items()},
    )
    fingerprints, blockwise_fingerprints = (
        dict(
            collect_sorted_rows(
                read_csv_folder(spark, tmp_path, **limits).select("path", "fingerprint")
            )
        )
        for limits in ({}, {"whole_file_bytes": 10, "block_lines": 3})
    )
    assert fingerprints == blockwise_fingerprints
    assert (
        fingerprints["same.csv"] == fingerprints["copy.csv"]
        and len(set(fingerprints.values())) == 3
    )


@pytest.mark.parametrize("limits", [{}, {"whole_file_bytes": 1, "block_lines": 1}])
def test_non_utf8_file_is_rejected_unless_encoding_is_specified(
    spark, tmp_path, limits
):
    (tmp_path / "1.csv").write_bytes("name\nAbo\nCafé Mir’s".encode("windows-1252"))
    rejected_df = read_csv_folder(spark, tmp_path, **limits)
    assert collect_sorted_rows(rejected_df.select("error", "lines")) == [
        (raw_csv.ERROR_NOT_UTF8, ())
    ]
    chunks = read_csv_folder(spark, tmp_path, encoding="windows-1252", **limits)
    assert collect_sorted_rows(raw_csv.explode_records(chunks)) == [
        (1, ("Abo",)),
        (2, ("Café Mir’s",)),
    ]
