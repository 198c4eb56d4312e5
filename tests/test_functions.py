"""Example-based tests for the column expressions."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, array_prepend, col, lit, transform

from tests.hostile import to_csv_text
from trialweave.functions import dates, paths, slides, specimens, text, visits
from trialweave.functions.base import map_lookup
from trialweave.functions.csv_text import header_labels, record_texts, split_cells
from trialweave.session import session_settings

EXAMPLES = {
    "null_if_missing": (
        text.null_if_missing,
        {
            "": None,
            "NA": None,
            "N/A": None,
            "NULL": None,
            "NaN": None,
            "na": "na",
            " ": " ",
        },
    ),
    "clean_id": (
        text.clean_id,
        {
            "1001.00": "1001",
            "-7.0": "-7",
            "10.05": "10.05",
            "007": "007",
            "1.0\n": "1.0\n",
            "NA": None,
        },
    ),
    "strip_literal": (
        lambda cell: text.strip_literal(cell, "*"),
        {"*WEEK 4*": "WEEK 4"},
    ),
    "split_in_two": (
        lambda cell: array(*text.split_in_two(cell, ".(")),
        {"a.(b.(c": ["a", "b.(c"], "ab(": ["ab(", None]},
    ),
    "whole_number": (
        text.whole_number,
        {"007": 7, "9" * 19: None, "1.0": None, " 1": None},
    ),
    "label_key": (
        text.label_key,
        {"Visit_Code 2!": "visitcode2", "État, µm": "Étatµm"},
    ),
    "ascii_upper": (text.ascii_upper, {"wéek ß": "WéEK ß"}),
    "standard_name": (
        text.standard_name,
        {
            "Study.Samples.id": "id",
            "SampleType": "SampleType",
            "a.Study.b": "a.Study.b",
        },
    ),
    "specimen_id": (
        lambda cell: specimens.specimen_id(lit("650"), cell),
        {"3": "65003", "12": "65012", "123": "650123", None: None},
    ),
    "specimen_type": (
        specimens.decode_specimen_type,
        {"SM09": "Serum", "SM10": "Plasma", "SM08": None},
    ),
    "timepoint": (
        specimens.decode_timepoint,
        {"SM01": "", "SM04": "2HR", "sm04": None, None: None},
    ),
    "visit_to_status": (
        visits.visit_to_status,
        {
            "Randomization Visit": "Randomized",
            "Screening": "Screening",
            "W4": "OTHER",
            None: "OTHER",
        },
    ),
    "parse_timestamp": (
        dates.parse_timestamp,
        {
            "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30),
            "1/6/2020": datetime(2020, 1, 6),
            "29-fEb-2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "1500-01-01": datetime(1500, 1, 1),
            **dict.fromkeys(
                ["29-Feb-2021", "01-ANF-2020", "2020-1-6", "2020-01-06T10:00", "43846"]
            ),
            **dict.fromkeys(
                ["2020-01-06 24:00", "2020-01-06 10:00:60", "0000-01-01", "", None]
            ),
        },
    ),
    "repair_serial_date": (
        dates.repair_serial_date,
        {
            "43846": datetime(2020, 1, 16),
            "43846.5": datetime(2020, 1, 16, 12),
            "43846." + "9" * 50: datetime(2020, 1, 17),
            "99999": datetime(2173, 10, 13),
            "1/6/2020": datetime(2020, 1, 6),
            **dict.fromkeys(["", "123456", "43846."]),
        },
    ),
    "format_timestamp": (
        lambda cell: dates.format_timestamp(cell.cast("timestamp_ntz")),
        {"2021-03-14 02:30:00.999": "2021-03-14 02:30:00"},
    ),
    "file_extension": (
        paths.file_extension,
        {
            "/a/b.c.svs": ".svs",
            "a.b/c": "",
            "a/..keep": "",
            ".a.b": ".b",
            "a.": ".",
            None: None,
        },
    ),
    "file_stem": (paths.file_stem, {"/a/b.c.svs": "b", "a/.keep": "", "a.b/c": "c"}),
    "file_date": (
        paths.file_date,
        {
            "a/lab_a_20201110.x.csv": date(2020, 11, 10),
            "lab_20201340.csv": None,
            "a_20201110/b": None,
        },
    ),
    "relative_path": (
        lambda cell: paths.relative_path(cell, "/m"),
        {"/m/a/b": "a/b", "/mm/a": None},
    ),
    "study_label": (
        slides.study_label,
        {"19-0042-(3)": "[19-0042]", "19-0042": "[]", None: "[]"},
    ),
    "viewer_url": (
        lambda cell: slides.viewer_url(cell, "u/"),
        {
            "r/a/b/c.svs": "u/b%2Fc.svs",
            "r/a/b/c/d.svs": "u/b%2Fc/d.svs",
            "r/c.svs": "u/%2Fr/c.svs",
        },
    ),
}


def evaluate_expression(spark, expression, inputs):
    input_df = spark.createDataFrame([(value,) for value in inputs], "cell string")
    return dict(input_df.select("cell", expression(col("cell"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", EXAMPLES)
def test_expression_returns_expected_values(spark, name, ansi):
    expression, expected = EXAMPLES[name]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, expression, expected) == expected


def split_text(cell):
    return array_prepend(
        transform(record_texts(cell), split_cells), header_labels(cell)
    )


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(0)

    def random_cell():
        return "".join(rng.choices('a,"\n\r é😀\\', k=rng.randrange(4)))

    csv_texts = [
        to_csv_text(
            [[random_cell() for _ in range(rng.randrange(4))] for _ in range(4)],
            line_end,
        )
        for line_end in ("\n", "\r\n") * 200
    ]
    expected = {
        t: [*filter(None, csv.reader(io.StringIO(t, newline="")))] or [[]]
        for t in csv_texts
    }
    assert evaluate_expression(spark, split_text, csv_texts) == expected


def test_csv_parsing_edge_cases(spark):
    long_cell = 'x"\n' * 100_000
    expected = {
        None: [[]],
        "\ufeff": [[]],
        '\ufeff"a,b",\r\n\r\n1': [["a,b", ""], ["1"]],
        'size,n\nPunch 1/8",2\nnext,3': [
            ["size", "n"],
            ['Punch 1/8"', "2"],
            ["next", "3"],
        ],
        to_csv_text([["a"], [long_cell]]): [["a"], [long_cell]],
    }
    assert evaluate_expression(spark, split_text, expected) == expected


def test_expression_is_cached_by_column_name_and_reusable_across_dataframes(spark):
    assert split_cells("row") is split_cells("row") is not split_cells("other")
    for session, csv_line in ((spark, 'a,"b,c"'), (spark.newSession(), '"d"')):
        df = session.range(1).select(lit(csv_line).alias("row"))
        result_df = df.select(
            split_cells("row"), split_cells("row"), split_cells(df["row"])
        )
        assert list(result_df.first()) == list(csv.reader([csv_line])) * 3


def test_map_lookup_distinguishes_equal_values_of_different_types(spark):
    lookups = [map_lookup(lit("a"), {"a": value}) for value in (1, True, 1.0)]
    dtypes = [dtype for _, dtype in spark.range(1).select(lookups).dtypes]
    assert dtypes == ["int", "boolean", "double"]
