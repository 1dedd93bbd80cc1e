from datetime import date

import pytest
from pyspark.sql import functions as F

from formline.functions import bins, html, text
from formline.sources.tables import create_local_dataframe
from tests.support import collect_column

CASES = {
    "null spellings": (
        text.null_if_spelled,
        "string",
        {"": None, "#N/A": None, "None": None, "na": "na", " ": " "},
    ),
    "whole numbers": (
        text.to_int,
        "string",
        {"007": 7, "1234567890": None, "1\n": None, "１": None, "+1": None},
    ),
    "long ids": (
        text.to_long,
        "string",
        {"0201801010101": 201801010101, "9" * 19: None},
    ),
    "decimals": (
        text.to_decimal,
        "string",
        {" 1.5 ": 1.5, "2": 2.0, "1,024.5": None, "NaN": None, "1d": None},
    ),
    "floats": (
        text.to_float,
        "string",
        {"-1e-2": -0.01, ".5": 0.5, "1e999": None, "nan": None, " 1": None},
    ),
    "dates in text": (
        text.first_date,
        "string",
        {
            "開催日 2020年1月5日(日)": date(2020, 1, 5),
            "2021年2月29日": None,
            "2020/1/5": None,
        },
    ),
    "whole dates": (
        text.whole_date,
        "string",
        {"2020年01月05日": date(2020, 1, 5), "2020年1月5日(日)": None},
    ),
    "rest classes": (
        bins.rest_category,
        "int",
        {
            0: "連闘",
            7: "連闘",
            8: "中1週",
            14: "中1週",
            15: "中2-4週",
            34: "中2-4週",
            35: "1-3ヶ月",
            90: "1-3ヶ月",
        }
        | {
            91: "3-6ヶ月",
            181: "3-6ヶ月",
            182: "6ヶ月-1年",
            364: "6ヶ月-1年",
            365: "1年以上",
        },
    ),
    "age classes": (
        bins.age_category,
        "int",
        {1: "2以下", 2: "2以下", 3: "3", 6: "6", 7: "7以上", 9: "7以上"},
    ),
    "html text": (
        html.text,
        "string",
        {
            "&nbsp;<b title='a>b'>&#49;&#x32;</B>　": "12",
            "a &amp;lt; b &unknown; & c": "a &lt; b &unknown; & c",
            "&#x1F600;&#xD800;": "😀&#xD800;",
            "1 < 2": "1 < 2",
        },
    ),
}


@pytest.mark.parametrize(
    ("function", "data_type", "expected"), CASES.values(), ids=CASES
)
def test_column_function_returns_expected_values(spark, function, data_type, expected):
    expected = expected | {None: None}
    input_df = create_local_dataframe(
        spark, list(enumerate(expected)), f"id int, value {data_type}"
    )

    assert collect_column(
        input_df.withColumn("result", function(F.col("value"))), "result", "id"
    ) == list(expected.values())
