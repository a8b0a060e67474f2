"""Test column value overlaps against hand-computed results."""

import math

from tests.helpers import assert_same_rows, create_dataframe
from touchline.operators.inclusions import column_overlaps


def test_numbers_compare_by_exact_value_and_never_match_strings(spark):
    key_rows = [(7, "7"), (7, "7"), (0, "a"), (2**53 + 1, "a"), (2**63 - 1, None)]
    double_values = [
        7.0,
        7.0,
        7.5,
        -0.0,
        2.0**53,
        2.0**63,
        math.inf,
        1e300,
        math.nan,
        None,
    ]
    tables = {
        "keys": create_dataframe(spark, "id long, `a.b` string", key_rows),
        "uses": create_dataframe(
            spark, "whole double, text string", zip(double_values, "A123456 a9")
        ),
    }
    assert_same_rows(
        column_overlaps(tables),
        [
            ("uses", "whole", "keys", "id", 2, 3 / 8, 1.0),
            ("keys", "id", "uses", "whole", 2, 2 / 4, 7 / 10),
            ("uses", "text", "keys", "a.b", 1, 1 / 10, 2 / 4),
            ("keys", "a.b", "uses", "text", 1, 2 / 3, 1.0),
        ],
    )
