"""Test goal XML parsing. The malformed documents in this module are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.helpers import assert_same_rows, create_dataframe, read_rows
from tests.made_up import match
from touchline.jobs.xml_tables import normalise_xml, read_xml_table
from touchline.plans.goals import goal_events, goal_score_mismatches
from touchline.queries import goals
from touchline.sources.tables import read_table

ONE_GOAL = "<value><team>1</team></value>"

INVALID_GOAL_XML = [
    f"<goal>{ONE_GOAL}",
    f"<goal>{ONE_GOAL}</goal>junk",
    f"<goal>{ONE_GOAL}</goal><goal/>",
    f"<Goal>{ONE_GOAL}</Goal>",
    f"<goal>{ONE_GOAL}<comment>a & b</comment></goal>",
    f"<goal>{ONE_GOAL}<comment>&nbsp;</comment></goal>",
    "no markup",
]


def make_matches_with_goals(spark, xml_texts):
    return create_dataframe(
        spark, "raw_matches", [match(n, goal=text) for n, text in enumerate(xml_texts)]
    )


def test_invalid_goal_xml_yields_no_events_and_is_flagged_malformed(spark):
    matches = make_matches_with_goals(spark, INVALID_GOAL_XML)
    assert goal_events(matches).count() == 0
    mismatches = goal_score_mismatches(matches).select("problem", "xml_other_goals")
    assert_same_rows(mismatches, [("malformed", None)] * len(INVALID_GOAL_XML))


def test_goal_fields_use_first_direct_child_with_matching_tag(spark):
    cases = {
        "<team>1</team><team>2</team>": 1,
        "<team/><team>2</team>": None,
        "<spot><team>5</team></spot><team>\n\t3 </team>": 3,
        "<Team>4</Team>": None,
        "<team side='home'><![CDATA[1]]><!-- or -->&#50;</team>": 12,
        "<team>-1</team>": None,
        "<team>1<x>9</x>2</team>": 12,
        "<team><x/>10</team>": 10,
        f"<team>{'9' * 18}</team>": 10**18 - 1,
        f"<team>{'1' * 19}</team>": None,
        f"<comment>{'⚽' * 60_000}</comment><team>007</team>": 7,
    }
    body = "".join(f"<value>{children}</value>" for children in cases)
    text = f"<?xml version='1.0' encoding='latin-1'?><goal><Value/><x>{ONE_GOAL}</x>{body}</goal>"
    events = goal_events(make_matches_with_goals(spark, [text]))
    assert_same_rows(
        events.select("goal_no", "team_id"), enumerate(cases.values(), start=1)
    )


def test_goal_is_credited_to_team_with_64_bit_id(spark):
    text = f"<goal><value><team>{2**62 + 1}</team></value></goal>"
    matches = create_dataframe(
        spark, "raw_matches", [match(1, home_team_api_id=2**62 + 1, goal=text)]
    )
    assert goal_score_mismatches(matches).count() == 0


def path_counts(data_dir) -> dict[str, list[int]]:
    """Map each XML path to its element count in every match that contains it."""

    def iter_paths(node, parent_path=""):
        for child in node.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                yield f"{parent_path}/{child.tagName}"
                yield from iter_paths(child, f"{parent_path}/{child.tagName}")

    counts = defaultdict(list)
    xml_by_match = {
        row["match_api_id"]: row["goal"] for row in read_rows(data_dir, "raw_matches")
    }
    for text in filter(None, xml_by_match.values()):
        try:
            document = minidom.parseString(text)
        except ExpatError:
            continue
        for path, count in Counter(iter_paths(document)).items():
            counts[path].append(count)
    return counts


def test_path_counts_match_reference(spark, data_dir):
    expected = [
        (path, sum(n), len(n), max(n)) for path, n in path_counts(data_dir).items()
    ]
    assert_same_rows(goals.count_goal_xml_paths(spark, data_dir), expected)


def test_normalised_tables_contain_every_element(spark, data_dir):
    catalogue = goals.normalize_goal_xml(spark, data_dir)
    expected = [(path, sum(counts)) for path, counts in path_counts(data_dir).items()]
    assert_same_rows(catalogue.select("path", "elements"), expected)


@pytest.fixture
def reports(spark):
    cards = "".join(f"<card><min>{minute}</min></card>" for minute in range(10))
    xml_texts = [
        "<r><day>2016-10-16</day><card by='a'><min>?</min><Min>1.5</Min></card><card>R</card></r>",
        f"<r><day/>{cards}loose</r>",
        "<r><cut",
    ]
    return create_dataframe(
        spark, "id long, xml string", [*enumerate(xml_texts), (0, xml_texts[0])]
    )


def test_xml_with_unknown_schema_is_normalised_into_linked_typed_tables(
    spark, reports, tmp_path
):
    catalogue = normalise_xml(reports, "id", "xml", str(tmp_path))
    assert_same_rows(
        catalogue,
        [
            ("r", None, None, "/r", None, 2, 0),
            ("r", None, "day", "/r/day", "timestamp_ntz", 2, 1),
            ("r_card", "r", "text", "/r/card", "string", 12, 0),
            ("r_card", "r", "min__2", "/r/card/min", "bigint", 11, 1),
            ("r_card", "r", "min", "/r/card/Min", "double", 1, 0),
        ],
    )
    roots, cards = (
        read_xml_table(spark, str(tmp_path), name) for name in ("r", "r_card")
    )
    assert_same_rows(
        roots.select("id", "element_no", "day", "day__text"),
        [(0, 1, datetime(2016, 10, 16), "2016-10-16"), (1, 1, None, "")],
    )
    assert_same_rows(
        cards.where("id = 0").select(
            "element_no", "parent_no", "attributes.by", "min__2__text"
        ),
        [(3, 1, "a", "?"), (6, 1, None, None)],
    )
    tails = read_table(spark, str(tmp_path), "tables").select(
        "table_name", "cells.text.tail"
    )
    assert_same_rows(tails.dropna(), [("r_card", "loose")])
    assert_same_rows(read_table(spark, str(tmp_path), "malformed"), [(2,)])


def test_type_inference_handles_many_paths_and_preserves_original_text(spark, tmp_path):
    children = "".join(f"<c{i}>{i}</c{i}>" for i in range(1100))
    xml_texts = [
        f"<r><x>1.5</x><n>007</n><m>{children}</m></r>",
        "<r><x>9007199254740993</x><n>8</n></r>",
    ]
    documents = create_dataframe(spark, "id long, xml string", enumerate(xml_texts))
    catalogue = normalise_xml(documents, "id", "xml", str(tmp_path))
    assert (
        catalogue.where("table_name = 'r_m' AND data_type = 'bigint'").count() == 1100
    )
    assert_same_rows(
        read_xml_table(spark, str(tmp_path), "r").select(
            "x", "x__text", "n", "n__text"
        ),
        [(1.5, None, 7, "007"), (2.0**53, "9007199254740993", 8, None)],
    )
