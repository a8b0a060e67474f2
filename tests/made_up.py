"""Synthetic raw rows for the tests. Every name, id and malformed value in this module is fictional."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from touchline.schemas import (
    AWAY_SLOTS,
    HOME_SLOTS,
    LINEUP_SLOTS,
    MATCH_CHANGES_SCHEMA,
    RAW_SCHEMAS,
)

SCHEMAS = {
    **RAW_SCHEMAS,
    "match_changes": MATCH_CHANGES_SCHEMA,
    "csv_drops": StructType()
    .add("file_id", LongType())
    .add("subject", StringType())
    .add("received_at", TimestampNTZType())
    .add("body", StringType()),
}

LEAGUE_ID = 21518
HOT_TEAM_ID = 6391
HOT_PLAYER_ID = 2**53 - 1

EDGE_CASE_NAMES = [
    " Outer Spaces ",
    "Comma, Inside",
    'The "Wall"',
    "Back\\slash\\",
    'Slash\\"Quote',
    "Two\nLines",
    "Carriage\r\nReturn",
    "#Hash",
    "Nuñez",
    "Nun\u0303ez",
    "N/A",
    "⚽ Emoji",
]


def match(
    match_id: int, home: int = 1, away: int = 2, score=(1, 0), **overrides
) -> dict:
    """Build a complete raw match in which team ``t`` fields players ``100 t + 1`` to ``100 t + 11``."""
    return {
        "match_api_id": match_id,
        "league_id": LEAGUE_ID,
        "season": "2011/2012",
        "date": "2011-09-01 00:00:00",
        "home_team_api_id": home,
        "away_team_api_id": away,
        "home_team_goal": score[0],
        "away_team_goal": score[1],
        **{
            slot: float(100 * home + number)
            for number, slot in enumerate(HOME_SLOTS, 1)
        },
        **{
            slot: float(100 * away + number)
            for number, slot in enumerate(AWAY_SLOTS, 1)
        },
        "goal": "<goal/>",
        **overrides,
    }


def make_change(change_id: int, change_type: str, row: dict, day: int = 0) -> dict:
    """Build a change record issued and received ``day`` days after 2016-01-01."""
    received_at = datetime(2016, 1, 1) + timedelta(days=day)
    timestamps = {"issued_at": received_at, "received_at": received_at}
    return {"change_id": change_id, **timestamps, "change_type": change_type, **row}


def write_part(data_dir: Path | str, table_name: str, rows: list[dict]) -> Path:
    """Append one Parquet part file to the table ``table_name`` in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, part_path)
    return part_path


def write_tables(
    data_dir: Path | str, tables: dict[str, list[dict]], parts: int = 2
) -> str:
    """Write all raw tables; any missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        for part in range(parts):
            write_part(data_dir, table_name, tables.get(table_name, [])[part::parts])
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with nulls, duplicates, ties, 64-bit ids, and team, player and match skew."""
    generator = _TestDataGenerator(random.Random(seed))
    matches = [generator.match(2**40 + 3 * i) for i in range(900)]
    ratings = [generator.rating() for _ in range(1500)]
    changes = generator.changes(matches)
    return {
        "raw_countries": [
            {"id": LEAGUE_ID, "name": "Aland"},
            {"id": 5, "name": "Beland"},
        ],
        "raw_leagues": [
            {"country_id": country, "name": name}
            for country, name in (
                (LEAGUE_ID, "First, Sur"),
                (LEAGUE_ID, "Segunda Ñ"),
                (2**35, "Far"),
            )
        ],
        "raw_teams": [generator.team(team) for team in generator.teams[:-1]]
        + [generator.team(99)],
        "raw_players": [
            generator.player(p) for p in generator.players if not generator.chance(0.05)
        ],
        "raw_player_attributes": generator.with_repeats(ratings),
        "raw_matches": generator.with_repeats(
            matches + [match(7, 0, -4, (0, 0))] * 400
        ),
        "match_changes": generator.with_repeats(changes),
        "csv_drops": [generator.drop(file_id) for file_id in range(45)],
    }


class _TestDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.teams = [HOT_TEAM_ID, 0, -4, *(2**60 + i for i in range(9))]
        self.players = [HOT_PLAYER_ID, 0, *(2**45 + i for i in range(170))]

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.rng.choices(rows, k=len(rows) // 15)
        return self.rng.sample(rows, len(rows))

    def with_gaps(self, row: dict, null_rate: float, keep: str) -> dict:
        for column in row:
            if column != keep and self.chance(null_rate):
                row[column] = (
                    math.nan if column in LINEUP_SLOTS and self.chance(0.5) else None
                )
        return row

    def time(self, start_year: int) -> str:
        """Return a timestamp on a Sunday of the season (possibly a DST transition) or a boundary date."""
        if self.chance(0.08):
            boundary = self.rng.choice(
                ["06-30 23:59:59", "07-01 00:00:00", "12-31 12:00:00"]
            )
            return f"{start_year + self.rng.randint(0, 1)}-{boundary}"
        start_date = datetime(start_year, 10, 1)
        sunday = start_date + timedelta(
            days=6 - start_date.weekday(), weeks=self.rng.randrange(20)
        )
        return str(sunday + timedelta(hours=self.rng.choice([0, 0, 0, 15])))

    def eleven(self, team: int) -> list[float]:
        """Sample a starting lineup. Adjacent teams share players within each group of three teams."""
        index = self.teams.index(team)
        offset = 12 * index + 6 * (index // 3)
        player_ids = self.rng.sample(self.players[offset : offset + 15], 11)
        if self.chance(0.05):
            player_ids[3] = player_ids[7]
        return list(map(float, player_ids))

    def match(self, match_id: int) -> dict:
        rng = self.rng
        home = HOT_TEAM_ID if self.chance(0.4) else rng.choice(self.teams)
        away = rng.choice(self.teams)
        year = rng.choice([2008, *range(2010, 2016)])
        score = rng.randrange(4), rng.randrange(3)
        starters = self.eleven(home) + self.eleven(away)
        invalid_seasons = [
            f"{year}/{year % 100 + 1}",
            f"{year}/{year + 1} ",
            f"{year}/{year + 2}",
        ]
        row = match(
            match_id,
            home,
            away,
            score,
            league_id=rng.choice([LEAGUE_ID, LEAGUE_ID, 2**35, 77]),
            season=(
                rng.choice(invalid_seasons)
                if self.chance(0.04)
                else f"{year}/{year + 1}"
            ),
            date=self.time(year),
            goal=self.goal_xml([home] * score[0] + [away] * score[1], starters),
            **dict(zip(LINEUP_SLOTS, starters)),
        )
        return self.with_gaps(row, 0.012, keep="match_api_id")

    def goal_xml(self, scoring_teams: list[int], starters: list[float]) -> str:
        rng, values = self.rng, []
        for team in scoring_teams + [99] * self.chance(0.05):
            children = [
                ("team", team),
                ("player1", int(rng.choice(starters))),
                ("elapsed", rng.randint(1, 90)),
                ("goal_type", rng.choice("nnnpo")),
                *[
                    ("player1", 1),
                    ("comment", "a &amp; b ⚽"),
                    ("spot", "<x>1</x><y>2.5</y>"),
                ][rng.randrange(8) :],
            ]
            elements = []
            for tag, text in rng.sample(children, len(children)):
                if self.chance(0.1):
                    text = rng.choice(["", f" {text} ", "unknown", "1" * 19])
                elements.append("" if self.chance(0.04) else f"<{tag}>{text}</{tag}>")
            value = f"<value>{''.join(elements)}</value>"
            values.append("<value/>" if self.chance(0.02) else value)
        separator = rng.choice(["", "\n  "])
        text = separator.join(["<goal>", *values, "</goal>"]) if values else "<goal />"
        return text[: rng.randrange(1, len(text))] if self.chance(0.04) else text

    def team(self, team_id: int) -> dict:
        return {
            "team_api_id": team_id,
            "team_fifa_api_id": (
                None if team_id in (99, self.teams[4]) else self.rng.randrange(9)
            ),
            "team_long_name": self.rng.choice(EDGE_CASE_NAMES),
            "team_short_name": "FC",
        }

    def player(self, player_id: int) -> dict:
        return {
            "player_api_id": player_id,
            "player_name": self.rng.choice(EDGE_CASE_NAMES),
            "height": self.rng.randrange(16000, 20000) / 100,
            "weight": self.rng.randrange(120, 220),
        }

    def rating(self) -> dict:
        player_id = HOT_PLAYER_ID if self.chance(0.5) else self.rng.choice(self.players)
        row = {
            "player_api_id": player_id,
            "date": self.time(self.rng.choice([2007, *range(2009, 2016)])),
            "potential": 60 + self.rng.randrange(player_id % 3 + 1),
            "sprint_speed": self.rng.randrange(50, 52),
            "shot_power": self.rng.randrange(1, 100),
        }
        return self.with_gaps(row, 0.05, keep="date")

    def changes(self, matches: list[dict]) -> list[dict]:
        target_ids = [row["match_api_id"] for row in matches[:200]] + [7, 1, 2, 3]
        changes = []
        for change_id in range(-5, 400):
            match_id = (
                target_ids[0] if self.chance(0.3) else self.rng.choice(target_ids)
            )
            change_type = self.rng.choice(["upsert"] * 6 + ["delete"] * 3 + ["Upsert"])
            row = (
                {"match_api_id": match_id}
                if change_type == "delete"
                else self.match(match_id)
            )
            changes.append(
                make_change(change_id, change_type, row, day=self.rng.randrange(90))
            )
        return changes

    def drop(self, file_id: int) -> dict:
        rng = self.rng
        subject, make_row = [
            ("matches", lambda: self.match(2**62 + rng.randrange(50))),
            ("ratings", self.rating),
            ("players", lambda: self.player(rng.choice(self.players[:20] + [5, 6]))),
        ][file_id % 3]
        header = [column for column in [*make_row(), "remark"] if not self.chance(0.04)]
        rng.shuffle(header)
        records = [header]
        for _ in range(1100 if file_id in (1, 2) else rng.choice([0, 1, 3, 25])):
            row = {**make_row(), "remark": rng.choice(EDGE_CASE_NAMES)}
            fields = [
                self.csv_field(row[column], 0.2 / len(header)) for column in header
            ]
            records.append(
                rng.choice([fields[1:], fields + [""]]) if self.chance(0.05) else fields
            )
        line_sep = rng.choice(["\n", "\r\n", "\n\n"])
        always_quote = self.chance(0.3)
        lines = [
            ",".join(_quote(field, always_quote) for field in record)
            for record in records
        ]
        return {
            "file_id": file_id,
            "subject": subject,
            "received_at": datetime(2016, 10, rng.randint(15, 17)),
            "body": "\ufeff" * self.chance(0.3)
            + line_sep.join(lines)
            + line_sep * self.chance(0.7),
        }

    def csv_field(self, value, corruption_rate: float) -> str:
        if self.chance(corruption_rate):
            edge_cases = [
                "1e3",
                " 7",
                "7.",
                "+7",
                "-2.7",
                "x",
                "2016-02-30",
                "2016-02-29",
                "٣",
                "7\n",
            ]
            return self.rng.choice(edge_cases)
        if value is None or value != value:
            return self.rng.choice(["", "NA", "NaN", "null"])
        return (
            f"{value}.0" if isinstance(value, int) and self.chance(0.1) else str(value)
        )


def _quote(field: str, always_quote: bool) -> str:
    needs_quotes = always_quote or any(character in field for character in ',"\r\n')
    return '"' + field.replace('"', '""') + '"' if needs_quotes else field
