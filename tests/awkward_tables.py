"""Small edge-case input tables that are far dirtier than real data.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools so that ties, overlaps, adjacent dates, cycles and duplicates occur frequently.
"""

import random
from datetime import UTC, date, datetime, timedelta

from placeledger.model import ALL_LEVELS, OPEN_END_DATE, ancestor_column

NAMES = [
    None,
    "",
    " ",
    "Aa",
    "aa",
    " Aa",
    "Aa  b ",
    "aA b",
    "Aa b",
    "Ёж",
    "ёЖ",
    "\u00e9",
    "e\u0301",
    "ｶ",
    "𐌰𐌱𐌲𐌰",
    "a;b",
    '"',
    '""',
    'say "x"',
    '"x" y',
    "\\",
    "a\\",
    'a\\"b',
    ";\\\\",
    "#tag",
    "a\tb",
    "null",
    "NAME",
    "aaa",
    "aaaa",
    "Upper Longwater Parish",
    "Upper Longwater Parishh",
    "long " * 400,
]
IDS = [str(number) for number in range(1, 40)] + ["-7", " 7", "7 ", "07", ""]
HOT_ID = "1"
HISTORY_DAYS = [
    date.fromisoformat(day) + timedelta(offset)
    for day in (
        "2020-12-31",
        "2021-03-03",
        "2022-01-01",
        "2023-06-30",
        "2024-01-01",
        "2024-05-31",
    )
    for offset in (-1, 0, 1)
] + [date(2024, 6, 15), date(2024, 7, 2)]
DELIVERY_DAYS = [date(2024, 7, day) for day in (1, 2, 3, 10, 11, 20)]
INVALID_DATES = [
    "31-12-9999 ",
    "9999-12-31",
    "2021-02-30",
    "15.03.2021",
    "2021-3-1",
    "0000-01-01",
    "",
]


class EdgeCaseTableGenerator(random.Random):
    """Generate random edge-case tables, deterministically for a given seed."""

    def tables(self) -> dict[str, list[dict]]:
        history = self.history()
        delivery = self.delivery_from(history)
        files, lines = self.level_files(self.mutated(delivery))
        changes = self.changes()
        return {
            "admin_history": history,
            "csv_history": self.with_repeats([self.as_text(row) for row in history]),
            "admin_extract": delivery + self.long_chain(),
            "extract_files": files,
            "extract_lines": lines,
            "extract_series": self.series(delivery),
            "unit_changes": self.with_repeats(changes),
            "change_reviews": [
                {"change_id": row["change_id"], "harmful": self.randint(0, 1)}
                for row in self.sample(changes, 150)
            ],
            "registrations": self.with_repeats(self.registrations()),
            "successor_pairs": self.pairs(),
        }

    def maybe(self, value, null_rate=0.05):
        return None if self.random() < null_rate else value

    def some_id(self) -> str:
        return HOT_ID if self.random() < 0.2 else self.choice(IDS)

    def some_unit(self) -> dict:
        return {
            "osm_id": self.maybe(self.some_id()),
            "par_osm_id": self.maybe(self.choice([HOT_ID, "2", self.some_id()]), 0.15),
            "name": self.choice(NAMES if self.random() < 0.5 else ["Aa", "aa", None]),
            "level": self.maybe(self.choice([4, 6, 8, 8])),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 12
        self.shuffle(rows)
        return rows

    def history(self) -> list[dict]:
        rows = []
        for _ in range(220):
            start = self.choice(HISTORY_DAYS)
            end = self.choice(
                [OPEN_END_DATE, start, self.choice(HISTORY_DAYS), start + timedelta(61)]
            )
            period = {"valid_from": self.maybe(start), "valid_to": self.maybe(end)}
            rows.append(self.some_unit() | period)
        boundaries = [*HISTORY_DAYS[:6], OPEN_END_DATE]
        for i in range(6):
            period = {"valid_from": boundaries[i], "valid_to": boundaries[i + 1]}
            rows.append({"osm_id": f"9{i}0", "name": "Reissued", "level": 8} | period)
        return self.with_repeats(rows)

    def as_text(self, row: dict) -> dict:
        def format_date(day: date | None) -> str | None:
            if self.random() < 0.08:
                return self.choice(INVALID_DATES)
            return "31-12-9999" if day == OPEN_END_DATE else day and day.isoformat()

        start = format_date(row["valid_from"])
        end = format_date(row["valid_to"])
        if self.random() < 0.25:
            start, end = end, start
        level = self.choice(
            [str(row["level"])] * 30 + ["8.0", " 9", "08", "100", "٨", None]
        )
        return row | {"level": level, "valid_from": start, "valid_to": end}

    def delivered(self, unit: dict) -> dict:
        row = {
            ancestor_column(level): self.maybe(self.some_id(), 0.85)
            for level in (2, 3, 7)
        }
        row[ancestor_column(self.choice([4, 5, 6, 8, 9, 10]))] = unit.get("par_osm_id")
        level = unit["level"]
        return row | {
            "osm_id": unit["osm_id"],
            "name": unit["name"],
            "name_en": self.maybe(self.choice(NAMES), 0.7),
            "level": level if level and self.random() < 0.7 else self.randint(2, 10),
        }

    def delivery_from(self, history: list[dict]) -> list[dict]:
        current_rows = [row for row in history if row["valid_to"] == OPEN_END_DATE]
        sampled_rows = [row for row in current_rows if self.random() < 0.7]
        units = sampled_rows + [self.some_unit() for _ in range(25)]
        return self.with_repeats([self.delivered(unit) for unit in units])

    def long_chain(self) -> list[dict]:
        """Return a parent chain of twelve units that leads into a nine-unit cycle."""
        return [
            {
                "osm_id": f"5{n:02}",
                "admin_l6d": f"5{n + 1 if n < 20 else 12:02}",
                "level": 8,
            }
            for n in range(21)
        ]

    def mutated(self, delivery: list[dict], sample_fraction=0.85) -> list[dict]:
        sampled_rows = [row for row in delivery if self.random() < sample_fraction]
        return sampled_rows + [self.delivered(self.some_unit()) for _ in range(8)]

    def level_files(self, delivery: list[dict]) -> tuple[list[dict], list[dict]]:
        def format_csv_field(text: str | None) -> str:
            text = text or ""
            if ";" in text or '"' in text or self.random() < 0.2:
                return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
            return text

        delivery = delivery + [
            {"osm_id": f"8{i:02}", "name": name, "level": level}
            for i, name in enumerate(NAMES)
            for level in (6, 8)
        ]
        files, lines = [], []
        for level in ALL_LEVELS:
            columns = [
                "osm_id",
                "name",
                "spare",
                "spare",
                *map(ancestor_column, ALL_LEVELS),
            ]
            columns = self.sample(columns, len(columns)) if level != 7 else columns[1:6]
            name = f"admin_lev{level}.txt"
            files.append({"file_name": name, "header": ";".join(columns).upper()})
            for row in (row for row in delivery if row["level"] == level != 3):
                fields = [format_csv_field(row.get(column)) for column in columns] + [
                    "x",
                    "",
                ]
                n_fields = self.choice([len(columns)] * 12 + [1, 5, len(columns) + 2])
                lines.append((name, ";".join(fields[:n_fields])))
            lines += [(name, line) for line in ("", "  ", ";", '""') if level % 2 == 0]
        lines.append(("unlisted.txt", "1;2"))
        return files, [
            {"line_id": i, "file_name": name, "line": line}
            for i, (name, line) in enumerate(lines)
        ]

    def series(self, delivery: list[dict]) -> list[dict]:
        rows = []
        for day in DELIVERY_DAYS:
            midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
            delays = (
                [0, 60, 86_399, 86_399, 86_400, 2_000_000]
                if day.day != 2
                else [900_000]
            )
            for row in self.mutated(delivery, 0.3 if day.day == 10 else 0.9):
                received_at = midnight + timedelta(seconds=self.choice(delays))
                rows.append(row | {"extract_date": day, "received_at": received_at})
        excluded_level_row = {
            "osm_id": "1",
            "level": 7,
            "extract_date": date(2024, 7, 15),
        }
        return [
            *rows,
            excluded_level_row | {"received_at": datetime(2024, 7, 15, tzinfo=UTC)},
        ]

    def changes(self) -> list[dict]:
        rows = []
        for change_id in self.sample(range(1000), 400):
            changed_at = datetime(
                2024, 6, self.choice([15, 16, 20]), 23, tzinfo=UTC
            ) + timedelta(
                minutes=self.choice([0, 15, 30, 60, 90, 150]),
                microseconds=self.choice([0, 0, 1]),
            )
            edit = {
                "change_id": change_id,
                "op": self.choice(["upsert"] * 14 + ["delete"] * 4 + ["UPSERT", None]),
                "editor_id": self.maybe(self.randint(1, 4), 0.2),
                "changed_at": self.maybe(changed_at),
                "received_at": changed_at
                + timedelta(seconds=self.choice([1, 3600, 3601, 700_000])),
            }
            rows.append(self.some_unit() | edit)
        return rows

    def registrations(self) -> list[dict]:
        return [
            {
                "registration_id": i,
                "osm_id": self.maybe(
                    self.choice([self.some_id()] * 9 + [f"x{i % 30}"]), 0.3
                ),
                "place_name": self.choice(NAMES),
                "event_date": self.maybe(
                    self.choice([*HISTORY_DAYS, date(2019, 1, 1)]), 0.1
                ),
                "persons": self.maybe(self.randint(-2, 5), 0.2),
                "received_at": datetime(2024, 6, self.randint(1, 30), tzinfo=UTC),
            }
            for i in range(500)
        ]

    def pairs(self) -> list[dict]:
        return [
            {
                "pair_id": pair_id,
                "old_osm_id": self.some_id(),
                "new_osm_id": self.choice([*IDS, "unknown"]),
                "same_place": self.maybe(self.randint(0, 1), 0.2),
            }
            for pair_id in range(80)
        ]
