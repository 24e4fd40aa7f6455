"""Generate a small edge-case league with skewed teams, hot name keys and boundary values.

All names, teams and lines are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.model.rules import COLUMNS, FEET, POSITIONS

EDGE_CASE_NAMES = [
    *(
        "",
        " ",
        "a",
        "b",
        "ab",
        "aab",
        "ba",
        "NULL",
        "\\N",
        "#1",
        "back\\slash\\",
        '"',
        '""',
    ),
    *(
        "José Núñez",
        "jose  nunez ",
        "Jose\u0301\u00a0Nu\u0301ñez",
        "JOSÉ\tNÚÑEZ",
        "Ｊose Nunez",
    ),
    *(
        'Ana "La Zurda"; hija',
        "two\nlines",
        "cr\rand\r\nlf\r",
        "\ufeffmark",
        "nul\x00inside",
    ),
    *("𝒜𝒷𝒸", "𝒜𝒷", "Иван Ёлкин", "한국", "long " * 90),
]
EDGE_CASE_TEAMS = [
    *(
        None,
        "",
        " ",
        "Sin club",
        "Peña Sur",
        "pena  sur",
        "PEN\u0303A SUR",
        'Club; "B"',
    ),
    *(
        "😀 United",
        "\uffee United",
        "A name that is longer than the label column",
        "x\ny",
    ),
]
EDGE_CASE_FIELDS = {
    "nombre": ["", '""', 'mid"dle;"quote', 'a""b'],
    "posicion": ["", "portero", " Portero", "Libero", '"Pi"vote'],
    "edad": [
        "",
        "0",
        "100",
        "25.0",
        '""',
        " +25 ",
        "\t25",
        "٢٥",
        "2147483648",
        "0" * 30 + "7",
    ],
    "altura": [
        "1,85",
        "10",
        "9.995",
        "2.995",
        "0.004",
        ".5",
        "1.",
        "185e-2",
        "1.8f",
        "1.855",
    ],
    "pie": ["Derecho", '""', "derecho "],
    "fichado": [
        *(
            "31/02/2022",
            "07/22/2022",
            "22/07/22",
            " 1.8-2022 ",
            "2022/08/01",
            "2022-8-1",
            '""',
        ),
        *(
            "05/05/2023",
            "01/01/0000",
            "10/10/1582",
            "2022-08-01 x",
            "29/2/2024",
            "31/12/9999",
        ),
    ],
    "valor_mercado": [
        *(
            "-0.004",
            "-0.005",
            "NaN",
            "Infinity",
            "1e13",
            "9999999999999.994",
            "0e50",
            "1e-999999",
        ),
        *("1e999999", "1_000", "1e", ".", "1.5E+3", "5\n"),
    ],
}
EDGE_CASE_LINES = [
    "",
    " ",
    ";" * 8,
    ";" * 9,
    'open;"quote;;;;;;;',
    "\ufeff;Pivote;20;;;;;;Return\r",
]
POLICIES = {
    "overlapping": {
        "portero": [1, 13, 1],
        "pivote": [99, 14, 1],
        "libero": [5],
        "defensa": [],
    },
    "bare": {"nobody": []},
    "with null": {"portero": [1], "pivote": [None]},
    "out of range": {"portero": [100]},
}
CUTOFFS = [
    *(
        "22/07/2022",
        "2022-7-22",
        "23.07.2022",
        " 1-9-2022 ",
        "01/01/1890",
        "01/01/2101",
    ),
    *("31/04/2022", "08/25/2022", "", None),
]
START = datetime(2024, 3, 30)


class _LeagueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.stored = EDGE_CASE_NAMES + [f"Stored {index}" for index in range(620)]
        self.unknown = [f"New {index}" for index in range(260)] + [
            "aa",
            "𝒜𝒸",
            "Stored 1x",
            "c",
        ]

    def sometimes(self, default, *alternatives, share=0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def numbered(self, rows):
        """Assign each row a unique, random ``seq`` value, which may be negative."""
        seqs = self.random.sample(range(-(10**4), 10**4), len(rows))
        return [row | {"seq": seq} for row, seq in zip(rows, seqs)]

    def feed(self, rows):
        """Add ``seq`` and ``sent_at``, using six-hour steps so many rows are exactly a day apart."""
        base_times = [
            START + timedelta(hours=6 * self.random.randrange(24)) for _ in rows
        ]
        timestamps = [
            time + timedelta(microseconds=self.sometimes(0, 1)) for time in base_times
        ]
        return self.numbered(
            [row | {"sent_at": time} for row, time in zip(rows, timestamps)]
        )

    def team(self):
        default = self.random.choices(
            ["Full", "Tight A", "Tight B", "Tight C"], [7, 2, 2, 2]
        )[0]
        return self.sometimes(default, *EDGE_CASE_TEAMS, share=0.25)

    def value(self):
        default = Decimal(self.random.randrange(8)) * Decimal("1000.25")
        return self.sometimes(
            default, None, None, Decimal("9999999999999.99"), share=0.15
        )

    def player(self, name):
        signing_date = date(2022, 7, 15) + timedelta(days=self.random.randrange(70))
        height = Decimal(self.random.randrange(170, 195)) / 100
        return {
            "nombre": name,
            "posicion": self.sometimes(
                self.random.choice(POSITIONS), " PORTERO ", "Libero"
            ),
            "edad": self.random.randrange(1, 100),
            "altura": self.sometimes(height, None, Decimal("0.01"), Decimal("2.99")),
            "pie": self.sometimes(self.random.choice(FEET), None, None, ""),
            "fichado": self.sometimes(
                signing_date, None, date(1900, 1, 1), date(2099, 12, 31)
            ),
            "equipo_anterior": self.sometimes(None, *EDGE_CASE_TEAMS[:6], "Elsewhere"),
            "valor_mercado": self.value(),
            "equipo": self.team(),
        }

    def shirt_numbers(self, players):
        """Yield each team's numbers from 99 down, with gaps, duplicates and out-of-range values."""
        team_offsets = {}
        for player in players:
            team_offsets[player["equipo"]] = offset = (
                team_offsets.get(player["equipo"], -1) + 1
            )
            number = self.sometimes(
                99 - offset % 99, *[None] * 6, 0, 150, 1, 7, 9, 12, share=0.2
            )
            if number is not None:
                yield {"jugador": player["nombre"], "dorsal": number}
        yield {"jugador": "Nobody", "dorsal": 4}

    def insert(self):
        name = self.sometimes(self.random.choice(self.unknown), "New 0", share=0.3)
        row = self.player(self.sometimes(name, *self.stored[:40], share=0.05))
        defects = [
            {"nombre": None},
            {"posicion": None, "edad": None},
            {"edad": 0},
            {"edad": 100},
        ]
        defects += [{"altura": Decimal("3.00")}, {"valor_mercado": Decimal("-0.01")}]
        return row | self.sometimes({}, *defects)

    def request(self, unnumbered):
        names = self.random.choice(
            [unnumbered, unnumbered, self.stored, self.unknown, ["New 0"]]
        )
        return {
            "jugador": self.sometimes(
                self.random.choice(names), None, *self.unknown[-4:]
            ),
            "dorsal": self.sometimes(
                self.random.randrange(1, 16), None, 0, 100, 150, 99
            ),
        }

    def scout_report(self, players):
        """Return a noisy copy of an existing player, with up to three typos in the name."""
        row = self.random.choice(
            self.sometimes(players, players[: len(EDGE_CASE_NAMES)], share=0.4)
        )
        name = list(row["nombre"])
        for _ in range(self.random.choice([0, 0, 1, 2, 3])):
            pos = self.random.randrange(len(name) + 1)
            name[pos : pos + self.random.randrange(2)] = self.random.choice(
                ["", "7", "É", "😀"]
            )
        changes = [{"edad": row["edad"] + delta} for delta in (1, 2, 100)]
        changes += [
            {"altura": (row["altura"] or 1) + Decimal(cm) / 100} for cm in (-2, 3, 300)
        ]
        changes += [{"pie": foot} for foot in (*FEET, "both")] + [
            dict.fromkeys(COLUMNS[1:])
        ]
        changes += [
            {"nombre": None},
            {"equipo": self.team(), "valor_mercado": Decimal(-1)},
        ]
        return row | {"nombre": "".join(name)} | self.sometimes({}, *changes, share=0.7)

    def transfer(self):
        name = self.sometimes(self.random.choice(self.stored[:200]), "a", share=0.3)
        signing_date = date(2023, 12, 15) + timedelta(days=self.random.randrange(30))
        return {
            "nombre": self.sometimes(name, None, "New 1", share=0.05),
            "fichado": self.sometimes(signing_date, None, date(1960, 1, 1)),
            "equipo": self.sometimes(self.team(), "Founded Later"),
            "valor_mercado": self.sometimes(self.value(), None, share=0.4),
        }

    def line(self, name, team, is_dirty):
        row = self.player(name) | {
            "posicion": self.random.choice(POSITIONS),
            "equipo": team,
        }
        fields = {
            column: _format_csv_field(value)
            for column, value in (row | {"pie": None}).items()
        }
        for column, raw_values in EDGE_CASE_FIELDS.items():
            fields[column] = self.sometimes(
                fields[column], *raw_values, share=0.3 * is_dirty
            )
        line = ";".join(fields[column] for column in COLUMNS)
        return self.sometimes(line, *EDGE_CASE_LINES, share=0.1 * is_dirty)

    def roster_lines(self):
        """Yield lines of files that share player names and compete for a few teams' numbers."""
        for index in range(30):
            is_dirty, size = index % 6 == 0, self.random.choice([0, 3, 8, 25, 40])
            names = [
                f"File {index} row {row}" for row in range(70 if is_dirty else size)
            ]
            names += [
                f"Shared {self.random.randrange(14)}"
                for _ in range(min(size, index % 3))
            ]
            names += self.sometimes([], [self.random.choice(self.stored)])
            team = self.random.choice(["Tight A", "Tight B", "Fresh", "Fresh"])
            lines = [
                self.line(name, self.sometimes(team, *EDGE_CASE_TEAMS), is_dirty)
                for name in names
            ]
            line_no = self.sometimes(0, 3)
            for line in [
                self.sometimes("\ufeffnombre;posicion", "", share=0.3),
                *lines,
            ]:
                line_no += self.sometimes(1, 2, 40)
                yield {"file_id": 7 * index - 20, "line_no": line_no, "line": line}


def _format_csv_field(value) -> str:
    if isinstance(value, date):
        return f"{value.day}/{value.month}/{value.year}"
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if value == "" or set(text) & set(';"')
        else text
    )


def odd_league(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    league = _LeagueGenerator(seed)
    players = league.numbered([league.player(name) for name in league.stored])
    numbers = list(league.shirt_numbers(players))
    unnumbered = sorted(set(league.stored) - {row["jugador"] for row in numbers})
    inserts = [league.insert() for _ in range(600)]
    transfers = league.feed([league.transfer() for _ in range(500)])
    return {
        "players": players,
        "shirt_numbers": numbers,
        "roster_lines": list(league.roster_lines()),
        "player_inserts": league.feed(inserts + inserts[:20] + players[30:35]),
        "number_requests": league.feed(
            [league.request(unnumbered) for _ in range(500)]
        ),
        "transfers": transfers + transfers[:30],
        "number_policies": [
            {"policy_name": name, "posicion": position, "preferred": numbers}
            for name, preferences in POLICIES.items()
            for position, numbers in preferences.items()
        ],
        "report_cutoffs": [
            {"cutoff_id": index, "dia": day} for index, day in enumerate(CUTOFFS)
        ],
        "scout_reports": league.numbered(
            [league.scout_report(players) for _ in range(250)] * 2
        ),
    }
