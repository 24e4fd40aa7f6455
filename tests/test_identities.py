"""Entity resolution tests for spelling variants and namesakes. All people are fictional."""

import random
from datetime import date, datetime
from decimal import Decimal

from kitroom.plans.audits import resolve_player_identities
from tests.model.rules import drop_nulls, group_by
from tests.support import (
    line,
    load_tables,
    player,
    rows_of,
    sample_dir,
    values,
    write_tables,
)

SENT_AT = datetime(2024, 1, 1)
NAME = "José Núñez Prado"


def test_links_name_variants_and_transfers_but_not_namesakes_or_siblings(
    spark, tmp_path
):
    transferred = dict(
        edad=26, fichado=date(2023, 9, 1), equipo_anterior="Norte", equipo="Sur"
    )
    namesake = dict(
        posicion="Portero", edad=31, altura=Decimal("1.95"), fichado=date(2015, 1, 1)
    )
    inserts = [
        player(1, nombre="jose  nunez prado"),
        player(2, nombre="Núñez Prado, José", edad=None),
        player(3, nombre="José Núñez Pardo"),
        player(4, nombre=NAME, **transferred),
        player(5, nombre=NAME, **namesake),
        player(6, nombre="Mateo Núñez Prado"),
        player(7, nombre=None),
        player(8, nombre=None),
    ]
    lines = enumerate(["header", line("Jos Núñez Prado", "Este"), "malformed"], start=1)
    data_dir = write_tables(
        tmp_path,
        players=[player(1, nombre=NAME)],
        player_inserts=[insert | {"sent_at": SENT_AT} for insert in inserts],
        roster_lines=[
            {"file_id": 9, "line_no": line_no, "line": text} for line_no, text in lines
        ],
    )
    clusters = group_by(
        rows_of(resolve_player_identities(spark, data_dir)), "person_id"
    )
    assert sorted(row["record_id"] for row in clusters.pop("player_inserts:1")) == [
        *(f"player_inserts:{seq}" for seq in (1, 2, 3, 4)),
        "players:1",
        "roster_lines:9:2",
    ]
    assert {person_id: rows[0]["records"] for person_id, rows in clusters.items()} == {
        f"player_inserts:{seq}": 1 for seq in (5, 6, 7, 8)
    }


def test_links_injected_name_variants_but_not_injected_namesakes(spark, tmp_path):
    rng = random.Random(5)
    players = load_tables(sample_dir())["players"]

    def perturb(name):
        pos = rng.choice([pos for pos, letter in enumerate(name) if letter.isalpha()])
        prefix, suffix = name[:pos], name[pos:]
        return rng.choice([name.upper(), prefix + suffix[1:], prefix + "x" + suffix])

    complete = drop_nulls(players, "altura", "fichado")
    variants = [
        row | {"nombre": perturb(row["nombre"]), "equipo": "Moved"}
        for row in complete[:300]
    ]
    namesakes = [
        other | {"nombre": row["nombre"], "seq": row["seq"]}
        for row, other in zip(complete[300:600], rng.sample(complete[:300], 300))
    ]
    inserts = [row | {"sent_at": SENT_AT} for row in variants + namesakes]
    data_dir = write_tables(tmp_path, players=players, player_inserts=inserts)
    person_ids = dict(
        resolve_player_identities(spark, data_dir)["record_id", "person_id"].collect()
    )

    def compute_match_rate(rows):
        pairs = [
            (f"players:{row['seq']}", f"player_inserts:{row['seq']}") for row in rows
        ]
        return sum(
            person_ids[left] == person_ids[right] for left, right in pairs
        ) / len(rows)

    assert compute_match_rate(variants) >= 0.98
    assert compute_match_rate(namesakes) <= 0.02


def test_namesakes_with_conflicting_heights_are_not_linked(spark, tmp_path):
    def make_row(seq, height, previous_team="Sur", **overrides):
        fields = dict(
            altura=height and Decimal(height),
            equipo_anterior=previous_team,
            equipo=str(seq),
        )
        fields |= {"nombre": NAME, "fichado": date(2020, 1, seq), "sent_at": SENT_AT}
        return player(seq, **fields | overrides)

    inserts = [
        *(
            make_row(1, "1.62"),
            make_row(2, "1.64"),
            make_row(3, "2.01"),
            make_row(4, None),
        ),
        make_row(5, "1.62", "Sin club", nombre="Juan Pérez"),
        make_row(6, "2.01", "Sin club", nombre="Juan Pérez"),
        make_row(7, None, "Sin club", nombre="Juan Pérez"),
    ]
    resolved_df = resolve_player_identities(
        spark, write_tables(tmp_path, player_inserts=inserts)
    )
    person_ids = values(resolved_df, "person_id", order="record_id")
    assert person_ids == [f"player_inserts:{seq}" for seq in (1, 1, 3, 3, 5, 6, 7)]


def test_transitive_matches_do_not_link_conflicting_heights(spark, tmp_path):
    chain = [("Juan Perez", height) for height in range(160, 201, 4)]
    namesakes = [
        ("Ana Prado", height)
        for height in (170, 172, 172, 172, 174, 178, 180, 180, 180)
    ]
    profiles = [*chain, *namesakes, ("ANA  PRADO", 171), ("Ana Prado", None)]
    inserts = [
        player(
            seq, nombre=name, altura=height and Decimal(height) / 100, sent_at=SENT_AT
        )
        for seq, (name, height) in enumerate(profiles)
    ]
    resolved_df = resolve_player_identities(
        spark, write_tables(tmp_path, player_inserts=inserts)
    )
    clusters = [
        [profiles[int(row["record_id"].partition(":")[2])] for row in records]
        for records in group_by(rows_of(resolved_df), "person_id").values()
    ]
    heights = [
        sorted({height for _, height in cluster if height}) for cluster in clusters
    ]
    assert all(
        cluster_heights[-1] - cluster_heights[0] <= 4 for cluster_heights in heights
    )
    assert (
        len(heights) == 6 + 2
        and [170, 171, 172, 174] in heights
        and [178, 180] in heights
    )
