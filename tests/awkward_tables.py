"""Generate small input tables with a high rate of edge cases.

All data is synthetic, and much of it is deliberately malformed. Codes, dates and times are drawn from small
domains so that duplicates, ties, null keys and boundary values occur frequently.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from cotejo.schemas import PORTAL_FIELDS


def _date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(num_days)]


DAYS = [
    *_date_range(date(2015, 12, 30), 5),
    *_date_range(date(2019, 12, 30), 4),
    date(2020, 2, 29),
    *_date_range(date(2023, 12, 18), 30),
]
FUNDS = [1, 10, 11, 12, 13, 5_000_000_000]
CLASSES = [None, 99, 100, 399, 400, 650, 899]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "-3", "10", "10.000001", "20", "21", "4.9", "1234567890123.456789"],
    ),
]
NAMES = [
    None,
    "",
    "Ñandú S.A.",
    "ÑANDU  s.a. ",
    "N\u0303andu\u0301 S.A.",
    'a|"b"\\\r\n',
    "Øre\t",
    "Ore",
]
INSTITUTIONS = {
    1: (5, 7),
    2: (5, 7),
    3: (5, 7),
    4: (5, 300),
    5: (None, 7),
    6: (-1, None),
    7: (14, 2),
}
BAD_BODIES = [
    None,
    "",
    "{}",
    "[1]",
    "[{}, null]",
    "[[]]",
    "[{}] x",
    "[]]",
    "[{'a': 1}]",
    '[{"a": "b',
    "null",
    "[],[]",
]
HOLIDAYS = (
    [date(2024, 1, day) for day in (1, 1, 6, 8, 19, 26)]
    + _date_range(date(2023, 12, 21), 6)
    + [date(2016, 1, 1)]
)


def _random_timestamp(rng: Random, day: date) -> datetime:
    delay = timedelta(
        days=rng.choice([-1, 1, 1, 1, 4, 4, 14]), minutes=rng.choice([0, 0, 30, 60, 91])
    )
    return (
        datetime.combine(day, time())
        + delay
        + timedelta(microseconds=rng.random() < 0.1)
    )


def _make_dimensions() -> dict[str, list[dict]]:
    date_rows = [
        {"tie_id": index, "fecha": day, "anno": day.year, "nombre_mes": "mes"}
        for index, day in enumerate(DAYS)
    ]
    date_rows += [
        {"tie_id": 100},
        {**date_rows[-8], "tie_id": 101},
        {**date_rows[-9], "tie_id": -5, "nombre_mes": None},
    ]
    cell_rows = [
        {
            "inm_id": line * 100 + code,
            "tipo_informe": report_type,
            "nivel1": report_code,
            "nivel2": code or None,
            "nivel4": line or None,
        }
        for line, (report_code, report_type) in enumerate(
            [(523, 77), (523, 77), (523, 77), (523, 12), (None, 77)]
        )
        for code in range(20)
    ]
    institution_rows = [
        {
            "ent_id": ent_id,
            "tipo_entidad": institution_type,
            "codigo_entidad": code,
            "nombre_entidad": name,
            "nombre_tipo_entidad": name,
        }
        for (ent_id, (institution_type, code)), name in zip(
            INSTITUTIONS.items(), [NAMES[2], NAMES[2], None, *NAMES[4:]]
        )
    ]
    return {"tiempo": date_rows, "insumos": cell_rows, "entidades": institution_rows}


def _make_registry(rng: Random) -> list[dict]:
    base_keys = [
        (*institution_key, fund)
        for institution_key, fund in product(
            dict.fromkeys(INSTITUTIONS.values()), [*FUNDS, None]
        )
    ]
    successor_codes = rng.sample(range(-20, 20), 40)
    transfer_keys = [
        (20, code, 1000 + index + step)
        for index, code in enumerate(successor_codes)
        for step in (0, 1)
    ]
    boundary_keys = product([-(2**31), 2**31 - 1], [-(2**31), 2**31 - 1], [2**63 - 1])
    return [
        {
            "tipo_entidad": institution_type,
            "codigo_entidad": code,
            "subtipo_patrimonio": rng.choice([1, 1, 1, 1, 2, None]),
            "codigo_patrimonio": fund,
            "nombre_tipo_patrimonio": rng.choice([None, "Fondo "]),
            "estado": rng.choice([None, 1, 2, 3, 4]),
            "cerrado": rng.choice([None, 0, 1, 2]),
            "fecha_hasta_trans": rng.choice([None, date.max, *DAYS[-12::3]]),
        }
        for institution_type, code, fund in [*base_keys, *transfer_keys, *boundary_keys]
        if fund != 13
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3]))
    ]


def _format_randomly(rng: Random, value: object) -> str | None:
    if isinstance(value, date):
        well_formed = [
            f"{value}T00:00:00.000",
            f" {value} ",
            f"{value.day}/{value.month}/{value.year}",
            f"{value}T\n?",
        ]
        malformed = [
            "2023-02-29",
            "31/4/2023",
            f"{value} 00:00",
            f"{value}\n",
            "0000-01-01",
            "2024-1-5",
        ]
    else:
        well_formed = [
            f"{value}",
            f" {value} ",
            f"{value}" if isinstance(value, Decimal) else f"00{value}.00",
        ]
        malformed = [
            "1e3",
            "+5",
            "5.",
            ".5",
            "٥",
            "\t5",
            "5\n",
            "9" * 30,
            "1.0000005",
            "-0.0000005",
        ]
    return rng.choice(
        well_formed if rng.random() < 0.96 else [*malformed, None, "", "  "]
    )


def _make_record(
    rng: Random, day: date, institution_key: tuple, cells: dict[int, object]
) -> dict:
    values = {
        "fecha_corte": day + timedelta(rng.choice([0] * 12 + [-1, 1])),
        "tipo_entidad": institution_key[0],
        "codigo_entidad": institution_key[1],
        "codigo_negocio": cells[3],
        "tipo_participacion": cells[5],
        "valor_unidad": cells[9],
        "valor_fondo": cells[13],
        "numero_inversionistas": rng.choice([cells[14], Decimal(7)]),
    }
    return {
        name: (
            rng.choice(NAMES)
            if data_type == "string"
            else _format_randomly(rng, values.get(name, 1))
        )
        for name, data_type in PORTAL_FIELDS.items()
    }


def _make_filings(rng: Random, date_rows: list[dict]) -> tuple[list[dict], list[dict]]:
    facts, records = [], []
    for date_row, ent_id, line in product(
        [*date_rows, {"tie_id": 999}], [*INSTITUTIONS, 99], range(6)
    ):
        if rng.random() < 0.6:
            continue
        cutoff_date = date_row.get("fecha", DAYS[-1])
        cells = {code: rng.choice(AMOUNTS) for code in range(20)}
        funds = FUNDS if cutoff_date < DAYS[-6] else FUNDS[:3]
        cells |= {
            1: rng.choice([1, 2, 2**31]),
            2: 1,
            3: rng.choice(funds),
            5: rng.choice(CLASSES),
        }
        loaded_at = _random_timestamp(rng, cutoff_date)
        for code in (
            [] if cutoff_date == DAYS[-20] else rng.choice([range(20)] * 15 + [[0, 19]])
        ):
            value = (
                Decimal("10.5")
                if rng.random() < 0.02
                else Decimal("9" * 22) if code == 18 else cells[code]
            )
            facts += [
                {
                    "inm_id": line * 100 + code,
                    "tie_id": date_row["tie_id"],
                    "ent_id": ent_id,
                    "valor": value,
                    "cargado_en": (
                        loaded_at
                        if rng.random() < 0.9
                        else _random_timestamp(rng, cutoff_date)
                    ),
                }
                for _ in range(rng.choice([1] * 30 + [0, 2]))
            ]
        for _ in range(
            0
            if line > 3 or cutoff_date == DAYS[-15]
            else rng.choice([0, 1, 1, 1, 1, 2])
        ):
            record = _make_record(
                rng, cutoff_date, INSTITUTIONS.get(ent_id, (5, 7)), cells
            )
            record |= {
                "registro_id": rng.getrandbits(48),
                "publicado_en": _random_timestamp(rng, cutoff_date),
            }
            records += [record] * rng.choice([1] * 9 + [2])
    return facts, records


def _make_response_body(rng: Random, records: list[dict], page_size: int) -> str:
    json_objects = []
    for record in rng.sample(records, page_size):
        fields = [(name, record[name]) for name in PORTAL_FIELDS if rng.random() < 0.97]
        extra_fields = [
            ("TIPO_NEGOCIO", 3),
            ("tipo_negocio", None),
            ("Nombre_Entidad", {"a": [1, True]}),
            ("otro", 'x":1.5'),
        ]
        fields += rng.sample(
            [*extra_fields, ("valor_fondo", 12345678901.25), ("'", "'")],
            rng.randrange(3),
        )
        json_objects.append(
            "{"
            + ", ".join(
                f"{json.dumps(name)} : {json.dumps(value)}" for name, value in fields
            )
            + "}"
        )
    return f" [{','.join(json_objects)}]\n"


def _make_responses(rng: Random, records: list[dict]) -> list[dict]:
    responses = []
    for query_id in range(40):
        offset = rng.choice([0] * 9 + [2])
        for page_size in [
            *rng.choices([1, 2, 3], k=70 if query_id == 3 else rng.randrange(6)),
            0,
        ]:
            if query_id == 3 or rng.random() < 0.93:
                responses.append(
                    (
                        query_id,
                        offset,
                        200,
                        _make_response_body(rng, records, page_size),
                    )
                )
            if rng.random() < 0.3:
                failure = rng.choice(
                    [(200, rng.choice(BAD_BODIES)), (500, "[]"), (None, "[]")]
                )
                responses.append((query_id, offset, *failure))
            if query_id != 3 and rng.random() < 0.3:
                extra_page_offset = offset + rng.choice([-1, 0, 1])
                responses.append(
                    (
                        query_id,
                        extra_page_offset,
                        200,
                        _make_response_body(rng, records, rng.randrange(3)),
                    )
                )
            offset += page_size
    responses += [
        (40 + index, 0, 200, body) for index, body in enumerate([*BAD_BODIES, "[{}]"])
    ]
    return [
        {
            "pagina_id": page_id,
            **dict(
                zip(
                    ["consulta_id", "desplazamiento", "estado_http", "cuerpo"], response
                )
            ),
            "fecha_inicio": DAYS[0],
            "fecha_fin": DAYS[-1],
            "recibido_en": _random_timestamp(rng, DAYS[-10]),
        }
        for page_id, response in enumerate(rng.sample(responses, len(responses)))
    ]


def _make_terms(rng: Random) -> list[dict]:
    long_chain = {term_id: term_id - 1 for term_id in range(201, 270)}
    cycles = {300: 300, 301: 302, 302: 303, 303: 301, 304: 303}
    random_parents = {
        term_id: rng.choice([None, None, 999, *rng.choices(range(120), k=6)])
        for term_id in range(120)
    }
    return [
        {
            "plazo_id": term_id,
            "ent_id": rng.choice([None, 1, 2]),
            "fecha": rng.choice([None, *DAYS]) if term_id < 200 else DAYS[0],
            "dias": (
                rng.choice([None, -1, *[0, 1, 2, 5] * 3, 300, 2**31 - 1])
                if term_id < 200
                else term_id % 3
            ),
            "fecha_cierre": rng.choice([None, *DAYS]),
            "plazo_previo_id": parent_id,
        }
        for term_id, parent_id in {
            **random_parents,
            200: None,
            **long_chain,
            **cycles,
        }.items()
    ]


def _make_summary_text(rng: Random) -> str | None:
    def weighted_choice(common_values: list, rare_values: list):
        return rng.choice(rare_values if rng.random() < 0.06 else common_values)

    texts = ["", "a", " a ", 'a"b', '""', '"a|\r\n""b"""', '"x\nz|1|y"', "a\\", "a\rb"]
    counts = weighted_choice(
        [["0", "00.0", "3.0", "007", '"12"']], [["", "-1", "3.00", " 3"]]
    )
    header = weighted_choice(
        ["Observacion|Cantidad|Ruta", 'OBSERVACION|"cantidad"|RUTA'],
        ["Observacion;Cantidad;Ruta", ""],
    )
    records = [
        "|".join(
            [
                weighted_choice(texts, ['"a"b', "a|b"]),
                rng.choice(counts),
                rng.choice(texts),
            ]
        )
        for _ in range(weighted_choice([3], [2, 4]))
    ]
    content = rng.choice(["\n", "\r\n", "\n\r\n"]).join([header, *records])
    return weighted_choice(
        [rng.choice(["", "﻿", "﻿\n"]) + content + rng.choice(["", "\n", "\r\n\n"])],
        [None, ""],
    )


def _make_summaries(rng: Random) -> list[dict]:
    rows = []
    for file_id in range(200):
        day = rng.choice(DAYS[-30:])
        report_code = rng.choice(["600", "0600", "601", "7", "8", "9", "x", "9" * 12])
        directory = f"out/F-{report_code}/{day:%Y/%m}_Mes/{rng.choice([day.day] * 20 + [32]):02d}"
        path = f"{directory}/{rng.choice(['Summary.txt'] * 20 + ['Summary.txt.bak', 'summary.txt', 'x/Summary.txt'])}"
        written_at = datetime(2024, 2, rng.choice([1, 2]))
        path = path.replace("/", rng.choice("/\\"))
        rows.append(
            {
                "archivo_id": file_id,
                "ruta": path,
                "contenido": _make_summary_text(rng),
                "escrito_en": written_at,
            }
        )
    return rows


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng, dimensions = Random(seed), _make_dimensions()
    facts, records = _make_filings(rng, dimensions["tiempo"])
    return {
        **dimensions,
        "insumo_entidad": facts,
        "registros_api": records,
        "patrimonios_autonomos": _make_registry(rng),
        "paginas_api": _make_responses(rng, records),
        "festivos": [{"fecha": day} for day in HOLIDAYS],
        "plazos": _make_terms(rng),
        "resumenes": _make_summaries(rng),
    }
