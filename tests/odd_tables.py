"""Edge-case tables that satisfy only the few constraints guaranteed by real input.

All names and corrupted text are synthetic test data.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

HEADER = "Fecha,Localidad,Plataforma,Dispositivo,Sistema Operativo,Conexion Exitosa"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FITS, _TOO_LONG = "𝄞" * 255, "x" * 256
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    'q"q',
    "a\\",
    "#c",
    "a\nb",
    "c\r",
    "～",
    "😀",
    _FITS,
    _TOO_LONG,
]
_EDGE_CASE_DATES = [
    None,
    "2024-1-5",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2024-01-05\n",
    " 2024-01-05",
    "2024-01-05T",
    "2024-01",
    "٢٠٢٤-01-05",
    "",
]
_EDGE_CASE_PLACES = [
    None,
    "",
    ", ",
    "Salta",
    "Colón",
    "Salta,Salta",
    "a, b, c",
    "a,, b,",
    ", Salta",
    "salta, Salta",
    f"{_FITS}, {_FITS}",
    f"{_TOO_LONG}, Salta",
    _TOO_LONG,
]
_PLACES = [
    (-5, "Salta", "Salta"),
    (3, "Salta", "Salta"),
    (4, " SALTA ", "salta"),
    (7, "Colón", "Entre Ríos"),
    (8, "COLÓN", "Entre  Ríos"),
    (9, "Colón", "Buenos Aires"),
    (10, "Colon", "Buenos Aires"),
    (11, "Colo", "Buenos Aires"),
    (12, None, "Salta"),
    (13, None, "Salta"),
    (14, "Salta", None),
    (15, "", ""),
    (16, "a", ""),
    (20, _TOO_LONG, "Salta"),
]
_PLATFORMS = [
    (1, "A", "1"),
    (2, "A", "0"),
    (4, "B", None),
    (5, None, "1"),
    (6, "～", "1"),
]
_PLATFORMS += [(7, "😀", _TOO_LONG), (8, "", "1"), (9, "unused", "1")]
_DEVICES = [
    (2, "TV", None),
    (3, "TV", "OS"),
    (5, "Stick", "OS"),
    (6, None, "os"),
    (7, "NA", ""),
]
_DAYS = [(9, 5, 1, 2024, 1), (4, 5, 1, 2024, 1), (5, 1, 5, 2021, 2), (6, 1, 8, 2021, 3)]
_DAYS += [(7, 1, 11, 2021, 4), (8, 29, 2, 2024, None), (1, None, None, None, None)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        "intentos": _generate_log(rng),
        "lineas_csv": _generate_csv_lines(rng),
        "ubicacion": _PLACES,
        "plataforma": _PLATFORMS,
        "dispositivo": _DEVICES,
        "tiempo": _DAYS,
        "consumo": _generate_facts(rng),
        "extracto": _generate_staged_rows(rng),
        "ubicacion_nueva": _generate_incoming_places(rng),
    }


def _sample_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_raw_values(rng: Random, edge_case_rate: float) -> tuple:
    start = rng.choice([date(2023, 3, 28), date(2023, 12, 27), date(2024, 6, 27)])
    day = start + timedelta(days=rng.randrange(9))
    platform = _sample_with_edge_cases(
        rng, ["A", "A", "B", "C"], _EDGE_CASE_NAMES, edge_case_rate
    )
    places = ["Salta, Salta"] * 4 + [
        "Colón, Entre Ríos",
        f"Villa {rng.randrange(9)}, Chaco",
    ]
    return (
        _sample_with_edge_cases(
            rng, [day.isoformat()], _EDGE_CASE_DATES, edge_case_rate
        ),
        _sample_with_edge_cases(rng, places, _EDGE_CASE_PLACES, edge_case_rate),
        platform,
        _sample_with_edge_cases(
            rng, ["TV", "TV", "Stick", "Box"], _EDGE_CASE_NAMES, edge_case_rate
        ),
        _sample_with_edge_cases(
            rng, ["OS", "os", "Other"], _EDGE_CASE_NAMES, edge_case_rate
        ),
        _sample_with_edge_cases(
            rng, [0, 0, 0, 1] if platform == "A" else [0, 1], [None, 2, -1]
        ),
    )


def _generate_log(rng: Random) -> list[tuple]:
    """Generate log rows whose sequence numbers are independent of delivery order.

    Sequence numbers are dense around zero and span the full 64-bit range.
    """
    seq_numbers = [*range(-400, 400), -(2**63), 2**63 - 1, 2**63 - 2]
    seq_numbers += [rng.randrange(-(2**62), 2**62) for _ in range(700)]
    rng.shuffle(seq_numbers)
    deliveries = [date(2023, 4, 1) + timedelta(days=33 * index) for index in range(14)]
    return [
        (seq, rng.choice(deliveries), *_generate_raw_values(rng, 0.1))
        for seq in seq_numbers
    ]


def _fact_key(rng: Random, edge_case_rate: float) -> tuple:
    """Sample one foreign key per dimension, some of which may be null or orphaned.

    Orphaned keys use max(id) + 1, the id that a naive load would assign to a new member.
    """
    return tuple(
        _sample_with_edge_cases(
            rng, [row[0] for row in rows[:-1]], [None, max(rows)[0] + 1], edge_case_rate
        )
        for rows in (_DAYS, _PLACES[:9], _PLATFORMS, _DEVICES)
    )


def _generate_measure(rng: Random) -> int | None:
    return _sample_with_edge_cases(rng, list(range(13)), [None, None, -3, 2**40])


def _generate_facts(rng: Random) -> list[tuple]:
    keys = [_fact_key(rng, 0.04) for _ in range(500)] + [(4, -5, 1, 2)] * 3
    keys += [(5, place[0], 4, 5) for place in _PLACES]
    ids = [2**53 + 1, *rng.sample(range(-100, 2000), len(keys) - 1)]
    return [
        (row_id, *key, _generate_measure(rng), _generate_measure(rng))
        for row_id, key in zip(ids, keys)
    ]


def _generate_staged_rows(rng: Random) -> list[tuple]:
    """Generate rows from interleaved extracts. Only the last two extracts have invalid keys."""
    rows = []
    for row_id in rng.sample(range(-50, 900), 400):
        extract_id = rng.randrange(6)
        key = _sample_with_edge_cases(
            rng, [_fact_key(rng, 0.05 * (extract_id > 3))], [(4, -5, 1, 2)]
        )
        _, city, province = rng.choice(_PLACES)
        attributes = (
            rng.choice(_EDGE_CASE_NAMES),
            city,
            province,
            rng.randint(1, 4),
            "A",
        )
        rows.append(
            (
                row_id,
                extract_id,
                *attributes,
                rng.randrange(9),
                _generate_measure(rng),
                *key,
            )
        )
    return rows


def _generate_incoming_places(rng: Random) -> list[tuple]:
    names = [
        "Salta",
        "Colón",
        "Entre Ríos",
        "Jujuy",
        "Tandil",
        "Chaco",
        None,
        "",
        _TOO_LONG,
    ]
    ids = [None, *range(60)]
    rows = [(rng.choice(ids), rng.choice(names), rng.choice(names)) for _ in range(70)]
    return rows + rows[:5] + [(None, "Jujuy", "Jujuy")] * 2


def _format_csv_record(values: tuple) -> str:
    fields = [
        "" if value is None else str(value).replace('"', '""') for value in values
    ]
    return ",".join(f'"{field}"' for field in fields)


def generate_csv_files(seed: int = 7) -> dict[str, list[str]]:
    """Generate the lines of valid, malformed and duplicate CSV files, keyed by file name.

    Some file names are edge cases for path handling.
    """
    rng = Random(seed)

    def generate_records(count: int, edge_case_rate: float = 0.0) -> list[str]:
        return [
            _format_csv_record(_generate_raw_values(rng, edge_case_rate))
            for _ in range(count)
        ]

    valid_line = '2024-1-5,"Salta, Salta",A,TV 43",OS,1'
    sent_records = generate_records(12)
    file_names = [
        "a.csv",
        "B.csv",
        "_c.csv",
        ".d",
        "e f+g%41.csv",
        "h/i=j:[k]*.csv",
        "ñ😀.csv",
        "7",
        "",
    ]
    return {
        **{name: [HEADER, *generate_records(25)] for name in file_names},
        "sent.csv": [HEADER, *sent_records],
        "sent again.csv": [HEADER, "", *reversed(sent_records), "  "],
        "sent doubled.csv": [HEADER, *sent_records, sent_records[0]],
        "sent otherwise doubled.csv": [HEADER, *sent_records, sent_records[1]],
        "marked.csv": [BYTE_ORDER_MARK + HEADER, valid_line],
        "marked late.csv": ["", " ", BYTE_ORDER_MARK + HEADER, valid_line],
        "reordered.csv": [
            '"Conexion Exitosa",Nota,Fecha,Fecha,Localidad,Plataforma,Dispositivo,'
            "Sistema Operativo",
            'TRUE,"a, ""b""",2024-04-01,ignored,"Tandil, Buenos Aires", A ,"NA",null',
            'fAlSe,,2024-04-01,,"Tandil, Buenos Aires",A,TV',
            "-0.0,,,,Tandil",
            "000000001",
            ",,,,,,,",
        ],
        "header only.csv": [HEADER],
        "blank.csv": ["", "   "],
        "blank too.csv": [" "],
        "short header.csv": [HEADER.replace("Plataforma,", ""), valid_line],
        "broken header.csv": [f'{HEADER},"Nota', valid_line],
        "spaced header.csv": [HEADER.replace(",", ", "), valid_line],
        "dirty.csv": [HEADER, *generate_records(60, edge_case_rate=0.2)],
        **{
            f"one bad record {index}.csv": [HEADER, valid_line, "", line, valid_line]
            for index, line in enumerate(
                [
                    HEADER,
                    "\t",
                    f"{valid_line},",
                    f"{valid_line}\r",
                    f"{valid_line}\n{valid_line}",
                    f"{valid_line}.5",
                    f"{valid_line}234567890",
                    '2024-1-5,"Salta, Salta,A',
                    '2024-1-5,"Salta" ,A',
                    '2024-1-5,"a, b, c"',
                    "2024-02-30",
                ]
            )
        },
    }


def _generate_csv_lines(rng: Random) -> list[tuple]:
    """Interleave lines from the generated CSV files, preserving the order within each file."""
    files = generate_csv_files(rng.randrange(100))
    source_files = [name for name, lines in files.items() for _ in lines]
    rng.shuffle(source_files)
    line_iterators = {name: iter(lines) for name, lines in files.items()}
    return [
        (3 * index - 50, name, next(line_iterators[name]))
        for index, name in enumerate(source_files)
    ]
