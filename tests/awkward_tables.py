"""Generates a small dataset in which nearly every value is an edge case.

All data is synthetic, including the deliberately corrupted CSV, JSON and log text. Values are sampled from
short lists to produce duplicate keys, frequent ties and skew (one value fills a third of a column).
"""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hiremill.schema import POSTING_SCHEMA

MISSING_VALUES = [
    None,
    None,
    "",
    "[]",
    "nan",
    "None",
    "Unknown",
    "N/A",
    "<NA>",
    " Unknown",
    "unknown",
]
SALARY_AMOUNTS = [
    None,
    None,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    -5.0,
    0.01,
    12.5,
    30000.0,
    30000.0,
    30001.0,
    45000.5,
    1e9,
]

# Covers a year boundary, a missing month, two runs in the same minute and one in Madrid's DST gap.
RUN_TIMESTAMPS = [
    datetime(2025, 10, 26, 2, 30),
    datetime(2025, 12, 31, 23, 59, 59, 999999),
    datetime(2026, 1, 1),
    datetime(2026, 1, 8, 5),
    datetime(2026, 1, 16, 5),
    datetime(2026, 2, 28, 5),
    datetime(2026, 2, 28, 5, 0, 0, 500),
    datetime(2026, 3, 29, 2, 30),
]

GEO_CACHE = [
    ("Madrid", "España", "Madrid"),
    ("madrid", "España", " Madrid , Comarca de"),
    ("Madrid ", "España", "Getafe"),
    ("MÁLAGA, ES", "España", "Málaga"),
    ("Ma\u0301laga", "España", "Ma\u0301laga"),
    ("L'Horta", "España", "L'Horta, Zona de"),
    ('The "Hub"\\2\n', "Côte d'Ivoire", 'It\'s "A"\\B\t🚀'),
    ("Spain", "España", "España"),
    ("Nowhere", "Desconocido", "Desconocido"),
    ("Flaky", "Error", "Error"),
    ("Unknown", "España", ",Centro"),
    ("", "Error", "Error"),
]
LOCATIONS = [
    *(entry[0] for entry in GEO_CACHE),
    *(f"Town {i}" for i in range(12)),
    None,
    "N/A",
]

WORDS = """
    Python PYTHON. python!? pythonic Python-based (SQL) sql; **Docker** C# c# Go go r R node.js Node.js. .net
    CI/CD "aws" Ñandú ñandu o'caml api al ... 🚀
""".split()

LOG_MESSAGES = [
    "INFO - Éxito y Guardado: 12 empleos en Lugar para ti para Data Engineer.",
    "INFO - Éxito y Guardado: 007 empleos remotos para Dev. Sr..",
    "INFO - Éxito y Guardado: 1234567890 empleos en Madrid para Dev.",
    "WARNING - No se encontraron resultados para Dev en prácticas en Spain.",
    "WARNING - No se encontraron resultados para Dev en Spain",
    "ERROR - Error en búsqueda de Dev en Spain: fallo en red: código 104",
    "ERROR - Error en búsqueda de Dev en Spain: ",
    "INFO - Proceso finalizado. Salida - ERROR - ninguna ",
    "INFO - ",
    "DEBUG - sin nivel conocido",
]


def _skewed_choice(rng: random.Random, choices: list):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_posting(rng: random.Random) -> dict:
    ad_id = _skewed_choice(rng, list(range(70)))
    separators = [" ", " ", ",", "\r\n", "\t", "\v", "\u00a0"]
    description = "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(rng.randrange(9))
    )
    return {
        "id": rng.choice([f"id{ad_id}", f"id{ad_id}", f"id{ad_id}", None]),
        "site": rng.choice(
            ["alpha", "alpha", "beta", "Beta", "éta", rng.choice(MISSING_VALUES)]
        ),
        "job_url": rng.choice(
            [f"url{ad_id}"] * 5 + [f"URL{ad_id}", rng.choice(MISSING_VALUES)]
        ),
        "title": _skewed_choice(
            rng,
            ["Data Engineer", "DATA ENGINEER ", "Técnico", "Tecnico", None, "Unknown"],
        ),
        "company": _skewed_choice(
            rng, ["Agency", *(f"Firm {i}" for i in range(9)), "agency", None, "N/A"]
        ),
        "location": _skewed_choice(rng, LOCATIONS),
        "date_posted": rng.choice(
            ["2024-12-31", "2025-01-01", "2025-01-31", "2025-03-01", "2025-04-30"] * 3
            + [
                "2025-02-30",
                "2025-1-5",
                "2025-01-05 10:00",
                "2025-01-05\n",
                "0000-01-01",
                "hoy",
                None,
                "nan",
            ]
        ),
        "job_type": rng.choice(
            ["fulltime", "fulltime, parttime", rng.choice(MISSING_VALUES)]
        ),
        "job_level": rng.choice(
            [
                "entry level",
                "entry level",
                "Entry level",
                "director",
                rng.choice(MISSING_VALUES),
            ]
        ),
        "job_function": rng.choice(["Analyst", *[None] * 9]),
        "min_amount": rng.choice(SALARY_AMOUNTS),
        "max_amount": rng.choice(SALARY_AMOUNTS),
        "is_remote": rng.choice([True, False, None]),
        "description": rng.choice([description] * 6 + [None]),
        "search_location": rng.choice(["Madrid", "Remote (Spain)"]),
        "search_query": _skewed_choice(rng, ["Data Engineer", "data engineer", "N/A"]),
    }


def _generate_csv_content(rng: random.Random) -> str:
    header = rng.sample(POSTING_SCHEMA.names, rng.choice([23, 23, 19, 6]))
    header += rng.choice([[], [], ["pay.unit"], ["Title"]])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\ufeff", "\n\r\n"]))
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 4, 9])):
        posting = _generate_posting(rng)
        edge_case_cells = [
            "NA",
            " NA ",
            "null",
            "TRUE",
            "yes",
            "1e3",
            "5d",
            'a "b"\\',
            "x\n\ny",
        ]
        cells = [
            rng.choice(edge_case_cells) if rng.random() < 0.1 else posting.get(name)
            for name in header
        ]
        writer.writerow(cells[: rng.choice([None, None, None, 3])])
        buffer.write(rng.choice(["", "", "", "\n"]))
    buffer.write(
        rng.choice(
            [""] * 6
            + [
                '5" disk,"a"b',
                'x,"never closed\ny,z\n',
                'x,"half ""',
                "," * len(header),
            ]
        )
    )
    return buffer.getvalue()


def _generate_csv_files(rng: random.Random) -> list[dict]:
    days = ["31-12-2025", "01-01-2026", "02-01-2026", "29-03-2026", "30-02-2026"]
    names = [
        "ofertas_it_02-30.csv",
        "ofertas_it_17-05.csv",
        "ofertas_it_24-00.csv",
        "ofertas_it_05-00.csv.bak",
    ]
    contents = {
        f"{node}/scraps/{day}/{name}": _generate_csv_content(rng)
        for node in "ab"
        for day in days
        for name in names
    }
    contents |= {
        "a/scraps/03-01-2026/ofertas_it_05-00.csv": "",
        "a/scraps/04-01-2026/ofertas_it_05-00.csv": "\ufeff\r\n\n",
        "a/data_mensual/resultado_01-2026/dataset_01-2026_F.csv": _generate_csv_content(
            rng
        ),
        "a/data_mensual/resultado_03-2026/dataset_03-2026.csv": _generate_csv_content(
            rng
        ),
        "b/data_mensual/resultado_12-2025/dataset_12-2025_F.csv": "",
        "deep/a/scraps/01-01-2026/ofertas_it_05-00.csv": _generate_csv_content(rng),
        "a/scraps/01-01-2026/old/notes.csv": 'note,,note,"x,y"\n1,2,3,4\n',
    }
    return [
        {"path": path, "modified_at": rng.choice(RUN_TIMESTAMPS), "content": text}
        for path, text in contents.items()
    ]


def _generate_log_lines(rng: random.Random) -> list[dict]:
    paths = [
        "a/logs/scrape/2026-03-29.log",
        "b/logs/scrape/2026-03-29.log",
        "a/logs/scrape/2026-01-01.log",
    ]
    paths += [
        "a/logs/bot/1969-12-31.log",
        "a/logs/bot/2026-02-30.log",
        "a/logs/bot/notes.txt",
        "stray.log",
    ]
    log_times = [
        "01:59:59",
        "02:00:00",
        "02:04:59",
        "02:15:00",
        "02:15:01",
        "03:10:00",
        "24:00:00",
        "2:00:00",
    ]
    return [
        {
            "line_id": line_id,
            "path": _skewed_choice(rng, paths),
            "modified_at": rng.choice(RUN_TIMESTAMPS),
            "line": rng.choice(
                [f"{rng.choice(log_times)} - {rng.choice(LOG_MESSAGES)}"] * 3
                + ["", "  sigue - ERROR - "]
            ),
        }
        for line_id in rng.sample(range(-100, 400), 400)
    ]


def _generate_geocoder_responses(rng: random.Random) -> list[dict]:
    attribute_names = ("country", "cntry_name", "city", "region", "district")
    return [
        {
            "answer_id": answer_id,
            "location": rng.choice(LOCATIONS[:-3]),
            "failed": rng.random() < 0.2,
            "address": rng.choice(
                [" Villa , 123, España ", "España", "Villa,", "", None]
            ),
            "attributes": rng.choice(
                [
                    None,
                    {
                        name: rng.choice([None, "", name.title()])
                        for name in attribute_names
                    },
                ]
            ),
            "longitude": rng.choice(
                [rng.uniform(-3, 7)] * 6 + [None, float("nan"), float("inf"), 1e300]
            ),
            "latitude": rng.uniform(-1, 4),
        }
        for answer_id in rng.sample(range(100), 60)
    ]


def _generate_geojson_features() -> list[dict]:
    def make_box(west: float, south: float, east: float, north: float) -> list:
        return [
            [west, south],
            [east, south],
            [east, north],
            [west, north],
            [west, south],
        ]

    def make_feature(name, *polygons: list) -> str:
        return json.dumps(
            {
                "properties": {"name": name},
                "geometry": {"type": "MultiPolygon", "coordinates": polygons},
            }
        )

    features = [
        make_feature("Broken", [make_box(-9, -9, 9, 9)])[:-5],
        make_feature(7, [make_box(-9, -9, 9, 9)]),
        make_feature(None, [make_box(-9, -9, 9, 9)]),
        make_feature(
            "Madrid",
            [make_box(-2.5, 0, 2, 3), make_box(-1, 0.5, 1, 2.5)],
            [make_box(5, 0, 6.5, 4)],
        ),
        make_feature("Madrid", [make_box(20, 20, 21, 21)]),
        make_feature("Álava/Araba", [[[0, -1], [5, -1], [2.5, 4], [0, -1]]]),
        json.dumps({"properties": {"name": "Málaga"}, "geometry": None}),
        "[]",
    ]
    return [{"feature_no": i, "feature": text} for i, text in enumerate(features)]


def write_edge_case_tables(output_dir: Path, seed: int = 5, empty: bool = False) -> str:
    """Write every input table to `output_dir`. If `empty` is true, write only the schemas, with no rows."""
    rng = random.Random(seed)
    posting_schema = to_arrow_schema(POSTING_SCHEMA)
    timestamp_type = pa.timestamp("us")
    posted_times = [datetime(2026, 3, 29, 2, 30)] * 6 + [
        datetime(2026, 3, 28, 5),
        datetime(2026, 3, 29, 5),
        RUN_TIMESTAMPS[0],
        None,
    ]
    hot_key_values = {"site": "alpha", "title": "Data Engineer", "location": "Madrid"}
    listings = [
        {
            "listing_id": listing_id,
            "posted_at": rng.choice(posted_times),
            **_generate_posting(rng),
            **rng.choice([{}, hot_key_values]),
        }
        for listing_id in rng.sample(range(500), 200)
    ]
    searches = [
        ("data engineer", "MADRID", False),
        ("Engineer", "málaga", False),
        ("TÉCNICO", "Spain", True),
    ]
    tags = "Python python sql docker C# node.js .net ci aws ñandú o'caml api al".split()
    stop_words = [("api", "noise"), ("api", "en"), ("al", "es"), ("go", "noise")]
    sites = ["alpha", "éta", "alpha"]
    row_ids = range(-50, 900)
    tables = {
        "scraped_postings": pa.Table.from_pylist(
            [
                {
                    "row_id": row_id,
                    "scraped_at": rng.choice(RUN_TIMESTAMPS),
                    **_generate_posting(rng),
                }
                for row_id in rng.sample(row_ids, 300)
            ],
            pa.schema(
                [
                    ("row_id", pa.int64()),
                    ("scraped_at", timestamp_type),
                    *posting_schema,
                ]
            ),
        ),
        "master_postings": pa.Table.from_pylist(
            [
                {"row_id": row_id, **_generate_posting(rng)}
                for row_id in rng.sample(row_ids, 120)
            ],
            pa.schema(
                [("row_id", pa.int64()), *posting_schema, ("listing_type", pa.string())]
            ),
        ),
        "board_listings": pa.Table.from_pylist(
            listings + listings[:20] * 3,
            pa.schema(
                [
                    ("listing_id", pa.int64()),
                    ("posted_at", timestamp_type),
                    *posting_schema,
                ]
            ),
        ).drop_columns(["search_location", "search_query"]),
        "csv_files": _generate_csv_files(rng),
        "log_lines": _generate_log_lines(rng),
        "search_plan": [
            {
                "search_no": 9 - i,
                "term": term,
                "place": place,
                "remote_only": remote_only,
                "sites": sites,
            }
            for i, (term, place, remote_only) in enumerate(
                [*searches, ("%", "_", False)]
            )
        ],
        # Filler tags tie with the least popular real tags, so the dictionary's top-N cutoff requires a tie-break.
        "tech_tags": [
            {"name": name, "popularity": 1 if name in ("ci", "sql") else 9}
            for name in tags
        ]
        + [{"name": f"filler{i}", "popularity": 1} for i in range(200)],
        "skip_words": [{"word": word, "kind": kind} for word, kind in stop_words],
        "geo_cache": [
            dict(zip(("location", "country", "city"), entry, strict=True))
            for entry in GEO_CACHE
        ],
        "geocoder_answers": _generate_geocoder_responses(rng),
        "province_shapes": _generate_geojson_features(),
    }
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows)
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
