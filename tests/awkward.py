"""Edge-case data for every table. All values are synthetic; malformed ones are intentional.

Rows are sampled from small value pools to produce id collisions, conflicting rows and ties.
"""

import json
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from serialis.operators.graph import JOURNAL_CLASS, PREDICATES, TYPE_PREDICATE
from tests.support import CSV_HEADER

FIRST_ID = 2**62

ISSNS = [f"{digit * 4}-{digit * 3}{check}" for digit in "1234567" for check in "1X"]
LONG_ISSN_LIST = ", ".join(f"9{number:03d}-0001" for number in range(40))
ID_VALUES = [
    *ISSNS,
    *[None, ""] * 4,
    "0000-0000",
    "1111-111",
    "1111-111x",
    "\u00a02222-2221\t",
    "\u30003333-333X\u2028",
    "1111-1111,2222-2221",
    "1111-1111 , 3333-3331",
    "4444-4441,  5555-5551",
    "ISSN 8888-8881",
    "8888-1234-5678",
    "١٢٣٤-١٢٣٤",
    "n/a",
    LONG_ISSN_LIST,
]
TITLES = [
    None,
    "",
    " ",
    "NA",
    "Revista de Talvenia",
    "Journal of Ecology",
    "JOURNAL OF ECOLOGIE ",
    'Études "new series" 100%',
    "Two\nlines \\ ecolog.",
    "学报",
    "\U00020000报",
    "～报",
]
LANGUAGES = [
    None,
    "",
    "English",
    "english,French",
    "French, English, ",
    " Māori ,\tEnglish",
    ", ,",
]
PUBLISHERS = [
    None,
    "",
    "Quorvane Open Press",
    "quorvane open press ",
    "Université",
    "\U0001d400",
]
LICENSES = [None, "", "CC BY", "cc by-nc", "CC BY,CC0 ", "CC BY-NC-ND, cc by-nc-nd"]
FLAGS = [None, "", "Yes", "yes", "Yes ", "No", "No", "NO", "true"]
TIMESTAMPS = [
    None,
    datetime(2024, 3, 31, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 23, 59, 59),
]
CATEGORIES = [
    None,
    "",
    "Oncology",
    "ONCOLOGY",
    "Oncology ",
    "Field Ecology",
    "Heart Care",
    "Computing",
    "Œnology (general)",
    "Marine\nEcology",
    "9999-9999",
]
AREAS = [
    None,
    "",
    "Clinical Care",
    "CLINICAL CARE",
    "Computing",
    "Living Systems",
    "Heart Care",
]
QUARTILES = [None, "", "Q1", "Q1", "Q2", "Q3", "Q4", "q1", "Q5"]

CSV_RECORD = "T,1111-1111,,English,P,Yes,CC0,no"
CSV_TEXTS = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    CSV_HEADER,
    f"{CSV_HEADER}\n{CSV_RECORD}",
    f"{CSV_HEADER}\n{CSV_RECORD}",
    f"\ufeff\n{CSV_HEADER}\r\n\r\n{CSV_RECORD}\r\n{CSV_RECORD}\r\n",
    f'{CSV_HEADER}\n"A ""b"",\r\n\nc", 2222-2221 ,"3333-3331",,"\\",YES,"","Yes "\n',
    f'{CSV_HEADER}\n5" disks,NA\n"closed"and more\n""\n \n,\n',
    f'{CSV_HEADER}\n"{"long " * 20_000}",4444-4441',
    f'{CSV_HEADER}\n{CSV_RECORD}\nT,"cut ""here""\n{CSV_RECORD}\n',
    f'{CSV_HEADER}\n{CSV_RECORD}\n"',
    f"{CSV_HEADER}\n{CSV_RECORD},\n{CSV_RECORD}",
    f"Note,{CSV_HEADER},Note\nx,{CSV_RECORD},y",
    CSV_HEADER.replace("Publisher", "publisher") + f"\n{CSV_RECORD}",
    CSV_HEADER.replace("ISSN", "Number") + f"\n{CSV_RECORD}",
    ",".join(reversed(CSV_HEADER.split(","))) + "\nyes,CC0,no,P,Thai,5555-5551\n",
]
BAD_JSON_TEXTS = [
    None,
    "",
    " \n",
    "null",
    '{"error": "not ready"}',
    '{"identifiers": ["1111-1111"], "categories": [{"id": "A"}], "areas": ["B"]}',
    '[{"identifiers": ["1111-1111"], "areas": ["B"]}, {"identifi',
    "[{}] trailing",
    "[{}], [{}]",
    "[{},]",
    "[{'areas': []}]",
    "[null]",
    "[1]",
    "[[]]",
    '[{"areas": "Computing"}]',
    '[{"categories": ["Oncology"]}]',
]


def _generate_edge_case_tables(choice):
    def random_list(pool, max_size=3):
        return choice(
            [
                None,
                *(
                    [choice(pool) for _ in range(size)]
                    for size in (0, 1, 1, 2, 2, max_size)
                ),
            ]
        )

    def random_record():
        entries = [
            {"id": choice(CATEGORIES), "quartile": choice(QUARTILES)} for _ in range(9)
        ]
        return {
            "identifiers": random_list(ID_VALUES),
            "categories": random_list([None, *entries], 6),
            "areas": random_list(AREAS),
        }

    def random_id_string():
        return ", ".join(
            filter(None, [choice(ID_VALUES), choice([*ISSNS, *[None] * 9])])
        )

    def random_journal_row():
        return {
            "title": choice(TITLES),
            "issn": choice(ID_VALUES),
            "eissn": choice([*ID_VALUES, *[None] * 20]),
            "publisher": choice(PUBLISHERS),
            "seal": choice(FLAGS),
            "license": choice(LICENSES),
            "apc": choice(FLAGS),
            "article_count": choice([None, 0, -5, 2**40]),
        }

    def random_triples(subject):
        flags = ["true", "false", "TRUE", ""]
        pools = [
            [random_id_string(), random_id_string()],
            TITLES,
            LANGUAGES,
            PUBLISHERS,
            flags,
            LICENSES,
            flags,
        ]
        pools_by_predicate = {
            **dict(zip(PREDICATES.values(), pools)),
            TYPE_PREDICATE: [JOURNAL_CLASS] * 6 + ["schema:Organization"],
            "schema:alternateName": TITLES,
        }
        return [
            {
                "subject": subject,
                "predicate": predicate,
                "object_value": choice(pool) or "",
            }
            for predicate, pool in pools_by_predicate.items()
            for _ in range(choice([0, *[1] * 12, 2, 3]))
        ]

    versions = [random_journal_row() for _ in range(250)]
    lookup_ids = [
        *ID_VALUES,
        *CATEGORIES,
        *AREAS,
        "1234-567",
        "8888-8881",
        "1111-1111\n",
        "computing",
    ]
    lookup_ids += [random_id_string() for _ in range(80)] + [
        "9003-0001, 9004-0001, 9005-000"
    ]
    search_kinds = (
        "title publisher license quartile_categories area_categories category_areas"
    )
    search_kinds += " in_categories in_areas diamond unknown"
    return {
        "journal_rows": [
            choice(versions)
            | {"languages": choice(LANGUAGES), "updated_at": choice(TIMESTAMPS)}
            for _ in range(600)
        ],
        "category_records": [random_record() for _ in range(400)],
        "journal_files": [{"source_no": 1, "file_text": text} for text in CSV_TEXTS]
        + [
            {"source_no": 2, "file_text": CSV_TEXTS[5]},
            {"source_no": 8, "file_text": ""},
        ],
        "category_files": [
            {"upload_no": 99, "file_text": text} for text in BAD_JSON_TEXTS
        ]
        + [
            {
                "source_no": source_no,
                "upload_no": upload_no,
                "file_text": json.dumps(records),
            }
            for source_no, upload_no, records in [
                (0, 2, [random_record() for _ in range(60)]),
                (0, 1, [random_record() for _ in range(10)]),
                (0, 2, [{}, {"title": 1}, *(random_record() for _ in range(60))]),
                (-4, 1, [random_record() for _ in range(10)]),
                (-4, 2, []),
            ]
        ],
        "journal_triples": [
            triple for i in range(120) for triple in random_triples(f"journal-{i}")
        ],
        "category_store": [
            {
                "internal_id": choice(["cat-1", "cat-2"]),
                "journal_ids": random_id_string(),
                "category": choice(CATEGORIES),
                "quartile": choice(QUARTILES),
                "area": choice(AREAS),
            }
            for _ in range(500)
        ],
        "lookup_requests": [
            {"lookup_id": text, "asked_at": choice(TIMESTAMPS[1:])}
            for text in lookup_ids * 2
        ],
        "saved_searches": [
            {
                "search_kind": kind,
                "phrase": choice([None, "", " ", "ECOLOG", "\\", "报", "é", "%"]),
                "areas": random_list(AREAS),
                "categories": random_list(CATEGORIES),
                "quartiles": random_list(QUARTILES, 9),
                "licenses": random_list([*LICENSES, "\tcc0\u00a0"]),
            }
            for kind in search_kinds.split() * 8
        ],
    }


def write_edge_case_tables(base_dir, output_dir, seed=7):
    """Copy the tables in ``base_dir`` to ``output_dir`` with edge-case rows mixed in."""
    rng = random.Random(seed)
    for name, rows in _generate_edge_case_tables(rng.choice).items():
        base_table = pq.read_table(base_dir / f"{name}.parquet")
        defaults = [
            {
                base_table.column_names[0]: FIRST_ID + 3 * i,
                "source_no": rng.choice([-2, 0, 1, 2, 2**31 - 1]),
                "sent_at": TIMESTAMPS[-1],
            }
            for i in range(len(rows))
        ]
        edge_case_rows = [default | row for default, row in zip(defaults, rows)]
        retries = edge_case_rows[::3] if name == "lookup_requests" else []
        all_rows = base_table.to_pylist() + edge_case_rows + retries
        rng.shuffle(all_rows)
        pq.write_table(
            pa.Table.from_pylist(all_rows, base_table.schema),
            output_dir / f"{name}.parquet",
        )
